"""Merkle proofs against plain trees."""

from __future__ import annotations

import random

import pytest

from ladderflow.llm import manifest

from . import brute

ROWS = "id bigint, group string, leaf string, found string"


def proofs(spark, rows):
    found = manifest.merkle_proofs(spark.createDataFrame(rows, ROWS).repartition(5)).collect()
    assert len(found) == len(rows)
    return {r[0]: tuple(r)[1:] for r in found}


def leaves(sizes: dict, rng: random.Random) -> list[tuple]:
    rows = []
    for group, size in sizes.items():
        for _ in range(size):
            leaf = brute.digest(str(len(rows)))
            rows.append((7 * len(rows) + 1, group, leaf, leaf if rng.random() < 0.7 else brute.digest("changed")))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {None: 3}, {"en": 1, "de": 1}, {"en": 9, None: 64, "": 65, "É": 8, "e": 7} | {str(k): 1 for k in range(9)}, {"en": 4097, "de": 33}],
)
def test_proofs_equal_plain_trees(spark, sizes):
    rows = leaves(sizes, random.Random(1))
    assert proofs(spark, rows) == brute.manifest(rows)


def test_trees_of_many_blocks(spark, monkeypatch):
    """Blocks of 64 nodes, so that a tree of a few hundred rows has three tables."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 64)
    rows = leaves({"en": 4200, "de": 63, "fr": 65, "es": 1} | {f"x{k:02}": 1 for k in range(70)}, random.Random(2))
    assert proofs(spark, rows) == brute.manifest(rows)


def test_odd_rows(spark):
    assert proofs(spark, []) == {}
    a, b = brute.digest("a"), brute.digest("b")
    same = [(None, "en", a, a), (5, "en", b, b), (5, "en", a, a), (5, "en", a, b)]
    found = manifest.merkle_proofs(spark.createDataFrame(same, ROWS)).collect()
    root, _ = brute.tree([a, *sorted([a, a, b])])
    assert sorted(r.verified for r in found) == [False, True, True, True] and {r.root for r in found} == {root}


def test_row_digest(spark):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(12, None, "é:", "")], "a bigint, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == brute.digest("2:12-3:é:0:")
