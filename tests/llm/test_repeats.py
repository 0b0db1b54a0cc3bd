"""Factors, hot keys, dense vectors and clashing names in the operators that find repeats.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ladderflow.llm.line_dedup import remove_repeated_lines
from ladderflow.llm.occurrences import with_first_place
from ladderflow.llm.substring_dedup import SPAN, _anchors, _compressed, _stretches, phrases, remove_repeated_passages
from ladderflow.llm.vector_links import link_vectors, tile_links


def words(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_factors_stand_in_one_piece_in_their_source(spark):
    rng = random.Random(2)
    one, two = words(rng, 60), words(rng, 60)
    texts = {1: one, 2: two, 3: f"{words(rng, 5)} {one} {two} {words(rng, 5)}", 4: " ".join(two.split()[10:40] + one.split()[:20])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.repeated_passages for r in remove_repeated_passages(docs).collect()}
    for doc, result in found.items():
        own = texts[doc].split()
        for f in result.factors:
            assert f.source < doc and f.words >= SPAN
            assert own[f.start : f.start + f.words] == texts[f.source].split()[f.place : f.place + f.words]
    assert [(f.start, f.words, f.source, f.place) for f in found[4].factors] == [(0, 30, 2, 10), (30, 20, 1, 0)]
    # Doc 3 also is the first to hold the phrases across the border of both passages.
    assert [(f.start, f.words, f.source) for f in found[3].factors] == [(5, 60, 1), (65, 60, 2)]
    assert (found[1].n_removed, found[2].n_removed, found[3].n_removed, found[4].n_removed) == (0, 0, 120, 50)


def test_repeated_passages_are_indexed_in_stretches():
    rng = random.Random(3)
    passage = words(rng, 400)
    texts = pa.array([f"{words(rng, 20)} {passage} {words(rng, 20)}".encode(), None, passage.encode()])
    one, none, other = _stretches(_compressed(texts), _anchors(texts)).to_pylist()
    own = phrases(passage.encode().split())[0].tolist()
    assert none == [] and [p for s in other for p in s["phrases"]] == own
    assert len(other) < len(own) / 3
    # But for its ends, the passage has the same stretches wherever it stands.
    places = {(s["anchor"], s["content"]): s["place"] for s in one}
    assert all(places[s["anchor"], s["content"]] == s["place"] + 20 for s in other[1:-1])


def test_a_key_of_half_the_rows_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(400_000).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 50_000).alias("key"), "id")
        first = with_first_place(rows, ["key"], ["id"])
        assert first.count() == 400_000
        first.write.format("noop").mode("overwrite").save()
        first.collect()
        assert "skew=true" in first._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_dense_tiles_come_in_small_pieces():
    vectors = np.random.default_rng(1).normal(size=(1500, 8)) * 0.01 + 1
    pieces = [len(a) for a, _ in tile_links(vectors, vectors, 0.9, True)]
    assert sum(pieces) == 1500 * 1499 // 2 and max(pieces) <= 1 << 16


def test_directions_count_whatever_the_length(spark):
    rows = [(1, [1e200, 2e200]), (2, [1e-200, 2e-200]), (3, [2.0, -1.0]), (4, [1.0, 2.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert {tuple(r)[:3] for r in found.collect()} == {(1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 2, 1)}


def test_columns_named_like_inner_ones_are_kept(spark):
    text = "\n".join("abcdefghijklmnopqrstuvwxyz")
    names = ["_document", "_starts", "_cut", "_repeated"]
    docs = spark.createDataFrame([(k, text, *names) for k in (1, 2)], "doc_id bigint, text string, " + ", ".join(f"{n} string" for n in names))
    for operator, left in ((remove_repeated_lines, ""), (remove_repeated_passages, "")):
        rows = {r.doc_id: r for r in operator(docs).collect()}
        assert (rows[1].text, rows[2].text) == (text, left)
        assert all(r[n] == n for r in rows.values() for n in names)
