"""Near words and forms against a comparison of all pairs. All words are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ladderflow.llm import spelling
from ladderflow.llm.scratch import ScratchTables

from . import brute


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_index_finds_every_word_one_edit_away_once(letters):
    rng = random.Random(len(letters))
    for _ in range(40):
        words = list({"".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(rng.randint(1, 60))})
        queries = words + ["".join(rng.choices(letters + "z", k=rng.randint(1, 9))) for _ in range(20)]
        exact = [rng.randint(0, len(q)) for q in queries]
        index = spelling.WordIndex(words)
        got = sorted((q, index.words[w]) for q, w in zip(*(x.tolist() for x in index.one_edit_away(queries, exact))))
        assert got == sorted(
            (k, w)
            for k, (q, e) in enumerate(zip(queries, exact))
            for w in words
            if len(w) >= e and w[:e] == q[:e] and brute.one_edit_apart(q, w)
        )


def test_forms_and_roots(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(7, 9))): rng.choice([2, 3, 25, 400]) for _ in range(250)}
    counts |= {"z" * 3000: 2, "z" * 2999: 40, "forlorn": 2, "forlorm": 30, "forform": 400}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    words = rows.select(F.explode(F.expr("array_repeat(word, n)")).alias("word"))
    words = words.unionAll(spark.createDataFrame([("onceonly",), ("short",), ("short",), (None,)], "word string"))
    got = {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == brute.spelling(counts)


def test_small_blocks_find_the_same_words(spark):
    """Many blocks, most words with one common beginning, so that words reach several blocks."""
    rng = random.Random(4)
    counts = {"common" + "".join(rng.choices("abc", k=rng.randint(1, 6))): rng.randint(2, 9) for _ in range(400)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = spelling.near_words(words, ScratchTables(), block_words=50).collect()
    assert sorted((r.word, r.near, r.n) for r in found) == sorted(
        (a, b, n) for a in counts for b, n in counts.items() if brute.one_edit_apart(a, b)
    )


def test_odd_texts_have_their_words(spark):
    docs = spark.createDataFrame([(1, "Überall,strasse ABCDEFGH1abcdefg"), (None, "seventy"), (2, None), (3, "")], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.word) for r in spelling.latin_words(docs.withColumn("word", F.lit(1))).collect())
    assert got == [(0, "seventy"), (1, "abcdefg"), (1, "abcdefgh"), (1, "strasse"), (1, "Überall")]
    assert spelling.spelling_variants(spelling.latin_words(docs.limit(0))).collect() == []
