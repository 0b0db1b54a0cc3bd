"""Benchmark decontamination: which documents hold passages of test items.

Every run of ``span`` consecutive words of a benchmark text is a pattern (an
item of fewer words is one pattern). All patterns are searched at once by
Wu-Manber matching over words:

- a *shift table* says, for each block of words, how far from a pattern's
  end it can lie at the least, so that most document words are never looked at;
- where the shift is zero, the block's *bucket* lists the patterns that end
  in it;
- direct comparison with those patterns confirms an occurrence.

The search is a scan: documents are not shuffled. Patterns travel to the
workers in slices of bounded size, one slice per pass over the documents.

Defined results for odd rows: a null or empty text, of a document or an item,
has no words and matches nothing. An item without id marks words but is not
listed. Items with equal texts are all listed. Repeated documents are judged
alike. An input column named like the result column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.workers import plain_words
from ladderflow.sources.tables import checkpointed

SPAN = 13
BLOCK = 3
# Text bytes of benchmark items whose patterns are sent to the workers at once.
SLICE_BYTES = 8_000_000

RESULT = "struct<n_words:bigint, hits:array<struct<start:bigint, end:bigint>>, items:array<bigint>>"


class PatternTable:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(BLOCK, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = {}

    def add(self, pattern: tuple[bytes, ...], item: int | None) -> None:
        block, length = self.block, self.length
        for end in range(block, length + 1):
            key = pattern[end - block : end]
            self.shifts[key] = min(length - end, self.shifts.get(key, length))
        self.buckets.setdefault(pattern[-block:], {}).setdefault(pattern, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """End position and items of every occurrence in ``words``."""
        length, block, shifts = self.length, self.block, self.shifts
        furthest = length - block + 1
        end, last = length, len(words)
        while end <= last:
            key = tuple(words[end - block : end])
            shift = shifts.get(key, furthest)
            if shift:
                end += shift
                continue
            items = self.buckets[key].get(tuple(words[end - length : end]))
            if items is not None:
                yield end, items
            end += 1


def pattern_tables(items: list[tuple[int | None, bytes | None]], span: int = SPAN) -> list[PatternTable]:
    """Tables for the windows of all items, one per pattern length."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = plain_words(text)
        length = min(span, len(words))
        if length:
            table = tables.setdefault(length, PatternTable(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start : start + length]), item)
    return list(tables.values())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _searcher(items: list[tuple[int | None, bytes | None]], span: int):
    """Arrow function from texts and earlier results to results that include ``items``."""

    @F.arrow_udf(RESULT)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tables = pattern_tables(items, span)
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                words = plain_words(text.as_py())
                before = before.as_py() or {"hits": [], "items": []}
                spans = [(h["start"], h["end"]) for h in before["hits"]]
                found = set(before["items"])
                for table in tables:
                    for end, ids in table.search(words):
                        spans.append((end - table.length, end))
                        found |= ids
                rows.append(
                    {
                        "n_words": len(words),
                        "hits": [{"start": a, "end": b} for a, b in _merged(spans)],
                        "items": sorted(i for i in found if i is not None),
                    }
                )
            place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.array(
                rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(place)), ("items", pa.list_(pa.int64()))])
            )

    return search.asNondeterministic()  # or a filter on the result would run the search again


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, span: int = SPAN, into: str = "benchmark_passages"
) -> DataFrame:
    """``docs`` with a column ``into``: its words, the word ranges that benchmark passages cover, their items.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = size // SLICE_BYTES + 1
    out = docs.withColumn(into, F.lit(None).cast(RESULT))
    for k in range(slices):
        part = items if slices == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        patterns = [(r[0], None if r[1] is None else bytes(r[1])) for r in part.collect()]
        if k:
            out = checkpointed(out)
        out = out.withColumn(into, _searcher(patterns, span)(F.col("text").cast("binary"), F.col(into)))
    return out


def words_hit(result: Column) -> Column:
    """Number of words that benchmark passages cover."""
    return F.aggregate(result["hits"], F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(result: Column) -> Column:
    """True where at least a twentieth of the words, and at least one, lie in benchmark passages."""
    hit = words_hit(result)
    return (hit > 0) & (hit * 20 >= result["n_words"])
