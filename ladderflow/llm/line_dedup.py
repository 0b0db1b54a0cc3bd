"""Removing lines that repeat what came before, judged three lines at a time.

Single lines repeat by chance or for good reason; three in a row are copied.
Every window of three consecutive lines is hashed, windows that occur more
than once anywhere are found, and all their occurrences but the first lose
their lines. Windows overlap: the lines to remove are the union of what the
repeated windows cover.

"First" is the smallest ``doc_id``, then the smallest text hash, then the
place in the text. Windows are judged on the input, not on what is left of it.

Defined results for odd rows: a null text stays null; a text of fewer than
three lines has no window and stays as it is, and windows of blank lines only
don't count; a text may end up empty, its row stays; rows that agree in
``doc_id`` and text are one document and are treated alike; a null ``doc_id``
comes first. Input columns are kept as they are but for ``text``; one named
like the count of removed lines is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.occurrences import free_name, with_first_place
from ladderflow.llm.workers import binary_lists

WINDOW = 3


def _windows(size: int):
    @F.arrow_udf("struct<high:array<bigint>, low:array<bigint>>")
    def windows(texts: pa.Array) -> pa.Array:
        high, low = [], []
        for text in texts:
            text = text.as_py()
            lines = text.split(b"\n") if text else []
            hashes = [
                xxhash.xxh3_128_digest(w) if w.strip() else b""
                for w in map(b"\n".join, zip(*(lines[k:] for k in range(size))))
            ]
            # A window of blank lines gets the hash zero and is dropped.
            pairs = np.frombuffer(b"".join(h or bytes(16) for h in hashes), ">i8").astype(np.int64).reshape(-1, 2)
            high.append(pairs[:, 0])
            low.append(pairs[:, 1])
        return pa.StructArray.from_arrays([binary_lists(high, pa.int64()), binary_lists(low, pa.int64())], ["high", "low"])

    return windows.asNondeterministic()


def _without_lines(size: int):
    @F.arrow_udf("struct<text:binary, removed:bigint>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, starts in batches:
            kept, removed = [], []
            for text, places in zip(texts, starts):
                text, places = text.as_py(), places.as_py()
                if places:
                    lines = text.split(b"\n")
                    gone = {p + k for p in places for k in range(size)}
                    text = b"\n".join([x for k, x in enumerate(lines) if k not in gone])
                    removed.append(len(gone))
                else:
                    removed.append(0)
                kept.append(text)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64())], ["text", "removed"])

    return cut.asNondeterministic()


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW, into: str = "lines_removed") -> DataFrame:
    """``docs`` with later occurrences of repeated line windows cut from ``text``, and how many lines went."""
    key = F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text")).alias("_document")
    found = docs.select(key, _windows(window)(F.col("text").cast("binary")).alias("w"))
    windows = found.select("_document", F.posexplode(F.arrays_zip("w.high", "w.low")).alias("at", "h")).select(
        "_document", "at", F.col("h.high").alias("high"), F.col("h.low").alias("low")
    )
    repeated = with_first_place(windows.where("high <> 0 or low <> 0"), ["high", "low"], ["_document", "at"])
    later = repeated.where(~(F.col("first._document").eqNullSafe(F.col("_document")) & (F.col("first.at") == F.col("at"))))
    document, places, result = (free_name(docs, name) for name in ("_document", "_starts", "_cut"))
    starts = later.groupBy(F.col("_document").alias(document)).agg(F.collect_set("at").alias(places))
    joined = docs.drop(into).withColumn(document, key).join(starts, document, "left")
    cut = joined.withColumn(result, _without_lines(window)(F.col("text").cast("binary"), F.col(places)))
    columns = [F.col(result)["text"].cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns if c != into]
    return cut.select(*columns, F.col(result)["removed"].alias(into))
