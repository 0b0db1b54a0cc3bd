"""Finding which of many equal windows came first, and names for columns of one's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.sources.tables import checkpointed


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores behind it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_first_place(windows: DataFrame, key: list[str], place: list[str], into: str = "first") -> DataFrame:
    """Windows whose ``key`` occurs more than once, with the smallest ``place`` of the key as a struct.

    The minimum is taken before the shuffle, so a window that occurs
    everywhere costs one row per task. The minima are stored before the join
    back: only then can Spark split a key that holds a large part of all rows.
    Windows that occur once, nearly all in most corpora, are left out.
    """
    first = windows.groupBy(*key).agg(F.min(F.struct(*place)).alias(into), F.count(F.lit(1)).alias("_times"))
    return windows.join(checkpointed(first.where("_times > 1").drop("_times")), key)
