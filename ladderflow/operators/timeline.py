"""Running aggregates over long timelines, cut into chunks.

A window over a whole timeline would gather a hot market in one task. Here
each chunk of a timeline is a group of its own, and starts from what the
chunks before it add up to: one small row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.sources.tables import checkpointed


def running(
    rows: DataFrame,
    by: list[str],
    chunk: Column,
    order: list[str],
    value: Column,
    into: str,
    combine: Callable[[str], Column] = F.max,
    with_own: bool = True,
) -> DataFrame:
    """Add ``into``: ``value`` combined over a row and all rows before it in its group.

    ``chunk`` must not fall as ``order`` rises. ``combine`` is an aggregate
    that can be taken of its own results, such as a maximum or a sum.
    ``with_own=False`` leaves the row's own value out.
    """
    # Read twice: for the totals of the chunks and for the rows themselves.
    rows = checkpointed(rows.withColumn("_chunk", chunk).withColumn("_value", value))
    totals = rows.groupBy(*by, "_chunk").agg(combine("_value").alias("_value"))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_value", combine("_value").over(earlier)).withColumn("_first", F.lit(0))
    both = rows.withColumn("_first", F.lit(1)).unionByName(carried, allowMissingColumns=True)
    until = Window.partitionBy(*by, "_chunk").orderBy("_first", *order)
    until = until.rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    return both.withColumn(into, combine("_value").over(until)).where("_first = 1").drop("_chunk", "_value", "_first")
