"""The keyed level log as a source and a sink, and its compaction.

The log is landed as Parquet with the shape of the topic: ``seq`` (the log
position), ``key`` and ``value`` bytes (``value`` NULL for a delete),
``partition`` and ``ingested_at``. The same functions apply to a Kafka
source once its ``offset`` is renamed to ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.text import any_field, json_values, number, utf8_text
from ladderflow.sources.tables import checkpointed

# Deletes younger than this, relative to the newest record, are kept when
# compacting, so that a replay of older records cannot revive their level.
DELETE_RETENTION = "INTERVAL 1 HOUR"


def without_copies(rows: DataFrame, number: str) -> DataFrame:
    """One row for each value of column ``number``, which copies of a row share.

    Copies are few, so their numbers are found first, on that column alone,
    and stored. Only rows with such a number are shuffled. Spark
    broadcasts the stored numbers if their size allows it and joins by shuffle otherwise.
    """
    repeated = checkpointed(rows.groupBy(number).agg(F.count(F.lit(1)).alias("_times")).where("_times > 1").select(number))
    if repeated.isEmpty():
        return rows
    same = rows[number].eqNullSafe(repeated[number])
    return rows.join(repeated, same, "left_anti").unionByName(rows.join(repeated, same, "left_semi").dropDuplicates([number]))


def log_scan(log: DataFrame) -> DataFrame:
    """One row per distinct record; copies share ``seq``. Nothing is decoded."""
    return without_copies(log.select("seq", "key", "value", "partition", "ingested_at"), "seq")


def keyed_layout(records: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Records laid out for a keyed log: each key in one partition, in ``seq`` order.

    Copies of a record share key and seq, so they meet in one partition and
    are dropped there: the hash partitioning on ``key`` already satisfies the
    de-duplication, which adds no second shuffle.
    """
    by_key = records.repartition(num_partitions, "key") if num_partitions else records.repartition("key")
    return by_key.dropDuplicates(["key", "seq"]).sortWithinPartitions("key", "seq")


def log_sink(records: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write ``records`` (with ``key`` and ``seq``) as a keyed log at ``path``.

    One task writes each partition, so one key never spans two files.
    """
    keyed_layout(records, num_partitions).write.mode("errorifexists").parquet(path)


def _size_is_zero(value) -> F.Column:
    size = number(any_field(F.get(json_values(utf8_text(value)), 0), "size"))
    return F.coalesce(size == 0, F.lit(False))


def compact_log(log: DataFrame) -> DataFrame:
    """One record per key, with old deletes purged.

    A key keeps only its highest-seq record. It is dropped when that record
    is a delete (NULL value, or a size that reads as 0) ingested more than an
    hour before the newest record of the log; younger deletes stay. Values
    that do not decode and negative sizes are kept as they are.
    """
    newest = log.select(F.max("ingested_at")).scalar()
    last = log.groupBy("key").agg(F.max_by(F.struct("seq", "value", "ingested_at"), "seq").alias("last"))
    records = last.select(
        "key",
        F.col("last.seq").alias("seq"),
        F.col("last.value").alias("value"),
        F.col("last.ingested_at").alias("ingested_at"),
    )
    is_delete = F.col("value").isNull() | _size_is_zero(F.col("value"))
    expired = is_delete & (F.col("ingested_at") < newest - F.expr(DELETE_RETENTION))
    return records.filter(~F.coalesce(expired, F.lit(False))).select("seq", "key", "value", "ingested_at")

