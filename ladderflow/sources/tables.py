"""Reading the landed tables and storing derived tables.

Inputs are Parquet datasets read with declared schemas. Derived tables are
kept under SQL names in a database per input folder (``StoredTables``).
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from ladderflow import schemas

# Input tables by name, with the schema each is read with.
INPUT_SCHEMAS = {
    "level_log": schemas.LEVEL_LOG,
    "feed_frames": schemas.FEED_FRAMES,
    "markets": schemas.MARKETS,
    "view_requests": schemas.VIEW_REQUESTS,
    "trades": schemas.TRADES,
}

# Most bytes of a file that one task reads. JSON records unpack to over ten
# times their size in Parquet, and a task that compacts the log sorts them all.
READ_AT_ONCE = "16m"
_READ_AT_ONCE = "spark.sql.files.maxPartitionBytes"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Lets the session parse JSON objects that repeat a field, as feeds send
    them now and then: the last one counts. Unless the session says how much
    of a file a task reads, that becomes ``READ_AT_ONCE``, which bounds a task's memory.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get(_READ_AT_ONCE, None) is None:
        spark.conf.set(_READ_AT_ONCE, READ_AT_ONCE)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    which a cluster points at shared storage that survives executor loss.
    Without one, the session's table warehouse folder is used, which is
    where a cluster keeps its tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_ladderflow"
    return root.rstrip("/")


# Version of the stored layout (tables, manifests, stream state). Outputs
# of another layout live in another folder, so a stream never resumes from
# a checkpoint it cannot read.
LAYOUT_VERSION = 6


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared checkpoint folder, read back.

    For intermediates read by several branches of a plan: the lineage is cut
    and the rows live on shared storage, so a lost executor does not force
    recomputation from the source. Parquet is written and read far faster
    than a serialized RDD checkpoint.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/ladderflow/intermediate/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of ``job`` for the input tables in ``data_dir``.

    Inputs in different folders get different output folders, so reruns on
    one input replace only that input's tables.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    leaf = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    return f"{work_root(spark)}/ladderflow/layout-{LAYOUT_VERSION}/{leaf}-{tag}/{job}"


def database_name(data_dir: str) -> str:
    """Database of the tables derived from the input tables in ``data_dir``."""
    folder = data_dir.rstrip("/")
    leaf = re.sub("[^a-z0-9]+", "_", folder.rsplit("/", 1)[-1].lower()).strip("_")
    return f"ladderflow_{leaf}_{hashlib.sha1(folder.encode()).hexdigest()[:8]}"


class StoredTables:
    """Derived tables, kept under their names in one database of the session's catalog.

    Every session of the application reads them with ``spark.table`` or SQL;
    with a metastore, every application does. A write goes to a folder of its
    own below ``root`` and the table's name, a view, then points to it. So a
    rerun replaces the rows for all readers at once, queries under way finish on the
    rows they started with, and no file is ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database, self.root = spark, database, root.rstrip("/")
        self._written: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def write(self, df: DataFrame, name: str, partition_by: str | None = None, publish: bool = True) -> DataFrame:
        """Store ``df`` as table ``name`` and return what was stored.

        Without ``publish`` readers see the table only after ``publish()``,
        together with all others written since.
        """
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if partition_by:
            df.write.partitionBy(partition_by).parquet(folder)
            # A table without rows has no partition that could tell its columns.
            no_rows = self.spark.createDataFrame([], df.drop(partition_by).schema)
            no_rows.write.mode("append").parquet(f"{folder}/{partition_by}=__HIVE_DEFAULT_PARTITION__")
        else:
            df.write.parquet(folder)
        self._written[name] = f"parquet.`{folder}`"
        if publish:
            self.publish()
        return self.spark.read.schema(df.schema).parquet(folder)

    def write_bucketed(self, df: DataFrame, name: str, buckets: int, key: str, *order: str) -> DataFrame:
        """Store ``df`` as table ``name`` in buckets by ``key``, each sorted by ``key`` and ``order``.

        Jobs that group or join the table by ``key`` read it without a
        shuffle. ``df`` should come in ``buckets`` partitions by ``key``, which gives one file per bucket.
        """
        version = uuid.uuid4().hex
        table = f"{self.database}.{name}_{version}"
        bucketed = df.write.bucketBy(buckets, key).sortBy(key, *order)
        bucketed.option("path", f"{self.root}/{name}/{version}").saveAsTable(table)
        self._written[name] = table
        self.publish()
        return self.read(name)

    def publish(self) -> None:
        """Show readers the tables written since the last call."""
        for name, stored in self._written.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM {stored}")
        self._written = {}

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")
