"""Tables that a stream keeps by market, as plain partitioned Parquet.

Markets are spread over a fixed number of groups. A trigger writes the new
rows of the groups it touched to ``<table>/group=<n>/version=<trigger>-<attempt>``
and leaves all others alone. More groups make a trigger that touches few markets cheaper, and one that touches all
write more files. Which triggers count is recorded by Spark itself: its checkpoint
lists a trigger as committed once the ``foreachBatch`` handler has returned.
A group's current rows are those of its newest committed trigger, so readers
never see half a trigger, and what a crashed one left behind is passed over.

Tables only grow by files; nothing is overwritten or deleted.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLDER = re.compile(r"/group=(\d+)/version=(\d+)-(\d+)/")


class MarketTables:
    """The tables under ``root`` written by the stream whose checkpoint is ``checkpoint``.

    The number of ``groups`` must stay the same for the life of the tables.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint: str, groups: int = 8):
        self.groups = groups
        self.spark, self.root, self.checkpoint = spark, root.rstrip("/"), checkpoint.rstrip("/")
        self._attempt: int | None = None

    def group(self, market: str) -> Column:
        """Group of the market that column ``market`` names; missing ids have one too."""
        return F.pmod(F.xxhash64(market), F.lit(self.groups)).cast("int").alias("group")

    def groups_of(self, rows: DataFrame, market: str) -> list[int]:
        """Groups of the markets in ``rows``."""
        return [row.group for row in rows.select(self.group(market)).distinct().collect()]

    def last_committed(self) -> int:
        """Newest trigger that Spark has recorded as done, -1 before the first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.checkpoint}/commits")
        files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        if not files.exists(path):
            return -1
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def _files(self, table: str, folders: str) -> list[str]:
        """Names of the files in ``folders``, a pattern, of a table. Opens none of them."""
        try:
            stored = self.spark.read.schema("group int").option("basePath", f"{self.root}/{table}")
            return stored.parquet(f"{self.root}/{table}/{folders}").inputFiles()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def is_filled(self, table: str) -> bool:
        return bool(self._files(table, "group=*"))

    def begin(self, first_table: str, batch_id: int) -> None:
        """Start a trigger, which writes ``first_table`` before all others.

        Only the first trigger after a restart can have been tried before; its
        rows then go beside the leftovers and take precedence.
        """
        tried = self._files(first_table, f"group=*/version={batch_id}-*") if self._attempt is None else []
        self._attempt = 1 + max((int(_FOLDER.search(name)[3]) for name in tried), default=-1)

    def replace(self, table: str, rows: DataFrame, market: str, touched: list[int], batch_id: int) -> None:
        """Make ``rows`` all the rows of the groups ``touched``; one without rows becomes empty.

        Column ``market`` of ``rows`` names each row's market.
        """
        if not touched:
            return
        # One row per group that says nothing but that this trigger wrote it.
        written = self.spark.createDataFrame([(group, False) for group in touched], "group int, _row boolean")
        (
            rows.withColumns({"group": self.group(market), "_row": F.lit(True)})
            .unionByName(written, allowMissingColumns=True)
            .withColumn("version", F.lit(f"{batch_id}-{self._attempt}"))
            .hint("rebalance", "group")
            .write.partitionBy("group", "version")
            .mode("append")
            .parquet(f"{self.root}/{table}")
        )

    def read(self, table: str, schema: T.StructType, touched: list[int] | None = None, upto: int | None = None) -> DataFrame:
        """Current rows of all groups, or of those in ``touched``.

        ``upto`` is the last trigger that counts: by default the newest committed one. Only the current files of the
        groups asked for are read.
        """
        upto = self.last_committed() if upto is None else upto
        newest: dict[int, tuple[int, int]] = {}
        wanted = "*" if touched is None else "{" + ",".join(map(str, touched)) + "}"
        for name in self._files(table, f"group={wanted}") if touched != [] else []:
            group, *version = map(int, _FOLDER.search(name).groups())
            if version[0] <= upto:
                newest[group] = max(newest.get(group, (-1, -1)), tuple(version))
        if not newest:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.root}/{table}/group={g}/version={b}-{a}" for g, (b, a) in newest.items()]
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("_row", T.BooleanType())]))
        return stored.option("basePath", f"{self.root}/{table}").parquet(*folders).where("_row").select(*schema.fieldNames())

    def append(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Add ``rows`` to a table that keeps every trigger's rows."""
        rows.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch").mode("append").parquet(f"{self.root}/{table}")

    def read_appended(self, table: str, schema: T.StructType, key: str) -> DataFrame:
        """Rows of all committed triggers, in each of which ``key`` occurs once."""
        try:
            rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(f"{self.root}/{table}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise
        committed = rows.where(F.col("batch") <= self.last_committed())
        return committed.dropDuplicates(["batch", key]).select(*schema.fieldNames())
