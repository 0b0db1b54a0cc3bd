"""Intermediate tables that are given back before their job ends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ladderflow.sources.tables import work_root

# Delete the shuffle files of a query when it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """Parquet tables in folders of their own below the shared folder.

    ``keep`` writes a DataFrame and reads it back, which cuts its lineage.
    ``drop`` deletes the folder that ``keep`` made for a table; call it when
    everything derived from the table has been written itself.

    Spark keeps the files of a finished shuffle until its own process happens
    to collect garbage. ``keep`` has them deleted when the table is written, so
    that the disk holds one step's shuffles at a time.
    """

    def __init__(self):
        self._folders: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = f"{work_root(spark)}/ladderflow/scratch/{uuid.uuid4().hex}"
        before = spark.conf.get(_CLEAN_UP, None)
        spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.mode("errorifexists").parquet(folder)
        finally:
            if before is None:
                spark.conf.unset(_CLEAN_UP)
            else:
                spark.conf.set(_CLEAN_UP, before)
        table = spark.read.schema(df.schema).parquet(folder)
        self._folders[id(table)] = folder
        return table

    def drop(self, table: DataFrame) -> None:
        session = table.sparkSession
        folder = session._jvm.org.apache.hadoop.fs.Path(self._folders.pop(id(table)))
        folder.getFileSystem(session._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
