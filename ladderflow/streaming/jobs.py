"""Streaming jobs over the landed tables, read as file streams.

Each job reads its input folder as a stream, runs it with its checkpoint
and tables under ``output_dir(spark, data_dir, job)``, and returns its final
table once all available input is processed. Run again, a job resumes from
its checkpoint; with no new input it changes nothing and returns the same
table. In production the same functions take a Kafka source instead
(``offset`` as ``seq``) and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderflow.operators import feed as feed_ops
from ladderflow.schemas import FEED_FRAMES, LEVEL_LOG, MESSAGE_FIELDS
from ladderflow.sources.tables import output_dir, read_input
from ladderflow.streaming.book import BookMaintainer, upsert_stream
from ladderflow.streaming.market_tables import MarketTables

# The dashboard's default refresh interval.
MARKET_VIEW_TRIGGER = "1 second"


def _table_path(data_dir: str, name: str) -> str:
    """Path of an input table for a stream: a stream reads a folder or a pattern, and this one matches the
    table whether it is a single file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _file_stream(spark, schema, folder: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def log_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Log files landing in ``folder`` as a stream."""
    return _file_stream(spark, LEVEL_LOG, folder, files_per_trigger)


def frame_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Feed frame files landing in ``folder`` as a stream."""
    return _file_stream(spark, FEED_FRAMES, folder, files_per_trigger)


def run_book_stream(
    spark: SparkSession,
    log_folder: str,
    root: str,
    outputs: tuple[str, ...] = (),
    markets: DataFrame | None = None,
    files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> BookMaintainer:
    """Run the upsert stream over the log files in ``log_folder`` until all are processed.

    Tables and the checkpoint live under ``root``. With ``processing_time``
    the query triggers on that interval and is stopped once it has caught
    up; otherwise it runs with ``availableNow``.
    """
    maintainer = BookMaintainer(MarketTables(spark, f"{root}/tables", f"{root}/checkpoint"), outputs, markets)
    _check_checkpoint_kept(spark, root, maintainer.tables)
    writer = (
        upsert_stream(log_stream(spark, log_folder, files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(maintainer)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if processing_time:
        query = writer.trigger(processingTime=processing_time).start()
        query.processAllAvailable()
        query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception():
        raise query.exception()
    return maintainer


def _check_checkpoint_kept(spark: SparkSession, root: str, tables: MarketTables) -> None:
    """Refuse to start a new checkpoint over tables that an earlier one filled.

    The upsert state lives in the checkpoint: without it, records that lost
    to newer ones would be applied again.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/checkpoint/offsets")
    started = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)
    if not started and tables.is_filled("records"):
        raise RuntimeError(f"tables under {tables.root} are filled but their stream checkpoint is gone; use a new root")


def _book_job(spark: SparkSession, data_dir: str, job: str, outputs: tuple[str, ...], markets=None, processing_time=None):
    return run_book_stream(
        spark,
        _table_path(data_dir, "level_log"),
        output_dir(spark, data_dir, job),
        outputs,
        markets,
        processing_time=processing_time,
    )


def upsert_state(spark: SparkSession, root: str) -> DataFrame:
    """``key``, ``seq`` and ``value`` of every key's last record, as of the last completed trigger.

    Read from the state that the stream under ``root`` keeps in its
    checkpoint: no history is replayed, and keys that didn't change cost nothing anew.
    """
    state = spark.read.format("statestore").load(f"{root}/checkpoint")
    # The aggregate keeps the winning record first, then its place in the log.
    last = F.col("value").getField(state.schema["value"].dataType.names[0])
    return state.select(F.col("key.key").alias("key"), last["seq"].alias("seq"), last["value"].alias("value"))


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final upsert state of the log stream: one row per key, deletes with NULL value.

    Each trigger's changed keys are stored as change rows for tables downstream.
    """
    _book_job(spark, data_dir, "stream_upsert", ("changes",))
    return upsert_state(spark, output_dir(spark, data_dir, "stream_upsert"))


def stream_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book table kept current from the log stream, with the levels that fail a data check."""
    return _book_job(spark, data_dir, "stream_book", ("checks",)).read("book")


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best levels and quotes kept current from the log stream; returns the quote table."""
    return _book_job(spark, data_dir, "stream_quotes", ("best_levels", "quotes")).read("quotes")


def stream_binned_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative binned depth kept current from the log stream."""
    return _book_job(spark, data_dir, "stream_binned_depth", ("binned_depth",)).read("binned_depth")


def stream_market_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard view refreshed every second from the log stream."""
    markets = read_input(spark, data_dir, "markets")
    maintainer = _book_job(
        spark, data_dir, "stream_market_view", ("market_view",), markets, processing_time=MARKET_VIEW_TRIGGER
    )
    return maintainer.read("market_view")


# ------------------------------------------------------------ frames


_FRAME_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.BinaryType()),
        *[T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS],
        T.StructField("frame_seq", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


class FrameLog:
    """What the frame stream has appended under ``root``: the keyed log, and the frames it could not flatten.

    Spark's own file sink writes them and tells readers which files belong to completed triggers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._stored = spark.read.schema(_FRAME_LOG).parquet(f"{root}/frame_log")

    def messages(self) -> DataFrame:
        """Log records with their text fields. A copied frame gives its records again, with the same ``seq``."""
        return self._stored.where("reason IS NULL").dropDuplicates(["seq"]).select("value", *feed_ops.LOG_MESSAGE_COLUMNS)

    def rejects(self) -> DataFrame:
        return self._stored.where("reason IS NOT NULL").dropDuplicates(["frame_seq"]).select("frame_seq", "reason", "raw")


def run_frame_stream(
    spark: SparkSession,
    frames_folder: str,
    markets: DataFrame,
    root: str,
    files_per_trigger: int | None = None,
) -> FrameLog:
    """Flatten the frame files in ``frames_folder`` into the log under ``root`` until all are processed.

    Each frame is parsed once and no state is kept. Records of a key go to one file per trigger.
    """
    frames = frame_stream(spark, frames_folder, files_per_trigger)
    key = F.coalesce("key", F.encode(F.col("frame_seq").cast("string"), "UTF-8"))
    query = (
        feed_ops.messages_and_rejects(frames, markets)
        .repartition(key)
        .withColumn("value", F.when(F.col("reason").isNull(), feed_ops.message_value()))
        .writeStream.format("parquet")
        .partitionBy("reason")
        .option("path", f"{root}/frame_log")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return FrameLog(spark, root)


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed frames flattened continuously into the keyed log; returns the appended messages."""
    markets = read_input(spark, data_dir, "markets")
    log = run_frame_stream(
        spark, _table_path(data_dir, "feed_frames"), markets, output_dir(spark, data_dir, "stream_normalize")
    )
    return log.messages().select(*feed_ops.LOG_MESSAGE_COLUMNS)
