"""End-to-end jobs over a folder of landed tables.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``level_log``, ``feed_frames``, ``markets``, ``view_requests``, ``trades`` as
Parquet) and returns a DataFrame. Jobs that keep results store them with
``StoredTables``: under SQL names in the database ``database_name(data_dir)``,
with their files in the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.operators import audit
from ladderflow.operators import book as book_ops
from ladderflow.operators import costs
from ladderflow.operators import depth as depth_ops
from ladderflow.operators import feed as feed_ops
from ladderflow.operators import history
from ladderflow.operators import quality, report
from ladderflow.operators import quotes as quote_ops
from ladderflow.plans.views import register_views
from ladderflow.sources import log as log_source
from ladderflow.sources.tables import StoredTables, database_name, output_dir, read_input

log = logging.getLogger(__name__)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "level_log")


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_ops.order_book(_log(spark, data_dir))


def _book_and_quotes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    book = _book(spark, data_dir)
    return book, quote_ops.quotes(book)


def stored_tables(spark: SparkSession, data_dir: str) -> StoredTables:
    return StoredTables(spark, database_name(data_dir), output_dir(spark, data_dir, "tables"))


# ---------------------------------------------------------------- the book


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert table of the log: the last record of each key, tombstoned keys left out."""
    return book_ops.latest_by_key(_log(spark, data_dir))


def decode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every decodable latest value, zero sizes included."""
    return book_ops.decode_levels(book_ops.latest_by_key(_log(spark, data_dir)))


def reject_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest values that cannot be decoded, stored as the rejects table."""
    return stored_tables(spark, data_dir).write(book_ops.reject_bad_messages(book_ops.latest_by_key(_log(spark, data_dir))), "message_rejects")


def _store_book(store: StoredTables, decoded: DataFrame) -> DataFrame:
    """Store the book (partitioned by market), its rejects and both checks' failures; return the book.

    ``decoded`` is the compacted, decoded log, kept by the caller while its
    outputs are written. Readers see the tables once the caller publishes them.
    """
    levels, suspects = quality.watched(book_ops.live_levels(decoded))
    rejected = decoded.filter(F.col("reject_reason").isNotNull())
    store.write(rejected.select("seq", "key", "value", F.col("reject_reason").alias("reason")), "message_rejects", publish=False)
    # Rebalancing on the partition column gives few files per market while
    # adaptive execution still splits a market too large for one writer.
    # The folders take a copy of the market id: a folder name can't tell an
    # empty id from a missing one.
    by_market = levels.select(*book_ops.BOOK_COLUMNS, F.col("product_id").alias("market")).hint("rebalance", "market")
    stored = store.write(by_market, "order_book", partition_by="market", publish=False)
    _store_checks(store, book_ops.book_from_decoded(decoded), suspects.get)
    return stored


def _store_checks(store: StoredTables, book: DataFrame, suspects: dict[str, int] | None = None) -> DataFrame:
    """Store each book check's failures as its own table; return them labelled.

    A check for which ``suspects`` counts none has no failures, and the book isn't read for it.
    """
    checks = quality.book_checks(book)
    for name, rows in checks.items():
        if suspects and not suspects[name]:
            checks[name] = store.spark.createDataFrame([], rows.schema)
    return quality.label_failures({name: store.write(rows, f"failures_{name}", publish=False) for name, rows in checks.items()})


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_ops.decode_values(book_ops.latest_by_key(_log(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current book; stores it partitioned by market with its rejects and check failures."""
    store = stored_tables(spark, data_dir)
    decoded = _decoded(spark, data_dir)
    try:
        stored = _store_book(store, decoded)
    finally:
        decoded.unpersist()
    store.publish()
    return stored.select(*book_ops.BOOK_COLUMNS)


# --------------------------------------------------------------- quotes


def best_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid row and best ask row of every market."""
    return quote_ops.best_levels(_book(spark, data_dir))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and offer per market; stored as the quote table."""
    return stored_tables(spark, data_dir).write(quote_ops.quotes(_book(spark, data_dir)), "quotes")


def quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's quote lookup answered for every logged view request."""
    _, quote = _book_and_quotes(spark, data_dir)
    return quote_ops.quote_lookup(read_input(spark, data_dir, "view_requests"), quote)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store book, best levels and quotes, run both book checks, keep failures.

    The log is compacted and decoded once; every table comes from that one
    version of the book, and readers see them all at the same time. A rerun replaces them.
    """
    store = stored_tables(spark, data_dir)
    decoded = _decoded(spark, data_dir)
    try:
        _store_book(store, decoded)
        top = quote_ops.top_of_book(book_ops.book_from_decoded(decoded)).persist(StorageLevel.MEMORY_AND_DISK)
        store.write(quote_ops.best_levels_from_top(top), "best_levels", publish=False)
        stored = store.write(quote_ops.quotes_from_top(top), "quotes", publish=False)
        top.unpersist()
    finally:
        decoded.unpersist()
    store.publish()
    return stored


# ---------------------------------------------------------------- checks


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message types in the book other than snapshot and l2update; failures stored."""
    return stored_tables(spark, data_dir).write(quality.check_accepted_values(_book(spark, data_dir)), "check_accepted_values")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message keys on more than one book row; failures stored."""
    return stored_tables(spark, data_dir).write(quality.check_unique(_book(spark, data_dir)), "check_unique")


def store_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both book checks, each check's failures stored as its own relation."""
    store = stored_tables(spark, data_dir)
    book = _book(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        failures = _store_checks(store, book)
    finally:
        book.unpersist()
    store.publish()
    return failures


def crossed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: markets whose book ends crossed or locked; failures stored."""
    return stored_tables(spark, data_dir).write(quality.crossed_books(quote_ops.quotes(_book(spark, data_dir))), "crossed_books")


def stale_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: levels within 100 bps of the best price, 30 minutes older than their market's newest."""
    book, quote = _book_and_quotes(spark, data_dir)
    return quality.stale_levels(book, quote)


# ----------------------------------------------------------------- depth


def depth_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book levels within 10 bps of the best prices, every market."""
    book, quote = _book_and_quotes(spark, data_dir)
    return depth_ops.depth_band(book, quote)


def depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 bps band ranked best first with running size."""
    book, quote = _book_and_quotes(spark, data_dir)
    return depth_ops.depth_curve(book, quote)


def price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total book size per market, side and whole-number price."""
    return depth_ops.price_bin_sizes(_book(spark, data_dir))


def binned_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative size per whole-number price bin; stored as the binned depth table."""
    return stored_tables(spark, data_dir).write(depth_ops.binned_depth(_book(spark, data_dir)), "binned_depth")


def depth_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band depth of every market and side at each slider offset, 10 to 1000 bps."""
    book, quote = _book_and_quotes(spark, data_dir)
    return depth_ops.depth_by_offset(book, quote)


def depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid against ask band depth of every market at each slider offset."""
    book, quote = _book_and_quotes(spark, data_dir)
    return depth_ops.depth_imbalance(book, quote)


def order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and slippage of market orders worth 100, 1,000 and 10,000 in every current book."""
    return costs.order_costs(_book(spark, data_dir))


# ---------------------------------------------------------------- report


def market_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline quote with the formatted 10-level ladder per side at 10 bps, all markets."""
    book, quote = _book_and_quotes(spark, data_dir)
    return report.market_view(book, quote, read_input(spark, data_dir, "markets"))


def request_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ladder every logged request asked for; invalid requests stored as rejects."""
    store = stored_tables(spark, data_dir)
    requests = read_input(spark, data_dir, "view_requests")
    markets = read_input(spark, data_dir, "markets")
    rejected = report.classify_requests(requests, markets).filter(F.col("reject_reason").isNotNull())
    store.write(rejected.withColumnRenamed("reject_reason", "reason"), "request_rejects")
    book, quote = _book_and_quotes(spark, data_dir)
    return report.request_views(requests, markets, book, quote)


# The dashboard's two tables side by side: size before price for bids, price before size for asks.
DISPLAY_LADDER = """
SELECT product_id AS market, level_rank,
    max(CASE WHEN side = 'buy' THEN size END) AS bid_size, max(CASE WHEN side = 'buy' THEN price_text END) AS bid_price,
    max(CASE WHEN side = 'sell' THEN price_text END) AS ask_price, max(CASE WHEN side = 'sell' THEN size END) AS ask_size
FROM {view} GROUP BY product_id, level_rank"""


def display_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask ladder of every market side by side, read from the named stages."""
    register_views(spark, data_dir, prefix="ladder_")
    return spark.sql(DISPLAY_LADDER.format(view="ladder_market_view"))


# ------------------------------------------------------------------ feed


def _frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "feed_frames"), read_input(spark, data_dir, "markets")


def parse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feed frame parsed once into typed fields."""
    frames, _ = _frames(spark, data_dir)
    return feed_ops.parse_frames(frames)


def route_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every frame; the number of frames per route is stored and logged."""
    frames, _ = _frames(spark, data_dir)
    store = stored_tables(spark, data_dir)
    routes = store.write(feed_ops.route_frames(frames), "routes")
    counts = store.write(routes.groupBy("route").agg(F.count(F.lit(1)).alias("frames")), "route_counts")
    dropped = counts.filter(F.col("route") == "other").select("frames").first()
    log.info("feed frames of other types dropped: %d", dropped["frames"] if dropped else 0)
    return routes


def select_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and update frames of listed markets: the stand-in for the subscription."""
    return feed_ops.select_products(*_frames(spark, data_dir))


def explode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per level of each accepted snapshot frame, asks first."""
    return feed_ops.explode_snapshot(*_frames(spark, data_dir))


def explode_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per change of each accepted update frame."""
    return feed_ops.explode_update(*_frames(spark, data_dir))


def reject_bad_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that cannot be flattened, stored as the frame rejects table."""
    return stored_tables(spark, data_dir).write(feed_ops.reject_bad_frames(*_frames(spark, data_dir)), "frame_rejects")


def normalize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed frames flattened into level messages and written as the keyed log.

    Stores the keyed log (``key``, JSON ``value``, ``seq``; each key's records
    in one file, in seq order), the same messages with their text fields, and
    the rejected frames. Frames are parsed once and kept (spilling to disk)
    while both outputs are derived; the one shuffle, on the key, also drops
    the messages of copied frames.
    """
    frames, markets = _frames(spark, data_dir)
    store = stored_tables(spark, data_dir)
    parsed = feed_ops.parse_raw(frames).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        messages = feed_ops.messages_of(parsed, markets)
        laid_out = log_source.keyed_layout(messages.withColumn("value", feed_ops.message_value())).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            store.write(laid_out.select("key", "value", "seq"), "keyed_log", publish=False)
            messages = store.write(laid_out.select(*feed_ops.LOG_MESSAGE_COLUMNS), "messages", publish=False)
        finally:
            laid_out.unpersist()
        store.write(feed_ops.rejects_of(parsed, markets), "frame_rejects", publish=False)
    finally:
        parsed.unpersist()
    store.publish()
    return messages


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot frame against the book built from the frames before it."""
    return audit.snapshot_audit(*_frames(spark, data_dir))


# ------------------------------------------------------------------- log


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as raw records, one row per distinct record."""
    return log_source.log_scan(_log(spark, data_dir))


def log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rewritten as a keyed log and read back.

    The table is bucketed and sorted by key: jobs that group it by key don't shuffle it.
    """
    store = stored_tables(spark, data_dir)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = log_source.keyed_layout(_log(spark, data_dir).select("key", "value", "seq"), buckets)
    return store.write_bucketed(laid_out, "level_log_by_key", buckets, "key", "seq").select("seq", "key", "value")


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log compacted to one record per key with old deletes purged, stored as the new log."""
    store = stored_tables(spark, data_dir)
    # The compaction is already one row per key, hash-partitioned on the key:
    # sorting within those partitions lays it out as a keyed log.
    compacted = log_source.compact_log(_log(spark, data_dir)).sortWithinPartitions("key", "seq")
    return store.write(compacted, "compacted_log").select("seq", "key", "value", "ingested_at")


# --------------------------------------------------------------- history


def quote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log position at which a market's best bid or offer price or size changed."""
    return history.quote_changes(_log(spark, data_dir))


def spread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoint, spread and best sizes per market and second in which the quote changed."""
    return history.spread_history(history.quote_changes(_log(spark, data_dir)), _log(spark, data_dir))


def imbalance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask depth within 10 bps, and their imbalance, at every change of a market's quote."""
    return history.imbalance_history(_log(spark, data_dir))


def trade_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable trade against its market's quote at trade time; the others are stored as rejects."""
    trades = costs.classify_trades(read_input(spark, data_dir, "trades"))
    store = stored_tables(spark, data_dir)
    rejected = trades.where("reason is not null").drop("price", "size")
    store.write(rejected.withColumnsRenamed({"price_text": "price", "size_text": "size"}), "trade_rejects")
    changes = history.with_ingest_time(history.quote_changes(_log(spark, data_dir)), _log(spark, data_dir))
    return costs.trade_spreads(trades, changes)
