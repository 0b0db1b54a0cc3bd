"""Keeping the book and everything derived from it current from the log stream.

The upsert itself is Structured Streaming state: a streaming aggregation
keeps, per key, the record with the highest ``seq`` (tombstones included,
so an older record arriving late cannot revive a deleted level) and in
``update`` mode emits each trigger's changed keys with their winning value.

``BookMaintainer`` is the ``foreachBatch`` handler that applies those
changes. Its tables are kept in groups of markets. A trigger reads and writes
only the groups it touched, so its cost follows the size of their books, not
that of all books or the length of the history:

* ``records``: where each live key's level is, and the keys whose latest value
  cannot be decoded; by the market named in the key, which a delete has too;
* ``book``: live levels with their key, by the payload's ``product_id``;
* ``suspects``: levels that may fail a data check, counted while the book is written and normally none;
* ``best_levels``, ``quotes``, ``binned_depth``, ``market_view``: derived from
  the current book, by ``product_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderflow.functions.text import product_from_key, utf8_text
from ladderflow.operators import book as book_ops
from ladderflow.operators import depth as depth_ops
from ladderflow.operators import quality
from ladderflow.operators import quotes as quote_ops
from ladderflow.operators import report
from ladderflow.schemas import BOOK
from ladderflow.streaming.market_tables import MarketTables

# Outputs a maintainer can keep, beyond the book itself.
DERIVED = ("best_levels", "quotes", "binned_depth", "market_view")

LEVELS = T.StructType([T.StructField("key", T.BinaryType()), *BOOK.fields])
RECORDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField("key_product", T.StringType()),
        T.StructField("product_id", T.StringType()),
    ]
)
REJECTS = T.StructType(RECORDS.fields[:5])
CHANGES = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("seq", T.LongType()), T.StructField("value", T.BinaryType())]
)
BEST_LEVELS = T.StructType([f for f in BOOK.fields if f.name in ("product_id", "side", "price", "size", "notional_size", "message_created_at_utc")])
QUOTES = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("nbb_price", T.DoubleType()),
        T.StructField("nbb_size", T.DoubleType()),
        T.StructField("nbb_notional_size", T.DoubleType()),
        T.StructField("nbb_last_updated_at_utc", T.TimestampNTZType()),
        T.StructField("nbo_price", T.DoubleType()),
        T.StructField("nbo_size", T.DoubleType()),
        T.StructField("nbo_notional_size", T.DoubleType()),
        T.StructField("nbo_last_updated_at_utc", T.TimestampNTZType()),
        T.StructField("nbbo_midpoint", T.DoubleType()),
        T.StructField("nbbo_spread", T.DoubleType()),
    ]
)
BINNED_DEPTH = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("rounded_price", T.DoubleType()),
        T.StructField("cumulative_size", T.DoubleType()),
    ]
)
MARKET_VIEW = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("level_rank", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("cumulative_size", T.DoubleType()),
        T.StructField("size_share", T.DoubleType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("size_text", T.StringType()),
        T.StructField("nbb_price", T.DoubleType()),
        T.StructField("nbo_price", T.DoubleType()),
        T.StructField("nbbo_midpoint", T.DoubleType()),
        T.StructField("nbbo_spread", T.DoubleType()),
    ]
)
SCHEMAS = {
    "best_levels": BEST_LEVELS,
    "quotes": QUOTES,
    "binned_depth": BINNED_DEPTH,
    "market_view": MARKET_VIEW,
}


def upsert_stream(log_stream: DataFrame) -> DataFrame:
    """Changed keys per trigger with their winning record, deletes as NULL values.

    Run in ``update`` output mode. Records of a key that lose to a stored
    higher ``seq`` leave the state as it was.
    """
    return book_ops.latest_records(log_stream)


def key_product(key: F.Column) -> F.Column:
    """Market named in a log key; the empty text when the key names none."""
    return F.coalesce(product_from_key(utf8_text(key)), F.lit(""))


class BookMaintainer:
    """``foreachBatch`` handler applying upsert changes to the stored tables."""

    def __init__(self, tables: MarketTables, outputs: tuple[str, ...] = (), markets: DataFrame | None = None, bps: int = 10, rows: int = 10):
        unknown = set(outputs) - set(DERIVED) - {"changes", "checks"}
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        if "market_view" in outputs and markets is None:
            raise ValueError("market_view needs the markets table")
        self.tables = tables
        self.outputs = outputs
        self.markets = markets
        self.bps = bps
        self.rows = rows

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.last_committed():
            # The tables have this trigger, but the upsert state is saved only
            # when its rows are read: read them all and write nothing.
            changes.write.format("noop").mode("overwrite").save()
            return
        changes = changes.select("key", "seq", "value").withColumn("key_product", key_product(F.col("key"))).persist()
        try:
            self._apply(changes, batch_id)
        finally:
            changes.unpersist()

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        tables = self.tables
        tables.begin("records", batch_id)
        if "changes" in self.outputs:
            tables.append("upsert_changes", changes.select("key", "seq", "value"), batch_id)
        changed_keys = changes.select("key")
        key_groups = tables.groups_of(changes, "key_product")
        before = tables.read("records", RECORDS, key_groups, upto=batch_id - 1)

        decoded = book_ops.decode_values(changes.where("value IS NOT NULL")).withColumnRenamed("reject_reason", "reason").persist()
        try:
            live = decoded.where("reason IS NULL AND size != 0")
            # Where the book may have changed: in the markets of the changed keys' levels before and after this trigger.
            gone = before.where("reason IS NULL").join(changed_keys, "key", "left_semi").select("product_id")
            touched = tables.groups_of(gone.unionByName(live.select("product_id")), "product_id")

            placed = live.withColumn("value", F.lit(None).cast("binary"))
            bad = decoded.where("reason IS NOT NULL").withColumn("product_id", F.lit(None).cast("string"))
            now = placed.select(*RECORDS.fieldNames()).unionByName(bad.select(*RECORDS.fieldNames()))
            kept = before.join(changed_keys, "key", "left_anti")
            tables.replace("records", kept.unionByName(now), "key_product", key_groups, batch_id)

            levels = tables.read("book", LEVELS, touched, upto=batch_id - 1).join(changed_keys, "key", "left_anti")
            self._write_book(levels.unionByName(live.select(*LEVELS.fieldNames())), touched, batch_id)
        finally:
            decoded.unpersist()
        self._derive(touched, batch_id)

    def _write_book(self, levels: DataFrame, touched: list[int], batch_id: int) -> None:
        tables = self.tables
        if "checks" not in self.outputs or not touched:
            tables.replace("book", levels, "product_id", touched, batch_id)
            return
        levels, counts = quality.watched(levels)
        tables.replace("book", levels, "product_id", touched, batch_id)
        if any(counts.get.values()):
            written = tables.read("book", LEVELS, touched, upto=batch_id)
            suspects = written.where(quality.unknown_type() | quality.misnamed())
        else:
            suspects = tables.spark.createDataFrame([], LEVELS)
        tables.replace("suspects", suspects, "product_id", touched, batch_id)

    def _derive(self, touched: list[int], batch_id: int) -> None:
        """Rebuild the derived tables of the groups ``touched`` from the book that this trigger has written."""
        tables, outputs = self.tables, self.outputs
        if not touched or not set(outputs) & set(DERIVED):
            return
        book = tables.read("book", BOOK, touched, upto=batch_id)
        if "best_levels" in outputs or "quotes" in outputs:
            top = quote_ops.top_of_book(book).persist()
            try:
                if "best_levels" in outputs:
                    tables.replace("best_levels", quote_ops.best_levels_from_top(top), "product_id", touched, batch_id)
                if "quotes" in outputs:
                    tables.replace("quotes", quote_ops.quotes_from_top(top), "product_id", touched, batch_id)
            finally:
                top.unpersist()
        if "binned_depth" in outputs:
            tables.replace("binned_depth", depth_ops.binned_depth(book), "product_id", touched, batch_id)
        if "market_view" in outputs:
            view = report.market_view(book, quote_ops.quotes(book), self.markets, self.bps, self.rows)
            tables.replace("market_view", view, "product_id", touched, batch_id)

    def read(self, table: str) -> DataFrame:
        """Rows of one of the maintained tables as of the last completed trigger."""
        if table == "book":
            return self.tables.read("book", BOOK)
        if table == "check_failures":
            return quality.failures_among(self.tables.read("suspects", LEVELS), self.read("book"))
        if table == "rejects":
            return self.tables.read("records", RECORDS).where("reason IS NOT NULL").select(*REJECTS.fieldNames())
        if table == "upsert_changes":
            return self.tables.read_appended("upsert_changes", CHANGES, "key")
        return self.tables.read(table, SCHEMAS[table])
