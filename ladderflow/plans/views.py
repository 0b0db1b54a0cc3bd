"""Each stage of the book as a named view, for SQL users.

``register_views`` exposes the landed log and every stage derived from it
under a name that later queries read, so analysts can write, for example,
``spark.sql("SELECT * FROM quotes WHERE nbbo_spread < 0")``. The views are
lazy: each query runs the stages it reads, planned together by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ladderflow.operators import book as book_ops
from ladderflow.operators import depth as depth_ops
from ladderflow.operators import quotes as quote_ops
from ladderflow.operators import report
from ladderflow.sources.tables import read_input

VIEW_NAMES = ["level_log", "markets", "view_requests", "order_book", "best_levels", "quotes", "depth_curve", "binned_depth", "market_view"]


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the input tables and the book stages as temporary views; return their names."""
    log = read_input(spark, data_dir, "level_log")
    book = book_ops.order_book(log)
    quote = quote_ops.quotes(book)
    markets = read_input(spark, data_dir, "markets")
    frames = {
        "level_log": log,
        "markets": markets,
        "view_requests": read_input(spark, data_dir, "view_requests"),
        "order_book": book,
        "best_levels": quote_ops.best_levels(book),
        "quotes": quote,
        "depth_curve": depth_ops.depth_curve(book, quote),
        "binned_depth": depth_ops.binned_depth(book),
        "market_view": report.market_view(book, quote, markets),
    }
    for name in VIEW_NAMES:
        frames[name].createOrReplaceTempView(prefix + name)
    return [prefix + name for name in VIEW_NAMES]
