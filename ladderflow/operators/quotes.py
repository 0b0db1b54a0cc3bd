"""Best levels and quotes (best bid and offer, midpoint, spread) per product.

Both sides' best rows come out of one aggregation grouped by product: each
side's winner is ``min_by`` over a sort key that is NULL for rows of the
other side, and ``min_by`` skips NULL keys. The partial aggregate keeps one
candidate per side and task before the shuffle, so a market holding a large
part of the book costs no more shuffle than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.prices import BUY, SELL, SIDES, signed_price
from ladderflow.schemas import BEST_LEVEL_COLUMNS, QUOTE_COLUMNS

_LEVEL_FIELDS = ["price", "size", "notional_size", "message_created_at_utc"]


def _rank_key(side: str):
    """Sort key of one side's rows, NULL on the other side.

    Best price first with NULL prices last, then the smaller message key;
    the remaining fields only make the pick deterministic on full ties.
    """
    key = F.struct(
        F.col("price").isNull().alias("no_price"),
        signed_price(F.col("side"), F.col("price")).alias("signed_price"),
        F.col("message_key").isNull().alias("no_key"),
        F.col("message_key").alias("message_key"),
        F.col("size").alias("size"),
        F.col("message_created_at_utc").alias("created"),
        F.col("message_type").alias("message_type"),
    )
    return F.when(F.col("side") == side, key)


def top_of_book(book: DataFrame) -> DataFrame:
    """One row per product with a ``bid`` and an ``ask`` struct (NULL if none)."""
    level = F.struct(*[F.col(c) for c in _LEVEL_FIELDS])
    return (
        book.filter(F.col("side").isin(*SIDES))
        .groupBy("product_id")
        .agg(
            F.min_by(level, _rank_key(BUY)).alias("bid"),
            F.min_by(level, _rank_key(SELL)).alias("ask"),
        )
    )


def best_levels_from_top(top: DataFrame) -> DataFrame:
    sides = F.array(
        F.struct(F.lit(BUY).alias("side"), F.col("bid").alias("level")),
        F.struct(F.lit(SELL).alias("side"), F.col("ask").alias("level")),
    )
    return (
        top.select("product_id", F.inline(sides))
        .filter(F.col("level").isNotNull())
        .select("product_id", "side", *[F.col(f"level.{c}").alias(c) for c in _LEVEL_FIELDS])
        .select(*BEST_LEVEL_COLUMNS)
    )


def best_levels(book: DataFrame) -> DataFrame:
    """Best bid row and best ask row of every product."""
    return best_levels_from_top(top_of_book(book))


def quotes_from_top(top: DataFrame) -> DataFrame:
    bid, ask = F.col("bid"), F.col("ask")
    return top.filter(bid.isNotNull() | ask.isNotNull()).select(
        "product_id",
        bid["price"].alias("nbb_price"),
        bid["size"].alias("nbb_size"),
        bid["notional_size"].alias("nbb_notional_size"),
        bid["message_created_at_utc"].alias("nbb_last_updated_at_utc"),
        ask["price"].alias("nbo_price"),
        ask["size"].alias("nbo_size"),
        ask["notional_size"].alias("nbo_notional_size"),
        ask["message_created_at_utc"].alias("nbo_last_updated_at_utc"),
        ((bid["price"] + ask["price"]) / 2).alias("nbbo_midpoint"),
        (ask["price"] - bid["price"]).alias("nbbo_spread"),
    )


def quotes(book: DataFrame) -> DataFrame:
    """Best bid and offer per product; a one-sided book leaves the other side NULL.

    A product whose book is empty has no row; a crossed book keeps its
    negative spread.
    """
    return quotes_from_top(top_of_book(book)).select(*QUOTE_COLUMNS)


def quote_lookup(requests: DataFrame, quote: DataFrame) -> DataFrame:
    """Quote columns for every view request, matched on the exact product id.

    Unmatched requests keep their row with NULL values. The quote side has
    one row per market; adaptive execution broadcasts it once its measured
    size is small, and shuffles otherwise.
    """
    wanted = quote.select("product_id", "nbb_price", "nbb_size", "nbo_price", "nbo_size", "nbbo_midpoint", "nbbo_spread")
    return requests.select("request_id", "product_id").join(wanted, on="product_id", how="left").select(
        "request_id", "product_id", "nbb_price", "nbb_size", "nbo_price", "nbo_size", "nbbo_midpoint", "nbbo_spread"
    )


def quote_for(quote: DataFrame, product_id: str) -> DataFrame:
    """The six quote values of one market: at most one row, none if it has no quote."""
    return quote.filter(F.col("product_id") == product_id).select(
        "nbb_price", "nbb_size", "nbo_price", "nbo_size", "nbbo_midpoint", "nbbo_spread"
    )
