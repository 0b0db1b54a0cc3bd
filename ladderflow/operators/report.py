"""The dashboard's data as distributed reports over all markets at once.

``market_view`` is the page every viewer sees for a market: the headline
quote beside the formatted ladder of each side. ``request_views`` answers
each logged refresh with the ladder it asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.display import format_price, format_size
from ladderflow.functions.prices import DASHBOARD_OFFSETS
from ladderflow.operators.depth import DEFAULT_BPS, band_rows, ladder_candidates, rank_levels

DEFAULT_LADDER_ROWS = 10

MARKET_VIEW_COLUMNS = [
    "product_id",
    "side",
    "level_rank",
    "price",
    "size",
    "cumulative_size",
    "size_share",
    "price_text",
    "size_text",
    "nbb_price",
    "nbo_price",
    "nbbo_midpoint",
    "nbbo_spread",
]


def market_view(
    book: DataFrame,
    quote: DataFrame,
    markets: DataFrame,
    bps: int = DEFAULT_BPS,
    rows: int = DEFAULT_LADDER_ROWS,
) -> DataFrame:
    """Ladder rows (best ``rows`` per side of the ``bps`` band) with quote columns.

    ``size_share`` is each size over the largest size shown on its side;
    ``price_text`` uses the market's display digits (2 when unknown).
    """
    curve = rank_levels(band_rows(book, quote, bps)).filter(F.col("level_rank") <= rows)
    shown = Window.partitionBy("product_id", "side")
    digits = markets.select("product_id", "display_digits")
    headline = quote.select("product_id", "nbb_price", "nbo_price", "nbbo_midpoint", "nbbo_spread")
    return (
        curve.withColumn("size_share", F.try_divide(F.col("size"), F.max("size").over(shown)))
        .join(digits, on="product_id", how="left")
        .join(headline, on="product_id", how="inner")
        .withColumn("price_text", format_price(F.col("price"), F.col("display_digits")))
        .withColumn("size_text", format_size(F.col("size")))
        .select(*MARKET_VIEW_COLUMNS)
    )


def classify_requests(requests: DataFrame, markets: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """View requests with a ``reject_reason``: NULL for a request that can be served.

    A request must name a listed market exactly (case and spaces matter),
    use a slider offset and ask for a positive number of rows.
    """
    offsets = offsets or DASHBOARD_OFFSETS
    listed = markets.select(F.col("product_id").alias("_listed")).distinct()
    reason = (
        F.when(F.col("_listed").isNull(), F.lit("unknown_product"))
        .when(F.col("bps_offset").isNull() | ~F.col("bps_offset").isin(*offsets), F.lit("bad_bps_offset"))
        .when(F.col("ladder_rows").isNull() | (F.col("ladder_rows") <= 0), F.lit("bad_ladder_rows"))
    )
    return (
        requests.join(listed, requests["product_id"] == listed["_listed"], "left")
        .withColumn("reject_reason", reason)
        .drop("_listed")
    )


def request_views(requests: DataFrame, markets: DataFrame, book: DataFrame, quote: DataFrame) -> DataFrame:
    """The ladder rows each valid request asked for, under its ``request_id``.

    The ladder of every (market, offset) is a prefix of one ranked list of
    candidates per market and side, so the candidates are ranked once and
    each request only filters them. Requests are first reduced to the
    distinct (market, offset, length) combinations, bounded by the slider's
    range, and the ladders of those are joined back to the requests.
    """
    valid = classify_requests(requests, markets).filter(F.col("reject_reason").isNull())
    asks = valid.select("product_id", "bps_offset", "ladder_rows").distinct()
    # No request shows a level ranked beyond the longest ladder asked for, so
    # deeper candidates never meet the (market, offset, length) combinations.
    longest = asks.select(F.max("ladder_rows")).scalar()
    ranked = ladder_candidates(book, quote).filter(F.col("level_rank") <= longest)
    ladders = asks.join(ranked, on="product_id", how="inner").filter(
        (F.col("bps_from") <= F.col("bps_offset"))
        & (F.col("bps_to") >= F.col("bps_offset"))
        & (F.col("level_rank") <= F.col("ladder_rows"))
    )
    return valid.select("request_id", "product_id", "bps_offset", "ladder_rows").join(
        ladders, on=["product_id", "bps_offset", "ladder_rows"], how="inner"
    ).select("request_id", "side", "level_rank", "price", "size", "cumulative_size")


def display_columns(ladder: DataFrame, side: str) -> DataFrame:
    """A ladder side with display names: bids show Size then Price, asks Price then Size.

    Texts come from ``market_view``; ``Market`` is kept so one frame can hold
    every market.
    """
    named = ladder.filter(F.col("side") == side).select(
        F.col("product_id").alias("Market"),
        F.col("level_rank").alias("Level"),
        F.col("price_text").alias("Price"),
        F.col("size_text").alias("Size"),
        F.col("size_share").alias("Size Share"),
    )
    order = ["Size", "Price"] if side == "buy" else ["Price", "Size"]
    return named.select("Market", "Level", *order, "Size Share")
