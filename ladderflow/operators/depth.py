"""Market depth: price bands near the best prices, depth curves and bins.

Band rules, as the dashboard draws them:

* buys qualify when ``nbb * lower <= price < nbb``;
* sells qualify when ``nbo < price <= nbb * upper`` -- the upper limit is
  taken from the best *bid*, so a spread wider than the band leaves no asks;
* the best levels themselves are excluded;
* ``lower`` and ``upper`` are the doubles nearest ``(10000 -/+ bps) / 10000``.

Per-side work runs as one pass over a signed price instead of one branch per
side. Running totals are windows, never self-joins, and sizes are summed as
decimals so totals do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.prices import (
    BUY,
    DASHBOARD_OFFSETS,
    SELL,
    SIDES,
    best_first,
    exact_part,
    lower_factor,
    lower_factor_col,
    rest_part,
    round_price,
    signed_price,
    sum_of_sizes,
    total,
    upper_factor,
    upper_factor_col,
)

DEFAULT_BPS = 10
_QUOTE_SIDE = ["product_id", "nbb_price", "nbo_price"]


def _in_band(lower: Column, upper: Column, ask_anchor: str = "bid") -> Column:
    """Band test for a book row joined to its quote, given the two factors."""
    price, nbb, nbo, side = F.col("price"), F.col("nbb_price"), F.col("nbo_price"), F.col("side")
    ask_limit = (nbo if ask_anchor == "ask" else nbb) * upper
    return ((side == BUY) & (price >= nbb * lower) & (price < nbb)) | ((side == SELL) & (price > nbo) & (price <= ask_limit))


def _with_quote(book: DataFrame, quote: DataFrame) -> DataFrame:
    """Book rows of products whose quote has a best bid, with that quote.

    The quote has one row per market. Adaptive execution measures it at run
    time and broadcasts it when small, avoiding a shuffle of the book on a
    hot product; otherwise both sides are shuffled and skewed partitions
    split.
    """
    return book.filter(F.col("side").isin(*SIDES)).join(
        quote.select(*_QUOTE_SIDE).filter(F.col("nbb_price").isNotNull()), on="product_id", how="inner"
    )


def band_rows(book: DataFrame, quote: DataFrame, bps: int = DEFAULT_BPS, ask_anchor: str = "bid") -> DataFrame:
    """Band rows with their ``message_key`` kept for ranking.

    ``ask_anchor="ask"`` takes the upper ask limit from the best ask instead
    of the best bid.
    """
    if ask_anchor not in ("bid", "ask"):
        raise ValueError("ask_anchor must be 'bid' or 'ask'")
    joined = _with_quote(book, quote)
    condition = _in_band(F.lit(lower_factor(bps)), F.lit(upper_factor(bps)), ask_anchor)
    return joined.filter(condition).select("product_id", "side", "price", "size", "message_key")


def depth_band(book: DataFrame, quote: DataFrame, bps: int = DEFAULT_BPS, ask_anchor: str = "bid") -> DataFrame:
    """Book levels within ``bps`` of the best prices, best levels excluded."""
    return band_rows(book, quote, bps, ask_anchor).select("product_id", "side", "price", "size")


def _side_window() -> Window:
    return Window.partitionBy("product_id", "side").orderBy(*best_first(F.col("side"), F.col("price"), F.col("message_key")))


def rank_levels(rows: DataFrame) -> DataFrame:
    """Add ``level_rank`` (best first, from 1) and running ``cumulative_size``.

    Rows need ``product_id, side, price, size, message_key``; equal prices
    are ordered by the smaller message key.
    """
    ordered = _side_window()
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("level_rank", F.row_number().over(ordered)).withColumn(
        "cumulative_size", sum_of_sizes(F.col("size"), running)
    )


def depth_curve(book: DataFrame, quote: DataFrame, bps: int = DEFAULT_BPS, ask_anchor: str = "bid") -> DataFrame:
    """The band per product and side, best first, with running size."""
    return rank_levels(band_rows(book, quote, bps, ask_anchor)).select(
        "product_id", "side", "price", "size", "cumulative_size", "level_rank"
    )


def price_bins(book: DataFrame) -> DataFrame:
    """Total size per product, side and whole-number price (ties to even), in both parts of the sum."""
    return (
        book.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull() & F.col("side").isin(*SIDES))
        .groupBy("product_id", "side", round_price(F.col("price")).alias("rounded_price"))
        .agg(F.sum(exact_part(F.col("size"))).alias("bin_size"), F.sum(rest_part(F.col("size"))).alias("bin_rest"))
    )


def price_bin_sizes(book: DataFrame) -> DataFrame:
    return price_bins(book).select("product_id", "side", "rounded_price", total(F.col("bin_size"), F.col("bin_rest")).alias("size"))


def binned_depth(book: DataFrame) -> DataFrame:
    """Cumulative size per bin from the best bin outward, best levels included.

    A buy bin sums every buy bin at or above it, a sell bin every sell bin at
    or below it: one window over the signed bin price replaces the self-join.
    The window sees bins only, whose number per product is bounded by its
    price range, not by the book's depth.
    """
    outward = Window.partitionBy("product_id", "side").orderBy(signed_price(F.col("side"), F.col("rounded_price")))
    running = outward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return price_bins(book).select(
        "product_id",
        "side",
        "rounded_price",
        total(F.sum("bin_size").over(running), F.sum("bin_rest").over(running)).alias("cumulative_size"),
    )


def _in_some_band(offsets: list[int]) -> Column:
    """Cheap test that a row lies in the band of at least one offset.

    Each band grows or shrinks monotonically with the offset, so the union
    of all bands is the band at the smallest or at the largest offset. This
    plain comparison drops the deep book before the per-offset test.
    """
    lo, hi = min(offsets), max(offsets)
    return _in_band(F.lit(lower_factor(lo)), F.lit(upper_factor(lo))) | _in_band(F.lit(lower_factor(hi)), F.lit(upper_factor(hi)))


def _held_offsets(offsets: list[int]) -> Column:
    """The offsets of ``offsets`` whose band holds a row joined to its quote.

    Floating-point multiplication is monotone, so these offsets form one
    contiguous run; each is tested exactly as the band itself tests it.
    """
    grid = F.array(*[F.lit(b) for b in offsets])
    return F.filter(grid, lambda b: _in_band(lower_factor_col(b), upper_factor_col(b)))


def ladder_candidates(book: DataFrame, quote: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """Rows inside the band of at least one offset, ranked best first.

    Each band is a prefix of its side's best-first order of these rows: a
    wider band only adds rows further from the best price. So ``level_rank``
    and ``cumulative_size`` computed once here equal those inside the band of
    any offset ``b`` with ``bps_from <= b <= bps_to``.
    """
    offsets = offsets or DASHBOARD_OFFSETS
    rows = (
        _with_quote(book, quote)
        .filter(_in_some_band(offsets))
        .withColumn("_held", _held_offsets(offsets))
        .filter(F.size("_held") > 0)
        .select(
            "product_id",
            "side",
            "price",
            "size",
            "message_key",
            F.array_min("_held").alias("bps_from"),
            F.array_max("_held").alias("bps_to"),
        )
    )
    return rank_levels(rows)


def depth_by_offset(book: DataFrame, quote: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """Levels and total size of every product's bands at each offset.

    Each candidate row adds itself from the first offset that holds it and
    removes itself after the last one (a difference array), so the work is
    one pass over the book plus a running sum over at most ``len(offsets)``
    rows per product and side. Offsets with an empty band give 0 and 0.0.
    """
    offsets = offsets or DASHBOARD_OFFSETS
    step_after = {b: nxt for b, nxt in zip(offsets, offsets[1:] + [None])}
    after = F.create_map(*[x for b, n in step_after.items() if n is not None for x in (F.lit(b), F.lit(n))])
    grid = F.array(*[F.lit(b) for b in offsets])
    rows = (
        _with_quote(book, quote)
        .filter(_in_some_band(offsets))
        .withColumn("_held", _held_offsets(offsets))
        .filter(F.size("_held") > 0)
    )
    size = exact_part(F.col("size"))
    # What the decimals leave of a size can't be taken off a running double
    # without loss, so the few rows that have such a rest give it to each offset.
    rests = (
        rows.withColumn("rest", rest_part(F.col("size")))
        .filter(F.col("rest") != 0)
        .select("product_id", "side", "rest", F.explode("_held").alias("bps_offset"))
        .groupBy("product_id", "side", "bps_offset")
        .agg(F.sum("rest").alias("rest"))
    )
    deltas = rows.select(
        "product_id",
        "side",
        F.inline(
            F.array(
                F.struct(F.array_min("_held").alias("bps_offset"), F.lit(1).alias("d_levels"), size.alias("d_size")),
                F.struct(
                    F.try_element_at(after, F.array_max("_held")).alias("bps_offset"),
                    F.lit(-1).alias("d_levels"),
                    (-size).alias("d_size"),
                ),
            )
        ),
    ).filter(F.col("bps_offset").isNotNull())
    changes = deltas.groupBy("product_id", "side", "bps_offset").agg(
        F.sum("d_levels").alias("d_levels"), F.sum("d_size").alias("d_size")
    )
    cells = (
        quote.filter(F.col("nbb_price").isNotNull())
        .select("product_id", F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side"))
        .select("product_id", "side", F.explode(grid).alias("bps_offset"))
    )
    by_offset = Window.partitionBy("product_id", "side").orderBy("bps_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    zero = exact_part(F.lit(0.0))
    key = ["product_id", "side", "bps_offset"]
    return cells.join(changes, on=key, how="left").join(rests, on=key, how="left").select(
        "product_id",
        "side",
        F.col("bps_offset").cast("int").alias("bps_offset"),
        F.sum(F.coalesce(F.col("d_levels"), F.lit(0))).over(by_offset).cast("bigint").alias("levels"),
        total(F.sum(F.coalesce(F.col("d_size"), zero)).over(by_offset), F.coalesce("rest", F.lit(0.0))).alias("total_size"),
    )


def depth_imbalance(book: DataFrame, quote: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """Bid and ask band depth per market and offset, and their imbalance.

    ``imbalance = (bid_size - ask_size) / (bid_size + ask_size)``, from -1
    (only asks) to 1 (only bids); NULL when both bands are empty. Built on
    ``depth_by_offset``, so it costs one more small aggregation.
    """
    by_offset = depth_by_offset(book, quote, offsets)
    sides = by_offset.groupBy("product_id", "bps_offset").agg(
        F.sum(F.when(F.col("side") == BUY, F.col("total_size"))).alias("bid_size"),
        F.sum(F.when(F.col("side") == SELL, F.col("total_size"))).alias("ask_size"),
        F.sum(F.when(F.col("side") == BUY, F.col("levels"))).alias("bid_levels"),
        F.sum(F.when(F.col("side") == SELL, F.col("levels"))).alias("ask_levels"),
    )
    total = F.col("bid_size") + F.col("ask_size")
    return sides.select(
        "product_id",
        "bps_offset",
        "bid_levels",
        "ask_levels",
        "bid_size",
        "ask_size",
        F.when(total != 0, (F.col("bid_size") - F.col("ask_size")) / total).alias("imbalance"),
    )
