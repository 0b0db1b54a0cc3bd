"""What trading costs: market orders against the book, and trades against the quote of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.functions.prices import BUY, SELL, SIDES, signed_price
from ladderflow.functions.text import number
from ladderflow.functions.times import whole_minute
from ladderflow.operators.timeline import running

ORDER_AMOUNTS = [100, 1000, 10000]

# Prices within about a thousandth of each other share a step.
_STEPS_PER_E = 1000


def order_costs(book: DataFrame, amounts: list[int] = ORDER_AMOUNTS) -> DataFrame:
    """Fill, average price and slippage of market orders worth ``amounts``, per market and order side.

    Orders take the other side's levels best first, the last one in part. Only
    levels that the largest order can reach are put in order: the worth of
    whole price steps tells where it ends, so a deep book isn't sorted.
    """
    side = ["product_id", "side"]
    levels = (
        book.where(F.col("product_id").isNotNull() & F.col("side").isin(*SIDES) & (F.col("price") > 0) & (F.col("size") > 0))
        .groupBy(*side, "price")
        .agg(F.sum("size").alias("size"))
        .withColumn("rank", signed_price(F.col("side"), F.col("price")))
        .withColumn("worth", F.col("price") * F.col("size"))
        .withColumn("step", signed_price(F.col("side"), F.floor(F.log("price") * _STEPS_PER_E)))
    )
    before = Window.unboundedPreceding, -1
    nearer = Window.partitionBy(*side).orderBy("step").rowsBetween(*before)
    steps = levels.groupBy(*side, "step").agg(F.sum("worth").alias("worth"))
    # Twice the amount leaves room for rounding in sums of another order.
    reached = steps.withColumn("nearer", F.coalesce(F.sum("worth").over(nearer), F.lit(0.0))).where(F.col("nearer") < 2 * max(amounts))
    best_first = Window.partitionBy(*side).orderBy("rank")
    better = best_first.rowsBetween(*before)
    taken = (
        levels.join(reached.select(*side, "step"), [*side, "step"], "left_semi")
        .withColumn("best", F.first("price").over(best_first))
        .withColumn("worth_before", F.coalesce(F.sum("worth").over(better), F.lit(0.0)))
        .withColumn("size_before", F.coalesce(F.sum("size").over(better), F.lit(0.0)))
        # What the levels cost beyond the best price. Taking the best from the average price would cancel its digits.
        .withColumn("beyond", F.abs(F.col("price") - F.col("best")))
        .withColumn("beyond_before", F.coalesce(F.sum(F.col("size") * F.col("beyond")).over(better), F.lit(0.0)))
        .withColumn("order_amount", F.explode(F.array(*[F.lit(a).cast("bigint") for a in amounts])))
        .where("worth_before < order_amount")
        .groupBy(*side, "order_amount")
        .agg(F.max_by(F.struct("price", "size", "worth", "best", "worth_before", "size_before", "beyond", "beyond_before"), "rank").alias("last"))
        .select(*side, "order_amount", "last.*")
    )
    whole = F.col("worth_before") + F.col("worth") <= F.col("order_amount")
    taken_size = F.when(whole, F.col("size")).otherwise((F.col("order_amount") - F.col("worth_before")) / F.col("price"))
    filled = taken.select(
        "product_id",
        F.when(F.col("side") == SELL, BUY).otherwise(SELL).alias("order_side"),
        "order_amount",
        F.when(whole, F.col("worth_before") + F.col("worth")).otherwise(F.col("order_amount").cast("double")).alias("filled_amount"),
        (F.col("size_before") + taken_size).alias("filled_size"),
        F.col("price").alias("worst_price"),
        "best",
        (F.col("beyond_before") + taken_size * F.col("beyond")).alias("beyond"),
    ).withColumn("average_price", F.try_divide("filled_amount", "filled_size"))
    return filled.select(
        *["product_id", "order_side", "order_amount", "filled_amount", "filled_size", "average_price", "worst_price"],
        F.try_divide(10000 * F.try_divide("beyond", "filled_size"), "best").alias("slippage_bps"),
    )


def classify_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with price and size as numbers and a ``reason`` (NULL when usable)."""
    price, size = number(F.col("price")), number(F.col("size"))
    reason = (
        F.when(~F.coalesce(F.col("side").isin(*SIDES), F.lit(False)), "bad_side")
        .when(~F.coalesce(price > 0, F.lit(False)), "bad_price")
        .when(~F.coalesce(size > 0, F.lit(False)), "bad_size")
    )
    return trades.dropDuplicates(["trade_id"]).select(
        *["trade_id", "product_id", "side", "traded_at"],
        F.col("price").alias("price_text"),
        F.col("size").alias("size_text"),
        price.alias("price"),
        size.alias("size"),
        reason.alias("reason"),
    )


def trade_spreads(trades: DataFrame, changes: DataFrame) -> DataFrame:
    """Usable trades of ``classify_trades`` with their market's quote at trade time.

    ``changes`` are quote changes with the time they were ingested at. A
    trade's quote is the change with the highest ``seq`` ingested until then.
    """
    values = ["nbb_price", "nbo_price", "nbbo_midpoint", "nbbo_spread"]
    own = ["trade_id", "side", "price", "size"]
    quotes = changes.where("product_id is not null").select(
        "product_id", F.col("ingested_at").alias("at"), F.struct("seq", *values).alias("quote")
    )
    usable = trades.where("reason is null").select("product_id", F.col("traded_at").alias("at"), *own)
    events = quotes.withColumn("is_trade", F.lit(False)).unionByName(
        usable.withColumn("is_trade", F.lit(True)), allowMissingColumns=True
    )
    minute = whole_minute(F.col("at"))
    # A quote of the trade's own microsecond counts, so quotes come first.
    found = running(events, ["product_id"], minute, ["at", "is_trade"], F.col("quote"), "held").where("is_trade")
    sign = F.when(F.col("side") == BUY, 2.0).otherwise(-2.0)
    quoted = F.col("nbb_price").isNotNull() & F.col("nbo_price").isNotNull()
    outside = (F.col("price") < F.col("nbb_price")) | (F.col("price") > F.col("nbo_price"))
    return found.select(
        *["trade_id", "product_id", "side", "price", "size", F.col("at").alias("traded_at")], *[f"held.{v}" for v in values]
    ).select(
        "*",
        F.when(quoted, sign * (F.col("price") - F.col("nbbo_midpoint"))).alias("effective_spread"),
        F.when(quoted, outside).alias("outside_quote"),
    )
