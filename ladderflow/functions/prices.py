"""Price arithmetic: band limits, bins, best-first order and exact sums."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

BUY = "buy"
SELL = "sell"
SIDES = (BUY, SELL)

# Offsets offered by the dashboard slider, in basis points.
DASHBOARD_OFFSETS = list(range(10, 1001, 10))

# Sizes are summed as decimals so a sum does not depend on row order; the feed
# sends sizes with at most 8 decimals, which this scale holds exactly. What a
# size has beyond that is summed beside it as a double.
SIZE_DECIMAL = "decimal(38,8)"


def lower_factor(bps: int) -> float:
    """Double nearest to ``(10000 - bps) / 10000``.

    IEEE division of two exact integers is correctly rounded, whereas
    ``1 - bps / 10000`` is not (it differs at 590 bps, for instance).
    """
    return (10000 - bps) / 10000


def upper_factor(bps: int) -> float:
    """Double nearest to ``(10000 + bps) / 10000``."""
    return (10000 + bps) / 10000


def lower_factor_col(bps: Column) -> Column:
    return (F.lit(10000) - bps).cast("double") / F.lit(10000.0)


def upper_factor_col(bps: Column) -> Column:
    return (F.lit(10000) + bps).cast("double") / F.lit(10000.0)


def round_price(price: Column) -> Column:
    """Nearest whole number, ties to even: 100.5 gives 100, 101.5 gives 102."""
    return F.bround(price, 0)


def signed_price(side: Column, price: Column) -> Column:
    """A price that sorts best first in ascending order on either side."""
    return F.when(side == BUY, -price).otherwise(price)


def best_first(side: Column, price: Column, message_key: Column) -> list[Column]:
    """Sort keys: best price first, NULL prices last, then the smaller key."""
    return [signed_price(side, price).asc_nulls_last(), message_key.asc_nulls_last()]


def exact_part(size: Column) -> Column:
    """The part of a size that a decimal of 8 places holds; 0 where it has no such form, NULL for NULL."""
    return F.when(size.isNotNull(), F.coalesce(size.try_cast(SIZE_DECIMAL), F.lit(0).cast(SIZE_DECIMAL)))


def rest_part(size: Column) -> Column:
    """What ``exact_part`` leaves of a size, as a double: 0 for sizes as the feed sends them."""
    return size - exact_part(size).cast("double")


def total(exact: Column, rest: Column) -> Column:
    """Sum of sizes as a double, from the sums of both parts."""
    return exact.cast("double") + rest


def sum_of_sizes(size: Column, over: WindowSpec | None = None) -> Column:
    """Sum of sizes that doesn't depend on row order for sizes as the feed sends them, and drops none."""
    exact, rest = F.sum(exact_part(size)), F.sum(rest_part(size))
    return total(exact, rest) if over is None else total(exact.over(over), rest.over(over))
