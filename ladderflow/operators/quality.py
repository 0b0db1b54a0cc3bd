"""Data checks on the book, with failing values kept as relations.

Each check returns its failures as ``value, n_records``; no rows means the
check passes. Both are one grouped count with map-side partial counts, so a
value repeated on a third of the rows costs one partial row per task.

``watched`` counts what the book checks look for while the book is written, so
that a clean book needs no check of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ladderflow.functions.text import utf8_text

ACCEPTED_MESSAGE_TYPES = ["snapshot", "l2update"]

ACCEPTED_VALUES_CHECK = "accepted_values_message_type"
UNIQUE_CHECK = "unique_message_key"


def check_accepted_values(df: DataFrame, column: str = "message_type", values: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``, with counts.

    Matching is exact and case-sensitive; NULL passes.
    """
    values = values if values is not None else ACCEPTED_MESSAGE_TYPES
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_unique(df: DataFrame, column: str = "message_key") -> DataFrame:
    """Non-NULL values of ``column`` carried by more than one row, with counts."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull())
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def book_checks(book: DataFrame) -> dict[str, DataFrame]:
    """Both book checks by name: accepted message types, unique message keys."""
    return {
        ACCEPTED_VALUES_CHECK: check_accepted_values(book, "message_type", ACCEPTED_MESSAGE_TYPES),
        UNIQUE_CHECK: check_unique(book, "message_key"),
    }


def unknown_type() -> Column:
    """Whether a level fails the check of message types."""
    kind = F.col("message_type")
    return kind.isNotNull() & ~kind.isin(*ACCEPTED_MESSAGE_TYPES)


def misnamed() -> Column:
    """Whether a level's ``message_key`` is not the log ``key`` it came under.

    A key has one level. So of the levels that share a message key one at
    most has it as its own key, and without misnamed levels all are unique.
    """
    named = F.col("message_key")
    return named.isNotNull() & ~F.coalesce(named == utf8_text(F.col("key")), F.lit(False))


def watched(levels: DataFrame) -> tuple[DataFrame, Observation]:
    """``levels`` (the book with its log ``key``) and, once they are written, the number of suspects per book check.

    A check without suspects has no failures.
    """
    seen = Observation()
    counts = {ACCEPTED_VALUES_CHECK: unknown_type(), UNIQUE_CHECK: misnamed()}
    return levels.observe(seen, *[F.count_if(c).alias(name) for name, c in counts.items()]), seen


def failures_among(suspects: DataFrame, book: DataFrame) -> DataFrame:
    """Labelled failures of both book checks, given all levels of ``book`` that are suspects of either."""
    shared = suspects.where(misnamed()).select("message_key").distinct()
    return label_failures(
        {
            ACCEPTED_VALUES_CHECK: check_accepted_values(suspects),
            UNIQUE_CHECK: check_unique(book.select("message_key").join(shared, "message_key", "left_semi")),
        }
    )


def label_failures(failures: dict[str, DataFrame]) -> DataFrame:
    """All checks' failures in one relation with a ``check_name`` column."""
    labelled = [df.select(F.lit(name).alias("check_name"), "value", "n_records") for name, df in failures.items()]
    out = labelled[0]
    for df in labelled[1:]:
        out = out.unionByName(df)
    return out


def crossed_books(quote: DataFrame) -> DataFrame:
    """Markets whose best bid is at or above their best ask, with the state.

    ``crossed`` when the bid is above the ask, ``locked`` when they are
    equal. The feed never sends a trade to clear such a book, so a quiet
    market can keep one; the quote then has a negative or zero spread.
    """
    bid, ask = F.col("nbb_price"), F.col("nbo_price")
    return quote.filter(bid >= ask).select(
        "product_id",
        "nbb_price",
        "nbo_price",
        "nbbo_spread",
        F.when(bid > ask, F.lit("crossed")).otherwise(F.lit("locked")).alias("state"),
    )


# Age beyond which a live level counts as stale, against its market's newest
# level, and the distance from the best price within which staleness matters.
STALE_AFTER_MINUTES = 30
STALE_NEAR_BPS = 100


def stale_levels(book: DataFrame, quote: DataFrame, minutes: int = STALE_AFTER_MINUTES, bps: int = STALE_NEAR_BPS) -> DataFrame:
    """Levels near the best price not updated for ``minutes`` while their market moved.

    A level's age is the time from its own message to the newest message
    among its market's live levels. Old levels far from the price are
    normal; old levels within ``bps`` of their side's best price (the best
    included) often mean a missed delete that distorts the quote. One
    aggregate per market (map-side partial) and joins on the market, whose
    small sides adaptive execution broadcasts.
    """
    newest = book.groupBy("product_id").agg(F.max("message_created_at_utc").alias("market_newest_at"))
    near = ((F.col("side") == "buy") & (F.col("price") >= F.col("nbb_price") * F.lit((10000 - bps) / 10000))) | (
        (F.col("side") == "sell") & (F.col("price") <= F.col("nbo_price") * F.lit((10000 + bps) / 10000))
    )
    age = F.timestamp_diff("SECOND", F.col("message_created_at_utc"), F.col("market_newest_at"))
    return (
        book.join(quote.select("product_id", "nbb_price", "nbo_price"), on="product_id", how="inner")
        .filter(near)
        .join(newest, on="product_id", how="inner")
        .withColumn("age_seconds", age)
        .filter(F.col("age_seconds") > minutes * 60)
        .select(
            "product_id",
            "side",
            "price",
            "size",
            "message_key",
            "message_created_at_utc",
            "market_newest_at",
            "age_seconds",
        )
    )
