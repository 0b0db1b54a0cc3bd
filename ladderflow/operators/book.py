"""From the keyed level log to the current order book.

The log is an upsert stream: each record carries the new total size of one
price level under the key ``PRODUCT-SIDE-PRICE``. The book is the latest
record of every key, decoded and typed, without deleted levels.

The log is compacted before anything is decoded. ``latest_by_key`` is a
single aggregation whose partial (map-side) step keeps one record per key
and input partition, so the shuffle carries at most one row per key and
task however often a hot level repeats. Only the surviving values are then
checked for UTF-8 and parsed, once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.text import any_field, json_values, number, only_object, utf8_text
from ladderflow.functions.times import message_time
from ladderflow.schemas import MESSAGE_FIELDS

BOOK_COLUMNS = [
    "message_type",
    "message_key",
    "product_id",
    "side",
    "price",
    "size",
    "notional_size",
    "message_created_at_utc",
]

# Reasons a latest value cannot be decoded, in the order they are tested.
REJECT_REASONS = ["invalid_utf8", "invalid_json", "bad_price", "bad_size", "bad_time"]


def latest_records(log: DataFrame) -> DataFrame:
    """Last record of every key by log position, tombstones included.

    Columns ``key``, ``value`` and ``seq``; ``value`` is NULL for a key whose
    last record is a delete. Exact copies of a record share ``seq`` and
    content, so they cannot change the winner. Time never decides.
    """
    return (
        log.groupBy("key")
        .agg(F.max_by(F.struct("seq", "value"), "seq").alias("last"))
        .select("key", F.col("last.value").alias("value"), F.col("last.seq").alias("seq"))
    )


def latest_by_key(log: DataFrame) -> DataFrame:
    """The upsert table: one row per key whose last record has a value."""
    return latest_records(log).filter(F.col("value").isNotNull())


def decode_values(upserts: DataFrame) -> DataFrame:
    """Decode ``value`` bytes into typed level columns plus a ``reject_reason``.

    ``reject_reason`` is NULL for a decodable value and otherwise the first
    failing test of ``REJECT_REASONS``. A missing or null field is not a
    failure. Input columns are kept.
    """
    text = utf8_text(F.col("value"))
    price, size, created = F.col("_price"), F.col("_size"), F.col("_created")

    def once(rows: DataFrame, *made: F.Column) -> DataFrame:
        # A generator's results are computed once per row. A plain projection
        # would be copied into every expression and filter that uses it.
        return rows.select(*rows.columns, F.inline(F.array(F.struct(*made))))

    decoded = once(upserts, text.alias("_text"), json_values(text).alias("_values"))
    decoded = once(decoded, only_object(F.col("_text"), F.col("_values")).alias("_parsed")).drop("_values")
    msg = {name: F.col(f"_field_{name}") for name in MESSAGE_FIELDS}
    decoded = once(decoded, *[any_field(F.col("_parsed"), name).alias(f"_field_{name}") for name in MESSAGE_FIELDS])
    decoded = once(
        decoded,
        number(msg["price"]).alias("_price"),
        number(msg["size"]).alias("_size"),
        message_time(msg["message_created_at_utc"]).alias("_created"),
    )
    reason = (
        F.when(F.col("_text").isNull(), F.lit("invalid_utf8"))
        .when(F.col("_parsed").isNull(), F.lit("invalid_json"))
        .when(msg["price"].isNotNull() & price.isNull(), F.lit("bad_price"))
        .when(msg["size"].isNotNull() & size.isNull(), F.lit("bad_size"))
        .when(msg["message_created_at_utc"].isNotNull() & created.isNull(), F.lit("bad_time"))
    )
    return decoded.select(
        *upserts.columns,
        msg["message_type"].alias("message_type"),
        msg["message_key"].alias("message_key"),
        msg["product_id"].alias("product_id"),
        msg["side"].alias("side"),
        price.alias("price"),
        size.alias("size"),
        (price * size).alias("notional_size"),
        created.alias("message_created_at_utc"),
        reason.alias("reject_reason"),
    )


def decode_levels(upserts: DataFrame) -> DataFrame:
    """Typed level rows of every decodable upsert, zero sizes still included."""
    return decode_values(upserts).filter(F.col("reject_reason").isNull()).select(*BOOK_COLUMNS)


def reject_bad_messages(upserts: DataFrame) -> DataFrame:
    """Latest values that cannot be decoded, with the first reason."""
    return (
        decode_values(upserts)
        .filter(F.col("reject_reason").isNotNull())
        .select("seq", "key", "value", F.col("reject_reason").alias("reason"))
    )


def live_levels(decoded: DataFrame) -> DataFrame:
    """Decoded upserts that are levels of the book: size 0 deletes, NULL sizes go, negatives stay."""
    return decoded.filter(F.col("reject_reason").isNull() & (F.col("size") != 0))


def book_from_decoded(decoded: DataFrame) -> DataFrame:
    """The book's columns of all live levels."""
    return live_levels(decoded).select(*BOOK_COLUMNS)


def order_book(log: DataFrame) -> DataFrame:
    """Current book of a keyed log: latest record per key, decoded, deletes removed."""
    return book_from_decoded(decode_values(latest_by_key(log)))


def book_for_product(book: DataFrame, product_id: str) -> DataFrame:
    """Product, side, price and size of one market's levels.

    On the stored book, whose folders are named by the column ``market``, the
    scan reads that market's folder only (an empty id lies with missing ones).
    """
    if "market" in book.columns:
        book = book.filter(F.col("market") == product_id if product_id else F.col("market").isNull())
    return book.filter(F.col("product_id") == product_id).select("product_id", "side", "price", "size")
