"""Declared schemas for every table the library reads or writes.

Nothing is inferred: inputs are read with these schemas and JSON payloads are
parsed with them, so extra fields are ignored and missing ones become NULL.
"""

from pyspark.sql import types as T

# Landed topic: one row per record, in log position order by ``seq``.
LEVEL_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Raw frames from the market-data socket, as landed.
FEED_FRAMES = T.StructType(
    [
        T.StructField("frame_seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("raw", T.StringType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("display_digits", T.IntegerType()),
        T.StructField("tick_size", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

VIEW_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("bps_offset", T.IntegerType()),
        T.StructField("refresh_seconds", T.IntegerType()),
        T.StructField("ladder_rows", T.IntegerType()),
    ]
)

TRADES = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("traded_at", T.TimestampNTZType()),
    ]
)

# The seven text fields of one level message, in wire order.
MESSAGE_FIELDS = [
    "message_type",
    "message_key",
    "product_id",
    "side",
    "price",
    "size",
    "message_created_at_utc",
]

# Lists of levels or changes in a raw frame: prices and sizes stay text.
TEXT_LISTS = "array<array<string>>"

# Typed book rows, the shape of the book table.
BOOK = T.StructType(
    [
        T.StructField("message_type", T.StringType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("notional_size", T.DoubleType()),
        T.StructField("message_created_at_utc", T.TimestampNTZType()),
    ]
)

QUOTE_COLUMNS = [
    "product_id",
    "nbb_price",
    "nbb_size",
    "nbb_notional_size",
    "nbb_last_updated_at_utc",
    "nbo_price",
    "nbo_size",
    "nbo_notional_size",
    "nbo_last_updated_at_utc",
    "nbbo_midpoint",
    "nbbo_spread",
]

BEST_LEVEL_COLUMNS = [
    "product_id",
    "side",
    "price",
    "size",
    "notional_size",
    "message_created_at_utc",
]
