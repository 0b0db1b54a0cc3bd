"""From raw feed frames to level messages of the keyed log.

A frame is parsed once. Snapshot frames give one message per level, asks
(side ``sell``) before bids (side ``buy``); update frames give one message per
``[side, price, size]`` change. Prices and sizes stay text as sent and the
message key is ``PRODUCT-SIDE-PRICE``. Position ``p`` of a message within its
frame orders the log: ``seq = frame_seq * 2**24 + p``.

Both frame kinds are flattened by one generator over one array of entries,
so flattening is a single narrow stage where the frames are read. Copied
frames are removed on narrow columns afterwards (or, for the keyed log, in
the sink's own shuffle on the key), so raw frames are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.text import json_values, level_key, only_object, text_field
from ladderflow.functions.times import frame_time_is_valid, frame_time_to_second
from ladderflow.schemas import MESSAGE_FIELDS, TEXT_LISTS
from ladderflow.sources.log import without_copies

SNAPSHOT = "snapshot"
UPDATE = "l2update"
ACK = "subscriptions"

# Messages of one frame are numbered below this bound inside its seq range.
POSITIONS_PER_FRAME = 1 << 24

# Reasons a frame is quarantined, in the order they are tested.
FRAME_REJECT_REASONS = ["invalid_json", "missing_time", "bad_time", "short_entry"]

MESSAGE_COLUMNS = ["frame_seq", "position", *MESSAGE_FIELDS]
LOG_MESSAGE_COLUMNS = ["seq", "key", *MESSAGE_FIELDS]


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per ``frame_seq``: copied frames are identical, so any copy serves."""
    return without_copies(frames, "frame_seq")


def parse_raw(frames: DataFrame) -> DataFrame:
    """Every frame row parsed once, copies included, with ``raw`` kept.

    Copies are removed later by each operator on the narrowest columns it
    needs, so whole frames are never shuffled just to drop copies. The parse
    sits inside a generator so that filters on its fields do not repeat it.
    """
    parsed = frames.select(
        "frame_seq",
        "received_at",
        "raw",
        F.inline(F.array(F.struct(json_values(F.col("raw")).alias("_values")))),
    )
    frame = F.col("_frame")
    return parsed.withColumn("_frame", only_object(F.col("raw"), F.col("_values"))).select(
        "frame_seq",
        "received_at",
        "raw",
        frame.isNotNull().alias("valid_json"),
        *[text_field(frame, n).alias(n) for n in ("type", "product_id", "time")],
        *[F.try_variant_get(frame, f"$.{n}", TEXT_LISTS).alias(n) for n in ("bids", "asks", "changes")],
    )


def parse_frames(frames: DataFrame) -> DataFrame:
    """Each distinct frame parsed into typed fields; prices and sizes stay text.

    ``valid_json`` is true when ``raw`` is a JSON object; otherwise every
    parsed column is NULL.
    """
    return parse_raw(distinct_frames(frames)).drop("raw")


def route_frames(frames: DataFrame) -> DataFrame:
    """``snapshot``, ``update``, ``ack``, ``other`` or ``unreadable`` per distinct frame, by type."""
    t = F.col("type")
    route = (
        F.when(~F.col("valid_json") | t.isNull(), F.lit("unreadable"))
        .when(t == SNAPSHOT, F.lit("snapshot"))
        .when(t == UPDATE, F.lit("update"))
        .when(t == ACK, F.lit("ack"))
        .otherwise(F.lit("other"))
    )
    return parse_raw(frames).select("frame_seq", "type", route.alias("route")).dropDuplicates(["frame_seq"])


def _listed(parsed: DataFrame, markets: DataFrame) -> DataFrame:
    """Parsed snapshot and update frames whose product id is a listed market.

    The market list is a small dimension table; Spark broadcasts it on its
    file size, so the frames are not shuffled for this filter.
    """
    listed = markets.select("product_id").distinct()
    return parsed.filter(F.col("valid_json") & F.col("type").isin(SNAPSHOT, UPDATE)).join(
        listed, on="product_id", how="left_semi"
    )


def select_products(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct snapshot and update frames of listed markets (exact product id match)."""
    return _listed(parse_raw(frames), markets).select("frame_seq", "type", "product_id").dropDuplicates(["frame_seq"])


def _has_short_entry(entries: Column, min_items: int) -> Column:
    return F.coalesce(F.exists(entries, lambda e: F.coalesce(F.size(e), F.lit(-1)) < min_items), F.lit(False))


def frame_reject_reason() -> Column:
    """First failing test of a kept frame, NULL when it can be flattened."""
    snapshot = F.col("type") == SNAPSHOT
    short = F.when(
        snapshot, _has_short_entry(F.col("asks"), 2) | _has_short_entry(F.col("bids"), 2)
    ).otherwise(_has_short_entry(F.col("changes"), 3))
    return (
        F.when(F.col("time").isNull(), F.lit("missing_time"))
        .when(~frame_time_is_valid(F.col("time")), F.lit("bad_time"))
        .when(short, F.lit("short_entry"))
    )


def classify_frames(parsed: DataFrame, markets: DataFrame) -> DataFrame:
    """Kept frames with ``reject_reason`` (NULL when the frame can be flattened)."""
    return _listed(parsed, markets).withColumn("reject_reason", frame_reject_reason())


def reject_bad_frames(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct frames that cannot be flattened, with the first reason and the raw text.

    Non-JSON frames are rejected whatever they are; other tests apply only to
    snapshot and update frames of listed markets. Other frames are dropped,
    not rejected. Only the (few) rejected rows are shuffled to drop copies.
    """
    return rejects_of(parse_raw(frames), markets)


def rejects_of(parsed: DataFrame, markets: DataFrame) -> DataFrame:
    """``reject_bad_frames`` over frames already parsed by ``parse_raw``."""
    unreadable = parsed.filter(~F.col("valid_json")).select("frame_seq", F.lit("invalid_json").alias("reason"), "raw")
    failing = (
        classify_frames(parsed, markets)
        .filter(F.col("reject_reason").isNotNull())
        .select("frame_seq", F.col("reject_reason").alias("reason"), "raw")
    )
    return unreadable.unionByName(failing).dropDuplicates(["frame_seq"])


ENTRY = "struct<side:string,price:string,size:string>"


def _entries() -> Column:
    """All of a frame's levels or changes as ``(side, price, size)`` structs, in order."""

    def level(side: str):
        return lambda e: F.struct(F.lit(side).alias("side"), F.get(e, 0).alias("price"), F.get(e, 1).alias("size"))

    empty = F.array().cast("array<array<string>>")
    snapshot_levels = F.concat(
        F.transform(F.coalesce(F.col("asks"), empty), level("sell")),
        F.transform(F.coalesce(F.col("bids"), empty), level("buy")),
    )
    changes = F.transform(
        F.coalesce(F.col("changes"), empty),
        lambda e: F.struct(F.get(e, 0).alias("side"), F.get(e, 1).alias("price"), F.get(e, 2).alias("size")),
    )
    return F.when(F.col("type") == SNAPSHOT, snapshot_levels).otherwise(changes)


def flatten_frames(accepted: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Level messages of accepted frames, one per entry, with their position.

    ``keep_empty`` gives frames without entries one row without a level.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return _messages_from(accepted, explode(_entries()))


def _messages_from(frames: DataFrame, entries: Column, *kept: Column | str) -> DataFrame:
    """One message per generated entry of parsed frames, with the columns ``kept`` of its frame."""
    exploded = frames.select("frame_seq", "type", "product_id", "time", *kept, entries.alias("position", "entry"))
    others = exploded.columns[4:-2]
    side, price = F.col("entry.side"), F.col("entry.price")
    return exploded.select(
        "frame_seq",
        F.col("position").cast("int").alias("position"),
        F.col("type").alias("message_type"),
        level_key(F.col("product_id"), side, price).alias("message_key"),
        "product_id",
        side.alias("side"),
        price.alias("price"),
        F.col("entry.size").alias("size"),
        frame_time_to_second(F.col("time")).alias("message_created_at_utc"),
        *others,
    )


def accepted_frames(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Parsed frames that flatten, copies included."""
    return classify_frames(parse_raw(frames), markets).filter(F.col("reject_reason").isNull())


def explode_snapshot(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """One message per ask then bid of every accepted snapshot frame."""
    accepted = accepted_frames(frames, markets).filter(F.col("type") == SNAPSHOT)
    return flatten_frames(accepted).dropDuplicates(["frame_seq", "position"]).select(*MESSAGE_COLUMNS)


def explode_update(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """One message per change of every accepted update frame, in list order."""
    accepted = accepted_frames(frames, markets).filter(F.col("type") == UPDATE)
    return flatten_frames(accepted).dropDuplicates(["frame_seq", "position"]).select(*MESSAGE_COLUMNS)


def to_log_messages(messages: DataFrame, *kept: str) -> DataFrame:
    """Messages with their log position ``seq`` and key bytes, and the columns ``kept``."""
    return messages.select(
        (F.col("frame_seq") * F.lit(POSITIONS_PER_FRAME) + F.col("position")).alias("seq"),
        F.encode(F.col("message_key"), "UTF-8").alias("key"),
        *MESSAGE_FIELDS,
        *kept,
    )


def log_messages(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Level messages of all accepted frames, keyed and positioned for the log.

    A copied frame yields its messages again with the same ``seq``; a keyed
    log sink drops them inside its own shuffle on the key.
    """
    return messages_of(parse_raw(frames), markets)


def messages_of(parsed: DataFrame, markets: DataFrame) -> DataFrame:
    """``log_messages`` over frames already parsed by ``parse_raw``."""
    accepted = classify_frames(parsed, markets).filter(F.col("reject_reason").isNull())
    return to_log_messages(flatten_frames(accepted)).select(*LOG_MESSAGE_COLUMNS)


def messages_and_rejects(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Level messages and rejected frames in one table, copies included, from one pass without state.

    A row with a ``reason`` is a rejected frame with its ``raw`` text; the others are messages.
    """
    listed = markets.select("product_id").distinct().withColumn("listed", F.lit(True))
    reason = F.when(~F.col("valid_json"), F.lit("invalid_json")).otherwise(frame_reject_reason())
    wanted = F.col("type").isin(SNAPSHOT, UPDATE) & F.col("listed")
    judged = parse_raw(frames).join(listed, "product_id", "left").where(~F.col("valid_json") | wanted).withColumn("reason", reason)
    rejected = F.col("reason").isNotNull()
    # A rejected frame gives one row without an entry.
    entries = F.when(rejected, F.array(F.lit(None).cast(ENTRY))).otherwise(_entries())
    rows = _messages_from(judged, F.posexplode(entries), "reason", F.when(rejected, F.col("raw")).alias("raw"))
    return to_log_messages(rows, "frame_seq", "reason", "raw")


def normalize_frames(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct level messages of all accepted frames, keyed and positioned for the log."""
    return log_messages(frames, markets).dropDuplicates(["seq"])


def message_value() -> Column:
    """Log value of a message: the UTF-8 JSON of its seven text fields.

    Null fields are written as JSON nulls, so every record names all seven.
    """
    return F.encode(F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"}), "UTF-8")


def encode_value(messages: DataFrame) -> DataFrame:
    """``key, value, seq`` log records of messages."""
    return messages.select("key", message_value().alias("value"), "seq")
