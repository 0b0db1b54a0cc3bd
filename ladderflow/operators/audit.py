"""Feed snapshots against the book built from all frames before them.

A level that only the book holds is a delete that the feed never sent; one
that only the snapshot holds is a missed insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.functions.text import number
from ladderflow.operators.feed import SNAPSHOT, accepted_frames, flatten_frames
from ladderflow.operators.timeline import running

FRAMES_PER_CHUNK = 100_000


def snapshot_audit(frames: DataFrame, markets: DataFrame) -> DataFrame:
    """Levels that agree, differ in size or are missing on one side, per accepted snapshot frame.

    No snapshot is compared with a whole book. Its own levels are compared
    with what their keys held before; what else the book holds is the number
    of live levels, kept as a running sum, less those that both have.
    """
    messages = flatten_frames(accepted_frames(frames, markets), keep_empty=True)
    size = F.when(number(F.col("last.price")).isNotNull(), F.nullif(number(F.col("last.size")), F.lit(0.0)))
    # A frame's last word on a level; NULL size when it is gone. Copies of a frame fall together.
    levels = (
        messages.groupBy("product_id", "frame_seq", "message_type", "message_key")
        .agg(F.max_by(F.struct("price", "size"), "position").alias("last"))
        .select("product_id", "frame_seq", "message_type", "message_key", size.alias("size"))
    )
    chunk = F.floor(F.col("frame_seq") / FRAMES_PER_CHUNK)
    state = F.struct("frame_seq", "size")
    levels = running(levels, ["product_id", "message_key"], chunk, ["frame_seq"], state, "held", with_own=False)
    now, before = F.col("size"), F.col("held.size")
    compared = levels.groupBy("product_id", "frame_seq", "message_type").agg(
        F.count_if(now == before).alias("same_levels"),
        F.count_if(now != before).alias("resized_levels"),
        F.count_if(now.isNotNull() & before.isNull()).alias("only_in_snapshot"),
        F.count_if(now.isNull() & before.isNotNull()).alias("deleted"),
    )
    grown = F.col("only_in_snapshot") - F.col("deleted")
    compared = running(compared, ["product_id"], chunk, ["frame_seq"], grown, "live", F.sum, with_own=False)
    only_in_book = F.coalesce("live", F.lit(0)) - F.col("same_levels") - F.col("resized_levels")
    return compared.where(F.col("message_type") == SNAPSHOT).select(
        *["frame_seq", "product_id", "same_levels", "resized_levels"], only_in_book.alias("only_in_book"), "only_in_snapshot"
    )
