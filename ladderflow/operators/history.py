"""Top-of-book history: every log position at which a market's quote changed.

The quote after a record is what ``quotes`` returns over all records up to
and including it. A record replaces its key's book row, so it ends one
*version* of a level (the key's previous live row) and may start another.
A market's best bid and ask at position ``s`` are the best among the
versions alive at ``s``.

Computing that is a replay in log order, which cannot be one window over a
market: one market may hold a third of the log. The work is cut twice:

1. Each record's previous and next record of the same key come from
   windows over ``(key, seq chunk)``; the chunk boundaries are bridged by a
   small table of one row per key and chunk. A hot key is thus never
   gathered in one task.
2. Each market's timeline is cut into seq ranges holding a bounded number
   of version starts and ends. A range is replayed on its own, seeded with
   the versions alive at its start, by a grouped pandas function that keeps
   the two sides in heaps.

Every record is decoded exactly as for the book, so rejected values and
deletes behave as they do there.
"""

from __future__ import annotations

import bisect
import heapq
import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderflow.functions.prices import SIDES, lower_factor, upper_factor
from ladderflow.functions.times import whole_second
from ladderflow.operators.book import decode_values
from ladderflow.sources.tables import checkpointed

# Version starts and ends replayed together per market and seq range. Each
# range is also seeded with the versions alive at its start (at most the
# market's live book), so larger ranges spread that cost over more events;
# a range must still fit one pandas group in executor memory.
DEFAULT_EVENTS_PER_RANGE = 500_000

QUOTE_CHANGE_COLUMNS = [
    "product_id",
    "seq",
    "nbb_price",
    "nbb_size",
    "nbo_price",
    "nbo_size",
    "nbbo_midpoint",
    "nbbo_spread",
]

_REPLAY_INPUT = ["product_id", "range_id", "kind", "at", "vid", "side", "price", "size", "message_key"]
_REPLAY_OUTPUT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("nbb_price", T.DoubleType()),
        T.StructField("nbb_size", T.DoubleType()),
        T.StructField("nbo_price", T.DoubleType()),
        T.StructField("nbo_size", T.DoubleType()),
        T.StructField("bid_size", T.DoubleType()),
        T.StructField("ask_size", T.DoubleType()),
    ]
)

# Replay input kinds: alive when the range starts, a version's end, its start.
_ALIVE, _END, _START = 0, 1, 2


def _chunk_width(df: DataFrame, per_chunk: int, group: list[str] | None = None) -> DataFrame:
    """Seq width per group giving about ``per_chunk`` rows per seq range."""
    stats = (df.groupBy(*group) if group else df.groupBy()).agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    # In doubles: log positions built as frame_seq * 2**24 times a chunk size
    # would overflow a long.
    span = (F.col("hi") - F.col("lo") + 1).cast("double")
    width = F.greatest(F.lit(1.0), F.ceil(span * F.lit(float(per_chunk)) / F.col("n"))).cast("long")
    return stats.select(*(group or []), "lo", "hi", width.alias("width"))


def level_versions(log: DataFrame, per_chunk: int = DEFAULT_EVENTS_PER_RANGE) -> DataFrame:
    """One row per record that leaves its key with a live book row.

    Columns: the row's ``product_id, side, price, size, message_key``, its
    ``start`` (the record's seq) and ``end`` (the seq of the key's next
    record, NULL while it is still the latest).
    """
    stats = _chunk_width(log.select("seq"), per_chunk)
    lo, width = stats.select("lo").scalar(), stats.select("width").scalar()
    # Values are decoded where they are read, so the shuffle carries typed
    # columns rather than JSON text. One shuffle on (key, seq chunk) then
    # serves the removal of copies (which share key and seq) and the
    # per-chunk window.
    decoded = decode_values(log.select("key", "seq", "value"))
    live = F.col("value").isNotNull() & F.col("reject_reason").isNull() & (F.col("size") != 0)
    chunk = F.floor((F.col("seq") - lo) / width).alias("chunk")
    chunked = (
        decoded.select(
            "key",
            chunk,
            "seq",
            F.coalesce(live, F.lit(False)).alias("live"),
            "product_id",
            "side",
            "price",
            "size",
            "message_key",
        )
        .repartition("key", "chunk")
        .dropDuplicates(["key", "chunk", "seq"])
    )
    in_chunk = Window.partitionBy("key", "chunk").orderBy("seq")
    chunked = chunked.withColumn("next_in_chunk", F.lead("seq").over(in_chunk))
    # From the log itself: taken from ``chunked``, every value would be decoded a second time.
    firsts = log.select("key", chunk, "seq").groupBy("key", "chunk").agg(F.min("seq").alias("first_seq"))
    following = firsts.withColumn("next_chunk_first", F.lead("first_seq").over(Window.partitionBy("key").orderBy("chunk")))
    joined = chunked.join(following.select("key", "chunk", "next_chunk_first"), on=["key", "chunk"], how="left")
    return joined.filter(F.col("live")).select(
        "product_id",
        "side",
        "price",
        "size",
        "message_key",
        F.col("seq").alias("start"),
        F.coalesce(F.col("next_in_chunk"), F.col("next_chunk_first")).alias("end"),
    )


def _replay(pdf: pd.DataFrame, band: tuple[float, float] | None = None) -> pd.DataFrame:
    """Replay one market's seq range and emit the positions where its quote changed.

    With ``band``, the factors of the best bid that bound the depth band, each
    position also gets the sizes within it.
    """
    product = pdf["product_id"].iloc[0]
    pdf = pdf.sort_values(["at", "kind"], kind="stable")
    alive: dict[int, tuple] = {}
    heaps = {"buy": [], "sell": []}
    by_price = {"buy": [], "sell": []}  # live levels as (price, version), kept for the band only

    def push(vid, side, price, size, key):
        alive[vid] = (side, price, size)
        no_price = price is None or (isinstance(price, float) and math.isnan(price))
        signed = 0.0 if no_price else (-price if side == "buy" else price)
        heapq.heappush(heaps[side], (no_price, signed, key is None, key or "", size if size == size else 0.0, vid))
        if band and not no_price:
            bisect.insort(by_price[side], (price, vid))

    def end(vid):
        side, price, _ = alive.pop(vid, (None, None, None))
        if band and price is not None:
            del by_price[side][bisect.bisect_left(by_price[side], (price, vid))]

    def depth(q):
        bid, _, ask, _ = q
        if not band or bid is None:
            return 0.0, 0.0
        bids, asks, last = by_price["buy"], by_price["sell"], math.inf
        near = bids[bisect.bisect_left(bids, (bid * band[0],)) : bisect.bisect_left(bids, (bid,))]
        if ask is None:
            return math.fsum(alive[v][2] for _, v in near), 0.0
        above = asks[bisect.bisect_right(asks, (ask, last)) : bisect.bisect_right(asks, (bid * band[1], last))]
        return math.fsum(alive[v][2] for _, v in near), math.fsum(alive[v][2] for _, v in above)

    def emit(seq, previous):
        current = _same(quote())
        if current != previous:
            out.append((product, int(seq), *current, *depth(current)))
        return current

    def best(side):
        heap = heaps[side]
        while heap and heap[0][-1] not in alive:
            heapq.heappop(heap)
        if not heap:
            return None, None
        _, price, size = alive[heap[0][-1]]
        return price, size

    def quote():
        bid, bid_size = best("buy")
        ask, ask_size = best("sell")
        return (bid, bid_size, ask, ask_size)

    out = []
    rows = pdf.itertuples(index=False)
    pending = None
    previous = None
    for row in rows:
        kind = row.kind
        if kind == _ALIVE:
            push(row.vid, row.side, _num(row.price), _num(row.size), row.message_key)
            continue
        if previous is None:
            previous = _same(quote())
        if pending is not None and row.at != pending:
            previous = emit(pending, previous)
        pending = row.at
        if kind == _END:
            end(row.vid)
        else:
            push(row.vid, row.side, _num(row.price), _num(row.size), row.message_key)
    if pending is not None:
        emit(pending, previous)
    return pd.DataFrame(out, columns=_REPLAY_OUTPUT.fieldNames())


def _num(value):
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else float(value)


def _same(q):
    return tuple(_num(v) for v in q)


def quote_changes(log: DataFrame, per_range: int = DEFAULT_EVENTS_PER_RANGE) -> DataFrame:
    """Every (market, seq) at which best bid or ask price or size changed."""
    return _changes(log, per_range).select(*QUOTE_CHANGE_COLUMNS)


def _changes(log: DataFrame, per_range: int, bps: int | None = None) -> DataFrame:
    """Quote changes, with the depth within ``bps`` on both sides if that is given."""
    # The replay runs in executors' Python workers. Shipping this module by
    # value lets them run it whether or not the package is installed there.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Read by four branches below, so computed once and checkpointed.
    versions = checkpointed(level_versions(log, per_range).filter(F.col("side").isin(*SIDES)))
    versions = versions.withColumn("vid", F.col("start"))
    starts = versions.select("product_id", F.col("start").alias("seq"))
    ends = versions.filter(F.col("end").isNotNull()).select("product_id", F.col("end").alias("seq"))
    ranges = _chunk_width(starts.unionByName(ends), per_range, ["product_id"])
    fields = ["vid", "side", "price", "size", "message_key"]
    v = versions.join(ranges, on=versions["product_id"].eqNullSafe(ranges["product_id"]), how="inner").drop(ranges["product_id"])

    def range_of(position):
        return F.floor((position - F.col("lo")) / F.col("width")).cast("long")

    start_events = v.select("product_id", range_of(F.col("start")).alias("range_id"), F.lit(_START).alias("kind"), F.col("start").alias("at"), *fields)
    end_events = v.filter(F.col("end").isNotNull()).select(
        "product_id", range_of(F.col("end")).alias("range_id"), F.lit(_END).alias("kind"), F.col("end").alias("at"), *fields
    )
    # A version is alive when a range starts if it began before the range's
    # first position and ends at or after it.
    last_range = range_of(F.col("hi"))
    first_after = range_of(F.col("start")) + 1
    last_alive = F.coalesce(range_of(F.col("end")), last_range)
    alive = v.filter(first_after <= last_alive).select(
        "product_id",
        F.explode(F.sequence(first_after, last_alive)).alias("range_id"),
        F.lit(_ALIVE).alias("kind"),
        F.col("start").alias("at"),
        *fields,
    )
    events = start_events.unionByName(end_events).unionByName(alive).select(*_REPLAY_INPUT)
    # Plain numbers, as executors may lack the package.
    band = None if bps is None else (lower_factor(bps), upper_factor(bps))

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        return _replay(pdf, band)

    changes = events.groupBy("product_id", "range_id").applyInPandas(replay, _REPLAY_OUTPUT)
    return changes.withColumn("nbbo_midpoint", (F.col("nbb_price") + F.col("nbo_price")) / 2).withColumn(
        "nbbo_spread", F.col("nbo_price") - F.col("nbb_price")
    )


def with_ingest_time(changes: DataFrame, log: DataFrame) -> DataFrame:
    """``changes`` with the time their records were ingested at; copies of a record repeat its change."""
    return changes.join(log.select("seq", "ingested_at"), "seq")


def imbalance_history(log: DataFrame, bps: int = 10, per_range: int = DEFAULT_EVENTS_PER_RANGE) -> DataFrame:
    """Depth within ``bps`` on both sides, and its imbalance, at every change of a market's quote."""
    changes = _changes(log, per_range, bps).where("product_id is not null").select("product_id", "seq", "bid_size", "ask_size")
    both = F.col("bid_size") + F.col("ask_size")
    return (
        with_ingest_time(changes, log)
        .dropDuplicates(["product_id", "seq"])
        .select(
            *["product_id", "seq", "ingested_at", "bid_size", "ask_size"],
            F.try_divide(F.col("bid_size") - F.col("ask_size"), both).alias("imbalance"),
        )
    )


def spread_history(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Midpoint, spread and best sizes of each market at the end of every second in which its quote changed.

    ``changes`` are ``quote_changes`` of ``log``. A change happens when its
    record was ingested. Ingest times can run slightly against log positions,
    so a second shows the change with the highest ``seq`` of all ingested
    before the second ends, not just of its own.
    """
    values = ["nbbo_midpoint", "nbbo_spread", "nbb_size", "nbo_size"]
    second = whole_second(F.col("ingested_at")).alias("quote_second")
    last = (
        with_ingest_time(changes, log)
        .groupBy("product_id", second)
        .agg(F.max(F.struct("seq", *values)).alias("last"))
    )
    so_far = Window.partitionBy("product_id").orderBy("quote_second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = last.withColumn("last", F.max("last").over(so_far))
    return held.select("product_id", "quote_second", *[f"last.{v}" for v in values])
