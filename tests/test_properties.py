"""Properties of the book and the keyed log on random small logs.

The logs are made up for the tests: a handful of keys, one of them hot
(about a third of the records), with copies, tombstones, zero and negative
sizes and undecodable values mixed in.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ladderflow.operators import book as book_ops
from ladderflow.operators import quotes as quote_ops
from ladderflow.schemas import LEVEL_LOG
from ladderflow.sources import log as log_source

T0 = dt.datetime(2026, 3, 2)
KEYS = [("HOT-USD", "buy", "10.0"), ("HOT-USD", "sell", "10.5"), ("HOT-USD", "buy", "9.5"), ("AB-C-USD", "sell", "3"), ("AB-C-USD", "buy", "2.5")]

record = st.tuples(
    st.sampled_from(range(len(KEYS))),
    st.sampled_from(["1", "0", "0.0", "2.5", "-1", None, "bad", "tombstone", "garbage"]),
    st.integers(min_value=0, max_value=59),
)


def build(records):
    rows, seq = [], 0
    for key_index, size, second in records:
        seq += 1
        product, side, price = KEYS[key_index]
        key = f"{product}-{side}-{price}"
        if size == "tombstone":
            value = None
        elif size == "garbage":
            value = b"\xff not json"
        else:
            fields = {"message_type": "l2update", "message_key": key, "product_id": product, "side": side,
                      "price": price, "message_created_at_utc": f"2026-03-02 00:00:{second:02d}"}
            if size is not None:
                fields["size"] = "x1" if size == "bad" else size
            value = json.dumps(fields).encode()
        rows.append((seq, key.encode(), value, "t", 0, T0 + dt.timedelta(seconds=seq)))
    # A third of the records again as exact copies, and the hot key repeated.
    return rows + rows[::3]


def model_book(rows):
    latest = {}
    for seq, key, value, *_ in rows:
        if key not in latest or seq > latest[key][0]:
            latest[key] = (seq, value)
    book = {}
    for key, (_, value) in latest.items():
        if value is None:
            continue
        try:
            fields = json.loads(value.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        size = fields.get("size")
        if size is not None:
            try:
                size = float(size)
            except ValueError:
                continue
        if size is None or size == 0:
            continue
        book[fields["message_key"]] = (fields["side"], float(fields["price"]), size)
    return book


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_book_and_quotes_match_a_plain_model(spark, records):
    rows = build(records)
    log = spark.createDataFrame(rows, LEVEL_LOG)
    book = book_ops.order_book(log)
    got = {r.message_key: (r.side, r.price, r.size) for r in book.collect()}
    want = model_book(rows)
    assert got == want
    quotes = {r.product_id: (r.nbb_price, r.nbo_price) for r in quote_ops.quotes(book).collect()}
    for product in {k.rsplit("-", 2)[0] for k in want}:
        bids = [p for k, (s, p, _) in want.items() if k.startswith(product + "-") and s == "buy"]
        asks = [p for k, (s, p, _) in want.items() if k.startswith(product + "-") and s == "sell"]
        assert quotes[product] == (max(bids) if bids else None, min(asks) if asks else None)


def test_keyed_log_keeps_each_key_in_one_ordered_file(spark, tmp_path):
    records = [(i % len(KEYS), "1", i % 60) for i in range(300)]
    log = spark.createDataFrame(build(records), LEVEL_LOG)
    path = str(tmp_path / "keyed")
    log_source.log_sink(log.select("key", "value", "seq"), path, num_partitions=4)
    seen = {}
    total = 0
    for file in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        table = pq.read_table(file).to_pylist()
        total += len(table)
        order = [(r["key"], r["seq"]) for r in table]
        assert order == sorted(order)
        for key in {r["key"] for r in table}:
            assert key not in seen, "a key spans two files"
            seen[key] = file
    assert total == 300


# Frames made up for the tests: listed and unlisted markets, times with and
# without a valid fraction, short entries and unreadable text.
LISTED = ["AAA-USD", "B-B-EUR"]
frame_time = st.sampled_from(
    ["2024-01-01T00:00:01.5Z", "2024-01-01T00:00:02.123456Z", "2024-01-01T00:00:03Z", "2024-01-01T00:00:04.1234567Z", None]
)
level = st.lists(st.sampled_from(["1.5", "2", "0", "x"]), min_size=1, max_size=3)
frame = st.one_of(
    st.fixed_dictionaries(
        {"type": st.just("snapshot"), "product_id": st.sampled_from(LISTED + ["aaa-usd", "ZZZ-USD"]), "time": frame_time,
         "asks": st.lists(level, max_size=3), "bids": st.lists(level, max_size=3)}
    ),
    st.fixed_dictionaries(
        {"type": st.just("l2update"), "product_id": st.sampled_from(LISTED), "time": frame_time,
         "changes": st.lists(st.lists(st.sampled_from(["buy", "sell", "9.5", "0"]), min_size=2, max_size=4), max_size=4)}
    ),
    st.just({"type": "heartbeat"}),
    st.just("{not json"),
)


def model_frames(frames):
    """Expected messages and rejects, written plainly."""
    import re

    messages, rejects = [], {}
    for seq, f in enumerate(frames):
        if isinstance(f, str):
            rejects[seq] = "invalid_json"
            continue
        if f["type"] not in ("snapshot", "l2update") or f.get("product_id") not in LISTED:
            continue
        t = f.get("time")
        if t is None:
            rejects[seq] = "missing_time"
            continue
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z", t):
            rejects[seq] = "bad_time"
            continue
        if f["type"] == "snapshot":
            entries = [("sell", e) for e in f["asks"]] + [("buy", e) for e in f["bids"]]
            if any(len(e) < 2 for _, e in entries):
                rejects[seq] = "short_entry"
                continue
            rows = [(side, e[0], e[1]) for side, e in entries]
        else:
            if any(len(e) < 3 for e in f["changes"]):
                rejects[seq] = "short_entry"
                continue
            rows = [(e[0], e[1], e[2]) for e in f["changes"]]
        stamp = t[:10] + " " + t[11:19]
        for position, (side, price, size) in enumerate(rows):
            key = f"{f['product_id']}-{side}-{price}"
            messages.append((seq * 2**24 + position, key, f["type"], side, price, size, stamp))
    return sorted(messages), rejects


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frame, min_size=1, max_size=12))
def test_frames_flatten_like_a_plain_model(spark, frames):
    from ladderflow.operators import feed
    from ladderflow.schemas import FEED_FRAMES, MARKETS

    raws = [f if isinstance(f, str) else json.dumps({k: v for k, v in f.items() if v is not None}) for f in frames]
    # Every frame landed twice, as the feed's copies are.
    df = spark.createDataFrame([(i, T0, r) for i, r in enumerate(raws)] * 2, FEED_FRAMES)
    markets = spark.createDataFrame([(p, "X", "Y", 2, "0.01", "online", T0) for p in LISTED], MARKETS)
    got = sorted(
        (r.seq, bytes(r.key).decode(), r.message_type, r.side, r.price, r.size, r.message_created_at_utc)
        for r in feed.normalize_frames(df, markets).collect()
    )
    want, want_rejects = model_frames(frames)
    assert got == want
    assert {r.frame_seq: r.reason for r in feed.reject_bad_frames(df, markets).collect()} == want_rejects
