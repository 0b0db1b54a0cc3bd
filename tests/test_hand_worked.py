"""Hand-worked logs and frames with known answers.

All rows are made up for the tests. Times are seconds after 2024-01-01.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ladderflow.operators import book as book_ops
from ladderflow.operators import depth, feed, quality, report
from ladderflow.operators import quotes as quote_ops
from ladderflow.plans import jobs
from ladderflow.schemas import FEED_FRAMES, LEVEL_LOG, MARKETS
from ladderflow.sources import log as log_source

T0 = dt.datetime(2024, 1, 1)


def message(kind, product, side, price, size, second, **extra):
    fields = {
        "message_type": kind,
        "message_key": f"{product}-{side}-{price}",
        "product_id": product,
        "side": side,
        "price": price,
        "size": size,
        "message_created_at_utc": (T0 + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S"),
    }
    fields.update(extra)
    return {k: v for k, v in fields.items() if v is not None or k in extra}


def log_rows(entries):
    """(seq, key text, payload dict | raw bytes | None) to level_log rows."""
    rows = []
    for seq, key, payload in entries:
        if isinstance(payload, dict):
            value = json.dumps(payload).encode("utf-8")
        else:
            value = payload
        rows.append((seq, key.encode("utf-8"), value, "level2_channel", 0, T0 + dt.timedelta(seconds=seq)))
    return rows


def hand_log():
    s, u = "snapshot", "l2update"
    entries = [
        (1, "AAA-USD-sell-100.50", message(s, "AAA-USD", "sell", "100.50", "1", 0)),
        (2, "AAA-USD-sell-101.00", message(s, "AAA-USD", "sell", "101.00", "2", 0)),
        (3, "AAA-USD-sell-101.50", message(s, "AAA-USD", "sell", "101.50", "4", 0)),
        (4, "AAA-USD-buy-100.00", message(s, "AAA-USD", "buy", "100.00", "3", 0)),
        (5, "AAA-USD-buy-99.50", message(s, "AAA-USD", "buy", "99.50", "5", 0)),
        (6, "AAA-USD-buy-99.00", message(s, "AAA-USD", "buy", "99.00", "6", 0)),
        (7, "AAA-USD-buy-98.50", message(s, "AAA-USD", "buy", "98.50", "7", 0)),
        (8, "BBB-USD-buy-10.00", message(s, "BBB-USD", "buy", "10.00", "1", 0)),
        (9, "AAA-USD-buy-100.25", message(u, "AAA-USD", "buy", "100.25", "9", 1)),
        (10, "AAA-USD-buy-100.25", message(u, "AAA-USD", "buy", "100.25", "0", 1)),
        (11, "AAA-USD-buy-99.50", message(u, "AAA-USD", "buy", "99.50", "8", 2)),
        (12, "AAA-USD-sell-101.25", message(u, "AAA-USD", "sell", "101.25", "1.5", 2)),
        (13, "AAA-USD-sell-100.75", message(u, "AAA-USD", "sell", "100.75", "0.5", 2)),
        (14, "AAA-USD-sell-100.75", None),
        (15, "CCC-USD-buy-5.00", message(u, "CCC-USD", "buy", "5.00", "0.00000000", 3)),
    ]
    return log_rows(entries)


@pytest.fixture(scope="module")
def hand_book(spark):
    log = spark.createDataFrame(hand_log(), LEVEL_LOG)
    return book_ops.order_book(log).cache()


def by_price(rows):
    return sorted((r["product_id"], r["side"], r["price"], r["size"]) for r in rows)


def test_book_replaces_deletes_and_keeps_text_keys(hand_book):
    got = by_price(hand_book.collect())
    assert got == sorted(
        [
            ("AAA-USD", "buy", 100.0, 3.0),
            ("AAA-USD", "buy", 99.5, 8.0),
            ("AAA-USD", "buy", 99.0, 6.0),
            ("AAA-USD", "buy", 98.5, 7.0),
            ("AAA-USD", "sell", 100.5, 1.0),
            ("AAA-USD", "sell", 101.0, 2.0),
            ("AAA-USD", "sell", 101.25, 1.5),
            ("AAA-USD", "sell", 101.5, 4.0),
            ("BBB-USD", "buy", 10.0, 1.0),
        ]
    )


def test_quotes_one_sided_and_empty_books(hand_book):
    rows = {r["product_id"]: r for r in quote_ops.quotes(hand_book).collect()}
    assert set(rows) == {"AAA-USD", "BBB-USD"}
    aaa = rows["AAA-USD"]
    assert (aaa.nbb_price, aaa.nbb_size, aaa.nbb_notional_size) == (100.0, 3.0, 300.0)
    assert (aaa.nbo_price, aaa.nbo_size, aaa.nbo_notional_size) == (100.5, 1.0, 100.5)
    assert (aaa.nbbo_midpoint, aaa.nbbo_spread) == (100.25, 0.5)
    assert aaa.nbb_last_updated_at_utc == T0 and aaa.nbo_last_updated_at_utc == T0
    bbb = rows["BBB-USD"]
    assert (bbb.nbb_price, bbb.nbb_size) == (10.0, 1.0)
    assert bbb.nbo_price is None and bbb.nbbo_midpoint is None and bbb.nbbo_spread is None


def curve(book, bps, anchor="bid"):
    rows = depth.depth_curve(book, quote_ops.quotes(book), bps, anchor).collect()
    return sorted((r.side, r.level_rank, r.price, r.cumulative_size) for r in rows)


def test_depth_curve_excludes_best_and_anchors_asks_on_bid(hand_book):
    assert curve(hand_book, 100) == [("buy", 1, 99.5, 8.0), ("buy", 2, 99.0, 14.0), ("sell", 1, 101.0, 2.0)]
    assert curve(hand_book, 100, "ask") == [
        ("buy", 1, 99.5, 8.0),
        ("buy", 2, 99.0, 14.0),
        ("sell", 1, 101.0, 2.0),
        ("sell", 2, 101.25, 3.5),
        ("sell", 3, 101.5, 7.5),
    ]
    assert curve(hand_book, 10) == []


def test_binned_depth_rounds_ties_to_even(hand_book):
    rows = sorted((r.product_id, r.side, r.rounded_price, r.cumulative_size) for r in depth.binned_depth(hand_book).collect())
    assert rows == sorted(
        [
            ("AAA-USD", "buy", 100.0, 11.0),
            ("AAA-USD", "buy", 99.0, 17.0),
            ("AAA-USD", "buy", 98.0, 24.0),
            ("AAA-USD", "sell", 100.0, 1.0),
            ("AAA-USD", "sell", 101.0, 4.5),
            ("AAA-USD", "sell", 102.0, 8.5),
            ("BBB-USD", "buy", 10.0, 1.0),
        ]
    )


def test_window_form_equals_self_join(hand_book):
    bins = depth.price_bins(hand_book)
    a, b = bins.alias("a"), bins.alias("b")
    beyond = (F.col("a.side") == "buy") & (F.col("b.rounded_price") >= F.col("a.rounded_price")) | (
        (F.col("a.side") == "sell") & (F.col("b.rounded_price") <= F.col("a.rounded_price"))
    )
    joined = (
        a.join(b, (F.col("a.product_id") == F.col("b.product_id")) & (F.col("a.side") == F.col("b.side")) & beyond)
        .groupBy("a.product_id", "a.side", "a.rounded_price")
        .agg(F.sum("b.bin_size").cast("double").alias("cumulative_size"))
    )
    window_rows = sorted(map(tuple, depth.binned_depth(hand_book).collect()))
    assert window_rows == sorted(map(tuple, joined.collect()))


def test_checks_pass_on_clean_book(hand_book):
    assert quality.check_accepted_values(hand_book).count() == 0
    assert quality.check_unique(hand_book).count() == 0


def test_edge_cases(spark):
    u = "l2update"
    entries = [
        # Old time, later position: seq 2 wins.
        (1, "EEE-USD-buy-1", message(u, "EEE-USD", "buy", "1", "5", 5)),
        (2, "EEE-USD-buy-1", message(u, "EEE-USD", "buy", "1", "7", 1)),
        # Two spellings of one price: two rows; the smaller key wins top-1.
        (3, "TWO-USD-buy-100.5", message(u, "TWO-USD", "buy", "100.5", "1", 0)),
        (4, "TWO-USD-buy-100.50", message(u, "TWO-USD", "buy", "100.50", "2", 0)),
        # Crossed book: spread -1, midpoint 100.5.
        (5, "XXX-USD-buy-101", message(u, "XXX-USD", "buy", "101", "1", 0)),
        (6, "XXX-USD-sell-100", message(u, "XXX-USD", "sell", "100", "1", 0)),
        # Negative size kept, missing size dropped.
        (7, "NEG-USD-buy-3", message(u, "NEG-USD", "buy", "3", "-1", 0)),
        (8, "NEG-USD-buy-4", message(u, "NEG-USD", "buy", "4", None, 0)),
        # Bad payloads as latest values: rejected, not fatal.
        (9, "BAD-USD-buy-1", b"\xff\xfe not utf-8"),
        (10, "BAD-USD-buy-2", b'{"price": "2", "size": '),
        (11, "BAD-USD-buy-3", message(u, "BAD-USD", "buy", "abc", "1", 0)),
        (12, "BAD-USD-buy-4", message(u, "BAD-USD", "buy", "4", "1", 0, message_created_at_utc="yesterday")),
        # An older good record does not revive a key whose latest value is bad.
        (0, "BAD-USD-buy-1", message(u, "BAD-USD", "buy", "1", "1", 0)),
        # A trade message and a key naming another key's message_key fail the checks.
        (13, "CHK-USD-buy-1", message("trade", "CHK-USD", "buy", "1", "1", 0)),
        (14, "CHK-USD-buy-2", message(u, "CHK-USD", "buy", "2", "1", 0, message_key="CHK-USD-buy-9")),
        (15, "CHK-USD-buy-3", message(u, "CHK-USD", "buy", "3", "1", 0, message_key="CHK-USD-buy-9")),
    ]
    log = spark.createDataFrame(log_rows(entries) + log_rows(entries[:1]), LEVEL_LOG)
    book = book_ops.order_book(log).cache()
    rows = {r.message_key: r for r in book.collect()}
    assert rows["EEE-USD-buy-1"].size == 7.0
    assert rows["TWO-USD-buy-100.5"].size == 1.0 and rows["TWO-USD-buy-100.50"].size == 2.0
    assert rows["NEG-USD-buy-3"].size == -1.0 and "NEG-USD-buy-4" not in rows
    assert not any(k and k.startswith("BAD-USD") for k in rows)
    q = {r.product_id: r for r in quote_ops.quotes(book).collect()}
    assert q["TWO-USD"].nbb_size == 1.0
    assert (q["XXX-USD"].nbbo_spread, q["XXX-USD"].nbbo_midpoint) == (-1.0, 100.5)
    reasons = {bytes(r.key).decode("utf-8", "replace"): r.reason for r in book_ops.reject_bad_messages(book_ops.latest_by_key(log)).collect()}
    assert reasons == {
        "BAD-USD-buy-1": "invalid_utf8",
        "BAD-USD-buy-2": "invalid_json",
        "BAD-USD-buy-3": "bad_price",
        "BAD-USD-buy-4": "bad_time",
    }
    assert set(reasons.values()) <= set(book_ops.REJECT_REASONS)
    assert {(r.value, r.n_records) for r in quality.check_accepted_values(book).collect()} == {("trade", 1)}
    assert {(r.value, r.n_records) for r in quality.check_unique(book).collect()} == {("CHK-USD-buy-9", 2)}


def test_band_factor_is_exact_decimal(spark):
    u = "l2update"
    entries = [
        (1, "FAC-USD-buy-1", message(u, "FAC-USD", "buy", "1", "1", 0)),
        (2, "FAC-USD-buy-0.941", message(u, "FAC-USD", "buy", "0.941", "1", 0)),
        (3, "FAC-USD-sell-2", message(u, "FAC-USD", "sell", "2", "1", 0)),
    ]
    book = book_ops.order_book(spark.createDataFrame(log_rows(entries), LEVEL_LOG))
    prices = [r.price for r in depth.depth_band(book, quote_ops.quotes(book), 590).collect()]
    assert prices == [0.941]


def test_depth_by_offset_matches_band_per_offset(spark, hand_book):
    quote = quote_ops.quotes(hand_book)
    table = {(r.side, r.bps_offset): (r.levels, r.total_size) for r in depth.depth_by_offset(hand_book, quote).collect()
             if r.product_id == "AAA-USD"}
    for bps in (10, 50, 100, 150, 200, 1000):
        band = depth.depth_band(hand_book, quote, bps).filter(F.col("product_id") == "AAA-USD").collect()
        for side in ("buy", "sell"):
            rows = [r for r in band if r.side == side]
            assert table[(side, bps)] == (len(rows), float(sum(r.size for r in rows)))
    levels = [table[("buy", b)][0] for b in range(10, 1001, 10)]
    assert levels == sorted(levels)


def test_market_view_formats_text(spark, hand_book):
    markets = spark.createDataFrame(
        [("AAA-USD", "AAA", "USD", 3, "0.001", "online", T0)], MARKETS
    )
    rows = report.market_view(hand_book, quote_ops.quotes(hand_book), markets, bps=100).collect()
    got = sorted((r.side, r.level_rank, r.price_text, r.size_text, r.size_share) for r in rows)
    assert got == [
        ("buy", 1, "$99.500", "8.0", 1.0),
        ("buy", 2, "$99.000", "6.0", 0.75),
        ("sell", 1, "$101.000", "2.0", 1.0),
    ]


FRAMES = [
    '{"type":"subscriptions","channels":[]}',
    '{"type":"snapshot","product_id":"AAA-USD","time":"2024-01-01T00:00:00.100000Z",'
    '"asks":[["100.50","1"],["101.00","2"]],"bids":[["100.00","3"]]}',
    '{"type":"l2update","product_id":"AAA-USD","time":"2024-01-01T00:00:01.965Z",'
    '"changes":[["buy","100.25","9"],["buy","100.25","0"]]}',
    '{"type":"heartbeat"}',
]


def test_frames_flatten_in_order(spark):
    frames = spark.createDataFrame([(i, T0, raw) for i, raw in enumerate(FRAMES)], FEED_FRAMES)
    markets = spark.createDataFrame([("AAA-USD", "AAA", "USD", 2, "0.01", "online", T0)], MARKETS)
    msgs = feed.normalize_frames(frames, markets).orderBy("seq").collect()
    assert [(m.side, m.price, m.size, m.message_created_at_utc) for m in msgs] == [
        ("sell", "100.50", "1", "2024-01-01 00:00:00"),
        ("sell", "101.00", "2", "2024-01-01 00:00:00"),
        ("buy", "100.00", "3", "2024-01-01 00:00:00"),
        ("buy", "100.25", "9", "2024-01-01 00:00:01"),
        ("buy", "100.25", "0", "2024-01-01 00:00:01"),
    ]
    assert msgs[0].seq == 1 << 24 and msgs[3].seq == 2 << 24
    log = feed.encode_value(feed.normalize_frames(frames, markets)).withColumn("topic", F.lit("t"))
    assert book_ops.order_book(log.select("key", "value", "seq")).count() == 3


def test_frame_rejects_give_first_reason(spark):
    # Made-up frames, each broken in one way.
    raws = [
        '{"type":"snapshot","product_id":"AAA-USD","asks":[["1","1"]]}',
        '{"type":"snapshot","product_id":"AAA-USD","time":"2024-01-01T00:00:00Z","asks":[]}',
        '{"type":"l2update","product_id":"AAA-USD","time":"2024-01-01T00:00:00.123456789Z","changes":[]}',
        '{"type":"l2update","product_id":"AAA-USD","time":"2024-01-01T00:00:00.1Z","changes":[["buy","1"]]}',
        '{"type":"l2update","product_id":"aaa-usd","changes":[]}',
        '{"type":"l2update","product_id":"AAA-USD","time":"2024-01-01T00:00:00.12',
    ]
    frames = spark.createDataFrame([(i, T0, raw) for i, raw in enumerate(raws)] + [(0, T0, raws[0])], FEED_FRAMES)
    markets = spark.createDataFrame([("AAA-USD", "AAA", "USD", 2, "0.01", "online", T0)], MARKETS)
    got = {r.frame_seq: r.reason for r in feed.reject_bad_frames(frames, markets).collect()}
    assert got == {0: "missing_time", 1: "bad_time", 2: "bad_time", 3: "short_entry", 5: "invalid_json"}
    assert set(got.values()) <= set(feed.FRAME_REJECT_REASONS)


def test_view_requests_are_classified(spark, hand_book):
    # Made-up dashboard requests, most of them malformed on purpose.
    requests = spark.createDataFrame(
        [
            (1, T0, "s-000000000001", "AAA-USD", 100, 1, 10),
            (2, T0, "s-000000000001", "aaa-usd", 100, 1, 10),
            (3, T0, "s-000000000002", " AAA-USD ", 100, 1, 10),
            (4, T0, "s-000000000002", None, 100, 1, 10),
            (5, T0, "s-000000000003", "NOPE-USD", 100, 1, 10),
            (6, T0, "s-000000000003", "AAA-USD", 25, 1, 10),
            (7, T0, "s-000000000003", "AAA-USD", None, 1, 10),
            (8, T0, "s-000000000003", "AAA-USD", 1500, 1, 10),
            (9, T0, "s-000000000004", "AAA-USD", 100, 1, 0),
            (10, T0, "s-000000000004", "AAA-USD", 100, 1, 1),
            (11, T0, "s-000000000004", "BBB-USD", 100, 1, 10),
        ],
        "request_id long, requested_at timestamp_ntz, session_id string, product_id string, bps_offset int, "
        "refresh_seconds int, ladder_rows int",
    )
    markets = spark.createDataFrame(
        [("AAA-USD", "AAA", "USD", 2, "0.01", "online", T0), ("BBB-USD", "BBB", "USD", None, "0.01", "online", T0)],
        MARKETS,
    )
    reasons = {r.request_id: r.reject_reason for r in report.classify_requests(requests, markets).collect()}
    assert reasons == {
        1: None, 2: "unknown_product", 3: "unknown_product", 4: "unknown_product", 5: "unknown_product",
        6: "bad_bps_offset", 7: "bad_bps_offset", 8: "bad_bps_offset", 9: "bad_ladder_rows", 10: None, 11: None,
    }
    rows = report.request_views(requests, markets, hand_book, quote_ops.quotes(hand_book)).collect()
    got = sorted((r.request_id, r.side, r.level_rank, r.price, r.cumulative_size) for r in rows)
    assert got == [
        (1, "buy", 1, 99.5, 8.0),
        (1, "buy", 2, 99.0, 14.0),
        (1, "sell", 1, 101.0, 2.0),
        (10, "buy", 1, 99.5, 8.0),
        (10, "sell", 1, 101.0, 2.0),
    ]


def test_compaction_purges_only_old_deletes(spark):
    u = "l2update"
    rows = log_rows(
        [
            (1, "CMP-USD-buy-1", message(u, "CMP-USD", "buy", "1", "5", 0)),
            (2, "CMP-USD-buy-1", None),  # an old tombstone: purged
            (3, "CMP-USD-buy-2", message(u, "CMP-USD", "buy", "2", "0", 0)),  # an old zero size: purged
            (4, "CMP-USD-buy-3", message(u, "CMP-USD", "buy", "3", "-2", 0)),  # negative: kept
            (5, "CMP-USD-buy-4", b"\xff"),  # undecodable: kept as it is
            (6, "CMP-USD-buy-5", message(u, "CMP-USD", "buy", "5", "1", 0)),
            (7, "CMP-USD-buy-5", message(u, "CMP-USD", "buy", "5", "0.00000000", 0)),  # a young delete: kept
        ]
    )
    # Ingestion times: the first five records two hours before the last two.
    base = dt.datetime(2026, 3, 2, 10)
    rows = [r[:5] + (base + dt.timedelta(minutes=(0 if r[0] < 6 else 130)),) for r in rows]
    compacted = log_source.compact_log(spark.createDataFrame(rows, LEVEL_LOG))
    kept = {bytes(r.key).decode(): r.seq for r in compacted.collect()}
    assert kept == {"CMP-USD-buy-3": 4, "CMP-USD-buy-4": 5, "CMP-USD-buy-5": 7}


def test_sums_keep_tiny_and_huge_sizes(spark):
    u = "l2update"
    # Made-up levels: sizes below the feed's eighth decimal and beyond any real order.
    entries = [(k, f"SUM-USD-buy-9.{k}", message(u, "SUM-USD", "buy", f"9.{k}", "0.000000004", 0)) for k in range(5, 8)]
    entries += [
        (10, "SUM-USD-buy-10", message(u, "SUM-USD", "buy", "10", "2", 0)),
        (11, "SUM-USD-sell-11", message(u, "SUM-USD", "sell", "11", "1", 0)),
        (12, "SUM-USD-sell-12", message(u, "SUM-USD", "sell", "12", "1e31", 0)),
        (13, "SUM-USD-sell-13", message(u, "SUM-USD", "sell", "13", "1e31", 0)),
    ]
    book = book_ops.order_book(spark.createDataFrame(log_rows(entries), LEVEL_LOG))
    quote = quote_ops.quotes(book)
    bins = {(r.side, r.rounded_price): r.cumulative_size for r in depth.binned_depth(book).collect()}
    assert bins[("sell", 12.0)] == 1e31 and bins[("sell", 13.0)] == 2e31
    curve = {r.price: r.cumulative_size for r in depth.depth_curve(book, quote, 1000).collect()}
    assert curve == pytest.approx({9.7: 4e-9, 9.6: 8e-9, 9.5: 1.2e-8}, rel=1e-12)
    offsets = {(r.side, r.bps_offset): r.total_size for r in depth.depth_by_offset(book, quote).collect()}
    assert offsets[("buy", 1000)] == pytest.approx(1.2e-8, rel=1e-12) and offsets[("buy", 10)] == 0


def test_only_decimal_numbers_and_real_times_convert(spark):
    u = "l2update"
    # Made-up prices and sizes that look like numbers to a lenient reader.
    bad = ["1.5d", "0x1p3", "NaN", "inf", " 1"]
    entries = [(k, f"NUM-USD-buy-{t}", message(u, "NUM-USD", "buy", t, "1", 0)) for k, t in enumerate(bad)]
    late = message(u, "NUM-USD", "buy", "7", "1", 0) | {"message_created_at_utc": "2026-03-02 00:00:60"}
    entries += [(20, "NUM-USD-buy-7", late)]
    entries += [(21, "NUM-USD-buy-8", json.dumps(message(u, "NUM-USD", "buy", "8", "1", 0)).encode() + b" x")]
    entries += [(22, "NUM-USD-buy-1e1", message(u, "NUM-USD", "buy", "1e1", "1.", 0))]
    decoded = book_ops.decode_values(spark.createDataFrame(log_rows(entries), LEVEL_LOG)).collect()
    reasons = {r.seq: r.reject_reason for r in decoded}
    assert reasons == {**{k: "bad_price" for k in range(5)}, 20: "bad_time", 21: "invalid_json", 22: None}


def test_frames_are_read_strictly(spark):
    # Made-up frames, each off in one way.
    raws = [
        '{"type":"error","changes":"none"}',
        '{"type":5,"time":7}',
        '{"type":"heartbeat"} x',
        '{"type":"a"},{"type":"b"}',
        '[{"type":"a"}]',
        '{"type":"l2update","product_id":"A","bids":5,"changes":[["buy","1"]]}',
    ]
    frames = spark.createDataFrame([(k, None, r) for k, r in enumerate(raws)], FEED_FRAMES)
    got = {r.frame_seq: (r.valid_json, r.type, r.time, r.changes) for r in feed.parse_frames(frames).collect()}
    nothing = (False, None, None, None)
    assert got == {
        0: (True, "error", None, None),
        1: (True, None, None, None),
        2: nothing,
        3: nothing,
        4: nothing,
        5: (True, "l2update", None, [["buy", "1"]]),
    }
    routes = {r.frame_seq: r.route for r in feed.route_frames(frames).collect()}
    assert routes == {0: "other", 1: "unreadable", 2: "unreadable", 3: "unreadable", 4: "unreadable", 5: "update"}


def test_stored_book_keeps_empty_market_ids_and_frees_its_copy(spark):
    folder = tempfile.mkdtemp(prefix="ladderflow-book-")
    u = "l2update"
    entries = [(1, "-buy-1", message(u, "", "buy", "1", "1", 0)), (2, "x-buy-2", b'{"price": "2", "size": "1", "side": "buy"}')]
    spark.createDataFrame(log_rows(entries), LEVEL_LOG).write.parquet(f"{folder}/level_log.parquet")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert {(r.product_id, r.price) for r in jobs.order_book(spark, folder).collect()} == {("", 1.0), (None, 2.0)}
    jobs.build_models(spark, folder).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
