"""Order costs, trade spreads, snapshot audit and depth history, against SQL and worked by hand.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ladderflow.operators import audit, costs, history
from ladderflow.plans import jobs
from ladderflow.plans import reference_sql as ref
from ladderflow.sources.tables import read_input

from .compare import assert_same_rows

# Slippage is a small difference of large numbers: fewer of its digits are certain.
DIGITS = {"order_costs": 8}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["order_costs", "trade_spreads", "snapshot_audit", "imbalance_history"])
def test_jobs_match_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql = getattr(ref, f"{name.upper()}_SQL")
    assert assert_same_rows(getattr(jobs, name)(spark, data_dir), sql, data_dir, DIGITS.get(name, 12)) > 0


def test_cutting_the_timeline_changes_nothing(spark, odd, monkeypatch):
    monkeypatch.setattr(audit, "FRAMES_PER_CHUNK", 700)
    assert_same_rows(jobs.snapshot_audit(spark, odd), ref.SNAPSHOT_AUDIT_SQL, odd)
    changes = history.imbalance_history(read_input(spark, odd, "level_log"), per_range=50)
    assert_same_rows(changes, ref.IMBALANCE_HISTORY_SQL, odd)


def test_orders_take_the_best_levels_first(spark):
    book = spark.createDataFrame(
        [("A-B", "sell", 10.0, 5.0), ("A-B", "sell", 20.0, 100.0), ("A-B", "buy", 8.0, 1.0), ("A-B", "buy", 4.0, -3.0)],
        "product_id string, side string, price double, size double",
    )
    found = {(r.order_side, r.order_amount): tuple(r)[3:] for r in costs.order_costs(book).collect()}
    assert found["buy", 100] == (100.0, 7.5, pytest.approx(100 / 7.5), 20.0, pytest.approx(10000 / 3))
    assert found["buy", 10000] == (2050.0, 105.0, pytest.approx(2050 / 105), 20.0, pytest.approx(1000 * (2050 / 105 - 10)))
    assert {found["sell", a] for a in (100, 1000, 10000)} == {(8.0, 1.0, 8.0, 8.0, 0.0)}
    assert len(found) == 6


def test_trades_meet_the_quote_of_their_time(spark):
    def at(seconds):
        return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)

    changes = spark.createDataFrame(
        [("A-B", 1, at(10), 9.0, 11.0, 10.0, 2.0), ("A-B", 3, at(20), 10.0, 12.0, 11.0, 2.0), ("A-B", 2, at(21), 1.0, 2.0, 1.5, 1.0)],
        "product_id string, seq long, ingested_at timestamp_ntz, nbb_price double, nbo_price double, nbbo_midpoint double, nbbo_spread double",
    )
    trades = spark.createDataFrame(
        [
            (1, "A-B", "buy", "11", "1", at(9)),  # before the first quote
            (2, "A-B", "buy", "11.5", "1", at(10)),  # in the quote's own microsecond
            (3, "A-B", "sell", "10", "1", at(500)),  # minutes later; seq 3 beats seq 2, which came in after it
            (3, "A-B", "sell", "10", "1", at(500)),
            (4, "A-B", "BUY", "10", "1", at(30)),
            (5, "A-B", "buy", "abc", "1", at(30)),
            (6, "A-B", "buy", "10", None, at(30)),
            (7, "C-D", "buy", "10", "1", at(30)),
        ],
        "trade_id long, product_id string, side string, price string, size string, traded_at timestamp_ntz",
    )
    classified = costs.classify_trades(trades)
    reasons = {r.trade_id: r.reason for r in classified.collect() if r.reason}
    assert reasons == {4: "bad_side", 5: "bad_price", 6: "bad_size"}
    rows = costs.trade_spreads(classified, changes).collect()
    found = {r.trade_id: (r.nbb_price, r.effective_spread, r.outside_quote) for r in rows}
    assert len(rows) == 4
    assert found == {1: (None, None, None), 2: (9.0, 3.0, True), 3: (10.0, 2.0, False), 7: (None, None, None)}
