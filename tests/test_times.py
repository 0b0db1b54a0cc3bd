"""Strict text forms, and times cut where the session's time zone has no such hour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ladderflow.functions.text import number
from ladderflow.functions.times import frame_time_is_valid, message_time, whole_minute, whole_second
from ladderflow.operators import book
from ladderflow.sources.tables import read_input


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_are_cut_across_a_clock_change(new_york):
    """At 2 o'clock on this day clocks in New York went on to 3."""
    at = [dt.datetime(2026, 3, 8, hour, 30, 7, 250_000) for hour in (1, 2, 3)] + [dt.datetime(1969, 12, 31, 23, 59, 59, 1)]
    rows = new_york.createDataFrame([(t,) for t in at], "t timestamp_ntz").select(whole_second(F.col("t")), whole_minute(F.col("t"))).collect()
    assert [r[0] for r in rows] == [t.replace(microsecond=0) for t in at]
    assert [r[1] for r in rows] == [t.replace(second=0, microsecond=0) for t in at]


def test_a_line_break_behind_a_value_spoils_it(spark):
    texts = ["1.5", "2026-03-02 10:00:00", "2026-03-02T10:00:00.123Z"]
    checks = [number(F.col("t")).isNotNull(), message_time(F.col("t")).isNotNull(), frame_time_is_valid(F.col("t"))]
    rows = spark.createDataFrame([(t + end,) for t in texts for end in ("", "\n")], "t string").select(*checks).collect()
    assert [sum(r) for r in rows] == [1, 0, 1, 0, 1, 0]


def test_the_last_of_repeated_fields_counts(spark, sf0001):
    read_input(spark, sf0001, "level_log")
    value = b'{"product_id":"A-B","side":"buy","price":"1","size":"2","size":"3"}'
    row = book.order_book(spark.createDataFrame([(1, b"A-B-buy-1", value)], "seq bigint, key binary, value binary")).first()
    assert (row.product_id, row.price, row.size) == ("A-B", 1.0, 3.0)
