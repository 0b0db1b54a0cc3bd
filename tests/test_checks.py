"""Book checks counted while the book is written, and logs read without shuffling them.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest

from ladderflow.operators import book as book_ops
from ladderflow.operators import quality
from ladderflow.plans import jobs
from ladderflow.schemas import LEVEL_LOG
from ladderflow.sources.log import log_scan
from ladderflow.sources.tables import read_input
from ladderflow.streaming.jobs import run_book_stream

from .test_hand_worked import log_rows, message
from .test_plans import plan_text


def level(seq, price, market="AAA-USD", kind="l2update", size="1", **extra):
    return seq, f"{market}-buy-{price}", message(kind, market, "buy", price, size, seq, **extra)


CLEAN = [level(1, "5"), level(2, "6"), level(3, "7", "BBB-USD")]
# A level of another market claims the key of the first one; one has an unknown type.
FAULTY = [level(4, "8", "CCC-USD", message_key="AAA-USD-buy-5"), level(5, "9", kind="trade")]
MENDED = [level(6, "8", "CCC-USD"), level(7, "9")]
FAILURES = {
    (quality.UNIQUE_CHECK, "AAA-USD-buy-5", 2),
    (quality.ACCEPTED_VALUES_CHECK, "trade", 1),
}


@pytest.mark.parametrize("entries, failures", [(CLEAN, set()), (CLEAN + FAULTY, FAILURES)])
def test_failures_stored_with_the_book(spark, tmp_path, entries, failures):
    spark.createDataFrame(log_rows(entries), LEVEL_LOG).write.parquet(f"{tmp_path}/level_log.parquet")
    assert jobs.order_book(spark, str(tmp_path)).count() == len(entries)
    store = jobs.stored_tables(spark, str(tmp_path))
    stored = {name: store.read(f"failures_{name}") for name in (quality.UNIQUE_CHECK, quality.ACCEPTED_VALUES_CHECK)}
    assert {tuple(r) for r in quality.label_failures(stored).collect()} == failures


def test_failures_follow_the_stream(spark, tmp_path):
    log, root = f"{tmp_path}/log", f"{tmp_path}/out"
    # The claimed key comes last, in a trigger that doesn't touch the level claiming it.
    for entries, failures in ((FAULTY, {(quality.ACCEPTED_VALUES_CHECK, "trade", 1)}), (CLEAN, FAILURES), (MENDED, set())):
        spark.createDataFrame(log_rows(entries), LEVEL_LOG).coalesce(1).write.mode("append").parquet(log)
        maintainer = run_book_stream(spark, log, root, ("checks",))
        assert {tuple(r) for r in maintainer.read("check_failures").collect()} == failures


def test_bucketed_log_is_compacted_without_a_shuffle(spark, sf0001):
    jobs.log_sink(spark, sf0001)
    stored = jobs.stored_tables(spark, sf0001).read("level_log_by_key")
    latest = book_ops.latest_by_key(stored)
    assert "Exchange" not in plan_text(latest)
    expected = book_ops.latest_by_key(read_input(spark, sf0001, "level_log"))
    assert latest.exceptAll(expected).isEmpty() and expected.exceptAll(latest).isEmpty()


def test_only_copied_records_are_shuffled(spark, tmp_path):
    rows = log_rows(CLEAN + FAULTY + CLEAN[:2]) + [(None, b"k", None, "t", 0, None)] * 2
    spark.createDataFrame(rows, LEVEL_LOG).write.parquet(f"{tmp_path}/level_log.parquet")
    records = log_scan(read_input(spark, str(tmp_path), "level_log"))
    assert sorted((r.seq or 0) for r in records.collect()) == [0, 1, 2, 3, 4, 5]
    once = plan_text(records).split("LeftAnti")[0]
    assert "Exchange hashpartitioning" not in once
