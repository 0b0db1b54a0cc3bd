"""Streams equal their batch twins at every cut, after restarts and on replays."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ladderflow.operators import book as book_ops
from ladderflow.operators import depth as depth_ops
from ladderflow.operators import feed as feed_ops
from ladderflow.operators import quotes as quote_ops
from ladderflow.operators import quality, report
from ladderflow.schemas import LEVEL_LOG
from ladderflow.sources.tables import read_input
from ladderflow.streaming.book import LEVELS, BookMaintainer
from ladderflow.streaming.jobs import run_book_stream, run_frame_stream, stream_quotes, upsert_state
from ladderflow.streaming.market_tables import MarketTables

from .test_hand_worked import hand_log, log_rows, message


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def split_table(source: str, column: str, parts: int, folder: str) -> None:
    """Write ``source`` as ``parts`` files cut at quantiles of ``column``."""
    table = pq.read_table(source)
    values = sorted(set(table.column(column).to_pylist()))
    cuts = [values[len(values) * i // parts] for i in range(1, parts)]
    bounds = [None, *cuts, None]
    for i in range(parts):
        mask = pa.array([True] * table.num_rows)
        if bounds[i] is not None:
            mask = pc.and_(mask, pc.greater_equal(table.column(column), bounds[i]))
        if bounds[i + 1] is not None:
            mask = pc.and_(mask, pc.less(table.column(column), bounds[i + 1]))
        pq.write_table(table.filter(mask), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_book_stream_equals_batch_over_many_triggers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    split_log = tempfile.mkdtemp(prefix="ladderflow-split-log-")
    split_table(os.path.join(data_dir, "level_log.parquet"), "seq", 4, split_log)
    root = tempfile.mkdtemp(prefix="ladderflow-stream-")
    markets = read_input(spark, data_dir, "markets")
    outputs = ("changes", "checks", "best_levels", "quotes", "binned_depth", "market_view")
    maintainer = run_book_stream(spark, split_log, root, outputs, markets, files_per_trigger=1)
    log = read_input(spark, data_dir, "level_log")
    book = book_ops.order_book(log)
    quote = quote_ops.quotes(book)
    assert rows(maintainer.read("book")) == rows(book)
    assert rows(maintainer.read("quotes")) == rows(quote)
    assert rows(maintainer.read("best_levels")) == rows(quote_ops.best_levels(book))
    assert rows(maintainer.read("binned_depth")) == rows(depth_ops.binned_depth(book))
    assert rows(maintainer.read("market_view")) == rows(report.market_view(book, quote, markets))
    assert rows(maintainer.read("check_failures")) == rows(quality.label_failures(quality.book_checks(book)))
    last = rows(book_ops.latest_records(log).select("key", "seq", "value"))
    assert rows(upsert_state(spark, root)) == last
    # The changes that were emitted lead to the same state.
    assert rows(book_ops.latest_records(maintainer.read("upsert_changes")).select("key", "seq", "value")) == last


def _write_log(folder, name, entries):
    table = pa.Table.from_pylist(
        [dict(zip(LEVEL_LOG.fieldNames(), r)) for r in log_rows(entries)],
        schema=pa.schema(
            [
                ("seq", pa.int64()),
                ("key", pa.binary()),
                ("value", pa.binary()),
                ("topic", pa.string()),
                ("partition", pa.int32()),
                ("ingested_at", pa.timestamp("us")),
            ]
        ),
    )
    pq.write_table(table, os.path.join(folder, name))


def test_cuts_restarts_and_replay(spark):
    folder = tempfile.mkdtemp(prefix="ladderflow-cuts-")
    root = tempfile.mkdtemp(prefix="ladderflow-cuts-out-")
    entries = [(seq, bytes(key).decode(), value) for seq, key, value, *_ in hand_log()]

    def best_bid():
        maintainer = run_book_stream(spark, folder, root, ("quotes",))
        q = {r.product_id: r for r in maintainer.read("quotes").collect()}
        return q["AAA-USD"].nbb_price, q["AAA-USD"].nbb_last_updated_at_utc.second, maintainer

    def raw(seq_entries):
        return [(s, k, json.loads(v) if v else None) for s, k, v in seq_entries]

    _write_log(folder, "a.parquet", raw(entries[:8]))
    assert best_bid()[:2] == (100.0, 0)
    _write_log(folder, "b.parquet", raw(entries[8:9]))
    assert best_bid()[:2] == (100.25, 1)
    _write_log(folder, "c.parquet", raw(entries[9:10]))
    price, second, maintainer = best_bid()
    assert (price, second) == (100.0, 0)

    # Replaying a committed batch id leaves every table as it was.
    before = rows(maintainer.read("quotes"))
    fake = spark.createDataFrame(log_rows([(99, "AAA-USD-buy-100.00", None)]), LEVEL_LOG).select("key", "seq", "value")
    maintainer(fake, 0)
    assert rows(maintainer.read("quotes")) == before

    # The book of a market empties in a later trigger: its quote row goes.
    _write_log(folder, "d.parquet", [(100, "BBB-USD-buy-10.00", message("l2update", "BBB-USD", "buy", "10.00", "0", 9))])
    assert "BBB-USD" not in {r.product_id for r in run_book_stream(spark, folder, root, ("quotes",)).read("quotes").collect()}

    # A record arriving in a later trigger with a lower seq changes nothing.
    _write_log(folder, "e.parquet", [(50, "LATE-USD-buy-1", message("l2update", "LATE-USD", "buy", "1", "1", 9))])
    run_book_stream(spark, folder, root, ("quotes",))
    _write_log(folder, "f.parquet", [(40, "LATE-USD-buy-1", message("l2update", "LATE-USD", "buy", "1", "2", 9))])
    final = run_book_stream(spark, folder, root, ("quotes",)).read("book")
    assert final.filter(F.col("message_key") == "LATE-USD-buy-1").first().size == 1.0


def test_frame_stream_equals_batch_with_copies_across_triggers(spark, sf001):
    folder = tempfile.mkdtemp(prefix="ladderflow-split-frames-")
    split_table(os.path.join(sf001, "feed_frames.parquet"), "frame_seq", 3, folder)
    # A frame copied into a later file.
    first = pq.read_table(os.path.join(folder, "part-000.parquet")).slice(1, 2)
    pq.write_table(first, os.path.join(folder, "part-009.parquet"))
    markets = read_input(spark, sf001, "markets")
    root = tempfile.mkdtemp(prefix="ladderflow-frames-out-")
    normalizer = run_frame_stream(spark, folder, markets, root, files_per_trigger=1)
    frames = read_input(spark, sf001, "feed_frames")
    assert rows(normalizer.messages().select(*feed_ops.LOG_MESSAGE_COLUMNS)) == rows(feed_ops.normalize_frames(frames, markets))
    assert rows(normalizer.rejects()) == rows(feed_ops.reject_bad_frames(frames, markets))


class _Crash(RuntimeError):
    pass


def test_a_trigger_that_dies_midway_is_redone_on_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="ladderflow-crash-")
    split_table(os.path.join(sf001, "level_log.parquet"), "seq", 3, folder)
    root = tempfile.mkdtemp(prefix="ladderflow-crash-out-")
    real_replace = MarketTables.replace
    calls = {"n": 0}

    def dying_replace(self, table, rows, market, touched, batch_id):
        # Simulated failure: the second trigger dies after writing some of its tables, one of them with other rows.
        dies = batch_id == 1 and table == "book"
        real_replace(self, table, rows.limit(1) if dies else rows, market, touched, batch_id)
        if dies:
            calls["n"] += 1
            raise _Crash("simulated executor loss")

    MarketTables.replace = dying_replace
    try:
        with pytest.raises(Exception):
            run_book_stream(spark, folder, root, ("quotes",), files_per_trigger=1)
    finally:
        MarketTables.replace = real_replace
    assert calls["n"] == 1
    maintainer = run_book_stream(spark, folder, root, ("quotes",), files_per_trigger=1)
    book = book_ops.order_book(read_input(spark, sf001, "level_log"))
    assert rows(maintainer.read("book")) == rows(book)
    assert rows(maintainer.read("quotes")) == rows(quote_ops.quotes(book))


def test_streams_read_folders_and_survive_a_crash_between_commits(spark, sf001, monkeypatch):
    data_dir = tempfile.mkdtemp(prefix="ladderflow-folder-")
    os.mkdir(f"{data_dir}/level_log.parquet")
    split_table(os.path.join(sf001, "level_log.parquet"), "seq", 3, f"{data_dir}/level_log.parquet")
    expected = rows(quote_ops.quotes(book_ops.order_book(read_input(spark, data_dir, "level_log"))))
    handle = BookMaintainer.__call__

    def handle_and_die(self, changes, batch_id):
        handle(self, changes, batch_id)
        raise RuntimeError("lost after the tables were written")

    monkeypatch.setattr(BookMaintainer, "__call__", handle_and_die)
    with pytest.raises(Exception, match="lost after the tables"):
        stream_quotes(spark, data_dir)
    monkeypatch.setattr(BookMaintainer, "__call__", handle)
    assert rows(stream_quotes(spark, data_dir)) == expected


def test_a_new_checkpoint_over_filled_tables_is_refused(spark):
    folder, root = (tempfile.mkdtemp(prefix=f"ladderflow-{k}-") for k in ("log", "root"))
    spark.createDataFrame(hand_log(), LEVEL_LOG).coalesce(1).write.mode("append").parquet(folder)
    run_book_stream(spark, folder, root)
    os.rename(f"{root}/checkpoint", f"{root}/moved")
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        run_book_stream(spark, folder, root)


def test_a_trigger_reads_only_the_markets_it_touches(spark):
    folder, root = (tempfile.mkdtemp(prefix=f"ladderflow-{k}-") for k in ("log", "root"))
    spark.createDataFrame(hand_log(), LEVEL_LOG).coalesce(1).write.mode("append").parquet(folder)
    tables = run_book_stream(spark, folder, root).tables
    [group] = tables.groups_of(spark.createDataFrame([("AAA-USD",)], "id string"), "id")
    files = tables.read("book", LEVELS, [group]).inputFiles()
    assert files and all(f"group={group}/" in name for name in files)
    assert len(tables.read("book", LEVELS).inputFiles()) > len(files)
