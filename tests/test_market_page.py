"""The page of one market against the jobs over all markets."""

from __future__ import annotations

from ladderflow.operators import book as book_ops
from ladderflow.operators import depth, quotes
from ladderflow.plans.market_page import market_page
from ladderflow.sources.tables import read_input

LEVEL = ["side", "level_rank", "price", "size", "cumulative_size"]


def test_page_equals_the_jobs_over_all_markets(spark, odd):
    first = market_page(spark, odd)
    market = first.first().product_id
    book = book_ops.order_book(read_input(spark, odd, "level_log")).cache()
    quote = quotes.quotes(book).cache()
    for wanted, bps in ((market, 10), (market, 590), ("", 100)):
        page = first if bps == 10 else spark.sql("SELECT * FROM market_page(:m, :bps)", args={"m": wanted, "bps": bps})
        curve = depth.depth_curve(book.where(book.product_id == wanted), quote, bps).select(*LEVEL)
        rows = page.collect()
        levels = sorted(tuple(r[c] for c in LEVEL) for r in rows if r.side)
        assert levels == sorted(map(tuple, curve.collect()))
        own = quotes.quote_for(quote, wanted).collect()
        assert {tuple(r)[2:8] for r in rows} == set(map(tuple, own)) and {r.bps_offset for r in rows} <= {bps}
    assert len(first.collect()) > 1


def test_unknown_markets_have_no_page_and_one_folder_is_read(spark, odd):
    page = spark.sql("SELECT * FROM market_page('eze-usd ', 10)")
    assert page.collect() == []
    assert "PartitionFilters: [(market" in page._jdf.queryExecution().toString()
