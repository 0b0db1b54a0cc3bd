"""Plan shapes: no cartesian products, no Python in the book path, one JSON parse."""

from __future__ import annotations

import contextlib
import io
import re
import re

import pytest

from ladderflow.operators import book as book_ops
from ladderflow.operators import depth, history, report
from ladderflow.operators import quotes as quote_ops
from ladderflow.plans.views import register_views
from ladderflow.sources.tables import read_input


def plan_text(df) -> str:
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def frames(spark, sf001):
    log = read_input(spark, sf001, "level_log")
    book = book_ops.order_book(log)
    quote = quote_ops.quotes(book)
    markets = read_input(spark, sf001, "markets")
    requests = read_input(spark, sf001, "view_requests")
    return {
        "quotes": quote,
        "depth_curve": depth.depth_curve(book, quote),
        "binned_depth": depth.binned_depth(book),
        "depth_by_offset": depth.depth_by_offset(book, quote),
        "market_view": report.market_view(book, quote, markets),
        "request_views": report.request_views(requests, markets, book, quote),
        "quote_lookup": quote_ops.quote_lookup(requests, quote),
    }


@pytest.mark.parametrize(
    "name", ["quotes", "depth_curve", "binned_depth", "depth_by_offset", "market_view", "request_views", "quote_lookup"]
)
def test_no_cartesian_no_python_no_unpartitioned_window(frames, name):
    text = plan_text(frames[name])
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text, f"{name} plans {banned}"
    # A window spec whose first argument is already an ordering (or the
    # frame) has no partition columns and would run in a single task.
    specs = re.findall(r"windowspecdefinition\(([^,]+)", text)
    if name in ("depth_curve", "binned_depth", "depth_by_offset"):
        assert specs, f"{name} should plan a window"
    for spec in specs:
        assert not re.search(r" (ASC|DESC)\b|specifiedwindowframe", spec), f"{name} has an unpartitioned window"


def test_book_reads_three_columns_and_parses_once(spark, sf001):
    book = book_ops.order_book(read_input(spark, sf001, "level_log"))
    df = quote_ops.quotes(book)
    text = plan_text(df)
    assert "ReadSchema: struct<seq:bigint,key:binary,value:binary>" in text
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    final = out.getvalue().split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    parsing = [line for line in final.splitlines() if re.search(r"parse_?json\(", line, re.IGNORECASE)]
    assert len(parsing) == 1 and "Generate" in parsing[0]


def test_history_parses_each_record_once(spark, sf001):
    versions = history.level_versions(read_input(spark, sf001, "level_log"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        versions.explain()
    lines = out.getvalue().splitlines()
    assert len([line for line in lines if re.search(r"parse_?json\(", line, re.IGNORECASE)]) == 1
    # Each field is taken from the parsed value once, however many columns and checks use it.
    assert out.getvalue().count("$.price") == 1


def test_views_answer_sql(spark, sf001):
    names = register_views(spark, sf001, prefix="t_")
    assert "t_quotes" in names
    crossed = spark.sql("SELECT count(*) AS n FROM t_quotes WHERE nbbo_spread < 0").first().n
    direct = quote_ops.quotes(book_ops.order_book(read_input(spark, sf001, "level_log"))).filter("nbbo_spread < 0").count()
    assert crossed == direct


def test_single_market_helpers(spark, sf001):
    book = book_ops.order_book(read_input(spark, sf001, "level_log"))
    quote = quote_ops.quotes(book)
    one = quote_ops.quote_for(quote, "EZE-USD").collect()
    assert len(one) == 1
    assert quote_ops.quote_for(quote, "eze-usd").count() == 0
    levels = book_ops.book_for_product(book, "EZE-USD")
    assert levels.columns == ["product_id", "side", "price", "size"]
    assert levels.count() == book.filter("product_id = 'EZE-USD'").count()
    view = report.market_view(book, quote, read_input(spark, sf001, "markets"))
    assert report.display_columns(view, "buy").columns == ["Market", "Level", "Size", "Price", "Size Share"]
    assert report.display_columns(view, "sell").columns == ["Market", "Level", "Price", "Size", "Size Share"]
