"""Every batch job equals its reference SQL on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from ladderflow.plans import jobs
from ladderflow.plans import reference_sql as ref

from .compare import assert_same_rows

CASES = {
    "latest_by_key": ref.LATEST_BY_KEY_SQL,
    "decode_levels": ref.DECODE_LEVELS_SQL,
    "reject_bad_messages": ref.REJECT_BAD_MESSAGES_SQL,
    "order_book": ref.ORDER_BOOK_SQL,
    "best_levels": ref.BEST_LEVELS_SQL,
    "quotes": ref.QUOTES_SQL,
    "build_models": ref.BUILD_MODELS_SQL,
    "quote_lookup": ref.QUOTE_LOOKUP_SQL,
    "check_accepted_values": ref.CHECK_ACCEPTED_VALUES_SQL,
    "check_unique": ref.CHECK_UNIQUE_SQL,
    "store_failures": ref.STORE_FAILURES_SQL,
    "depth_band": ref.DEPTH_BAND_SQL,
    "depth_curve": ref.DEPTH_CURVE_SQL,
    "price_bins": ref.PRICE_BINS_SQL,
    "binned_depth": ref.BINNED_DEPTH_SQL,
    "depth_by_offset": ref.DEPTH_BY_OFFSET_SQL,
    "market_view": ref.MARKET_VIEW_SQL,
    "request_views": ref.REQUEST_VIEWS_SQL,
    "parse_frames": ref.PARSE_FRAMES_SQL,
    "route_frames": ref.ROUTE_FRAMES_SQL,
    "select_products": ref.SELECT_PRODUCTS_SQL,
    "explode_snapshot": ref.EXPLODE_SNAPSHOT_SQL,
    "explode_update": ref.EXPLODE_UPDATE_SQL,
    "reject_bad_frames": ref.REJECT_BAD_FRAMES_SQL,
    "normalize_frames": ref.NORMALIZE_FRAMES_SQL,
    "log_scan": ref.LOG_SCAN_SQL,
    "log_sink": ref.LOG_SINK_SQL,
    "compact_log": ref.COMPACT_LOG_SQL,
    "crossed_books": ref.CROSSED_BOOKS_SQL,
    "depth_imbalance": ref.DEPTH_IMBALANCE_SQL,
    "stale_levels": ref.STALE_LEVELS_SQL,
    "display_ladder": ref.DISPLAY_LADDER_SQL,
    "spread_history": ref.SPREAD_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    n = assert_same_rows(df, CASES[name], data_dir)
    if name in ("order_book", "quotes", "depth_curve", "binned_depth", "latest_by_key", "normalize_frames"):
        assert n > 0
