"""Top-of-book history equals a brute-force statement of it, however it is cut."""

from __future__ import annotations

import pytest

from ladderflow.operators import history
from ladderflow.plans import reference_sql as ref
from ladderflow.sources.tables import read_input

from .compare import assert_same_rows


@pytest.mark.parametrize("per_range", [history.DEFAULT_EVENTS_PER_RANGE, 40])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quote_changes_match_brute_force(spark, request, folder, per_range):
    data_dir = request.getfixturevalue(folder)
    df = history.quote_changes(read_input(spark, data_dir, "level_log"), per_range=per_range)
    assert assert_same_rows(df, ref.QUOTE_CHANGES_SQL, data_dir) > 0


def test_quote_changes_on_a_log_built_from_frames(spark, sf001):
    """Log positions from flattened frames are large (frame_seq * 2**24)."""
    from ladderflow.operators import feed

    frames, markets = read_input(spark, sf001, "feed_frames"), read_input(spark, sf001, "markets")
    log = feed.encode_value(feed.normalize_frames(frames, markets))
    changes = history.quote_changes(log)
    assert changes.count() > 0
    assert changes.agg({"seq": "max"}).first()[0] > 2**40
