"""Streaming jobs agree with their batch forms on every on-time row.

A table replayed as a file stream arrives in one micro-batch, so nothing is
late; rows are released as the watermark passes them.  The only rows a
stream may not have emitted when its input ends are those within the last
watermark delay (and windows still open), so each comparison allows
differences only there.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from larkspur.plans import ads, behavior, logins, orders
from larkspur.sources.tables import read_table
from larkspur.streaming import behavior as behavior_stream
from larkspur.streaming import patterns


def _minus(a, b):
    """Rows of ``a`` not matched one for one by rows of ``b`` (a multiset
    difference), compared on ``a``'s columns."""
    left = Counter(a.collect())
    right = Counter(b.select(*a.columns).collect())
    return list((left - right).elements())


def _max_epoch(spark, tables, table, col="epoch_s"):
    return read_table(spark, tables, table).agg(F.max(col)).first()[0]


def _only_tail(missing, time_of, limit):
    """Every row of ``missing`` has a time (epoch seconds, given by
    ``time_of``) at or after ``limit``."""
    early = [r for r in missing if time_of(r) < limit]
    assert not early, early[:5]


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_login_pairs_stream_equals_batch(spark, tables):
    got = patterns.run_login_fail_pairs_stream(spark, tables)
    want = logins.run_login_fail_pairs(spark, tables)
    assert _minus(got, want) == []
    end = _max_epoch(spark, tables, "login_events")
    _only_tail(_minus(want, got), lambda r: r["last_fail_ts"].timestamp(), end - 3)


def test_login_bursts_stream_equals_batch(spark, tables):
    got = patterns.run_login_fail_bursts_stream(spark, tables)
    want = logins.run_login_fail_bursts(spark, tables)
    assert _minus(got, want) == []
    end = _max_epoch(spark, tables, "login_events")
    _only_tail(_minus(want, got), lambda r: r["first_fail_ts"].timestamp(), end - 4)


def test_order_timeouts_stream_equals_batch(spark, tables):
    cols = ["order_id", "create_seq", "status"]
    got = patterns.run_order_timeouts_stream(spark, tables).select(*cols)
    outcomes = orders.run_order_outcomes(spark, tables).select(
        *cols, F.unix_seconds("create_ts").alias("t"))
    assert _minus(got, outcomes) == []
    end = _max_epoch(spark, tables, "order_events")
    times = {(r[0], r[1]): r[3] for r in outcomes.collect()}
    _only_tail(_minus(outcomes.select(*cols), got), lambda r: times[(r[0], r[1])],
               end - 900 - 1)


def test_click_cap_stream_equals_batch(spark, tables):
    cols = ["seq", "click_no", "status"]
    got = patterns.run_ad_click_cap_stream(spark, tables)
    tags = ads.run_ad_click_cap_tags(spark, tables).where(F.col("status").isin("pass", "warn"))
    assert _minus(got.select(*cols), tags) == []
    end = _max_epoch(spark, tables, "ad_clicks")
    _only_tail(_minus(tags.select(*cols, "epoch_s"), got.select(*cols, "epoch_s")),
               lambda r: r["epoch_s"], end - 1)


def test_page_views_stream_equals_batch(spark, tables):
    got = behavior_stream.run_page_views_stream(spark, tables)
    want = behavior.run_page_views_hourly(spark, tables)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_unique_visitors_stream_equals_batch(spark, tables):
    got = behavior_stream.run_unique_visitors_stream(spark, tables)
    want = behavior.run_unique_visitors_hourly(spark, tables)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_hot_items_stream_within_batch(spark, tables):
    got = behavior_stream.run_hot_items_stream(spark, tables)
    want = behavior.run_hot_items(spark, tables)
    assert _minus(got, want) == []
    end = _max_epoch(spark, tables, "user_behavior")
    _only_tail(_minus(want, got), lambda r: r["window_end"].timestamp(), end)


def test_window_visitor_table_equals_bitmap_job(spark, tables):
    got = behavior_stream.run_upsert_uv_window_counts(spark, tables)
    want = behavior.run_unique_visitors_bitmap(spark, tables)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_running_visitor_updates_end_at_final_count(spark, tables):
    updates = behavior_stream.run_running_unique_visitors_stream(spark, tables)
    last = updates.groupBy("window_end").agg(F.max("uv").alias("uv"))
    want = behavior.run_unique_visitors_bitmap(spark, tables)
    assert sorted(last.collect()) == sorted(want.select("window_end", "uv").collect())
