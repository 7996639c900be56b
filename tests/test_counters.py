"""Streams that revise stored results, over several runs and micro-batches."""

import os
from collections import Counter

import pytest

from larkspur import schemas
from larkspur.plans import ads
from larkspur.streaming import counters, filtered_clicks
from tests.compare import assert_same_rows, duckdb_result

DAY = 1_772_409_600


def test_late_and_repeated_events_in_later_runs(spark, tmp_path):
    # Made-up clicks: the second run repeats one of the first and brings one that is three days late.
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    click = lambda seq, time: (seq, 1, 1, "north", "a", DAY + time)
    runs = [[click(1, 10), click(1, 10), click(70_000, 300_000)], [], [click(1, 10), click(2, 20), click(70_001, 300_001), click(70_000, 300_000)]]
    for run, rows in enumerate(runs):
        for row in rows:
            spark.createDataFrame([row], schemas.AD_CLICKS).coalesce(1).write.mode("append").parquet(str(tmp_path / "ad_clicks.parquet"))
        got = counters.run_live_shop_counters(spark, str(tmp_path), str(tmp_path / "state"), files_per_batch=1 + run)
        assert sorted((r.window_end.timestamp() - DAY, r.ad_clicks, r.payments) for r in got.collect()) == \
            [(3600, [1, 1, 2][run], 0), (302_400, [1, 1, 2][run], 0)]


def test_repeated_micro_batch_changes_nothing(spark, tmp_path):
    events = spark.createDataFrame([("payments", 5, 0), ("payments", 40_000, 3600), ("ad_clicks", 5, 0)], "counter string, seq long, hour long")
    for batch in (0, 1, 1):
        counters.count_batch(events.where(f"{batch} = 0 or seq = 5").union(events.where("seq = 5").selectExpr("counter", f"seq + {batch}", "hour")),
                             batch, str(tmp_path))
    got = {r.window_end.timestamp(): (r.payments, r.ad_clicks) for r in spark.read.parquet(str(tmp_path / "hours")).collect()}
    assert got == {3600.0: (2, 2), 7200.0: (1, 0)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_counters_of_whole_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(counters.run_live_shop_counters(spark, tables), duckdb_result(tables, counters.COUNTERS_PER_HOUR))


def test_filtered_clicks_over_runs(spark, tmp_path):
    # Made-up clicks: a user clicks 105 times, is repeated, and others come an hour late.
    rows = [(i, 7, 1, "north", "a", DAY + 40 * i) for i in range(105)] + [(3, 7, 1, "north", "a", DAY + 120)]
    rows += [(200 + i, i, 2, ["north", None, "south"][i % 3], "a", DAY + 900 + i) for i in range(30)]
    for part in (rows[:50], rows[50:90], rows[90:]):
        spark.createDataFrame(part, schemas.AD_CLICKS).coalesce(1).write.mode("append").parquet(str(tmp_path / "ad_clicks.parquet"))
        got = filtered_clicks.run_ad_clicks_filtered_stream(spark, str(tmp_path), str(tmp_path / "state"))
    want = ads.ad_clicks_filtered(ads.ad_click_cap_tags(spark.createDataFrame(rows, schemas.AD_CLICKS)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    clicks = spark.read.parquet(str(tmp_path / "state" / "clicks"))
    assert Counter(r.status for r in clicks.collect()) == {"pass": 101 + 30, "warn": 1}
    assert os.path.isdir(tmp_path / "state" / "clicks" / "status=warn")


def test_filtered_clicks_of_the_whole_table(spark, odd):
    got = filtered_clicks.run_ad_clicks_filtered_stream(spark, odd)
    want = ads.run_ad_clicks_filtered(spark, odd)
    assert got.count() == want.count() > 0
