"""Sliding windows over tables that are large for one task."""

import pytest

from larkspur.operators import windows
from larkspur.plans import behavior
from larkspur.sources.tables import read_table


@pytest.mark.parametrize("job", [
    behavior.hot_items,
    behavior.hot_items_report,
    behavior.hot_users,
    behavior.mean_event_time_per_window,
])
def test_tasks_grow_in_number_not_in_size(spark, sf0001, monkeypatch, capsys, job):
    events = read_table(spark, sf0001, "user_behavior")
    want = sorted(job(events).collect())
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 300)
    got = job(events)
    got.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2
    assert sorted(got.collect()) == want


@pytest.mark.parametrize("job", [
    behavior.hot_items_report,
    behavior.hot_users,
    behavior.mean_event_time_per_window,
])
def test_tasks_are_not_merged_where_the_session_has_many_partitions(spark, sf0001, monkeypatch, capsys, job):
    events = read_table(spark, sf0001, "user_behavior")
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 300)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        job(events).explain()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2
