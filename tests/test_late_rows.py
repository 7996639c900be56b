"""Late rows of open windows count, over folders of parts and several micro-batches."""

import pytest

from larkspur.functions.columns import floor_div
from larkspur.sources.tables import read_table_stream
from larkspur.streaming import behavior, patterns
from larkspur.streaming.sinks import run_until_done, start, state_on_disk

# Made-up times: the third row comes 60 s late and the last one closes all windows.
START = 1_772_409_600
TIMES = [100, 200, 140, 201, 202, 20_000]


def replay(spark, tmp_path, table, rows, schema, job, mode):
    folder = str(tmp_path / f"{table}.parquet")
    for row in rows:
        spark.createDataFrame([row, row], schema).coalesce(1).write.mode("append").parquet(folder)
    seen = []
    events = read_table_stream(spark, str(tmp_path), table, max_files_per_trigger=1)
    run_until_done(start(job(events), str(tmp_path / "checkpoint"), mode, sink=lambda batch, _: seen.extend(batch.collect())))
    return seen


VIEWS = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"


def test_page_views(spark, tmp_path):
    rows = [(i, i, 7, 1, "pv", START + t) for i, t in enumerate(TIMES)]
    seen = replay(spark, tmp_path, "user_behavior", rows, VIEWS, behavior.page_views_stream, "update")
    first = min(r.window_end for r in seen)
    assert max(r.pv for r in seen if r.window_end == first) == 5


def test_hot_items(spark, tmp_path):
    rows = [(i, i, 7, 1, "pv", START + t) for i, t in enumerate(TIMES)]
    seen = replay(spark, tmp_path, "user_behavior", rows, VIEWS, behavior.hot_items_window_counts, "append")
    assert sorted(r.cnt for r in seen) == [5] * 12


@pytest.mark.parametrize("job", [behavior.run_page_views_stream, behavior.run_running_unique_visitors_stream,
                                 behavior.run_hot_items_stream])
def test_runs_go_on_where_they_ended(spark, tmp_path, job):
    parts = [[(i, i, 7, 1, "pv", START + t) for i, t in enumerate(TIMES[:3])],
             [(i + 3, i + 3, 7, 1, "pv", START + t) for i, t in enumerate(TIMES[3:])]]
    results = []
    for part in parts:
        spark.createDataFrame(part, VIEWS).coalesce(1).write.mode("append").parquet(str(tmp_path / "user_behavior.parquet"))
        results.append(job(spark, str(tmp_path), folder=str(tmp_path / "state")).collect())
    count = lambda rows: max((r[-1] for r in rows), default=0)
    assert count(results[0]) in (0, 3) and count(results[1]) == 5
    again = job(spark, str(tmp_path), folder=str(tmp_path / "state")).collect()
    assert sorted(again) == sorted(results[1])


def test_order_timeouts_go_on_where_they_ended(spark, tmp_path):
    parts = [[(1, 1, "create", 0), (2, 2, "create", 0), (3, 3, "create", 100)],
             [(4, 1, "pay", 950), (5, 3, "pay", 951), (6, 9, "pay", 5000)], [(7, 9, "pay", 9000)]]
    for part in parts:
        rows = [(seq, order, kind, None, START + time) for seq, order, kind, time in part]
        events = spark.createDataFrame(rows, "seq long, order_id long, event_type string, tx_id string, epoch_s long")
        events.coalesce(1).write.mode("append").parquet(str(tmp_path / "order_events.parquet"))
        got = patterns.run_order_timeouts_stream(spark, str(tmp_path), folder=str(tmp_path / "state"))
    assert sorted((r.order_id, r.status, r.pay_seq) for r in got.collect()) == \
        [(1, "timeout", None), (2, "timeout", None), (3, "paid", 5)]


def test_division_is_exact_beyond_doubles(spark):
    n = 3 * (2 ** 53 + 1) + 2
    assert spark.createDataFrame([(n,), (-1,)], "n long").select(floor_div("n", 3)).collect() == [(n // 3,), (-1,)]


def test_login_patterns_over_micro_batches(spark, tmp_path):
    # Made-up logins of one account: disordered within the delay, one copy in a later batch, and the last row closes all.
    fails = [(1, 100), (3, 102), (2, 101), (3, 102), (4, 104), (5, 120), (7, 121), (6, 121), (9, 2000)]
    rows = [(seq, 1, "a", "success" if seq == 5 else "fail", START + t) for seq, t in fails]
    schema = "seq long, user_id long, ip string, event_type string, epoch_s long"
    with state_on_disk(spark):
        pairs = replay(spark, tmp_path / "pairs", "login_events", rows, schema, patterns.login_fail_pairs_stream, "append")
        bursts = replay(spark, tmp_path / "bursts", "login_events", rows, schema,
                        lambda logins: patterns.login_fail_bursts_stream(logins, "3 seconds"), "append")
    assert sorted((r.first_seq, r.last_seq) for r in pairs) == [(1, 2), (2, 3), (6, 7)]
    assert sorted((r.first_seq, r.fails) for r in bursts) == [(1, 3), (6, 2)]


def test_late_view_counts_for_windows_still_open(spark, tmp_path):
    # Made-up times: the third view comes when windows up to the time of the second have closed.
    for part in ([100, 700], [200, 20_000]):
        rows = [(START + t, 1, 7, 1, "pv", START + t) for t in part]
        spark.createDataFrame(rows, VIEWS).coalesce(1).write.mode("append").parquet(str(tmp_path / "user_behavior.parquet"))
        got = behavior.run_hot_items_stream(spark, str(tmp_path), folder=str(tmp_path / "state")).collect()
    assert [r.cnt for r in sorted(got)] == [1, 1] + [3] * 10 + [1, 1]
