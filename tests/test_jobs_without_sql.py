"""Jobs with no SQL statement of their result, checked against brute force
in Python, exact counts or a repeated run."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larkspur.plans import behavior, logins, orders
from larkspur.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _one_per_seq(rows):
    return list({r["seq"]: r for r in rows}.values())


def _bursts_by_hand(rows, within_s=2, min_fails=2):
    by_user = defaultdict(list)
    for r in _one_per_seq(rows):
        if r["user_id"] is not None:
            by_user[r["user_id"]].append(r)
    out = set()
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r["epoch_s"], r["seq"]))
        burst = None
        for e in evs:
            fail = e["event_type"] == "fail"
            if burst is not None:
                if e["epoch_s"] <= burst[1] + within_s:
                    if fail:
                        burst[2] += 1
                    else:
                        burst = None
                    continue
                if burst[2] >= min_fails:
                    out.add((user, burst[0], burst[1], burst[2]))
                burst = None
            if fail:
                burst = [e["seq"], e["epoch_s"], 1]
        if burst is not None and burst[2] >= min_fails:
            out.add((user, burst[0], burst[1], burst[2]))
    return out


def test_login_bursts_match_brute_force(spark, tables):
    rows = [r.asDict() for r in read_table(spark, tables, "login_events").collect()]
    got = logins.run_login_fail_bursts(spark, tables).select(
        "user_id", "first_seq", F.unix_seconds("first_fail_ts"), "fails").collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _bursts_by_hand(rows)


def test_login_bursts_split_after_deadline(spark):
    # Made-up events: one user fails at seconds 0..4.
    rows = [(i + 1, 7, "1.1.1.1", "fail", 1_000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, "
                                     "event_type string, epoch_s long")
    got = logins.login_fail_bursts(df).select(
        "first_seq", F.unix_seconds("first_fail_ts"), "fails").collect()
    assert sorted(map(tuple, got)) == [(1, 1_000, 3), (4, 1_003, 2)]


def _latencies_by_hand(rows):
    by_order = defaultdict(list)
    for r in _one_per_seq(rows):
        by_order[r["order_id"]].append(r)
    per_day = defaultdict(list)
    for evs in by_order.values():
        evs.sort(key=lambda r: (r["epoch_s"], r["seq"]))
        for i, e in enumerate(evs):
            if e["event_type"] != "create":
                continue
            pay = next((p for p in evs[i + 1:] if p["event_type"] == "pay"), None)
            if pay is not None:
                per_day[e["epoch_s"] // 86400].append(pay["epoch_s"] - e["epoch_s"])
    return per_day


def test_latency_quantiles_within_rank_error(spark, tables):
    rows = [r.asDict() for r in read_table(spark, tables, "order_events").collect()]
    want = _latencies_by_hand(rows)
    got = orders.run_order_pay_latency_quantiles(spark, tables).select(
        F.unix_date("day").alias("day"), "matched", "p50", "p90", "p99").collect()
    assert {r["day"] for r in got} == set(want)
    for r in got:
        lat = sorted(want[r["day"]])
        n = len(lat)
        assert r["matched"] == n
        for q, v in ((50, r["p50"]), (90, r["p90"]), (99, r["p99"])):
            exact = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(lat) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9, (q, v, exact)


def test_hll_estimates_close_to_exact(spark, sf001):
    est = {r[0]: r[1] for r in behavior.run_hll_unique_visitors_hourly(spark, sf001).collect()}
    exact = {r["window_end"]: r["uv"]
             for r in behavior.run_unique_visitors_hourly(spark, sf001).collect()}
    assert set(est) == set(exact)
    errs = []
    for w, n in exact.items():
        err = abs(est[w] - n) / n
        assert err <= (0.02 if n <= 100 else 0.10), (w, est[w], n)
        errs.append(err)
    assert sum(errs) / len(errs) <= 0.03


def test_merge_adds_each_arrival_once(spark, tables):
    merged = behavior.run_merge_behavior_events(spark, tables)
    source = read_table(spark, tables, "user_behavior")
    assert merged.count() == source.select("seq").distinct().count()
    assert merged.select("seq").distinct().count() == merged.count()
    assert merged.exceptAll(source.select(*merged.columns)).count() == 0
