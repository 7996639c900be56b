"""Event sequences on small made-up rows whose answers are written out."""

import random

from pyspark.sql import functions as F

from larkspur.plans import accounts, logins, orders

LOGINS = "seq long, user_id long, ip string, event_type string, epoch_s long"
ORDERS = "seq long, order_id long, event_type string, tx_id string, epoch_s long"


def test_three_quick_failures_are_two_pairs_also_across_time_slices(spark):
    for start in (0, 299, 3599):
        rows = [(k + 1, 7, "a", "fail", start + t) for k, t in enumerate((0, 1, 2, 4))]
        pairs = logins.login_fail_pairs(spark.createDataFrame(rows + rows[:2], LOGINS))
        assert sorted((p.first_seq, p.last_seq) for p in pairs.collect()) == [(1, 2), (2, 3)]


def test_any_event_between_two_failures_parts_them(spark):
    rows = [(1, 7, "a", "fail", 10), (2, 7, "a", None, 10), (3, 7, "a", "fail", 11)]
    assert logins.login_fail_pairs(spark.createDataFrame(rows, LOGINS)).count() == 0


def test_payment_is_in_time_before_fifteen_minutes(spark):
    rows = [(1, 1, "create", None, 100), (2, 1, "pay", "x", 999), (3, 2, "create", None, 100),
            (4, 2, "pay", "y", 1000), (5, 3, "create", None, 100), (6, 4, "create", None, 0), (7, 4, "pay", "z", 90000)]
    got = orders.order_outcomes(spark.createDataFrame(rows + rows, ORDERS)).collect()
    assert sorted((o.order_id, o.status, o.latency_s) for o in got if o.latency_s) == \
        [(1, "paid", 899), (2, "timeout", 900), (4, "timeout", 90000)]
    assert [(o.order_id, o.status) for o in got if o.latency_s is None] == [(3, "timeout")]


def test_events_are_read_and_shuffled_once_for_pairs(spark, sf0001):
    plan = logins.run_login_fail_pairs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_takeover_needs_failures_at_most_a_minute_old(spark):
    rows = [(1, 7, "home", "success", 0), (2, 7, "x", "fail", 3590), (3, 7, None, "fail", 3600),
            (4, 7, "x", "success", 3650), (5, 7, "home", "success", 3650), (6, 8, "x", "fail", 3589),
            (7, 8, "x", "fail", 3600), (8, 8, "x", "success", 3650)]
    alerts = accounts.account_takeover_alerts(spark.createDataFrame(rows + rows, LOGINS)).collect()
    assert [(a.seq, a.fails, a.known_addresses) for a in alerts] == [(4, 2, 1)]


def test_receipts_match_within_five_seconds_either_way(spark):
    schema = "seq long, tx_id string, epoch_s long"
    payments = spark.createDataFrame([(1, "a", 3599), (2, "b", 3600), (3, "", 5), (4, None, 5), (5, "c", 100)], schema)
    receipts = spark.createDataFrame([(1, "a", 3604), (2, "b", 3595), (3, "", 5), (5, "c", 106)], schema)
    got = orders.reconcile_payments(payments, receipts).where(F.col("status") == "matched")
    assert sorted((r.side, r.seq) for r in got.collect()) == \
        [("payment", 1), ("payment", 2), ("receipt", 1), ("receipt", 2)]


def test_account_failing_every_second_of_a_day(spark):
    rows = spark.range(86400).selectExpr("id as seq", "7L as user_id", "'a' as ip", "'fail' as event_type", "id as epoch_s")
    bursts = logins.login_fail_bursts(rows.union(rows.where("seq < 9"))).collect()
    assert sorted((b.first_seq, b.fails) for b in bursts) == [(t, 3) for t in range(0, 86400, 3)]


def test_bursts_equal_a_walk_over_the_events(spark):
    chance = random.Random(5)
    rows = [(seq, seq % 3, "a", chance.choice(["fail"] * 6 + ["success", None]), chance.randrange(590, 1200))
            for seq in range(1500)]
    want = []
    for user in range(3):
        first, fails = None, 0
        events = sorted((time, seq, kind == "fail") for seq, u, _, kind, time in rows if u == user)
        for time, seq, failed in [*events, (10 ** 6, 0, False)]:
            if first and time > first[0] + 2:
                want += [(user, first[1], fails)] if fails >= 2 else []
                first = None
            if not failed:
                first = None
            elif first:
                fails += 1
            else:
                first, fails = (time, seq), 1
    got = logins.login_fail_bursts(spark.createDataFrame(rows, LOGINS)).collect()
    assert sorted((b.user_id, b.first_seq, b.fails) for b in got) == sorted(want) and len(want) > 50
