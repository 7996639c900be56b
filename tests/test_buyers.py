"""Predicted buyers: who gets a prediction, and how good it is on the day it is for."""

import pytest

from larkspur.plans import buyers
from larkspur.sources.tables import read_table

COLUMNS = "seq long, user_id long, behavior string, epoch_s long"
DAY = 86400


def area_under_curve(scores, outcomes):
    """The chance that a random buyer scores above a random other visitor, ties counting half."""
    ranks, pairs = {}, sorted(zip(scores, outcomes))
    for i, (score, _) in enumerate(pairs):
        ranks.setdefault(score, []).append(i + 1)
    n = sum(outcomes)
    total = sum(sum(ranks[s]) / len(ranks[s]) for s, bought in pairs if bought)
    return (total - n * (n + 1) / 2) / (n * (len(pairs) - n))


@pytest.mark.parametrize("folder", ["odd", "sf001", "sf01"])
def test_predictions_on_the_latest_day(spark, folder, request):
    folder = request.getfixturevalue(folder)
    events = {r.seq: r for r in read_table(spark, folder, "user_behavior").collect()
              if r.user_id is not None and r.epoch_s // DAY != 0}.values()
    last = max(r.epoch_s // DAY for r in events)
    before, bought = {}, set()
    for r in events:
        if r.epoch_s // DAY < last:
            before[r.user_id] = before.get(r.user_id, 0) + 1
        elif (r.behavior or "").strip(" ") == "buy":
            bought.add(r.user_id)
    got = {r.user_id: r.probability for r in buyers.run_predict_next_day_buyers(spark, folder).collect()}
    assert got.keys() == before.keys() and all(0 <= p <= 1 for p in got.values())
    outcomes = [int(u in bought) for u in got]
    if sum(outcomes) >= 100:
        share = sum(outcomes) / len(outcomes)
        error = sum((p - y) ** 2 for p, y in zip(got.values(), outcomes)) / len(outcomes)
        assert error <= 0.9 * share * (1 - share)
        assert area_under_curve(got.values(), outcomes) >= area_under_curve([before[u] for u in got], outcomes) - 0.01


def test_latest_day_changes_no_prediction(spark):
    # Made-up visits: visitors with an even number buy every day.
    rows = [(1000 * d + u, u, "buy" if u % 2 == 0 else "pv", d * DAY + u) for d in range(1, 6) for u in range(40)]
    rows += [(1, None, "buy", 9 * DAY), (2, 3, "buy", 5)]
    short = [r for r in rows if r[3] < 5 * DAY] + [(9999, 1, "buy", 5 * DAY)]
    full, cut = ({r.user_id: r.probability for r in buyers.predict_next_day_buyers(
        spark.createDataFrame(r, COLUMNS)).collect()} for r in (rows, short))
    assert full == pytest.approx(cut)
    assert min(full[u] for u in range(0, 40, 2)) > 0.8 > 0.2 > max(full[u] for u in range(1, 40, 2))


def test_short_histories(spark):
    one_day = [(1, 1, "buy", DAY), (2, 2, "pv", DAY)]
    assert buyers.predict_next_day_buyers(spark.createDataFrame([], COLUMNS)).collect() == []
    assert buyers.predict_next_day_buyers(spark.createDataFrame(one_day, COLUMNS)).collect() == []
    two_days = spark.createDataFrame(one_day + [(3, 3, "buy", 2 * DAY)], COLUMNS)
    assert {tuple(r) for r in buyers.predict_next_day_buyers(two_days).collect()} == {(1, 0.5), (2, 0.5)}
