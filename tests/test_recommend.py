"""Recommendations: what each visitor may get, and how good the choice is."""

from collections import defaultdict

import pytest

from larkspur.plans import recommend
from larkspur.sources.tables import read_table

COLUMNS = "seq long, user_id long, item_id long, behavior string, epoch_s long"


def learned_and_last_day(events):
    """Items of each visitor before the latest day, and on it."""
    events = [e for e in events if e.user_id is not None and e.item_id is not None
              and (e.behavior or "").strip(" ") in recommend.BEHAVIORS]
    last = max(e.epoch_s // 86400 for e in events)
    before, on = defaultdict(set), defaultdict(set)
    for e in events:
        (on if e.epoch_s // 86400 == last else before)[e.user_id].add(e.item_id)
    return before, on


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_only_new_items_and_enough_of_them(spark, folder, request):
    folder = request.getfixturevalue(folder)
    before, on = learned_and_last_day(read_table(spark, folder, "user_behavior").collect())
    items = set().union(*before.values())
    got = defaultdict(list)
    for r in sorted(recommend.run_recommend_items(spark, folder).collect(), key=lambda r: (r.user_id, r.rank)):
        got[r.user_id].append(r)
    for user, known in before.items():
        rows = got.pop(user, [])
        assert [r.rank for r in rows] == list(range(1, 1 + min(10, len(items - known))))
        chosen = [r.item_id for r in rows]
        assert len(set(chosen)) == len(chosen) and set(chosen) <= items - known
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        got_for = {r.item_id for r in rows}
        before[user] = (known, got_for)
    assert not got

    # Visitors who turn to a new item on the last day are reached about as often as with the most popular ones.
    visitors = defaultdict(int)
    for known, _ in before.values():
        for item in known:
            visitors[item] += 1
    popular = sorted(items, key=lambda i: (-visitors[i], i))
    judged = [(on[u] & (items - known), chosen, known) for u, (known, chosen) in before.items() if on[u] & (items - known)]
    hits = sum(bool(new & chosen) for new, chosen, _ in judged)
    simple = sum(bool(new & set([i for i in popular if i not in known][:10])) for new, _, known in judged)
    if len(judged) >= 500:
        assert hits >= 0.8 * simple


def test_learns_from_visitors_with_the_same_items(spark):
    # Made-up visits: visitors 0-39 look at items 1, 2 and 3 in a row, all others at 50 and one of their own.
    visits = [(u, i) for u in range(40) for i in (1, 2, 3)] + [(u, i) for u in range(100, 160) for i in (50, u)]
    visits += [(999, 1), (999, 2), (998, 50)]
    rows = [(n, u, i, " pv", 1000 + n) for n, (u, i) in enumerate(visits)] * 2
    rows += [(9000, 5, 77, "pv", 90_000), (9001, None, 78, "pv", 5), (9002, 5, 79, "PV", 5), (9003, 5, 80, None, 5)]
    got = recommend.recommend_items(spark.createDataFrame(rows, COLUMNS)).collect()
    first = {r.user_id: r.item_id for r in got if r.rank == 1}
    assert first[999] == 3 and first[998] == 1
    assert not {77, 78, 79, 80} & {r.item_id for r in got}


def test_no_events(spark):
    assert recommend.recommend_items(spark.createDataFrame([], COLUMNS)).collect() == []


def test_copies_of_an_event_are_one_step(spark):
    events = spark.createDataFrame([(1, 5, 10, 0), (1, 5, 10, 0), (2, 5, 20, 1), (2, 5, 20, 1), (3, 5, 30, 2)], "seq long, user_id long, item_id long, epoch_s long")
    assert sorted(map(tuple, recommend.seen_together(events, 1).collect())) == [(10, 20, 1), (20, 30, 1)]
