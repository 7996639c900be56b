"""Removal effects against the chain solved once for each removed channel."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from larkspur.plans import removal_effects
from larkspur.sources.tables import read_table

COLUMNS = "seq long, user_id string, behavior string, channel string, epoch_ms long"


def solved_by_removal(events):
    by_user = defaultdict(list)
    for e in {e.seq: e for e in events}.values():
        if e.behavior == "PURCHASE" or e.behavior == "CLICK" and e.channel is not None:
            by_user[e.user_id].append((e.epoch_ms, e.seq, e.channel if e.behavior == "CLICK" else None))
    moves, touches, sold = Counter(), Counter(), 0
    for path in by_user.values():
        at = "<start>"
        for _, _, channel in sorted(path, key=lambda e: e[:2]):
            if channel is not None:
                moves[at, channel] += 1
                touches[channel] += 1
                at = channel
            elif at != "<start>":
                moves[at, "<sold>"] += 1
                sold += 1
                at = "<start>"
        if at != "<start>":
            moves[at, "<lost>"] += 1

    def sale(without=None):
        states = ["<start>", *sorted(touches)]
        chances = np.array([[moves[a, b] * (b != without) for b in [*states, "<sold>"]] for a in states], float)
        chances /= np.array([[sum(n for (a, _), n in moves.items() if a == s)] for s in states])
        return np.linalg.solve(np.eye(len(states)) - chances[:, :-1], chances[:, -1])[0]

    if not sold:
        return {c: (n, None, None) for c, n in touches.items()}
    effects = {c: 1 - sale(c) / sale() for c in touches}
    return {c: (touches[c], e, sold * e / sum(effects.values())) for c, e in effects.items()}


def check(events_frame):
    got = {r.channel: (r.touches, r.effect, r.credit)
           for r in removal_effects.channel_removal_effects(events_frame).collect()}
    expected = solved_by_removal(events_frame.collect())
    assert got.keys() == expected.keys()
    for channel, values in expected.items():
        assert got[channel] == (values if values[1] is None else pytest.approx(values, rel=1e-9)), channel
    return got


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_chain_without_each_channel(spark, folder, request):
    check(read_table(spark, request.getfixturevalue(folder), "app_marketing"))


def test_paths_far_apart_and_no_sale(spark):
    # Made-up clicks: a purchase days after the click, a repeated row, a path without a sale.
    rows = [(1, "a", "CLICK", "mail", 0), (2, "a", "CLICK", "mail", 0), (3, "a", "PURCHASE", "mail", 10**9),
            (3, "a", "PURCHASE", "mail", 10**9), (4, "a", "PURCHASE", None, 10**9), (5, "b", "CLICK", "web", 5),
            (6, "b", "CLICK", "mail", 6), (7, "c", "CLICK", None, 7), (8, "c", "click", "web", 8)]
    got = check(spark.createDataFrame(rows, COLUMNS))
    assert got["mail"][1:] == (1.0, pytest.approx(1 / (1 + got["web"][1])))
    assert check(spark.createDataFrame([r for r in rows if r[2] != "PURCHASE"], COLUMNS))["web"] == (1, None, None)
    assert check(spark.createDataFrame([], COLUMNS)) == {}
