"""Repaired events: far-apart arrival numbers, long runs of reset clocks, and a second repair."""

from larkspur.plans import repair

COLUMNS = "seq long, user_id long, item_id long, category_id int, behavior string, epoch_s long"
BLOCK = repair.SEQ_BLOCK


def test_times_come_from_the_last_twenty_good_clocks(spark):
    # Made-up events: good clocks in blocks far apart, then more reset clocks than are looked back at.
    good = [(k * BLOCK, 1, 7, 5, "pv", 1_000_000 - k) for k in range(1, 31)]
    reset = [(31 * BLOCK + k, None, 7, None, " PV ", k) for k in range(40)]
    rows = [(0, 1, 8, None, "É", 9), *good, *reset, reset[0]]
    first = repair.repair_events(spark.createDataFrame(rows, COLUMNS))
    got = {r.seq: r for r in first.collect()}
    assert len(got) == first.count() == 71
    assert {got[r[0]].epoch_s for r in reset} == {1_000_000 - 11}
    assert tuple(got[31 * BLOCK])[1:] == (None, 7, 5, "pv", 1_000_000 - 11, True)
    assert tuple(got[0]) == (0, 1, 8, None, "É", 9, False)
    again = repair.repair_events(first.drop("repaired"))
    assert again.where("repaired").isEmpty() and sorted(r.seq for r in again.collect()) == sorted(got)


def test_no_events(spark):
    assert repair.repair_events(spark.createDataFrame([], COLUMNS)).collect() == []
