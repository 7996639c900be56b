"""Gap sessions against a plain sort-and-scan in Python, on rows built here."""

import random

from larkspur.operators.sessions import gap_sessions


def _by_hand(rows, gap):
    by_key = {}
    for key, t, seq in rows:
        by_key.setdefault(key, []).append((t, seq))
    out = set()
    for key, evs in by_key.items():
        evs.sort()
        no, first, last, n = 0, None, None, 0
        for t, _ in evs:
            if last is None or t - last > gap:
                if last is not None:
                    out.add((key, no, first, last, n))
                no, first, n = no + 1, t, 0
            last, n = t, n + 1
        out.add((key, no, first, last, n))
    return out


def _rows():
    rows = [
        # A gap of exactly the limit stays in the session; one second more splits.
        ("a", 0, 1), ("a", 1800, 2), ("a", 3601, 3),
        # One session crossing several hour buckets, then an empty hour.
        ("b", 3500, 4), ("b", 3700, 5), ("b", 5000, 6), ("b", 6700, 7), ("b", 7300, 8),
        ("b", 14000, 9),
        # Equal times and a single event.
        ("c", 100, 10), ("c", 100, 11), ("d", 50, 12),
    ]
    rnd = random.Random(7)
    seq = 100
    # A hot key with most of the rows, over two days of sparse and dense activity.
    for _ in range(3000):
        seq += 1
        rows.append(("hot", rnd.choice([rnd.randrange(0, 172800), rnd.randrange(40000, 43000)]),
                     seq))
    return rows


def test_gap_sessions_match_a_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, epoch_s long, seq long")
    got = {tuple(r) for r in gap_sessions(df, ["k"], "epoch_s", "seq", 1800).collect()}
    assert got == _by_hand(rows, 1800)


def test_gap_sessions_small_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, epoch_s long, seq long")
    got = gap_sessions(df, ["k"], "epoch_s", "seq", 1800, bucket_seconds=600).collect()
    assert {tuple(r) for r in got} == _by_hand(rows, 1800)
