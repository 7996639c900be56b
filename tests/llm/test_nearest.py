"""Nearest neighbours against a search of all vectors."""

import numpy as np
import pytest

from larkspur.llm import nearest

NAN, INF = float("nan"), float("inf")


def brute(rows, queries, k=10):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    for q in queries:
        if q in good:
            near = sorted((float(np.sqrt(((v - good[q]) ** 2).sum())), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            for rank, (score, i) in enumerate(near[:k], 1):
                yield q, rank, i, score


def test_exact_at_factor_one(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 6)).round(1))]
    rows += [(i, [1.0] * 6) for i in range(3000, 3600)] + [(4000, None), (4001, [0.0] * 6), (4002, [NAN] * 6), (4003, [INF, 1.0]),
                                                           (4004, [1.0, None]), (4005, []), (4006, [1.0, 2.0]), (4008, [1.0, 3.0])]
    vectors = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 50 = 0 or vec_id >= 4000")
    got = sorted(map(tuple, nearest.nearest(vectors, asked, factor=1.0, shard_rows=700, query_rows=40).collect()))
    want = sorted(brute(rows, [i for i, _ in rows if i % 50 == 0 or i >= 4000]))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(none, none).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recall_of_the_embeddings_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    want = {w[:3:2] for w in brute(rows, sorted({i for i, _ in rows if i % 100 == 0}))}
    got = {(r.query_id, r.vec_id) for r in nearest.run_nearest_vectors(spark, tables).collect()}
    assert len(want & got) >= 0.9 * len(want) and len(got) == len(want)
