"""Nearest neighbours with vantage-point trees.

Vectors are dealt into shards, and each shard builds a tree: a node splits
its vectors by their distance to one of them.  A query descends towards its
own side first.  It visits the other side only if that could hold something
nearer by the triangle inequality, relaxed by a factor: at 1 the search is
exact, below 1 it skips sides that are unlikely to.  The best of all shards
are merged.  Queries and vectors meet in blocks, so no task holds more than
one shard and one block of queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import read_corpus

#: Vectors in a leaf; comparing so many at once costs about as much as one step down the tree.
LEAF = 512


class Node(NamedTuple):
    """A leaf with ``rows``, or the vectors within ``radius`` of ``center`` and those beyond."""

    rows: np.ndarray | None
    center: np.ndarray | None = None
    radius: float = 0.0
    near: "Node | None" = None
    far: "Node | None" = None


def build(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over the given rows of ``vectors``; equal vectors stay in one leaf."""
    if len(rows) > LEAF:
        # The vector farthest from any one spreads the distances well.
        center = vectors[rows[distances(vectors[rows], vectors[rows[0]]).argmax()]]
        apart = distances(vectors[rows], center)
        radius = float(np.median(apart))
        within = apart <= radius
        if not within.all():
            return Node(None, center, radius, build(vectors, rows[within]), build(vectors, rows[~within]))
    return Node(rows)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
           factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest vectors found, ties to the smaller id; ``own`` takes no part."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    waiting = [(0.0, tree)]
    while waiting:
        bound, node = waiting.pop()
        if len(best) == k and bound > factor * best[-1]:
            continue
        if node.rows is None:
            gap = float(distances(node.center[None], query)[0]) - node.radius
            sides = [(max(bound, -gap), node.far), (max(bound, gap), node.near)]
            waiting += sides if gap <= 0 else sides[::-1]
            continue
        apart = distances(vectors[node.rows], query)
        closer = (ids[node.rows] != own) & (apart <= (best[-1] if len(best) == k else np.inf))
        if not closer.any():
            continue
        best_ids, best = np.append(best_ids, ids[node.rows[closer]]), np.append(best, apart[closer])
        order = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 0.5, shard_rows: int = 20_000,
            query_rows: int = 10_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest ``vectors`` of each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean
    distance in double precision.  A vector is no neighbour of a query with
    its own id.  Vectors that are null, all zero or hold a null or non-finite
    component take no part, and only vectors of the same length are compared.
    Of rows that repeat an id the smallest vector counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = lambda df: (df.where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull())
                        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("width")))
    shards, blocks = (df.count() // rows + 1 for df, rows in ((vectors, shard_rows), (queries, query_rows)))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    group = ["width", "shard", "block"]
    left = clean(vectors).select("*", deal(shards, 1).alias("shard"), every(blocks).alias("block")).groupBy(*group)
    right = clean(queries).select("*", deal(blocks, 2).alias("block"), every(shards).alias("shard")).groupBy(*group)

    def search_shard(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(asked):
            matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            data, ids = matrix(own), own["vec_id"].to_numpy()
            tree = build(data, np.arange(len(ids)))
            found = [(q, *search(tree, data, ids, v, q, k, factor)) for q, v in zip(asked["vec_id"].to_pylist(), matrix(asked))]
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, *_ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *[i for _, i, _ in found]])),
            "score": pa.array(np.concatenate([np.zeros(0), *[d for *_, d in found]]))})

    found = left.cogroup(right).applyInArrow(search_shard, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_corpus(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
