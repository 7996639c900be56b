"""Connected components of a graph given as links between node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import keep, run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``.

    The component is the smallest node in it.  Each round hangs every node's
    larger neighbours, then its smaller ones, onto its smallest neighbour
    until only stars are left, which takes about the logarithm of the longest
    path.  Neighbours are never gathered into lists: a node with millions of
    links is a minimum and a join, both of which Spark can split.  Links with
    a null end are left out; a link from a node to itself makes a component
    of one.
    """
    folder = run_dir(links.sparkSession, "components")
    links = links.select("a", "b").dropna()
    nodes = keep(links.select("a").union(links.select("b")).distinct(), f"{folder}/nodes")
    links = keep(_downward(links), f"{folder}/links")
    before, step = None, 0
    while (state := _state(links)) != before:
        before, step = state, step + 1
        both = links.union(links.select("b", "a"))
        low = keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"{folder}/{step}/large")
        links = keep(_downward(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                               .union(both.where("b > a").join(low, "a").where("low < a").select("a", "low"))),
                     f"{folder}/{step}/larger")
        low = keep(links.groupBy("a").agg(F.min("b").alias("low")), f"{folder}/{step}/small")
        links = keep(_downward(links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                               .union(low.select("a", "low"))), f"{folder}/{step}/smaller")
    return (nodes.join(links, "a", "left")
            .select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component")))


def _downward(links: DataFrame) -> DataFrame:
    """The distinct links from the larger to the smaller node."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(links: DataFrame) -> tuple:
    """A checksum that tells whether a round changed any link."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
