"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge ``a``, ``b``.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the smallest node that it knows. Every step finds that node with an aggregate that combines before the
    shuffle, and writes it down first, so that Spark can split the join of a node with very many neighbours.
    The edges are written after each round, which keeps plans short and survives lost executors.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    before = None
    while before != (now := _digest(edges)):
        before = now
        if not now[0]:
            break
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.where("a != b").distinct(), "edges")
        small = _toward_least(large)
        edges = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _toward_least(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of ``a`` and its neighbours."""
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")),
                        "least_neighbours")
    return edges.join(least, "a")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
