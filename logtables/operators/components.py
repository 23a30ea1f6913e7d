"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then every node's smaller neighbours move to the smallest of them. Each
    step is an aggregation and a join on the node, and the number of rounds grows with the
    logarithm of the graph's width. Links to oneself and repeated links are harmless.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    )
    edges = stored(edges.distinct(), "links")
    seen = _state(edges)
    while True:
        edges = stored(_gather_smaller(_hand_over_larger(edges)), "links")
        now = _state(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        seen = now


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    larger = both.where("b > a").join(smallest, "a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _gather_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest).where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    """The number of links and an order-free digest of them, to see whether they still change."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
