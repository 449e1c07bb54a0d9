"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.joins import sized_broadcast
from cinerank.session import materialize


def _least(edges: DataFrame, node: str) -> DataFrame:
    """(node, root): the smallest smaller neighbour of every node that has one.

    Written, so that the join with it can split the partition of a node with very many links.
    """
    return sized_broadcast(materialize(edges.groupBy(F.col("a").alias(node)).agg(F.min("b").alias("root")), "least"))


def _star(edges: DataFrame) -> DataFrame:
    """One round over edges from larger to smaller nodes (a > b).

    First every node links its larger neighbours to the smallest node it
    knows, then every node links its smaller neighbours and itself to the
    smallest of them.  Both steps keep what is connected connected.
    """
    large = edges.join(_least(edges, "b"), "b", "left").select("a", F.coalesce("root", "b").alias("b")).distinct()
    large = materialize(large, "large")
    least = _least(large, "a")
    small = large.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return small.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); the component is its smallest node.

    Each round is a grouped minimum and a join, so a node with very many
    links is pre-aggregated and its join partition can be split.  Rounds
    are written tables; the number of rounds grows with the logarithm of the
    longest path.  Self links and nulls carry no information and are left out.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    while not edges.isEmpty():
        # Done when every node hangs from one root and no root hangs from another.
        twice = edges.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").select("a")
        chained = edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if twice.unionByName(chained).isEmpty():
            break
        edges = materialize(_star(edges), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
