"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): rows (node, component), where a
    component is named for its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, onto its smallest
    neighbour, until only stars are left; rounds grow with the logarithm of the longest path.
    A node's neighbourhood is only ever reduced to its minimum and joined back, so a hub with
    many edges is not gathered anywhere. Rounds end in tables on shared storage.
    """
    def found(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    now, before = found(pairs), None
    while now != before:
        # Every larger neighbour of a node moves to the smallest node around it.
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then a node and its smaller neighbours move to the smallest of those.
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = stored(small.union(root).distinct(), "components")
        now, before = found(pairs), now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
