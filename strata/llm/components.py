"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.paths import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns `node` and `component`, its smallest node.

    `links` has the columns `a` and `b`; direction and repeats do not matter.  Each round points
    every node's larger neighbours, then its smaller ones, to the smallest node it knows, until
    every node points straight at the smallest of its component; the number of rounds grows with
    the logarithm of the longest path.  All state stays in tables, and the smallest neighbour is
    found by partial aggregation, so a node with very many links is no obstacle.
    """
    # An edge always leads from its larger node `a` to its smaller one `b`.
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while not settled(edges):
        back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        lowest = edges.union(back).groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # A node keeps its own pointer to the smallest neighbour.
        large = (back.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.where("a <> m")))
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(large.join(small, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(small).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def settled(edges: DataFrame) -> bool:
    """Whether every node has at most one pointer and none is pointed at that has one itself."""
    roles = edges.select("a", F.lit(1).alias("pointers")).union(edges.select("b", F.lit(0)))
    return roles.groupBy("a").agg(F.sum("pointers").alias("pointers"), F.min("pointers").alias("least")).where(
        "pointers > 1 or pointers = 1 and least = 0").isEmpty()
