"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsnap.llm.storage import stored


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.select("u", "v").union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Needs u > v in every row."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = (edges.join(least, "u").where("v <> least")
             .select(F.col("v").alias("u"), F.col("least").alias("v")))
    return moved.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``edges`` has columns u and v in any order; loops and repeated edges are
    allowed. Both steps keep components intact and end in one star around each
    smallest node. Minima are aggregated before they are joined back, so a node
    with very many neighbours isn't gathered anywhere.
    """
    edges = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u > v").distinct(), "edges")
    print_of = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == print_of or not seen[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        print_of = seen
        edges = stored(small_star(large_star(edges)), "edges")
