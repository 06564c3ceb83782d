"""Connected components of a link table, computed with joins and sums so that no component meets in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").groupBy("a", "b").agg(F.lit(1).alias("one")).select("a", "b")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _distinct(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.unionByName(least.select("a", F.col("m").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id that occurs in ``links(a, b)``: the smallest id reachable from it.

    Alternates two star contractions until nothing changes, which takes a number of passes that
    grows with the logarithm of the longest chain. NULL ends and links of an id with itself are ignored.
    """
    edges = cut_lineage(_distinct(links.where("a is not null and b is not null")))
    before = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.groupBy("b").agg(F.lit(1).alias("one")).select(F.col("b").alias("id"), F.col("b").alias("component"))
    )
