"""Connected components of a link table, computed as joins and aggregations.

Large-star and small-star steps alternate: every node first points its larger
neighbours, then its smaller ones, at the smallest node it knows. The edge set
never grows and becomes a forest of stars, one per component, after about
log(n) rounds. A hub's edges are only aggregated or joined, so Spark can split
them over tasks; nothing but a checksum per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import write_shared


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_lowest_neighbour(both), "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` has a > b throughout."""
    lows = _lowest_neighbour(edges)
    moved = edges.join(lows, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"),
                                                                         F.col("low").alias("b"))
    return moved.unionByName(lows.select("a", F.col("low").alias("b"))).distinct()


def _checksum(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that occurs in a link between two different nodes.

    ``links`` holds two BIGINT columns in any order of ends, with repeats and
    self-links allowed. ``component`` is the smallest node that can be reached.
    Nodes without a link to another node have no row.
    """
    x, y = links.columns
    edges = links.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()
    edges = write_shared(edges, spark, "links")
    before = _checksum(edges)
    while before[0]:
        edges = write_shared(_small_star(_large_star(edges)), spark, "links")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
