"""Connected components of an edge table, as a distributed contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ngramkb.runtime import new_run_dir, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Nodes are 64-bit integers. Each pass contracts the graph towards stars
    (large-star, then small-star), which takes about log(nodes) passes for any
    shape, long chains included. Every pass is a written table, so a lost
    executor repeats one pass at most. No edges give no rows.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), f"{folder}/0")
    state = None
    for n in range(1, 200):
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        state = seen
        now = stored(_small_star(_large_star(now)), f"{folder}/{n}")
    raise RuntimeError("the components did not settle")
