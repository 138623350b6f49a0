"""Connected components of an edge table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import checkpoint


def _point_to_least(edges: DataFrame) -> DataFrame:
    """For each node ``a``, connect its neighbours ``b`` to the least node among all of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _star_pass(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    large = _point_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    small = _point_to_least(large.filter("a != b").distinct())
    small = small.select("b", "m").union(small.select("a", "m")).toDF("a", "b")
    return small.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of edges ``(a, b)``: the least node it is connected to.

    Hubs are joined, never gathered, and the number of passes grows with the
    logarithm of the longest path.  Each pass is written to the checkpoint
    folder, so a lost executor repeats one pass at most.
    """
    edges = checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
        edges = checkpoint(_star_pass(edges))
