"""Written intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from switchyard.session import saved


FEW_EDGES = 200_000  # up to here one task joins them faster than they can be exchanged


def small_or_shuffled(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df`` as a broadcast join side if it has at most ``most`` (narrow) rows; else Spark shuffles it."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b) as rows (id, component), one per node with an edge.

    ``component`` is the smallest id that can be reached. Every pass links each
    node's larger, then its smaller neighbours to the smallest one it knows, so
    the number of passes grows with the logarithm of the longest path.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges, "edges")
    before = (edges.count(),)
    while True:
        if before[0] <= FEW_EDGES:
            edges = edges.coalesce(1)
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.union(low.select("a", "low")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
