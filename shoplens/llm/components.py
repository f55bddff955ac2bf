"""Connected components of an edge table, in a few joins over edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.lineage import saved


def _star(edges: DataFrame, *, large: bool) -> DataFrame:
    """Point the larger neighbours of each node (or itself and its smaller ones) at the least of them all."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    joined = edges.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of the edges (a, b), root being the least node it can reach.

    Alternates two star operations until the edges stay as they are, which takes about
    as many rounds as the logarithm of the longest path. Each round is checkpointed,
    so that a lost executor never sets the work back further than one round.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = saved(edges)
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        state = edges.agg(F.count("*"), digest).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        edges = _star(_star(edges, large=True).distinct(), large=False).distinct()
