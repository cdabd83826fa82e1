"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Tie every node to the smallest node among itself and its neighbours' ends."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) the smallest node it is connected with: node, component.

    Alternates two steps until nothing changes: larger neighbours of a node move to its
    smallest neighbour, then so do the smaller ones. Each round is stored, and the number of
    rounds grows with the logarithm of the graph's size, also for long chains.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _stars(large)
        edges = materialize(small.select("b", "least").where("b != least").toDF("a", "b").union(small.select("a", "least").toDF("a", "b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
        state = now
