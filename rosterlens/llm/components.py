"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    pairs = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = pairs.join(lowest, "a")
    if larger:
        return met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    moved = met.select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("link"))
    return moved.select(F.col("link.b").alias("a"), F.col("link.low").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    ``links`` has columns ``a`` and ``b``; direction, repeats, self-links and nulls do not matter.
    The star operations shrink every component to a star around its smallest node in a number of
    rounds that grows with the logarithm of the size, each of them an aggregate and a join over
    the links. A node with very many links is one partial row per task in the aggregate, and a
    join key whose partition Spark can split.
    """
    links = links.where("a != b").select("a", "b")
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        # Done when every node has one link, to a node that has none of its own.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("n")).union(links.select("b", F.lit(0)).distinct())
        if ends.groupBy("node").agg(F.sum("n").alias("n"), F.count("*").alias("sides")).where("sides > 1").isEmpty():
            break
    lows = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        lows.select("node", F.col("node").alias("component"))
    )
