"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.rows import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: every node joins its neighbours to the smallest node it
    knows.  ``larger`` handles the neighbours above the node, else those below."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if larger:
        ends = ends.union(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = ends.join(least, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links to ``(node, component)``, where ``component`` is the
    smallest node reachable; only nodes with a link appear.

    Alternates large-star and small-star steps, which need a number of rounds
    that grows with the logarithm of the graph.  Each round is stored, and only
    a count and a checksum reach the Spark driver."""
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == now:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        links = stored(_star(_star(links, True), False), "links")
