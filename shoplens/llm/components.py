"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with its component's smallest node.

    Returns ``node, component`` for nodes that have a link to another node.
    Alternates the two star steps of Kiveris et al. (2014): each node hands its
    larger, then its smaller neighbours the smallest node it knows.  A node's
    smallest neighbour comes from a grouped minimum, so no task gathers the
    neighbours of a popular node.  Each round is written out before the next,
    and rounds end when a round changes nothing.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b != low").select("b", "low")
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low")).distinct(), "links"
        )
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
