"""Connected components of an edge table, as joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Each round links every node to the smallest node around it, first among
    larger neighbours and then among smaller ones, until every edge points at
    its component's smallest node.  Neighbours are never gathered in one row:
    minima combine before the shuffle, and adaptive execution splits a hot node's join.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.where("a != b").distinct(), "edges")
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upward = pairs.select(F.col("b").alias("a"), F.col("a").alias("far"))
        spread = upward.join(least, "a").select(F.col("far").alias("a"), F.col("low").alias("b"))
        spread = spread.union(least.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = spread.groupBy("a").agg(F.min("b").alias("low"))
        settled = spread.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        settled = settled.where("a != b").union(lowest.select("a", F.col("low").alias("b")))
        following = stored(settled.distinct(), "edges")
        tops = following.select(F.col("b").alias("a")).distinct()
        if following.join(tops, "a", "left_semi").isEmpty():
            if following.groupBy("a").count().where("count > 1").isEmpty():
                roots = following.select(F.col("b").alias("node"), F.col("b").alias("component"))
                return following.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                    roots.distinct()
                )
        pairs = following
