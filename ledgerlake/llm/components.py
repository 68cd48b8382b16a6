"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, for every node other than the roots.

    ``edges`` has columns ``a`` and ``b``. Each round links all neighbours of a
    node to the smallest of them, first the larger neighbours and then the
    smaller ones, until every node hangs on its root. A node of any degree is
    handled by aggregates and joins, never as one group. Edges with a null or
    from a node to itself are ignored.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    known = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # The larger neighbours of a node move to the smallest in its neighbourhood.
        edges = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        # So do its smaller neighbours, and the node itself.
        edges = stored(edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
                       .union(lowest.select("a", "low")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = now
