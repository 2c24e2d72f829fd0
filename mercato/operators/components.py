"""Connected components of a graph given as a table of links.

Each round re-links every node's larger neighbours to the smallest node it knows, then does
the same with its smaller ones, until every node hangs directly on the smallest node of its
component. Rounds grow with the logarithm of a component's size, not with the length of its
chains. Each round is an aggregation and a join, never a whole neighbourhood in one task, and
is written with `checkpoint()` to the shared folder named by `spark.checkpoint.dir`, so a
lost executor never replays the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _relink(edges: DataFrame) -> DataFrame:
    """One round over distinct edges (high, low) with high > low."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("first"))
    raised = both.where("low > high").join(smallest, "high").select(
        F.col("low").alias("high"), F.least("first", "high").alias("low")).distinct()
    lowest = raised.groupBy("high").agg(F.min("low").alias("first"))
    return (
        raised.join(lowest, "high").where("low != first").select(F.col("low").alias("high"), F.col("first").alias("low"))
        .unionByName(lowest.select("high", F.col("first").alias("low"))).distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked node to the smallest node of its component, as (node, component).

    `links` may repeat, point either way or link a node to itself; rows with a null are
    passed over. Only a count and a checksum reach the driver in each round.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if mark == seen:
            break
        seen, edges = mark, _relink(edges).checkpoint()
    alone = links.where(a == b).select(a.alias("node")).distinct().join(edges, F.col("node") == F.col("high"), "left_anti")
    roots = edges.select(F.col("low").alias("node")).unionByName(alone).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def shared_value_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each left node of `edges(left, right)` to the smallest left node of its component.

    Left nodes (e.g. orders) belong together when they share a right-hand value (e.g. a
    review id), directly or through others. Returns `(left, component)`.
    """
    first = edges.groupBy(right).agg(F.min(left).alias("_first"))
    links = edges.join(first, right).select(left, "_first")
    return connected_components(links, left, "_first").withColumnRenamed("node", left)
