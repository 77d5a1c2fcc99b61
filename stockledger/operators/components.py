"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is one aggregation and one join over the edges. The number of steps grows with the logarithm of a
component's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate
from stockledger.sources.scratch import materialize


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other lower-id neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _min_neighbours(edges, "high"), "high")
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_child"), F.count("*").alias("degree")
    )
    return node_stats.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()


def component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum id in its component. Root nodes are omitted."""
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    edges = links.select(*endpoints).filter(F.col("high") != F.col("low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
