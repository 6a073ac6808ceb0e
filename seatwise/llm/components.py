"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, greatest, least, when

from seatwise.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges_df`` has columns ``node`` and ``parent``, with ``parent < node``. Each iteration applies pointer
    jumping: the edge to a node's minimum parent is redirected to that parent's minimum parent, and the
    node's other edges move up to merge the trees they connect. Path lengths halve, so the iteration count
    is logarithmic in the longest path. Edges of high-degree nodes are combined map-side in every
    aggregation, and all joins read checkpoints so Spark's adaptive skew join can split skewed partitions.
    """
    edges_df = checkpoint(edges_df.select("node", "parent").distinct())
    while True:
        min_parents_df = checkpoint(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined_df = edges_df.join(min_parents_df, "node").join(
            min_parents_df.toDF("parent", "above"), "parent", "left"
        )
        is_tree_edge = col("parent") == col("least")
        src = when(is_tree_edge, col("node")).otherwise(col("least"))
        dst = coalesce("above", "parent")
        endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        grouped_edges = joined_df.filter(src != dst).groupBy(*endpoints)
        edges_df = checkpoint(
            grouped_edges.agg(
                bool_and(is_tree_edge & col("above").isNull()).alias("is_settled")
            )
        )
        if edges_df.filter("NOT is_settled").isEmpty():
            return edges_df.select("node", col("parent").alias("root"))
