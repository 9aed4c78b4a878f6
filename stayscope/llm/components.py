"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.frames import checkpoint_and_release


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``target``, dropping self-loops and duplicates."""
    directed_df = edges_df.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("target")
    )
    return checkpoint_and_release(directed_df.distinct())


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given edges between ``a`` and ``b``.

    A component is identified by its smallest node, which has no row of its own in the result.

    Each iteration links every node to its smallest neighbour, moves its other edges to that parent,
    and redirects all edges to their target's parent (pointer jumping), until only star graphs remain.
    Path lengths shrink geometrically. Both sides of each join are checkpointed so that Spark can
    split skewed partitions caused by high-degree nodes.
    """
    edges_df = _orient_edges(edges_df)
    while True:
        parents_df = checkpoint_and_release(
            edges_df.groupBy("node").agg(F.min("target").alias("parent"))
        )
        joined_df = checkpoint_and_release(
            edges_df.join(parents_df, "node").join(
                parents_df.toDF("target", "beyond"), "target", "left"
            )
        )
        if joined_df.filter("target != parent OR beyond IS NOT NULL").isEmpty():
            return parents_df.withColumnRenamed("parent", "component")
        edges_df = _orient_edges(
            joined_df.selectExpr(
                "IF(target = parent, node, parent) AS a", "nvl(beyond, target) AS b"
            )
        )
