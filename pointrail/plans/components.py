"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from pointrail.plans.workspace import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node id in it.

    ``edges`` has two columns of node ids. In each iteration a node takes its smallest neighbour as
    its parent, links its other smaller neighbours to that parent, and shortcuts to the grandparent
    (Liu and Tarjan, 2019). The edge count never grows and path lengths halve. High-degree nodes
    are partially aggregated map-side, and both joins read materialised tables, so adaptive query
    execution can split skewed partitions. ``materialize`` truncates the lineage between iterations.
    """
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    larger_id = greatest("a", "b").alias("node")
    smaller_id = least("a", "b").alias("component")
    edges = materialize(non_loop_edges.select(larger_id, smaller_id))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("component").alias("parent"))
        )
        needs_relink = col("component") != col("parent")
        relinked = edges.join(parents, "node").select(
            when(needs_relink, col("component")).otherwise(col("node")).alias("node"),
            "parent",
            needs_relink.alias("moved"),
        )
        edges = materialize(
            relinked.join(
                parents.toDF("parent", "grandparent"), "parent", "left"
            ).select(
                "node",
                coalesce("grandparent", "parent").alias("component"),
                (col("moved") | col("grandparent").isNotNull()).alias("moved"),
            )
        )
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "component")
