"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.llm.tasks import checkpoint_to_storage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has the columns `node` and `other`. In each iteration, a node takes its smallest
    neighbour as its parent and is relinked to its grandparent, while its other edges move to the
    parents. Path lengths halve each time, until only star graphs remain. No step collects a node's
    adjacency list.
    """
    while True:
        endpoints = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        edges = checkpoint_to_storage(
            edges.filter("node != other").select(*endpoints).distinct()
        )
        parents = checkpoint_to_storage(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        neighbour_parents = parents.toDF("other", "above")
        edges_with_parents = edges.join(parents, "node").join(
            neighbour_parents, "other", "left"
        )
        if edges_with_parents.filter("other != parent OR above IS NOT NULL").isEmpty():
            return parents.toDF("node", "root")
        edges = edges_with_parents.select(
            F.expr("if(other = parent, node, parent)").alias("node"),
            F.coalesce("above", "other").alias("other"),
        )
