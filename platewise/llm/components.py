"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, when

from platewise.llm.tables import count_members, join_skewed_groups
from platewise.placement import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column integer edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. Edges always point to the smaller node. In each iteration, a node with several
    outgoing edges keeps the one to its smallest neighbour and reattaches the others to that neighbour. Every edge then
    advances one hop (pointer jumping), so paths shrink geometrically. Only minima are aggregated, so no task collects
    all neighbours of a high-degree node.
    """
    src, dst = edge_list.columns
    directed_edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(directed_edges.where("node != root").distinct())
    while (
        not (nodes := _build_adjacency(edges))
        .where("lowest < node AND members > 1")
        .isEmpty()
    ):
        rewired_edges = join_skewed_groups(edges, nodes, "node").select(
            when(col("root") == col("lowest"), col("node"))
            .otherwise(col("root"))
            .alias("start"),
            col("lowest").alias("node"),
        )
        shortcut_edges = join_skewed_groups(rewired_edges, nodes, "node").select(
            "start", "lowest"
        )
        edges = materialize(shortcut_edges.toDF("node", "root").distinct())
    return edges


def _build_adjacency(edges: DataFrame) -> DataFrame:
    """Return each node with its smallest out-neighbour (or itself) as `lowest` and its total degree as `members`.

    The algorithm has converged when every node with an outgoing edge has degree 1.
    """
    endpoints = edges.select(explode(array("node", "root")).alias("node"), "root")
    return materialize(
        endpoints.groupBy("node").agg(F.min("root").alias("lowest"), count_members())
    )
