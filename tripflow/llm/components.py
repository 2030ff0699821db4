"""Distributed connected components for graphs too large for a single machine.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of iterations
grows logarithmically with the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tables import (
    Scratch,
    join_annotations,
    skew_join_key,
    with_group_aggregates,
)


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its smallest reachable node.

    The smallest node of each component is omitted; see ``with_component``.
    """
    non_loop_edges = edge_list.toDF("a", "b").filter("a != b")
    edges = scratch.note(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.note(_large_star(scratch.note(_small_star(edges))))
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add the component ID for ``node_col``. Nodes missing from ``components`` use their own ID."""
    return join_annotations(
        df,
        F.col(node_col),
        components,
        lambda matched: {output_col: F.coalesce(matched["component"], node_col)},
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, "high", least=F.min("low"))
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of that node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    edges_with_min = edges.join(
        min_neighbours.select(skew_join_key("high").alias("low"), "least"),
        "low",
        "left",
    )
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
