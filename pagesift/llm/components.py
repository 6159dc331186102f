"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pagesift.operators.joins import lookup_join
from pagesift.workspace import checkpoint

_EDGES_PER_TASK = 10**6


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node connected by edges ``(a, b)``. ``root`` is its component's smallest node.

    The edge count never grows, and each iteration halves path lengths. Neighbours are pre-aggregated to their
    minimum before the shuffle and hot nodes are salted in the join, so no single task processes a huge component.
    """
    edges = checkpoint(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    n_partitions = max(
        edges.count() // _EDGES_PER_TASK,
        input_edges.sparkSession.sparkContext.defaultParallelism,
    )
    edges = edges.coalesce(n_partitions)

    def rewire_edges(edges: DataFrame, join_key: str, *select_exprs: str) -> DataFrame:
        min_parents = (
            edges.groupBy("node")
            .agg(F.min("parent"))
            .toDF(join_key, "lowest")
            .coalesce(n_partitions)
        )
        return checkpoint(
            lookup_join(edges, min_parents, [join_key], "left")
            .selectExpr(*select_exprs)
            .distinct()
            .coalesce(n_partitions)
        )

    while not _find_non_star_nodes(edges).coalesce(n_partitions).isEmpty():
        edges = rewire_edges(
            edges, "parent", "node", "coalesce(lowest, parent) AS parent"
        )
        edges = rewire_edges(
            edges,
            "node",
            "if(parent = lowest, node, parent) AS node",
            "lowest AS parent",
        )
    return edges.union(edges.selectExpr("parent AS node", "parent").distinct()).toDF(
        "node", "root"
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that violate the star structure: those with multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS upward), struct(parent AS node, 0 AS upward)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(upward) = 1 AND count(*) > 1 AS knot"))
        .filter("knot")
    )
