"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from quotelake.operators.relational import join_null_safe, with_group_totals
from quotelake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component. ``edges`` is an undirected, two-column edge list.

    Returns the columns ``node`` and ``component``. Root nodes, which are their own label, are omitted.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    A chain of n nodes takes about log n iterations. Each uses only min aggregations and equi-joins, so the neighbours
    of a high-degree node are never collected in a single task.
    """
    directed_edges = materialize(_orient_edges(edges.toDF("a", "b")))
    while not _is_forest_of_stars(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.toDF("node", "component")


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` to ``nodes``: the smallest node in each node's component, or the node itself if isolated."""
    labels = connected_components(edges).toDF(node_col, label_col)
    return nodes.join(labels, node_col, "left").withColumn(
        label_col, coalesce(label_col, node_col)
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) as child", "least(a, b) as parent")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparent = join_null_safe(edges, grandparents, ["parent"], "left")
    return with_grandparent.selectExpr(
        "child", "coalesce(grandparent, parent) as parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_parent = with_group_totals(edges, ["child"], F.min("parent").alias("b"))
    return _orient_edges(
        with_min_parent.selectExpr("if(parent = b, child, parent) as a", "b")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) as (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_child) and count(*) > 1 as is_tangled")
    )
    return nodes.filter("is_tangled").isEmpty()
