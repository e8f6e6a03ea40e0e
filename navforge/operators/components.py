"""Connected components of a graph of funds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from navforge.operators.joins import join_lookup
from navforge.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the lowest id in its component.

    Root nodes have no row of their own. The large-star and small-star steps of Kiveris et al. (2014) are repeated
    until every component is a star, which takes a logarithmic number of iterations even for long chains. Each
    step is an aggregation and a join, so a node's adjacency list is never collected in a single task.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("root < node")
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_root(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    joined = join_lookup(
        edges, _find_min_root(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of those neighbours."""
    joined = join_lookup(edges, _find_min_root(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning each non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )
