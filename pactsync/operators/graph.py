"""Find roots and connected components, with iteration counts that scale logarithmically.

Each iteration is materialized to the shared folder, so executor loss costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactsync.operators.joins import lookup_join
from pactsync.workspace import materialize, materialize_with_totals


def find_roots(nodes: DataFrame) -> DataFrame:
    """For rows ``(id, parent)`` with unique IDs, return ``(id, root, depth)``.

    A root's parent is null or not in ``nodes``. Root and depth are null for nodes in or leading to
    a cycle. Uses pointer jumping: each iteration points unresolved nodes at their ancestor's
    ancestor, doubling the distance covered. Depths are contiguous, so once an iteration resolves
    no nodes, only cycles remain.
    """
    parent_ids = nodes.selectExpr("id AS parent", "true AS has_parent")
    current, resolved_count, unresolved_count = _materialize_iteration(
        lookup_join(nodes, parent_ids, ["parent"]).selectExpr(
            "id",
            "IF(has_parent, parent, id) AS ancestor",
            "IF(has_parent, 1L, 0L) AS depth",
            "has_parent IS NULL AS at_root",
        )
    )
    resolved = current.limit(0)
    while resolved_count and unresolved_count:
        pointers = resolved.union(current).toDF(
            "ancestor", "further", "distance", "reaches_root"
        )
        resolved = resolved.union(current.filter("at_root"))
        current, resolved_count, unresolved_count = _materialize_iteration(
            lookup_join(
                current.filter("NOT at_root"), pointers, ["ancestor"], "inner"
            ).selectExpr(
                "id",
                "further AS ancestor",
                "depth + distance AS depth",
                "reaches_root AS at_root",
            )
        )
    return resolved.union(current).selectExpr(
        "id", "IF(at_root, ancestor, NULL) AS root", "IF(at_root, depth, NULL) AS depth"
    )


def _materialize_iteration(df: DataFrame) -> tuple[DataFrame, int, int]:
    materialized, totals = materialize_with_totals(
        df, finished=F.count_if("at_root"), unfinished=F.count_if(~F.col("at_root"))
    )
    return materialized, totals["finished"], totals["unfinished"]


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected edges ``(a, b)``, return ``(id, component)``.

    Each component is labelled with its smallest ID, which gets no output row. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), using an aggregate and a join instead of adjacency lists.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges.toDF("id", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
