"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and even a long chain converges in a polylogarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snaptrail.sources import scratch


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to its ``root``, the minimum node in its component.

    Root nodes are excluded from the result.
    """
    symmetric_edges = scratch.save(
        _symmetrize_edges(edges.toDF("node", "other").where("node != other"))
    )
    while True:
        # Every component has converged to a star once no node has both a smaller neighbour and another neighbour.
        ranked_edges = scratch.save_result(
            _rank_edges_by_min_neighbour,
            symmetric_edges,
            unsettled=expr("count_if(lowest < node)"),
        )
        directed_edges = _large_star(ranked_edges.frame)
        if not ranked_edges.measured["unsettled"]:
            return directed_edges.toDF("node", "root")
        symmetric_edges = scratch.save_result(_small_star, directed_edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``. Both steps distribute high-degree nodes across tasks."""
    min_neighbours = scratch.save(
        edges.groupBy("node").agg(F.min("other").alias("lowest"))
    )
    return edges.join(min_neighbours.frame, "node")


def _rank_edges_by_min_neighbour(edges: scratch.Saved) -> DataFrame:
    """Add each node's minimum neighbour, dropping the redundant edge to it if it is smaller than the node."""
    return _with_min_neighbour(edges.frame).where("other > node OR other != lowest")


def _large_star(ranked_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return ranked_edges.where("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS other"
    )


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    ranked_edges = _with_min_neighbour(directed_edges)
    return _symmetrize_edges(
        ranked_edges.selectExpr(
            "IF(other = lowest, node, other) AS node", "lowest AS other"
        )
    )
