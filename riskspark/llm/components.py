"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond". The steps never increase the
edge count, and the number of rounds grows with the logarithm of the component size. Neighbours are
aggregated instead of collected into lists, so there is no limit on node degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.joins import salted_join
from riskspark.sources.workspace import ScratchTable


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("n_rows")
    )
    return salted_join(edges, min_neighbours, ["node"], ["other"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(node, lowest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relink_expr = "stack(2, node, lowest, other, lowest) AS (node, other)"
    return _with_min_neighbour(edges).selectExpr(relink_expr).filter("node != other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    node_flags = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND min(other) < node"))
    )
    return not node_flags.toDF("node", "is_inner").filter("is_inner").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node, which is omitted.

    ``edges`` has the columns ``node`` and ``other``. Edge direction, duplicate edges, self-loops
    and edges with a null endpoint are ignored.
    """
    canonical_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    table = ScratchTable(canonical_edges.filter("node != other").distinct())
    steps = [_large_star, _small_star]
    while not _is_star_forest(table.rows):
        previous = table
        table = ScratchTable(steps[0](table.rows).distinct())
        previous.discard()
        steps.reverse()
    return table.rows.toDF("node", "component")
