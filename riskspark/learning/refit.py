"""Refitting of a saved model's leaf values on current labels, keeping its splits unchanged."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskspark.functions.scores import log_odds, sigmoid
from riskspark.functions.sql import nested_literal, aliased_columns
from riskspark.learning.ensemble import NO_LEAF, Ensemble
from riskspark.learning.settings import Settings
from riskspark.sources.workspace import ScratchTable

# Number of trees whose leaf indices are computed in one pass and stored with the margins.
TREES_PER_LOOKUP = 32

LEAVES_SCHEMA = "round_no int, node_no int, customers bigint, leaf_value double"


@dataclass(frozen=True)
class RefitResult:
    """The non-empty leaves and the refitted trees. Tree 0 holds the base margin."""

    leaves: list[dict[str, Any]]
    trees: pa.Table


def _update_margins(rows: DataFrame, updates: list[dict[int, float]]) -> DataFrame:
    """Add each fitted tree's update for the row's leaf to ``margin``."""
    dense = [
        [update.get(node, 0.0) for node in range(max(update, default=0) + 1)]
        for update in updates
    ]
    lookup_expr = "(by_node, tree) -> coalesce(get(by_node, leaves[tree]), 0)"
    margin_expr = (
        f"aggregate(transform(steps, {lookup_expr}), margin, (m, step) -> m + step)"
    )
    updates_df = rows.withColumn("steps", nested_literal(dense, "ARRAY<ARRAY<DOUBLE>>"))
    return updates_df.selectExpr("* EXCEPT (steps, margin)", f"{margin_expr} AS margin")


def _fit_leaves(
    rows: DataFrame, values: Mapping[str, str], model: Ensemble, settings: Settings
) -> Iterator[dict[int, Row]]:
    """Fit and yield each tree's non-empty leaves, at one three-column aggregation per tree."""
    p = sigmoid("margin")
    newton_step = f"-sum({p} - target) / (sum({p} * (1 - {p})) + {settings.l2}D)"
    agg_exprs = aliased_columns(customers="count(*)", leaf_value=newton_step)
    scratch = None
    for start in range(0, model.trees.num_rows, TREES_PER_LOOKUP):
        chunk = Ensemble(model.trees.slice(start, TREES_PER_LOOKUP))
        previous = scratch
        scratch = ScratchTable(rows.withColumn("leaves", chunk.leaves(values)))
        if previous:
            previous.discard()
        projected_df = scratch.rows.select("target", "margin", "leaves")
        updates: list[dict[int, float]] = []
        for tree_no in range(chunk.trees.num_rows):
            by_leaf = _update_margins(projected_df, updates).groupBy(
                F.expr(f"leaves[{tree_no}] AS node_no")
            )
            fitted = {leaf.node_no: leaf for leaf in by_leaf.agg(*agg_exprs).collect()}
            fitted.pop(NO_LEAF, None)
            updates.append(
                {n: settings.learning_rate * fitted[n].leaf_value for n in fitted}
            )
            yield fitted
        rows = _update_margins(scratch.rows, updates)
    if scratch:
        scratch.discard()


def _update_leaf_value(node: dict[str, Any] | None, leaf: Row | None) -> dict[str, Any]:
    """Return a split node unchanged, or a leaf with its refitted value (0 if it has no rows)."""
    if node and node["feature"] is not None:
        return node
    return {"leaf_value": leaf.leaf_value if leaf else 0.0}


def refit_leaves(
    customers: DataFrame, values: Mapping[str, str], model: Ensemble, settings: Settings
) -> RefitResult | None:
    """Recompute leaf values from materialized, labelled feature rows.

    Returns ``None`` unless both classes are present.
    """
    num_rows, num_positives = customers.selectExpr(
        "count(*)", "count_if(target = 1)"
    ).collect()[0]
    if not 0 < num_positives < num_rows:
        return None
    base_margin = log_odds(num_positives, num_rows)
    saved_trees = model.trees.to_pylist()
    base_tree = {"round_no": 0, "weight": 1.0, "nodes": [{"leaf_value": base_margin}]}
    trees, leaves = [saved_trees[0] | base_tree], []
    leaves_per_tree = _fit_leaves(
        customers.withColumn("margin", F.lit(base_margin)), values, model, settings
    )
    for tree, fitted in zip(saved_trees, leaves_per_tree, strict=True):
        leaves += [
            {"round_no": tree["round_no"], **leaf.asDict()} for leaf in fitted.values()
        ]
        nodes = [
            _update_leaf_value(node, fitted.get(node_no))
            for node_no, node in enumerate(tree["nodes"])
        ]
        trees.append(tree | {"weight": settings.learning_rate, "nodes": nodes})
    indexed_trees = [tree | {"tree_id": tree_id} for tree_id, tree in enumerate(trees)]
    return RefitResult(leaves, pa.Table.from_pylist(indexed_trees, model.trees.schema))
