"""Tree ensemble inference on feature rows.

Spark computes the features the trees use, and an Arrow UDF traverses each tree for a batch of rows.
Trees are kept as data because Spark could not plan ten thousand of them compiled into SQL.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from riskspark.functions.arrays import as_lists, as_matrix
from riskspark.functions.sql import nested_literal

# Leaf index reported when a traversal hits an out-of-range child or a cycle.
NO_LEAF = -1


class _FlattenedNodes(NamedTuple):
    """The nodes of all trees as flat arrays, followed by a sentinel leaf for invalid traversals."""

    starts: np.ndarray
    probe: np.ndarray
    class_row: np.ndarray
    classes_left: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    output: np.ndarray

    def walk(self, tree: int, values: np.ndarray) -> np.ndarray:
        """Traverse one tree and return the leaf index for each row of probe values."""
        root = self.starts[tree]
        end = self.starts[tree + 1]
        sentinel = self.starts[-1]
        leaf_ids = np.full(len(values), sentinel)
        rows = np.arange(len(values))
        node_ids = np.full(len(values), root)
        for _ in range(end - root):
            is_leaf = self.probe[node_ids] < 0
            leaf_ids[rows[is_leaf]] = node_ids[is_leaf]
            rows = rows[~is_leaf]
            node_ids = node_ids[~is_leaf]
            if not len(rows):
                break
            value = values[rows, self.probe[node_ids]]
            class_row = self.class_row[node_ids]
            is_missing = np.isnan(value)
            goes_left = np.where(
                is_missing,
                self.missing_left[node_ids],
                value <= self.threshold[node_ids],
            )
            is_categorical = (class_row >= 0) & ~is_missing
            goes_left[is_categorical] = self.classes_left[
                class_row[is_categorical], value[is_categorical].astype(int)
            ]
            node_ids = np.where(goes_left, self.left[node_ids], self.right[node_ids])
        return leaf_ids

    def margins(self, values: np.ndarray, null_masks: np.ndarray) -> np.ndarray:
        """Return one column of margins per null mask, treating the masked probes as null."""
        margins = np.zeros((len(null_masks), len(values)))
        for tree in range(len(self.starts) - 1):
            probes = self.probe[self.starts[tree] : self.starts[tree + 1]]
            # Masks that differ only in probes this tree does not use share one traversal.
            output_cache: dict[bytes, np.ndarray] = {}
            for margin, mask in zip(margins, null_masks, strict=True):
                cache_key = mask[probes[probes >= 0]].tobytes()
                if cache_key not in output_cache:
                    masked_values = (
                        np.where(mask, np.nan, values) if any(cache_key) else values
                    )
                    output_cache[cache_key] = self.output[
                        self.walk(tree, masked_values)
                    ]
                margin += output_cache[cache_key]
        return margins.T

    def summed_probabilities(
        self, values: np.ndarray, overrides: list[dict[int, float]]
    ) -> list:
        """Apply each override of probe values to all rows and sum the predicted probabilities."""
        trees = range(len(self.starts) - 1)
        probes_by_tree = [
            set(self.probe[self.starts[tree] : self.starts[tree + 1]]) for tree in trees
        ]

        def partial_margin(
            rows: np.ndarray, probes: Collection[int], affected: bool
        ) -> np.ndarray:
            selected_trees = (
                tree
                for tree in trees
                if probes_by_tree[tree].isdisjoint(probes) != affected
            )
            return sum(
                (self.output[self.walk(tree, rows)] for tree in selected_trees),
                np.zeros(len(rows)),
            )

        unaffected_margin = cache(
            lambda probes: partial_margin(values, probes, affected=False)
        )
        sums, modified_values = [], values.copy()
        for override in overrides:
            probes = tuple(override)
            modified_values[:, probes] = list(override.values())
            margins = unaffected_margin(probes) + partial_margin(
                modified_values, probes, affected=True
            )
            sums.append((1 / (1 + np.exp(-margins))).sum())
            modified_values[:, probes] = values[:, probes]
        return sums


class Ensemble:
    """The trees of one fold model, stored as a table of ``round_no``, ``weight`` and ``nodes``.

    A categorical split sends a value left if its string form is in ``categories``; a numeric split
    does so if it is at most ``threshold``. Nulls and absent features follow ``missing_left``.

    The ``value_exprs`` argument of the methods maps each available feature to its SQL expression.
    """

    def __init__(self, trees: pa.Table) -> None:
        self.trees = trees.sort_by("round_no")
        # A probe is a (feature, is_categorical) pair: the feature encoded either as a number, or
        # as its index among all categories listed by the splits on it.
        self._probes: dict[tuple[str, bool], int] = {}
        self._classes: dict[str, dict[str, int]] = {}

        nodes = self.trees["nodes"].combine_chunks().flatten()
        fields = dict(zip(nodes.type.names, nodes.flatten(), strict=True))

        def field_to_numpy(name: str, default: float) -> np.ndarray:
            return fields[name].fill_null(default).to_numpy(zero_copy_only=False)

        sizes = pc.list_value_length(self.trees["nodes"]).to_numpy()
        starts = np.concatenate([[0], sizes.cumsum()])
        root = np.repeat(starts[:-1], sizes)
        size = np.repeat(sizes, sizes)
        children = (
            np.where((child >= 0) & (child < size), root + child, len(nodes))
            for child in (
                field_to_numpy("left_node", -1),
                field_to_numpy("right_node", -1),
            )
        )
        output = np.repeat(self.trees["weight"].to_numpy(), sizes) * field_to_numpy(
            "leaf_value", 0.0
        )
        self._nodes = _FlattenedNodes(
            starts,
            *self._index_splits(
                fields["feature"].to_pylist(), fields["categories"].to_pylist()
            ),
            field_to_numpy("threshold", np.nan),
            field_to_numpy("missing_left", False),
            *children,
            np.append(output, 0.0),
        )

    @property
    def features(self) -> set[str]:
        """The names of the features that the trees split on."""
        return {feature for feature, _ in self._probes}

    def margin(self, value_exprs: Mapping[str, str]) -> Column:
        """Return the raw margin: the weighted sum of leaf values over all trees."""
        return self.margins_without(value_exprs, [()])[0]

    def probability(self, value_exprs: Mapping[str, str]) -> Column:
        """Return the predicted probability of default."""
        return 1 / (1 + F.exp(-self.margin(value_exprs)))

    def margins_without(
        self, value_exprs: Mapping[str, str], ablations: Sequence[Collection[str]]
    ) -> Column:
        """Return an array with one margin per ablation, a set of features to treat as null."""
        nodes, num_probes = self._nodes, len(self._probes)
        null_masks = np.array(
            [[f in names for f, _ in self._probes] for names in ablations], dtype=bool
        )

        @F.arrow_udf(ArrayType(DoubleType()))
        def tree_margins(probes: pa.Array) -> pa.Array:
            return as_lists(nodes.margins(as_matrix(probes, num_probes), null_masks))

        return tree_margins(self._probe_values(value_exprs))

    def leaves(self, value_exprs: Mapping[str, str]) -> Column:
        """Return an array with the node index of the leaf reached in each tree, or ``NO_LEAF``."""
        nodes, num_probes = self._nodes, len(self._probes)

        @F.arrow_udf(ArrayType(IntegerType()))
        def tree_leaves(probes: pa.Array) -> pa.Array:
            matrix = as_matrix(probes, num_probes)
            roots = nodes.starts[:-1]
            leaf_ids = np.column_stack(
                [nodes.walk(tree, matrix) for tree in range(len(roots))]
            )
            positions = np.where(
                leaf_ids == nodes.starts[-1], NO_LEAF, leaf_ids - roots
            )
            return as_lists(positions.astype(np.int32))

        return tree_leaves(self._probe_values(value_exprs))

    def thresholds(self) -> dict[str, list[float]]:
        """Return the distinct numeric split thresholds of each feature."""
        probe = self._nodes.probe[:-1]
        threshold = self._nodes.threshold
        return {
            feature: np.unique(
                threshold[(probe == probe_index) & ~np.isnan(threshold)]
            ).tolist()
            for (feature, is_categorical), probe_index in self._probes.items()
            if not is_categorical
        }

    def readings(self, feature: str, value_sql: str) -> tuple[Column, Column]:
        """Encode a feature value for both split types: as a number and as a category index."""
        return self._reading(feature, value_sql, False), self._reading(
            feature, value_sql, True
        )

    def mean_probabilities(
        self, df: DataFrame, value_exprs: Mapping[str, str], overrides: Sequence[tuple]
    ) -> list[float]:
        """Return the mean probability with each override applied to all rows.

        An override is a feature name followed by its two encodings from :meth:`readings`.
        """
        nodes, num_probes = self._nodes, len(self._probes)
        probe_overrides = [
            {
                probe: encodings[is_categorical]
                for (f, is_categorical), probe in self._probes.items()
                if f == feature
            }
            for feature, *encodings in overrides
        ]

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = nodes.summed_probabilities(
                    as_matrix(batch[0], num_probes), probe_overrides
                )
                override_ids = np.arange(len(sums))
                row_counts = np.full(len(sums), batch.num_rows)
                yield pa.record_batch(
                    {"setting": override_ids, "total": np.array(sums), "n": row_counts}
                )

        partial_sums = df.select(
            self._probe_values(value_exprs).alias("probes")
        ).mapInArrow(sum_batches, "setting long, total double, n long")
        means = (
            partial_sums.groupBy("setting").agg(F.sum("total") / F.sum("n")).collect()
        )
        return [mean for _, mean in sorted(means)]

    def _index_splits(
        self, features: list[str | None], categories: list[list[str | None] | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index the probes and categories. Return ``probe``, ``class_row`` and ``classes_left``."""
        probe, class_row = np.full((2, len(features) + 1), -1)
        left_indices: list[list[int]] = []
        for node, (feature, node_categories) in enumerate(
            zip(features, categories, strict=True)
        ):
            if feature is None:
                continue
            probe[node] = self._probes.setdefault(
                (feature, node_categories is not None), len(self._probes)
            )
            if node_categories is not None:
                category_index = self._classes.setdefault(feature, {})
                labels = (label for label in node_categories if label is not None)
                class_row[node] = len(left_indices)
                left_indices.append(
                    [
                        category_index.setdefault(label, len(category_index) + 1)
                        for label in labels
                    ]
                )
        max_cardinality = max(map(len, self._classes.values()), default=0)
        classes_left = np.zeros((len(left_indices), max_cardinality + 1), dtype=bool)
        for row, indices in zip(classes_left, left_indices, strict=True):
            row[indices] = True
        return probe, class_row, classes_left

    def _reading(self, feature: str, value_sql: str, is_categorical: bool) -> Column:
        if is_categorical:
            categories = nested_literal(
                list(self._classes.get(feature, ())), "ARRAY<STRING>"
            )
            return F.array_position(categories, F.expr(f"STRING({value_sql})"))
        # Non-numeric strings map to infinity, so they exceed every finite threshold.
        numeric_sql = f"coalesce(try_cast({value_sql} AS DOUBLE), DOUBLE('Infinity'))"
        return F.expr(f"IF(({value_sql}) IS NULL, NULL, {numeric_sql})")

    def _probe_values(self, value_exprs: Mapping[str, str]) -> Column:
        probes = [
            self._reading(f, value_exprs.get(f, "NULL"), is_categorical)
            for f, is_categorical in self._probes
        ]
        return F.array(*probes).cast(ArrayType(DoubleType()))
