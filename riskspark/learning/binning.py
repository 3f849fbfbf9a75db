"""Quantile binning of model features, which usually stores each feature value in one byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from riskspark.functions.arrays import as_binary, as_matrix
from riskspark.functions.numeric import round_to_half_significand
from riskspark.functions.sql import nested_literal, aliased_columns
from riskspark.operators.matrix import InputNames

MISSING_BIN = 0


@dataclass(frozen=True)
class Binning:
    """Bin definitions for all features. ``widths`` holds the number of bins per feature.

    For a numeric feature, ``marks`` holds ascending upper bin edges: bin ``b >= 1`` covers values up
    to ``marks[b - 1]`` and the last bin covers the rest. A categorical feature has no edges: bin
    ``b >= 1`` holds category code ``b - 1``, regardless of cardinality.
    """

    inputs: InputNames
    bins: int
    marks: tuple[np.ndarray, ...]
    widths: np.ndarray

    @property
    def is_categorical(self) -> np.ndarray:
        """Boolean mask of the categorical features."""
        return np.isin(self.inputs.names, self.inputs.categorical)

    @property
    def cell_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(self.widths.max() - 1)

    def apply(self, features: Column) -> Column:
        """Map a feature array column to bin indices, packed as binary with dtype ``cell_type``."""
        edges = self.marks
        is_categorical = self.is_categorical
        bin_dtype = self.cell_type

        @F.arrow_udf(BinaryType())
        def bin_inputs(column: pa.Array) -> pa.Array:
            matrix = as_matrix(column, len(edges))
            binned = np.empty(matrix.shape, dtype=bin_dtype)
            for i, values in enumerate(matrix.T):
                indices = (
                    values if is_categorical[i] else np.searchsorted(edges[i], values)
                )
                binned[:, i] = np.where(np.isnan(values), MISSING_BIN, indices + 1)
            return as_binary(binned.view(np.uint8))

        return bin_inputs(features)


def fit_binning(matrix_df: DataFrame, bins: int) -> Binning:
    """Fit approximately equal-frequency bins from the value counts of all rows, ignoring labels.

    Values are counted at half precision, which limits each feature to tens of thousands of distinct
    values. Unlike with a sample or a sketch, the bins do not depend on partitioning or row order.
    """
    inputs = InputNames.of_matrix(matrix_df)
    n_value_bins = bins - 1
    is_categorical = [name in inputs.categorical for name in inputs.names]
    quantized = f"IF(abs(x) = DOUBLE('Infinity'), x, {round_to_half_significand('x')})"
    # Only the maximum code matters for a categorical feature, so all its codes form one group.
    counts_df = (
        matrix_df.selectExpr("posexplode_outer(inputs) AS (input_no, x)")
        .filter("x IS NOT NULL")
        .withColumn(
            "is_code",
            nested_literal(is_categorical, "ARRAY<BOOLEAN>")[F.col("input_no")],
        )
        .groupBy(
            "input_no", "is_code", F.expr(f"IF(is_code, 0D, {quantized}) AS value")
        )
        .agg(*aliased_columns(n="count(*)", highest="max(x)"))
    )

    feature_window = "OVER (PARTITION BY input_no)"
    ordered_window = "OVER (PARTITION BY input_no ORDER BY value)"
    is_bin_boundary = f"filled * {n_value_bins} DIV all_filled > (filled - fill) * {n_value_bins} DIV all_filled"
    midpoint = "IF(following = DOUBLE('Infinity'), value, (value + following) / 2)"
    # Cap each value's count at one bin's worth, so a very frequent value cannot use up other bins.
    edge_table = (
        counts_df.selectExpr(
            "*", f"least(n, sum(n) {feature_window} DIV {n_value_bins} + 1) AS fill"
        )
        .selectExpr(
            "*",
            f"lead(value) {ordered_window} AS following",
            f"sum(fill) {ordered_window} AS filled",
            f"sum(fill) {feature_window} AS all_filled",
            f"count(*) {feature_window} AS n_values",
        )
        .filter(
            f"is_code OR following IS NOT NULL AND (n_values <= {n_value_bins} OR {is_bin_boundary})"
        )
        .selectExpr("input_no", f"IF(is_code, highest, {midpoint}) AS mark")
        .toArrow()
    )
    feature_idx = edge_table["input_no"].to_numpy()
    edge_values = edge_table["mark"].to_numpy()
    is_code = np.array(is_categorical)[feature_idx]
    bins_per_feature = np.full(len(inputs.names), bins)
    bins_per_feature[feature_idx[is_code]] = np.maximum(edge_values[is_code] + 2, bins)
    edges = tuple(
        np.sort(edge_values[(feature_idx == i) & ~is_code])
        for i in range(len(inputs.names))
    )
    return Binning(inputs, bins, edges, bins_per_feature)
