"""Pairwise Pearson correlation of features, using the customers that have both values.

Each task reduces its partition to one set of moments per pair using matrix products, and Spark
merges the moments. Only one row per task and pair is shuffled, regardless of the customer count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskspark.functions.arrays import as_matrix
from riskspark.functions.sql import array_of, aliased_columns, quote
from riskspark.operators.long_form import replace_index_with_name

# Correlations with an absolute value below this are reported as 0.
ZERO_TOLERANCE = 1e-9
# A pair is recomputed separately if centering leaves less than this fraction of a sum of squares.
_CANCELLATION_THRESHOLD = 1e-4

_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)


class _Moments(NamedTuple):
    """Square matrices whose entry (i, j) describes column i over the rows where j is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _centered_moments(
    values: np.ndarray, centers: np.ndarray
) -> tuple[_Moments, np.ndarray]:
    """Compute moments from deviations around ``centers``, and flag catastrophic cancellation."""
    finite = np.isfinite(values)
    present = finite.astype(float)
    deviations = np.where(finite, values - centers, 0.0)
    n = present.T @ present
    sums = deviations.T @ present
    raw_squares = (deviations**2).T @ present
    shift = sums / np.maximum(n, 1)
    squares = raw_squares - sums * shift
    products = deviations.T @ deviations - sums * shift.T
    return (
        _Moments(n, centers[:, None] + shift, squares, products),
        squares < raw_squares * _CANCELLATION_THRESHOLD,
    )


def _column_medians(values: np.ndarray) -> np.ndarray:
    """Return each column's median without interpolation, so a constant column centers to 0."""
    finite = np.isfinite(values)
    sorted_values = np.sort(np.where(finite, values, np.nan), axis=0)
    return np.nan_to_num(
        sorted_values[finite.sum(axis=0) // 2, np.arange(values.shape[1])]
    )


def _batch_moments(values: np.ndarray) -> _Moments:
    moments, inexact = _centered_moments(values, _column_medians(values))
    for pair in np.argwhere(np.triu(inexact | inexact.T, 1)):
        pair_values = values[:, pair]
        pair_values = pair_values[np.isfinite(pair_values).all(axis=1)]
        for matrix, pair_matrix in zip(
            moments, _centered_moments(pair_values, _column_medians(pair_values))[0]
        ):
            matrix[pair, pair[::-1]] = pair_matrix[0, 1], pair_matrix[1, 0]
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return _Moments(
        n,
        np.where(left.n == 0, right.mean, left.mean + delta * right_weight),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )


def _partition_moments(df: DataFrame, n_features: int) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            _batch_moments(as_matrix(b["values"], n_features))
            for b in batches
            if b.num_rows
        )
        moments = reduce(
            _merge_moments, partials, _Moments(*np.zeros((4, n_features, n_features)))
        )
        a, b = (index.astype(np.int32) for index in np.triu_indices(n_features, 1))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": moments.n[a, b].astype(np.int64),
                "mean_a": moments.mean[a, b],
                "mean_b": moments.mean[b, a],
                "squares_a": moments.squares[a, b],
                "squares_b": moments.squares[b, a],
                "products": moments.products[a, b],
            }
        )

    return df.mapInArrow(reduce_partition, _MOMENTS_SCHEMA)


def pairwise_correlation(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair of ``columns``. The correlation is null if either is constant."""
    columns = sorted(columns)
    values_df = features.selectExpr(
        f"{array_of(map(quote, columns), 'DOUBLE')} AS values"
    )
    pair_window = "OVER (PARTITION BY a, b)"
    merged = (
        _partition_moments(values_df, len(columns))
        .filter("n > 0")
        .selectExpr(
            "*",
            *[
                f"mean_{s} - sum(n * mean_{s}) {pair_window} / sum(n) {pair_window} AS gap_{s}"
                for s in "ab"
            ],
        )
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                customers="sum(n)",
                varies=" AND ".join(
                    f"(max(squares_{s}) > 0 OR min(mean_{s}) < max(mean_{s}))"
                    for s in "ab"
                ),
                products="sum(products + n * gap_a * gap_b)",
                spread=" * ".join(
                    f"sqrt(sum(squares_{s} + n * gap_{s} * gap_{s}))" for s in "ab"
                ),
            )
        )
        .selectExpr(
            "*", "IF(varies, least(greatest(products / spread, -1), 1), NULL) AS r"
        )
    )
    pairs = features.sparkSession.range(0, len(columns) - 1, 1, 1).selectExpr(
        "INT(id) AS a", f"explode(sequence(INT(id) + 1, {len(columns) - 1})) AS b"
    )
    corr_df = pairs.join(merged, ["a", "b"], "left").selectExpr(
        "a",
        "b",
        "coalesce(customers, 0) AS customers",
        f"IF(abs(r) < {ZERO_TOLERANCE}D, 0, r) AS correlation",
    )
    return replace_index_with_name(
        replace_index_with_name(corr_df, columns, "a", "feature_a"),
        columns,
        "b",
        "feature_b",
    )
