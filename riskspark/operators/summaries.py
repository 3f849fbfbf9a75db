"""Mergeable summaries of statement histories, from which all features are derived.

A summary grows with the number of distinct categories but not with the length of the history, and
merging the summaries of any partitioning of a history gives the summary of the full history. This
supports oversized accounts, incremental refreshes, streaming and month-end snapshots. Columns:

``n_rows``, ``newest``
    the statement count, and the sort key and numeric values of the two latest statements;
``counts``, ``totals``, ``squares``, ``lows``, ``highs``, ``lasts``, ``lasts_at``
    per numeric column, the count, sum, sum of squared deviations, minimum, maximum, latest value
    and that value's sort key;
``class_counts``, ``classes``, ``last_classes``, ``last_classes_at``
    per categorical column, the count, the distinct and latest categories as strings, and the
    latest category's sort key.

Statement columns are stored as array elements, so the query plan barely grows with table width.
Numeric values are stored as doubles, which is exact for floats and for integers up to 2**53.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numeric import category_to_string, normalize_measure
from riskspark.functions.sql import (
    array_of,
    format_column_list,
    aliased_columns,
    quote,
    struct_of,
)
from riskspark.layout import KEY, Layout
from riskspark.operators.skew import OversizedGroups, apply_by_group_size


def _elementwise_merge_sql(name: str, merge_sql: str) -> str:
    return f"zip_with(a.{name}, b.{name}, (x, y) -> {merge_sql})"


def _latest_value_merge_sql(name: str) -> str:
    b_is_later = f"x IS NULL OR b.{name}_at[i] > a.{name}_at[i]"
    return f"transform(a.{name}, (x, i) -> IF({b_is_later}, b.{name}[i], x))"


# Correction term for merging sums of squared deviations with different means
# (parallel variance algorithm of Chan, Golub and LeVeque).
_VARIANCE_CORRECTION_SQL = """IF(a.counts[i] = 0 OR b.counts[i] = 0, 0,
    pow(a.totals[i] / a.counts[i] - b.totals[i] / b.counts[i], 2)
    * a.counts[i] * b.counts[i] / (a.counts[i] + b.counts[i]))"""

# Per-column SQL for merging summaries ``a`` and ``b``. Categories are deduplicated afterwards.
_MERGE_RULES = {
    "n_rows": "a.n_rows + b.n_rows",
    "newest": "slice(sort_array(concat(a.newest, b.newest), false), 1, 2)",
    "counts": _elementwise_merge_sql("counts", "x + y"),
    "totals": _elementwise_merge_sql("totals", "x + y"),
    "squares": f"transform(a.squares, (x, i) -> x + b.squares[i] + {_VARIANCE_CORRECTION_SQL})",
    "lows": _elementwise_merge_sql("lows", "least(x, y)"),
    "highs": _elementwise_merge_sql("highs", "greatest(x, y)"),
    "lasts": _latest_value_merge_sql("lasts"),
    "lasts_at": _elementwise_merge_sql("lasts_at", "greatest(x, y)"),
    "class_counts": _elementwise_merge_sql("class_counts", "x + y"),
    "classes": _elementwise_merge_sql("classes", "concat(x, y)"),
    "last_classes": _latest_value_merge_sql("last_classes"),
    "last_classes_at": _elementwise_merge_sql("last_classes_at", "greatest(x, y)"),
}
_SUMMARY_STRUCT_SQL = f"struct({format_column_list(_MERGE_RULES)})"


def _select_keyed_rows(
    statements: DataFrame, layout: Layout, *extra_cols: str
) -> DataFrame:
    required_cols = [
        KEY,
        *extra_cols,
        *layout.order,
        *(measure.name for measure in layout.measures),
    ]
    return statements.selectExpr(*map(quote, required_cols)).filter(
        f"{KEY} IS NOT NULL"
    )


def _histories(
    statements: DataFrame, keys: list[str], layout: Layout, **extra_fields: str
) -> DataFrame:
    """Collect each group into a ``history`` array, latest statement first. Groups must be small.

    Statements arrive monthly, so a task rarely holds two for the same customer and map-side
    aggregation does not help. Shuffling the raw rows moves the least data.
    """
    numeric_fields = {
        f"n{i}": f"DOUBLE({normalize_measure(m)})" for i, m in enumerate(layout.numeric)
    }
    categorical_fields = {
        f"t{i}": category_to_string(quote(m.name), m)
        for i, m in enumerate(layout.categorical)
    }
    statement_sql = struct_of(
        at=f"struct({format_column_list(layout.order)})",
        **numeric_fields,
        **categorical_fields,
        **extra_fields,
    )
    return (
        statements.repartition(*keys)
        .selectExpr(*keys, f"{statement_sql} AS statement")
        .groupBy(*keys)
        .agg(*aliased_columns(history="sort_array(collect_list(statement), false)"))
    )


def _summarise_histories(
    histories_df: DataFrame, keys: list[str], layout: Layout
) -> DataFrame:
    numeric_indices = range(len(layout.numeric))
    categorical_indices = range(len(layout.categorical))
    statement_sql = struct_of(
        at="s.at", numbers=array_of([f"s.n{i}" for i in numeric_indices], "DOUBLE")
    )
    # Transpose the history into one array per statement column, latest value first.
    numeric_arrays_sql = array_of(
        [f"history.n{i}" for i in numeric_indices], "ARRAY<DOUBLE>"
    )
    categorical_arrays_sql = array_of(
        [f"history.t{i}" for i in categorical_indices], "ARRAY<STRING>"
    )
    drop_nulls_sql = "cells -> filter(cells, x -> x IS NOT NULL)"
    latest_sort_key_sql = (
        "(cells, seen) -> get(history, INT(array_position(cells, get(seen, 0))) - 1).at"
    )
    means_sql = (
        "zip_with(totals, numbers, (total, seen) -> total / greatest(size(seen), 1))"
    )
    squared_deviations_sql = (
        "(seen, mean) -> aggregate(seen, 0D, (so_far, x) -> so_far + pow(x - mean, 2))"
    )
    return (
        histories_df.selectExpr(
            "*",
            f"transform({numeric_arrays_sql}, {drop_nulls_sql}) AS numbers",
            f"transform({categorical_arrays_sql}, {drop_nulls_sql}) AS texts",
        )
        .selectExpr(
            "*",
            "transform(numbers, seen -> aggregate(seen, 0D, (a, b) -> a + b)) totals",
        )
        .selectExpr(
            *keys,
            "BIGINT(size(history)) AS n_rows",
            f"transform(slice(history, 1, 2), s -> {statement_sql}) AS newest",
            "transform(numbers, seen -> BIGINT(size(seen))) AS counts",
            "totals",
            f"zip_with(numbers, {means_sql}, {squared_deviations_sql}) AS squares",
            "transform(numbers, seen -> array_min(seen)) AS lows",
            "transform(numbers, seen -> array_max(seen)) AS highs",
            "transform(numbers, seen -> get(seen, 0)) AS lasts",
            f"zip_with({numeric_arrays_sql}, numbers, {latest_sort_key_sql}) AS lasts_at",
            "transform(texts, seen -> BIGINT(size(seen))) AS class_counts",
            "transform(texts, seen -> array_distinct(seen)) AS classes",
            "transform(texts, seen -> get(seen, 0)) AS last_classes",
            f"zip_with({categorical_arrays_sql}, texts, {latest_sort_key_sql}) AS last_classes_at",
        )
    )


def _summarise_small_groups(
    statements: DataFrame, keys: list[str], layout: Layout
) -> DataFrame:
    return _summarise_histories(_histories(statements, keys, layout), keys, layout)


def summarise_customers(statements: DataFrame, layout: Layout) -> DataFrame:
    """Compute one summary per customer, in a single shuffle unless the account is oversized.

    Rows with a null customer key are dropped, duplicates are counted and NaN is treated as missing.
    """
    summarise_small = partial(_summarise_small_groups, layout=layout)
    return apply_by_group_size(
        _select_keyed_rows(statements, layout),
        [KEY],
        ordinary=lambda df: summarise_small(df, [KEY]),
        oversized=lambda groups: groups.reduce([KEY], summarise_small, merge_summaries),
    )


def summarise_cumulative(
    statements: DataFrame, layout: Layout, period_col: str
) -> DataFrame:
    """Compute a cumulative summary per customer for each calendar period they appear in."""

    def summarise_ordinary(df: DataFrame) -> DataFrame:
        as_of_histories_df = (
            _histories(df, [KEY], layout, period=period_col)
            .selectExpr("*", f"explode(array_distinct(history.period)) AS {period_col}")
            .selectExpr(
                KEY,
                period_col,
                f"filter(history, s -> s.period <= {period_col}) AS history",
            )
        )
        return _summarise_histories(as_of_histories_df, [KEY, period_col], layout)

    def summarise_oversized(groups: OversizedGroups) -> DataFrame:
        summarise_small = partial(_summarise_small_groups, layout=layout)
        period_summaries_df = groups.reduce(
            [KEY, period_col], summarise_small, merge_summaries
        )
        cumulative_parts_sql = f"collect_list({_SUMMARY_STRUCT_SQL}) OVER (PARTITION BY {KEY} ORDER BY {period_col}) AS parts"
        return _merge_partial_summaries(
            period_summaries_df.selectExpr(KEY, period_col, cumulative_parts_sql),
            [KEY, period_col],
        )

    return apply_by_group_size(
        _select_keyed_rows(statements, layout, period_col),
        [KEY],
        summarise_ordinary,
        summarise_oversized,
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Merge summaries that share ``keys`` into one. Expects few summaries per key."""
    partials_df = summaries.groupBy(*keys).agg(
        *aliased_columns(parts=f"collect_list({_SUMMARY_STRUCT_SQL})")
    )
    return _merge_partial_summaries(partials_df, keys)


def _merge_partial_summaries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each row's ``parts`` array, sorting it first for a deterministic summation order."""
    merge_sql = f"(a, b) -> {struct_of(**_MERGE_RULES)}"
    return (
        df.selectExpr(*keys, "sort_array(parts) AS parts")
        .selectExpr(
            *keys,
            f"aggregate(slice(parts, 2, size(parts)), parts[0], {merge_sql}) AS merged",
        )
        .selectExpr(*keys, "merged.*")
        .withColumn(
            "classes", F.expr("transform(classes, texts -> array_distinct(texts))")
        )
    )
