"""Helpers for long-format tables, which keep the query plan small for any number of columns.

Columns are identified by index, which is cheap to sort and shuffle, and mapped to names at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import (
    array_of,
    nested_literal,
    quote,
    create_small_dataframe,
)


def unpivot_features(
    features: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features to ``feature_no`` (the index into ``names``) and ``value``."""
    values_sql = array_of(map(quote, names), "DOUBLE")
    return features.selectExpr(*keep, f"{values_sql} AS _values").selectExpr(
        *keep, "posexplode_outer(_values) AS (feature_no, value)"
    )


def replace_index_with_name(
    df: DataFrame,
    names: Sequence[str],
    index_col: str = "feature_no",
    name_col: str = "feature",
) -> DataFrame:
    """Replace ``index_col`` with ``name_col``, looking up each index in ``names``."""
    name_expr = nested_literal(list(names), "ARRAY<STRING>")[F.col(index_col)]
    return df.withColumn(index_col, name_expr).withColumnRenamed(index_col, name_col)


def reindex_by_column(
    stats: DataFrame, names: Sequence[str], index_col: str
) -> DataFrame:
    """Add ``column_name`` to ``stats`` by looking up ``index_col`` in ``names``.

    Names missing from ``stats`` get a row with 0 for counts (the bigint columns) and null otherwise.
    """
    index_rows = [{index_col: i, "column_name": name} for i, name in enumerate(names)]
    index_df = create_small_dataframe(
        stats.sparkSession, index_rows, f"{index_col} int, column_name string"
    )
    count_cols = [name for name, sql_type in stats.dtypes if sql_type == "bigint"]
    return index_df.join(stats, index_col, "left").fillna(0, count_cols)
