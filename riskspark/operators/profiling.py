"""Data profiling and data quality audits for statements, labels and features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.functions.numeric import (
    category_to_string,
    half_precision,
    normalize_measure,
)
from riskspark.functions.sql import array_of, aliased_columns, quote
from riskspark.layout import KEY, Layout
from riskspark.operators.long_form import unpivot_features, reindex_by_column


def build_column_catalog(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, total row count and non-null count."""
    not_null_flags_sql = array_of(
        [f"{quote(name)} IS NOT NULL" for name in df.columns], "BOOLEAN"
    )
    stats = (
        df.selectExpr(f"{not_null_flags_sql} AS flags")
        .selectExpr("posexplode_outer(flags) AS (position, filled)")
        .groupBy("position")
        .agg(*aliased_columns(row_count="count(*)", filled_count="count_if(filled)"))
    )
    return reindex_by_column(stats, df.columns, "position").selectExpr(
        "column_name", "position + 1 AS column_no", "row_count", "filled_count"
    )


def profile_columns(statements: DataFrame, layout: Layout) -> DataFrame:
    """Return the role, missing count, exact distinct count, range and mean of every measure.

    Pre-aggregating by value covers all columns in one pass and collapses frequent values early.
    """
    value_exprs = [
        f"struct(DOUBLE({normalize_measure(m)}), STRING(NULL))" for m in layout.numeric
    ]
    value_exprs += [
        f"struct(DOUBLE(NULL), {category_to_string(quote(m.name), m)})"
        for m in layout.categorical
    ]
    stats = (
        statements.selectExpr(
            f"{array_of(value_exprs, 'STRUCT<number DOUBLE, text STRING>')} AS cells"
        )
        .selectExpr("posexplode_outer(cells) AS (position, cell)")
        .groupBy("position", "cell.number", "cell.text")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("position")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                n_missing="sum(IF(number IS NULL AND text IS NULL, n, 0))",
                n_distinct="count(number) + count(text)",
                min_value="min(number)",
                max_value="max(number)",
                mean_value="sum(number * n) / sum(IF(number IS NULL, NULL, n))",
            )
        )
    )
    return reindex_by_column(
        stats, [m.name for m in layout.measures], "position"
    ).selectExpr(
        "column_name",
        f"IF(position < {len(layout.numeric)}, 'numeric', 'categorical') AS column_role",
        *stats.columns[1:],
    )


def half_precision_losses(features: DataFrame, layout: Layout) -> DataFrame:
    """Report half-precision rounding error, overflow, underflow and cardinality per float feature."""
    float_cols = [f.name for f in layout.stored_features if f.is_float_amount]
    is_finite = "abs(rounded) < DOUBLE('Infinity')"
    stats = (
        unpivot_features(features, float_cols)
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{half_precision('value')} AS rounded")
        .groupBy("feature_no", "rounded")
        .agg(
            *aliased_columns(
                n="count(*)",
                changed="count_if(value != rounded)",
                error="max(abs(value - rounded))",
            )
        )
        .groupBy("feature_no")
        .agg(
            *aliased_columns(
                n_values="sum(n)",
                n_changed="sum(changed)",
                n_overflow=f"sum(IF({is_finite}, 0, changed))",
                n_zeroed="sum(IF(rounded = 0, changed, 0))",
                n_distinct="count(*)",
                max_error=f"max(IF({is_finite}, error, NULL))",
            )
        )
    )
    return reindex_by_column(stats, float_cols, "feature_no").selectExpr(
        "column_name AS feature", *stats.columns[1:]
    )


def audit_history(statements: DataFrame) -> DataFrame:
    """Report duplicates, restatements, skipped months and out-of-order arrivals per customer.

    Rows are aggregated by statement, then date, then customer. Each step partially aggregates
    before its shuffle, so a skewed customer's rows never all land in one task.
    """
    month_index = "year(s_2) * 12 + month(s_2)"
    return (
        statements.filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY, "s_2", "statement_id")
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy(KEY, "s_2")
        .agg(
            *aliased_columns(
                copies="sum(copies)", versions="count(*)", newest="max(statement_id)"
            )
        )
        .groupBy(KEY)
        .agg(
            *aliased_columns(
                n_rows="sum(copies)",
                statements="sum(versions)",
                undated="sum(IF(s_2 IS NULL, versions, 0))",
                restated="sum(IF(s_2 IS NULL, 0, versions - 1))",
                first_date="min(s_2)",
                last_date="max(s_2)",
                skipped_months=(
                    f"coalesce(max({month_index}) - min({month_index}) + 1 - size(collect_set({month_index})), 0)"
                ),
                out_of_order="max(newest) != max(struct(s_2, newest)).newest",
            )
        )
    )


def count_history_months(statements: DataFrame) -> DataFrame:
    """Count the distinct calendar months in which each customer has a dated statement."""
    return (
        statements.filter(f"{KEY} IS NOT NULL AND s_2 IS NOT NULL")
        .groupBy(KEY)
        .agg(
            *aliased_columns(history_months="INT(count(DISTINCT trunc(s_2, 'month')))")
        )
    )


def label_coverage(train: DataFrame, test: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the train/test cohort and label state of every customer found in any input."""
    unioned = (
        labels.selectExpr(KEY, "'label' AS origin", "target")
        .union(train.selectExpr(KEY, "'train'", "NULL"))
        .union(test.selectExpr(KEY, "'test'", "NULL"))
    )
    customer_counts = (
        unioned.filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(
            *aliased_columns(
                train_rows="count_if(origin = 'train')",
                test_rows="count_if(origin = 'test')",
                label_rows="count_if(origin = 'label')",
                zeros="count_if(target = 0)",
                ones="count_if(target = 1)",
            )
        )
    )
    return customer_counts.selectExpr(
        KEY,
        """CASE WHEN train_rows > 0 AND test_rows > 0 THEN 'both'
                WHEN train_rows > 0 THEN 'train'
                WHEN test_rows > 0 THEN 'test'
                ELSE 'none' END AS cohort""",
        """CASE WHEN label_rows = 0 THEN 'absent'
                WHEN zeros + ones = 0 THEN 'invalid'
                WHEN zeros > 0 AND ones > 0 THEN 'conflicting'
                WHEN label_rows > 1 THEN 'repeated'
                ELSE 'single' END AS label_state""",
        "label_rows",
        "train_rows + test_rows AS statement_rows",
    )
