"""Per-customer features: summary statistics, latest value and latest change of every column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numeric import (
    float_difference,
    half_precision,
    nan_as_null,
    round_to_two_decimals,
)
from riskspark.functions.sql import array_of, aliased_columns, quote
from riskspark.layout import KEY, Feature, Layout
from riskspark.operators.long_form import replace_index_with_name
from riskspark.operators.summaries import summarise_customers, summarise_cumulative

_MEAN_SQL = nan_as_null("try_divide(total, n)")
_SAMPLE_STDDEV_SQL = nan_as_null(
    "CASE WHEN n < 2 THEN NULL WHEN lows[i] = highs[i] THEN 0 ELSE sqrt(squares[i] / (n - 1)) END"
)

# Each expression returns an array with one element per numeric or categorical column. ``last``
# skips missing values, while ``diff1`` uses the two latest rows even if their values are missing.
_STATISTIC_EXPRS = {
    "number_mean": f"zip_with(totals, counts, (total, n) -> {_MEAN_SQL})",
    "number_std": f"transform(counts, (n, i) -> {_SAMPLE_STDDEV_SQL})",
    "number_min": "lows",
    "number_max": "highs",
    "number_last": "lasts",
    "number_diff1": (
        f"zip_with(newest[0].numbers, get(newest, 1).numbers, (x, y) -> {nan_as_null('x - y')})"
    ),
    "class_count": "class_counts",
    "class_last": "last_classes",
    "class_nunique": "transform(classes, distinct_classes -> size(distinct_classes))",
}


def features_from_summaries(
    summaries: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key, the ``keep`` columns and the stored features computed from summaries."""
    measure_groups = (layout.numeric, layout.categorical)
    index_by_name = {
        measure.name: i for group in measure_groups for i, measure in enumerate(group)
    }

    def build_select_expr(feature: Feature) -> str:
        array_col = (
            f"{'class' if feature.of_category else 'number'}_{feature.statistic}"
        )
        value_sql = f"get({array_col}, {index_by_name[feature.source]})"
        return f"CAST({value_sql} AS {feature.type}) AS {quote(feature.name)}"

    statistics = summaries.select(KEY, *keep, *aliased_columns(**_STATISTIC_EXPRS))
    return statistics.selectExpr(
        KEY, *keep, *map(build_select_expr, layout.stored_features)
    )


def build_customer_features(statements: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per customer with one column per stored feature."""
    return features_from_summaries(summarise_customers(statements, layout), layout)


def build_month_end_snapshots(statements: DataFrame, layout: Layout) -> DataFrame:
    """Return point-in-time features and ``n_rows`` at the end of each month with loaded rows."""
    with_as_of = statements.withColumn("as_of", F.expr("last_day(DATE(loaded_at))"))
    cumulative_summaries = summarise_cumulative(with_as_of, layout, "as_of")
    return features_from_summaries(
        cumulative_summaries, layout, keep=["as_of", "n_rows"]
    )


def feature_expr(feature: Feature, half: bool = False) -> str:
    """Return the SQL expression for a stored or derived feature, optionally at half precision."""
    last_col = quote(f"{feature.source}_last")
    mean_col = quote(f"{feature.source}_mean")
    match feature.statistic:
        case "last_round2":
            value_sql = round_to_two_decimals(last_col)
        case "last_mean_diff":
            value_sql = float_difference(last_col, mean_col)
        case _:
            value_sql = quote(feature.name)
    return (
        f"FLOAT({half_precision(value_sql)})"
        if half and feature.is_float_amount
        else value_sql
    )


def feature_exprs(layout: Layout, half: bool = False) -> dict[str, str]:
    """Map the name of every model input to its :func:`feature_expr`."""
    return {
        feature.name: feature_expr(feature, half) for feature in layout.model_inputs
    }


def round_to_half_precision(features: DataFrame, layout: Layout) -> DataFrame:
    """Round the stored float features of numeric columns; all other columns stay as they are."""
    float_cols = [f.name for f in layout.stored_features if f.is_float_amount]
    rounded_sql = f"transform({array_of(map(quote, float_cols), 'DOUBLE')}, x -> {half_precision('x')})"
    replacements = {
        name: f"FLOAT(_rounded[{i}]) AS {quote(name)}"
        for i, name in enumerate(float_cols)
    }
    return features.selectExpr("*", f"{rounded_sql} AS _rounded").selectExpr(
        *[replacements.get(name, quote(name)) for name in features.columns]
    )


def packed_feature_exprs(layout: Layout) -> list[str]:
    """Return expressions for one array of all numeric features, followed by the string features."""
    stored_features = layout.stored_features
    numeric_array_sql = array_of(
        [quote(f.name) for f in stored_features if f.type != "string"], "DOUBLE"
    )
    return [
        f"{numeric_array_sql} AS features",
        *[quote(f.name) for f in stored_features if f.type == "string"],
    ]


def statistics_by_column(
    features: DataFrame, layout: Layout, statistics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per customer and numeric column, with float ``x_<statistic>`` columns."""
    exprs_by_name = feature_exprs(layout)
    stat_exprs = [
        exprs_by_name.get(f"{m.name}_{s}", "NULL")
        for m in layout.numeric
        for s in statistics
    ]
    num_stats = len(statistics)
    unpivoted = (
        features.selectExpr(KEY, f"{array_of(stat_exprs, 'FLOAT')} AS cells")
        .selectExpr(
            KEY,
            "cells",
            f"explode(sequence(0, {len(layout.numeric) - 1})) AS column_no",
        )
        .selectExpr(
            KEY,
            "column_no",
            *[
                f"cells[column_no * {num_stats} + {i}] AS x_{s}"
                for i, s in enumerate(statistics)
            ],
        )
    )
    return replace_index_with_name(
        unpivoted, [m.name for m in layout.numeric], "column_no", "column_name"
    )
