"""Partial dependence: a model's mean prediction with one feature fixed for all customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import (
    nested_literal,
    aliased_columns,
    create_small_dataframe,
)
from riskspark.layout import Feature, Layout
from riskspark.learning.ensemble import Ensemble
from riskspark.operators.features import feature_exprs
from riskspark.operators.ranking import plan_ordering
from riskspark.sources.workspace import materialize

NUM_QUANTILES = 10

_CELL_SCHEMA = "feature string, number_value double, text_value string, as_number double, as_class double"
_OVERRIDE_SCHEMA = "feature string, as_number double, as_class double"


def _build_grid_points(cells: DataFrame, categorical_features: list[str]) -> DataFrame:
    """Return the distinct values of categorical features and the deciles of all other features."""
    non_null_df = cells.filter("number_value IS NOT NULL OR text_value IS NOT NULL")
    counts = materialize(
        non_null_df.groupBy(*cells.columns).agg(*aliased_columns(n="count(*)"))
    )
    ordering = plan_ordering(
        counts, ["feature"], ["number_value", "text_value"], descending=False
    )
    decile_rank = f"(k * total_n + {NUM_QUANTILES - 1}) DIV {NUM_QUANTILES}"
    deciles = f"filter(sequence(1, {NUM_QUANTILES - 1}), k -> {decile_rank} BETWEEN cum_n - n + 1 AND cum_n)"
    point_numbers = F.when(
        F.col("feature").isin(categorical_features), F.expr("array(INT(cum_place))")
    )
    return ordering.running_sums(counts, n="n", place="1").select(
        *cells.columns,
        F.explode(point_numbers.otherwise(F.expr(deciles))).alias("point_no"),
    )


def compute_partial_dependence(
    features: DataFrame, layout: Layout, model: Ensemble
) -> DataFrame:
    """Compute the ``mean_prediction`` at each grid point of each feature the model uses.

    Values that no split distinguishes are evaluated once, so the cost per customer is bounded by
    model size regardless of cardinality. All points are evaluated in one pass over the customers.
    """
    value_exprs = feature_exprs(layout)
    features = materialize(features)
    used_features = [
        feature for feature in layout.model_inputs if feature.name in model.features
    ]

    def build_cell(feature: Feature) -> Column:
        value_sql = value_exprs[feature.name]
        display_exprs = (
            ("NULL", value_sql) if feature.type == "string" else (value_sql, "NULL")
        )
        fields = (
            F.lit(feature.name),
            *map(F.expr, display_exprs),
            *model.readings(feature.name, value_sql),
        )
        return F.struct(*fields).cast(f"STRUCT<{_CELL_SCHEMA}>")

    cells = features.select(
        F.inline(
            F.array(*map(build_cell, used_features)).cast(
                f"ARRAY<STRUCT<{_CELL_SCHEMA}>>"
            )
        )
    )
    thresholds = nested_literal(model.thresholds(), "MAP<STRING, ARRAY<DOUBLE>>")[
        F.col("feature")
    ]
    upper_bound = F.array_min(
        F.filter(thresholds, lambda threshold: threshold >= F.col("as_number"))
    )
    grid_df = _build_grid_points(
        cells, [feature.name for feature in used_features if feature.is_class]
    )
    grid_df = materialize(
        grid_df.withColumn("as_number", F.coalesce(upper_bound, F.lit(float("inf"))))
    )

    join_keys = ["feature", "as_number", "as_class"]
    overrides = grid_df.select(*join_keys).distinct().collect()
    means = model.mean_probabilities(features, value_exprs, overrides)
    records = [
        row.asDict() | {"mean_prediction": mean}
        for row, mean in zip(overrides, means, strict=True)
    ]
    means_df = create_small_dataframe(
        features.sparkSession, records, f"{_OVERRIDE_SCHEMA}, mean_prediction double"
    )
    return grid_df.join(F.broadcast(means_df), join_keys).select(
        "feature", "point_no", "number_value", "text_value", "mean_prediction"
    )
