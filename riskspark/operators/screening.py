"""Univariate feature screening: predictive power for default, and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import nested_literal, aliased_columns
from riskspark.layout import KEY, Layout
from riskspark.operators.encoding import count_categories
from riskspark.operators.long_form import (
    unpivot_features,
    reindex_by_column,
    replace_index_with_name,
)
from riskspark.operators.metrics import ranking_metrics, roc_auc
from riskspark.operators.ranking import plan_ordering
from riskspark.operators.splits import (
    select_best_candidates,
    plan_threshold_ordering,
    split_candidates,
)
from riskspark.sources.workspace import materialize


def category_rates(customers: DataFrame, layout: Layout) -> DataFrame:
    """Compute default rate, lift and risk rank per category code from labelled feature rows."""
    category_stats_df = materialize(
        count_categories(customers, layout, positives="sum(target)").selectExpr(
            "column_name",
            "code",
            "customers",
            "positives",
            "positives / customers AS default_rate",
        )
    )
    rates_df = category_stats_df.selectExpr("*", "-code AS precedence")
    ordering = plan_ordering(rates_df, ["column_name"], ["default_rate", "precedence"])
    return ordering.running_sums(
        rates_df, place="1", n="customers", ones="positives"
    ).selectExpr(
        *category_stats_df.columns,
        "try_divide(default_rate, total_ones / total_n) AS lift",
        "INT(cum_place) AS risk_order",
    )


def univariate_feature_metrics(
    customers: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Evaluate each feature as a standalone predictor, oriented so that higher means riskier."""
    num_customers = customers.count()
    long_df = unpivot_features(customers, feature_names, keep=[KEY, "target"]).filter(
        "value IS NOT NULL"
    )
    auc_by_feature = dict(
        roc_auc(long_df, ["feature_no"], "value", group_rows=num_customers).collect()
    )
    auc = nested_literal(
        [auc_by_feature.get(i) for i in range(len(feature_names))], "ARRAY<DOUBLE>"
    )[F.col("feature_no")]
    direction = F.when(auc >= 0.5, 1).when(auc < 0.5, -1)
    oriented_df = long_df.withColumn(
        "prediction", F.coalesce(direction, F.lit(1)) * F.col("value")
    )
    metrics_df = ranking_metrics(oriented_df, ["feature_no"], group_rows=num_customers)
    return reindex_by_column(metrics_df, feature_names, "feature_no").select(
        *aliased_columns(feature="column_name", customers="n_rows"),
        auc.alias("auc"),
        direction.alias("direction"),
        "normalized_gini",
        "risk_score",
    )


def find_best_splits(
    customers: DataFrame, feature_names: Sequence[str], min_rows: int, l2: float
) -> DataFrame:
    """Find each feature's best split threshold, by its gain in the first boosting tree."""
    long_df = unpivot_features(customers, feature_names, keep=["target"])
    ordering = plan_threshold_ordering(long_df, group_rows=customers.count())
    gain_sql = " + ".join(
        f"pow({side}_n * rate - {side}_ones, 2) / ({side}_n * rate * (1 - rate) + {l2}D)"
        for side in ("left", "right")
    )
    candidates_df = (
        split_candidates(long_df, ordering, min_rows, ones="target")
        .selectExpr("*", "(left_ones + right_ones) / (left_n + right_n) AS rate")
        .selectExpr("*", f"{gain_sql} AS gain")
    )
    best_splits_df = select_best_candidates(
        candidates_df, ordering, by=["feature_no"]
    ).selectExpr(
        "feature_no",
        "threshold",
        "missing_left",
        "gain",
        "left_n AS left_customers",
        "left_ones AS left_positives",
    )
    return replace_index_with_name(best_splits_df, feature_names)
