"""Exact ranking metrics for any number of groups in one pass.

Scored rows have a ``target`` and a ``prediction``. They are ranked by descending prediction, with
the remaining ``order_by`` columns as tiebreakers, so results do not depend on the partitioning or
row order of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskspark.functions.scores import (
    CLASS_WEIGHT,
    NEGATIVE_WEIGHT,
    VALID_TARGET_AND_PREDICTION,
    ROW_LOG_LOSS,
    probability_band,
    top_weight_cutoff,
)
from riskspark.functions.sql import format_column_list, aliased_columns, quote
from riskspark.layout import KEY
from riskspark.operators.ranking import plan_ordering

PREDICTION_ORDER = ("prediction", KEY)


def ideal_gini_sql(positives: str, negatives: str) -> str:
    """Return closed-form SQL for a perfect ranking's weighted Gini; null if a class is absent."""
    negative_weight = f"{NEGATIVE_WEIGHT}D * {negatives}"
    total_weight = f"({negative_weight} + {positives})"
    gini = f"{negative_weight} * ({total_weight} + 1 - {NEGATIVE_WEIGHT}) / (2 * {total_weight})"
    return f"IF({positives} > 0 AND {negatives} > 0, {gini}, NULL)"


def risk_score_sql(
    positives: str, negatives: str, inversions: str, captured: str
) -> str:
    """Return SQL that computes the risk score from aggregate counts.

    ``inversions`` counts the pairs in which a negative outranks a positive (a default). Each lowers
    the weighted Gini by the same amount. ``captured`` counts the positives within the top-weight
    cutoff.
    """
    inversion_penalty = f"try_divide({NEGATIVE_WEIGHT}D * {inversions}, {positives})"
    normalized_gini = (
        f"1 - {inversion_penalty} / {ideal_gini_sql(positives, negatives)}"
    )
    return f"({normalized_gini} + try_divide({captured}, {positives})) / 2"


def lorenz_points(
    scored: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str] = PREDICTION_ORDER,
    group_rows: int | None = None,
) -> DataFrame:
    """Add each row's class weight, cumulative weight and positives, and their shares of the total."""
    ordering = plan_ordering(scored, group_by, order_by, group_rows=group_rows)
    return ordering.running_sums(
        scored, weight=CLASS_WEIGHT, positives="target"
    ).selectExpr(
        "*",
        f"{CLASS_WEIGHT} AS weight",
        "cum_weight / total_weight AS weight_share",
        "try_divide(cum_positives, total_positives) AS lorenz",
        f"cum_weight <= {top_weight_cutoff('total_weight')} AS in_cut",
    )


def ranking_metrics(
    scored: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str] = PREDICTION_ORDER,
    group_rows: int | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Return one row of metrics per group. Column pruning skips any the caller does not select.

    ``capture_rate`` is the share of defaults in the riskiest 4% of class weight,
    ``normalized_gini`` is the weighted Gini divided by that of a perfect ranking, and
    ``risk_score`` is their mean. All three are null unless both classes are present.
    ``extra_aggs`` specifies additional SQL aggregates.
    """
    has_both_classes = "positives > 0 AND positives < n_rows"
    agg_exprs = {
        "n_rows": "count(*)",
        "positives": "count_if(target = 1)",
        "budget": top_weight_cutoff("sum(weight)"),
        "cut_rows": "count_if(in_cut)",
        "cut_positives": "count_if(in_cut AND target = 1)",
        "log_loss": f"avg({ROW_LOG_LOSS})",
        **extra_aggs,
    }
    return (
        lorenz_points(scored, group_by, order_by, group_rows)
        .groupBy(*group_by)
        .agg(
            *aliased_columns(**agg_exprs, area="sum(weight * (lorenz - weight_share))")
        )
        .selectExpr(
            *map(quote, group_by),
            *agg_exprs,
            f"IF({has_both_classes}, cut_positives / positives, NULL) AS capture_rate",
            f"IF({has_both_classes}, area, NULL) AS weighted_gini",
            f"{ideal_gini_sql('positives', '(n_rows - positives)')} AS ideal_gini",
        )
        .selectExpr(
            "*",
            "weighted_gini / ideal_gini AS normalized_gini",
            "(capture_rate + weighted_gini / ideal_gini) / 2 AS risk_score",
        )
    )


def cross_entropy(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's mean log loss over valid rows, with valid and rejected row counts."""
    return scored.groupBy(*group_by).agg(
        *aliased_columns(
            n_rows=f"count_if({VALID_TARGET_AND_PREDICTION})",
            rejected_rows=f"count(*) - count_if({VALID_TARGET_AND_PREDICTION})",
            log_loss=f"avg(IF({VALID_TARGET_AND_PREDICTION}, {ROW_LOG_LOSS}, NULL))",
        )
    )


def roc_auc(
    scored: DataFrame,
    group_by: Sequence[str],
    score_col: str = "prediction",
    group_rows: int | None = None,
) -> DataFrame:
    """Return the ROC AUC of ``score_col`` for each group, counting tied pairs as half.

    Concordant (positive, negative) pairs are counted with running sums over the distinct scores,
    so the pairs are never materialized.
    """
    class_counts = scored.groupBy(*group_by, score_col).agg(
        *aliased_columns(ones="count_if(target = 1)", zeros="count_if(target = 0)")
    )
    ordering = plan_ordering(
        scored, group_by, [score_col], descending=False, group_rows=group_rows
    )
    auc_sql = "try_divide(sum(ones * (cum_zeros - zeros / 2)), DOUBLE(sum(ones)) * sum(zeros))"
    return (
        ordering.running_sums(class_counts, zeros="zeros")
        .groupBy(*group_by)
        .agg(*aliased_columns(auc=auc_sql))
    )


def calibration_bands(
    scored: DataFrame, group_by: Sequence[str], num_bands: int = 10
) -> DataFrame:
    """Return predicted and observed default rates in equal-width probability bands."""
    partition_clause = (
        f"PARTITION BY {format_column_list(group_by)}" if group_by else ""
    )
    cum_positives_sql = f"sum(positives) OVER ({partition_clause} ORDER BY band DESC)"
    return (
        scored.selectExpr("*", f"{probability_band('prediction', num_bands)} AS band")
        .groupBy(*group_by, "band")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                positives="sum(target)",
                mean_prediction="avg(prediction)",
                default_rate="sum(target) / count(*)",
                weighted_default_rate=f"sum(target) / sum({CLASS_WEIGHT})",
            )
        )
        .selectExpr(
            "*",
            f"try_divide({cum_positives_sql}, sum(positives) OVER ({partition_clause})) AS found_share",
        )
    )
