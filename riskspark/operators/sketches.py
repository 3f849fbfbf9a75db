"""Estimates from mergeable sketches, which need no sort and shuffle only the sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scores import (
    CLASS_WEIGHT,
    NEGATIVE_WEIGHT,
    TOP_PERCENT,
    top_weight_cutoff,
)
from riskspark.functions.sql import format_column_list, aliased_columns
from riskspark.layout import KEY
from riskspark.limits import MAX_MODELS
from riskspark.operators.metrics import risk_score_sql
from riskspark.operators.skew import lookup_join
from riskspark.sources.workspace import materialize

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# Predictions for the positive class are split into 2**SCORE_BIN_BITS equal-frequency bins.
SCORE_BIN_BITS = 9
# Number of quantiles used to approximate each class when estimating the top threshold.
THRESHOLD_POINTS = 1_000
# Customer sketches have 2**14 registers, for a standard error below 1%.
CUSTOMER_SKETCH_BITS = 14


def _approx_quantiles_sql(
    value_sql: str, probabilities: Sequence[float], accuracy: int = SKETCH_ACCURACY
) -> str:
    return f"percentile_approx({value_sql}, array({', '.join(f'{p!r}D' for p in probabilities)}), {accuracy})"


def _score_histogram(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts in bins whose edges are quantiles of positive-class predictions.

    Predictions equal to an edge get their own bin. Each bin therefore holds either a single tied
    value or at most about 1/512 of the positives, regardless of class imbalance.
    """
    num_bins = 2**SCORE_BIN_BITS
    edges_sql = _approx_quantiles_sql(
        "IF(target = 1, prediction, NULL)", [i / num_bins for i in range(1, num_bins)]
    )
    edges_df = materialize(
        scored_df.groupBy(*by).agg(*aliased_columns(edges=edges_sql))
    )
    if edges_df.count() <= MAX_MODELS.of(scored_df.sparkSession):
        binned_df = scored_df.join(F.broadcast(edges_df), list(by))
    else:
        binned_df = lookup_join(scored_df, edges_df, by)
    binned_df = binned_df.withColumn("below", F.lit(0))
    for step in (2**bit for bit in reversed(range(SCORE_BIN_BITS))):
        search_step_sql = (
            f"below + IF(edges[below + {step - 1}] < prediction, {step}, 0)"
        )
        binned_df = binned_df.withColumn("below", F.expr(search_step_sql))
    bin_index = F.expr("2 * below + INT(get(edges, below) <=> prediction) AS bin")
    return binned_df.groupBy(*by, bin_index).agg(
        *aliased_columns(ones="count_if(target = 1)", zeros="count_if(target = 0)")
    )


def estimate_risk_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the risk score per group, assuming classes are evenly mixed in each histogram bin.

    Ignoring tie order, the error is below 0.003 plus 1 / (number of positives).
    """
    partition_clause = f"PARTITION BY {format_column_list(by)}"
    weight_sql = f"(ones + {NEGATIVE_WEIGHT} * zeros)"
    top_fraction_sql = (
        f"({top_weight_cutoff('total_weight')} - weight_above) / {weight_sql}"
    )
    return (
        _score_histogram(scored_df, by)
        .selectExpr(
            "*",
            f"sum(zeros) OVER ({partition_clause} ORDER BY bin DESC) - zeros AS zeros_above",
            f"sum({weight_sql}) OVER ({partition_clause} ORDER BY bin DESC) - {weight_sql} AS weight_above",
            f"sum({weight_sql}) OVER ({partition_clause}) AS total_weight",
        )
        .groupBy(*by)
        .agg(
            *aliased_columns(
                n_rows="sum(ones + zeros)",
                positives="sum(ones)",
                risk_score=risk_score_sql(
                    positives="sum(ones)",
                    negatives="sum(zeros)",
                    inversions="sum(ones * (zeros_above + zeros / 2))",
                    captured=f"sum(ones * least(greatest({top_fraction_sql}, 0), 1))",
                ),
            )
        )
    )


def estimate_top_threshold(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's threshold for the top 4% of class weight, within 0.06% of that weight.

    Quantile sketches do not support weights, so each class is sketched separately and the
    resulting quantiles are weighted.
    """
    midpoints = [(i + 0.5) / THRESHOLD_POINTS for i in range(THRESHOLD_POINTS)]
    partition_clause = f"PARTITION BY {format_column_list(by)}"
    cumulative_weight_sql = f"sum(weight / {THRESHOLD_POINTS}) OVER ({partition_clause} ORDER BY point DESC)"
    cutoff_reached_sql = f"weight_from_top >= total_weight * {TOP_PERCENT / 100}D"
    return (
        scored_df.groupBy(*by, "target")
        .agg(
            *aliased_columns(
                weight=f"sum({CLASS_WEIGHT})",
                points=_approx_quantiles_sql("prediction", midpoints),
            )
        )
        .selectExpr("*", f"sum(weight) OVER ({partition_clause}) AS total_weight")
        .selectExpr(*by, "weight", "total_weight", "explode(points) AS point")
        .selectExpr("*", f"{cumulative_weight_sql} AS weight_from_top")
        .groupBy(*by, "total_weight")
        .agg(*aliased_columns(threshold=f"max(IF({cutoff_reached_sql}, point, NULL))"))
    )


def percentile_edges(
    long_df: DataFrame, by: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles 1 to 99 of ``value`` per group. Each is an observed value."""
    percentiles_sql = _approx_quantiles_sql(
        "value", [i / 100 for i in range(1, 100)], accuracy
    )
    return (
        long_df.filter("value IS NOT NULL")
        .groupBy(*by)
        .agg(*aliased_columns(n_values="count(*)", edges=percentiles_sql))
        .selectExpr(*by, "n_values", "posexplode(edges) AS (position, edge)")
        .selectExpr(*by, "position + 1 AS edge_no", "n_values", "edge")
    )


def monthly_customer_sketches(statements: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of customers per group and statement month."""
    return (
        statements.filter(f"{KEY} IS NOT NULL AND s_2 IS NOT NULL")
        .groupBy(*by, F.expr("trunc(s_2, 'month') AS statement_month"))
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                sketch=f"hll_sketch_agg({KEY}, {CUSTOMER_SKETCH_BITS})",
            )
        )
    )


def merge_customer_sketches(sketches_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the monthly sketches of multiple batches into one row per group and month."""
    agg_exprs = aliased_columns(n_rows="sum(n_rows)", sketch="hll_union_agg(sketch)")
    return sketches_df.groupBy(*by, "statement_month").agg(*agg_exprs)


def active_customers(sketches_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts from the monthly sketches."""
    cumulative_sketch_sql = f"hll_union_agg(sketch) OVER (PARTITION BY {format_column_list(by)} ORDER BY statement_month)"
    return sketches_df.selectExpr(
        *by,
        "statement_month",
        "n_rows",
        "hll_sketch_estimate(sketch) AS customers",
        f"hll_sketch_estimate({cumulative_sketch_sql}) AS customers_so_far",
    )
