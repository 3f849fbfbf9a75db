"""Comparison and blending of predictions from multiple models.

The input has one row per ``model_name`` and customer.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from riskspark.functions.sql import nested_literal, aliased_columns
from riskspark.layout import KEY
from riskspark.limits import collect_models
from riskspark.operators.metrics import lorenz_points, ranking_metrics
from riskspark.operators.ranking import plan_ordering
from riskspark.operators.skew import lookup_join
from riskspark.sources.workspace import ScratchTable

# Blends are rounded so that floating-point summation order cannot break ties between customers.
BLEND_DECIMALS = 9
# Blends whose risk scores are within this tolerance are treated as tied.
SCORE_TIE = 1e-9


def average_predictions(predictions: DataFrame) -> DataFrame:
    """Average each customer's probability and percentile rank over the models that scored them.

    Tied predictions get their midrank, so model calibration does not affect the percentile rank.
    """
    counts = predictions.groupBy("model_name", "prediction").agg(
        *aliased_columns(n="count(*)")
    )
    ordering = plan_ordering(
        predictions, ["model_name"], ["prediction"], descending=False
    )
    percentile_ranks = ordering.running_sums(counts, n="n").selectExpr(
        "model_name", "prediction", "(cum_n - n / 2) / total_n AS share"
    )
    return (
        lookup_join(predictions, percentile_ranks, ["model_name", "prediction"])
        .groupBy(KEY)
        .agg(
            *aliased_columns(
                models="INT(count(*))",
                prediction="avg(prediction)",
                rank_share="avg(share)",
            )
        )
    )


def swap_sets(scored: DataFrame) -> DataFrame:
    """For each model pair, count customers and defaults above both cutoffs or only one.

    Customers are pre-aggregated by the set of cutoffs they exceed, so only the distinct sets are
    exploded into model pairs.
    """
    spark = scored.sparkSession
    models = [
        row.model_name for row in collect_models(scored.select("model_name").distinct())
    ]
    membership_counts = (
        lorenz_points(scored, ["model_name"])
        .filter("in_cut")
        .groupBy(KEY)
        .agg(
            *aliased_columns(
                cuts="sort_array(collect_list(struct(model_name, target)))"
            )
        )
        .groupBy("cuts")
        .agg(*aliased_columns(n="count(*)"))
    )
    # A zero-count placeholder row preserves model pairs with no customers above either cutoff.
    placeholder = spark.range(1).selectExpr("array() AS cuts", "0L AS n")
    in_a = "target_a IS NOT NULL"
    in_b = "target_b IS NOT NULL"
    return (
        membership_counts.union(placeholder)
        .select(*aliased_columns(cuts="map_from_entries(cuts)"), "n")
        .withColumn("models", nested_literal(models, "ARRAY<STRING>"))
        .selectExpr("*", "posexplode(models) AS (position, model_a)")
        .selectExpr(
            "*", "explode(slice(models, position + 2, size(models))) AS model_b"
        )
        .selectExpr("*", "cuts[model_a] AS target_a", "cuts[model_b] AS target_b")
        .groupBy("model_a", "model_b")
        .agg(
            *aliased_columns(
                in_both=f"sum(IF({in_a} AND {in_b}, n, 0))",
                only_a=f"sum(IF({in_a} AND NOT {in_b}, n, 0))",
                only_b=f"sum(IF({in_b} AND NOT {in_a}, n, 0))",
                defaults_only_a=f"sum(IF(target_a = 1 AND NOT {in_b}, n, 0))",
                defaults_only_b=f"sum(IF(target_b = 1 AND NOT {in_a}, n, 0))",
            )
        )
    )


def select_blend(scored: DataFrame, steps: int) -> list[tuple[str, float]]:
    """Run forward selection with replacement (Caruana et al.) on customers scored by all models.

    Returns the model added at each step and the resulting risk score, or an empty list if there is
    only one class. Each step evaluates all candidates in a single job.
    """
    models = [
        row.model_name for row in collect_models(scored.select("model_name").distinct())
    ]
    predictions_sql = (
        "sort_array(collect_list(struct(model_name, prediction))).prediction"
    )
    common_customers = ScratchTable(
        scored.groupBy(KEY)
        .agg(*aliased_columns(target="max(target)", predictions=predictions_sql))
        .filter(f"size(predictions) = {len(models)}")
    )
    n_customers = common_customers.rows.count()
    selected: list[tuple[int, float]] = []
    for blend_size in range(1, steps + 1):
        members = nested_literal([model_idx for model_idx, _ in selected], "ARRAY<INT>")
        mean_sql = f"added -> round((so_far + added) / {blend_size}, {BLEND_DECIMALS})"
        blends_sql = f"""aggregate(members, 0D, (so_far, member) -> so_far + predictions[member],
            so_far -> transform(predictions, {mean_sql}))"""
        candidates = common_customers.rows.withColumn("members", members).selectExpr(
            KEY, "target", f"posexplode({blends_sql}) AS (model_no, prediction)"
        )
        metrics = ranking_metrics(candidates, ["model_no"], group_rows=n_customers)
        scores = dict(metrics.select("model_no", "risk_score").dropna().collect())
        if not scores:
            break
        best_idx = min(
            m
            for m, score in scores.items()
            if score >= max(scores.values()) - SCORE_TIE
        )
        selected.append((best_idx, scores[best_idx]))
    common_customers.discard()
    return [(models[model_idx], score) for model_idx, score in selected]


def blend_weights(selection: list[tuple[str, float]]) -> dict[str, float]:
    """Weight each model by its relative frequency in the result of :func:`select_blend`."""
    return {
        model: n / len(selection)
        for model, n in Counter(m for m, _ in selection).items()
    }


def weighted_blend(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Average each customer's predictions by ``weight`` over the models that scored them.

    ``covered_weight`` is the sum of those models' weights; below 1 the blend is incomplete.
    """
    return (
        lookup_join(predictions, weights, ["model_name"])
        .groupBy(KEY)
        .agg(
            *aliased_columns(
                models="INT(count(*))",
                covered_weight="sum(weight)",
                prediction="least(sum(weight * prediction) / sum(weight), 1)",
            )
        )
    )
