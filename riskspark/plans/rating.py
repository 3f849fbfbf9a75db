"""Jobs that evaluate and compare models using their archived predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.scores import VALID_PREDICTION
from riskspark.functions.sql import aliased_columns
from riskspark.layout import KEY
from riskspark.operators.bootstrap import risk_score_intervals
from riskspark.operators.drift import prediction_psi
from riskspark.operators.metrics import (
    calibration_bands,
    cross_entropy,
    lorenz_points,
    ranking_metrics,
    roc_auc,
)
from riskspark.operators.profiling import count_history_months
from riskspark.operators.ranking import plan_ordering
from riskspark.operators.sketches import estimate_risk_score, estimate_top_threshold
from riskspark.operators.skew import lookup_join
from riskspark.sources.tables import read_valid_labelled_scores, read_table
from riskspark.sources.workspace import materialize

_RANKING_KEYS = ("model_name", "dataset")
_RANKING_ORDER = ("prediction", KEY, "score_id")


def _rate(scores: DataFrame, by: Sequence[str], *metric_exprs: str) -> DataFrame:
    return ranking_metrics(scores, by, _RANKING_ORDER).selectExpr(*by, *metric_exprs)


def rank_by_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank rows within each model and dataset, both by prediction and by target (the ideal rank).

    Ties are broken by descending customer key, then descending ``score_id``, so ranks are exact and
    unique. Unlabelled rows are also ranked.
    """
    scores = read_table(spark, input_dir, "past_scores").filter(VALID_PREDICTION)
    score_ordering = plan_ordering(scores, _RANKING_KEYS, _RANKING_ORDER)
    target_ordering = plan_ordering(scores, _RANKING_KEYS, ("target", KEY, "score_id"))
    ranked = target_ordering.rank(
        score_ordering.rank(scores, "score_rank"), "ideal_rank"
    )
    return ranked.select("score_id", *_RANKING_KEYS, KEY, "score_rank", "ideal_rank")


def lorenz_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cumulative share of defaults and of class weight at every row.

    Rows are ordered by descending prediction. Non-defaults have weight 20 and defaults weight 1.
    """
    return lorenz_points(
        read_valid_labelled_scores(spark, input_dir), _RANKING_KEYS, _RANKING_ORDER
    ).select(
        "score_id",
        *_RANKING_KEYS,
        "weight",
        "cum_weight",
        "cum_positives",
        "weight_share",
        "lorenz",
    )


def capture_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of defaults that each model captures in the top 4% of class weight.

    The row that would exceed ``budget`` is excluded. The rate is null if there are no defaults.
    """
    count_cols = ("budget", "positives", "cut_rows", "cut_positives")
    capture_rate_expr = "try_divide(cut_positives, positives) AS capture_rate"
    return _rate(
        read_valid_labelled_scores(spark, input_dir),
        _RANKING_KEYS,
        *count_cols,
        capture_rate_expr,
    )


def normalized_gini(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the weighted Gini, the ideal Gini and their ratio for each model and dataset.

    All three are null unless both classes are present. A poor ranking can score below -1.
    """
    gini_cols = ("weighted_gini", "ideal_gini", "normalized_gini")
    return _rate(
        read_valid_labelled_scores(spark, input_dir),
        _RANKING_KEYS,
        "n_rows",
        *gini_cols,
    )


def oof_risk_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's risk score and its two components on pooled out-of-fold predictions.

    This is the model selection metric. It depends only on the order of the predictions, and it is
    not the mean of the per-fold scores.
    """
    metric_cols = (
        "n_rows",
        "positives",
        "capture_rate",
        "normalized_gini",
        "risk_score",
    )
    return _rate(
        read_valid_labelled_scores(spark, input_dir, "oof"),
        ["model_name"],
        *metric_cols,
    )


def fold_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the risk score for each model and validation fold."""
    scores = read_valid_labelled_scores(spark, input_dir, "oof").filter(
        "fold IS NOT NULL"
    )
    return _rate(scores, ["model_name", "fold"], "n_rows", "positives", "risk_score")


def log_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's unweighted log loss and count the rows rejected as invalid.

    A valid row has a 0/1 target and a prediction in [0, 1]. An incorrect prediction of exactly 0 or
    1 gives a large but finite loss.
    """
    return cross_entropy(read_table(spark, input_dir, "past_scores"), _RANKING_KEYS)


def calibration_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare predicted and observed default rates across ten probability bands.

    ``found_share`` is the cumulative share of defaults in the current band and all higher bands.
    """
    return calibration_bands(
        read_valid_labelled_scores(spark, input_dir), _RANKING_KEYS
    )


def model_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List registered models with their fit status and, if fitted, out-of-fold and holdout scores.

    Model names are matched exactly, and scores for unregistered models are ignored.
    """
    scores = (
        _rate(read_valid_labelled_scores(spark, input_dir), _RANKING_KEYS, "risk_score")
        .groupBy("model_name")
        .agg(
            *aliased_columns(
                **{
                    d: f"max(IF(dataset = '{d}', risk_score, NULL))"
                    for d in ("oof", "test")
                }
            )
        )
    )
    return (
        read_table(spark, input_dir, "model_specs")
        .join(scores, "model_name", "left")
        .selectExpr(
            "model_name",
            "model_type",
            "fitted AS is_fitted",
            "IF(fitted, oof, NULL) AS train_score",
            "IF(fitted, test, NULL) AS test_score",
        )
    )


def model_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank models by pooled out-of-fold risk score, and report fold statistics and ROC AUC.

    A difference smaller than ``fold_std`` is probably noise; use :func:`bootstrap_risk_score` for a
    better estimate of the uncertainty.
    """
    scores = read_valid_labelled_scores(spark, input_dir, "oof")
    fold_stats = (
        fold_scores(spark, input_dir)
        .groupBy("model_name")
        .agg(
            *aliased_columns(
                folds="count(risk_score)",
                fold_mean="avg(risk_score)",
                fold_std="stddev_samp(risk_score)",
                fold_min="min(risk_score)",
            )
        )
    )
    return (
        _rate(scores, ["model_name"], "risk_score")
        .join(roc_auc(scores, ["model_name"]), "model_name")
        .join(fold_stats, "model_name", "left")
        .selectExpr(
            "model_name",
            "row_number() OVER (ORDER BY risk_score DESC NULLS LAST, model_name) AS place",
            "risk_score",
            "INT(coalesce(folds, 0)) AS folds",
            "fold_mean",
            "fold_std",
            "fold_min",
            "auc",
        )
    )


def risk_score_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's out-of-fold risk score, segmented by months of statement history.

    This shows performance on thin-file customers. Each segment is ranked independently, and
    customers without dated statements are assigned 0 months.
    """
    scores = read_valid_labelled_scores(spark, input_dir, "oof").select(
        "model_name", "target", *_RANKING_ORDER
    )
    history_months = count_history_months(
        read_table(spark, input_dir, "train_statements")
    )
    segmented = materialize(
        lookup_join(scores, history_months, [KEY], "left").fillna(0, "history_months")
    )
    return _rate(
        segmented, ["model_name", "history_months"], "n_rows", "positives", "risk_score"
    )


def prediction_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure drift between each model's out-of-fold and holdout predictions.

    The population stability index (PSI) needs no labels, so it can flag problems long before a risk
    score is available. It is null for a model with valid predictions in only one of the datasets.
    """
    return prediction_psi(
        read_table(spark, input_dir, "past_scores").filter(VALID_PREDICTION)
    )


def approx_risk_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's risk score from a histogram, without ranking individual rows.

    Counts are exact. Apart from tie-breaking differences, the error in the score is at most 0.003
    plus a single default's share of all defaults.
    """
    return estimate_risk_score(
        read_valid_labelled_scores(spark, input_dir), _RANKING_KEYS
    )


def approx_review_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's probability threshold for the top 4% of class weight.

    This is the threshold for sending accounts to manual review. The result is always an observed
    prediction value.
    """
    return estimate_top_threshold(
        read_valid_labelled_scores(spark, input_dir), _RANKING_KEYS
    )


def bootstrap_risk_score(
    spark: SparkSession, input_dir: str, resamples: int = 100, seed: int = 42
) -> DataFrame:
    """Bootstrap a standard error and 95% confidence interval for each out-of-fold risk score.

    ``low`` and ``high`` are percentiles over seeded resamples of each model's rows. Use them to
    distinguish a real improvement from noise.
    """
    scores = read_valid_labelled_scores(spark, input_dir, "oof")
    return risk_score_intervals(scores, ["model_name"], _RANKING_ORDER, resamples, seed)
