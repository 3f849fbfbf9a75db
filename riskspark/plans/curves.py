"""Jobs that process the archived per-round predictions of boosting runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.numeric import nan_as_null
from riskspark.functions.scores import VALID_TARGET, VALID_PREDICTION
from riskspark.layout import KEY
from riskspark.operators.metrics import ranking_metrics
from riskspark.operators.skew import get_latest_rows, lookup_join
from riskspark.operators.stopping import find_stopping_rounds
from riskspark.sources.csv_files import OUT_OF_FOLD, ModelExports
from riskspark.sources.tables import read_table
from riskspark.sources.workspace import materialize, resolve_output_folder

_RUN_KEYS = ["model_name", "fold"]


def _read_validation_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "round_scores").filter("dataset = 'valid'")


def _compute_learning_curves(round_scores: DataFrame) -> DataFrame:
    """Compute log-loss and risk score per run, dataset split and boosting round."""
    group_keys = [*_RUN_KEYS, "dataset", "round_no"]
    predictions = (
        round_scores.filter(VALID_TARGET)
        .selectExpr("*", "posexplode(predictions) AS (position, prediction)")
        .selectExpr("* EXCEPT (predictions, position)", "position + 1 AS round_no")
        .filter(VALID_PREDICTION)
    )
    metrics = ranking_metrics(predictions, group_keys, ("prediction", KEY, "trace_id"))
    return metrics.select(*group_keys, "n_rows", "log_loss", "risk_score")


def union_fold_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the out-of-fold table from the final validation prediction per model and customer.

    Deduplicates by keeping the highest ``trace_id``; ``candidates`` is the row count before
    deduplication. The last element of ``predictions`` is used even if it is null or NaN.
    """
    final_predictions = (
        _read_validation_scores(spark, input_dir)
        .filter("size(predictions) > 0")
        .selectExpr(
            "model_name",
            KEY,
            "fold",
            "target",
            f"{nan_as_null('try_element_at(predictions, -1)')} AS prediction",
            "size(predictions) AS round_no",
            "trace_id",
        )
    )
    return get_latest_rows(
        final_predictions, ["model_name", KEY], ["trace_id"], "candidates"
    ).drop("trace_id")


def learning_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-round log-loss and risk score for each fold's training and validation splits.

    An invalid prediction is excluded from its own round only. A growing gap between the splits
    indicates overfitting.
    """
    return _compute_learning_curves(read_table(spark, input_dir, "round_scores"))


def early_stopping(
    spark: SparkSession, input_dir: str, patiences: Sequence[int] = (3, 1500)
) -> DataFrame:
    """Find each run's early-stopping round and best round for every patience value.

    A run stops when validation log-loss or risk score has not improved for ``patience`` rounds.
    ``reason`` is the metric that triggered the stop, or ``rounds_ended`` if neither did.
    """
    return find_stopping_rounds(
        _compute_learning_curves(_read_validation_scores(spark, input_dir)),
        _RUN_KEYS,
        patiences,
    )


def best_round_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    patience: int = 3,
) -> DataFrame:
    """Build the out-of-fold table from each fold's best round and write one CSV per model.

    Rows without a valid prediction at that round are dropped. The rest are deduplicated per model
    and customer by keeping the highest ``trace_id``.
    """
    round_scores = _read_validation_scores(spark, input_dir)
    stopping_rounds = find_stopping_rounds(
        _compute_learning_curves(round_scores), _RUN_KEYS, [patience]
    )
    best_round_scores = (
        lookup_join(
            round_scores,
            materialize(stopping_rounds.select(*_RUN_KEYS, "best_round")),
            _RUN_KEYS,
        )
        .selectExpr(
            "model_name",
            KEY,
            "fold",
            "best_round",
            "target",
            "get(predictions, best_round - 1) AS prediction",
            "trace_id",
        )
        .filter(VALID_PREDICTION)
    )
    oof_predictions = materialize(
        get_latest_rows(best_round_scores, ["model_name", KEY], ["trace_id"]).drop(
            "trace_id"
        )
    )
    ModelExports(
        resolve_output_folder(spark, output_dir) / "best_round_oof", OUT_OF_FOLD
    ).write(oof_predictions)
    return oof_predictions
