"""Jobs that export, merge, blend and calibrate archived predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.scores import VALID_PREDICTION
from riskspark.functions.sql import create_small_dataframe
from riskspark.layout import KEY
from riskspark.learning.calibration import apply_calibration, fit_calibration
from riskspark.operators.blending import (
    blend_weights,
    average_predictions,
    select_blend,
    swap_sets,
    weighted_blend,
)
from riskspark.operators.merging import LatestVersionTable, split_by_arrival
from riskspark.operators.skew import get_latest_rows
from riskspark.sources.csv_files import (
    OUT_OF_FOLD,
    PREDICTIONS,
    CsvExport,
    ModelExports,
)
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_valid_labelled_scores, read_table
from riskspark.sources.workspace import materialize, resolve_output_folder

_SCORE_KEYS = ["model_name", KEY]
_RECENCY_ORDER = ["scored_at", "score_id"]
_BLEND_WEIGHTS_DIR = "blend_weights"
_CALIBRATION_DIR = "calibration"


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score for each model and customer."""
    projected_scores = scores.select(
        *_SCORE_KEYS, "target", "prediction", *_RECENCY_ORDER
    )
    return materialize(
        get_latest_rows(projected_scores, _SCORE_KEYS, _RECENCY_ORDER).drop(
            *_RECENCY_ORDER
        )
    )


def _read_latest_holdout_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    scores = read_table(spark, input_dir, "past_scores")
    return _get_latest_scores(scores.filter(f"dataset = 'test' AND {VALID_PREDICTION}"))


def export_oof_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's out-of-fold predictions as CSV and return the rows read back.

    Values round-trip exactly, except that NaN becomes null. Any model name is safe to use.
    """
    exports = ModelExports(
        resolve_output_folder(spark, output_dir) / "oof", OUT_OF_FOLD
    )
    exports.write(read_table(spark, input_dir, "past_scores").filter("dataset = 'oof'"))
    return exports.read()


def publish_latest_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Upsert the latest prediction per model and customer, in two batches split at ``cutoff``.

    Rows without a valid prediction are quarantined. Each model's result is written as CSV.
    """
    folder = resolve_output_folder(spark, output_dir) / "published_predictions"
    scores = read_table(spark, input_dir, "past_scores").filter("dataset = 'test'")
    StoredTable(folder / "quarantine").replace(
        scores.filter(f"({VALID_PREDICTION}) IS NOT TRUE")
    )

    valid_scores = scores.filter(VALID_PREDICTION).select(
        *_SCORE_KEYS, "prediction", *_RECENCY_ORDER
    )
    latest_table = LatestVersionTable(folder, key=_SCORE_KEYS, order=_RECENCY_ORDER)
    for batch in split_by_arrival(valid_scores, "scored_at", cutoff):
        latest_table.merge(batch)
    latest_predictions = latest_table.table.read().drop("score_id")
    ModelExports(folder / "files", PREDICTIONS).write(latest_predictions)
    return latest_predictions


def top_risk_swap_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the customers and defaults that enter or leave the riskiest 4% when swapping models.

    Returns one row per model pair, using each model's latest out-of-fold prediction per customer.
    """
    return swap_sets(
        _get_latest_scores(read_valid_labelled_scores(spark, input_dir, "oof"))
    )


def blend_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend all models' holdout predictions by mean probability and mean rank, and write the CSV.

    Uses each model's latest valid prediction. Models that did not score a customer are excluded
    from that customer's averages.
    """
    blend = materialize(
        average_predictions(_read_latest_holdout_scores(spark, input_dir))
    )
    CsvExport(resolve_output_folder(spark, output_dir) / "blend", PREDICTIONS).write(
        blend
    )
    return blend


def greedy_blend_selection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, steps: int = 6
) -> DataFrame:
    """Build a blend by greedy forward selection and store its weights.

    Models are selected with replacement, so selecting one again increases its weight. Returns the
    model selected at each step and the blend's out-of-fold risk score.
    """
    selection = select_blend(
        _get_latest_scores(read_valid_labelled_scores(spark, input_dir, "oof")), steps
    )
    weights = [
        {"model_name": m, "weight": w} for m, w in blend_weights(selection).items()
    ]
    table = StoredTable(resolve_output_folder(spark, output_dir) / _BLEND_WEIGHTS_DIR)
    table.replace(
        create_small_dataframe(spark, weights, "model_name string, weight double")
    )
    history = [
        {"step_no": step_no, "model_name": model, "risk_score": score}
        for step_no, (model, score) in enumerate(selection, start=1)
    ]
    return create_small_dataframe(
        spark, history, "step_no int, model_name string, risk_score double"
    )


def score_with_selected_blend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend the holdout predictions using the stored weights, and write the CSV.

    Runs ``greedy_blend_selection`` first if the output folder has no weights.
    """
    folder = resolve_output_folder(spark, output_dir)
    weights_table = StoredTable(folder / _BLEND_WEIGHTS_DIR)
    if not weights_table.exists():
        greedy_blend_selection(spark, input_dir, folder.path)
    blend = weighted_blend(
        _read_latest_holdout_scores(spark, input_dir), weights_table.read()
    )
    stored_blend = StoredTable(folder / "selected_blend").replace(blend)
    CsvExport(folder / "selected_blend_files", PREDICTIONS).write(stored_blend)
    return stored_blend


def calibrate_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store a logistic calibration (Platt scaling) of each model's out-of-fold predictions.

    The calibrated probability is ``sigmoid(intercept + slope * logit(prediction))``. Both
    coefficients are null when the fit has no unique optimum.
    """
    coefficients = fit_calibration(read_valid_labelled_scores(spark, input_dir, "oof"))
    return StoredTable(
        resolve_output_folder(spark, output_dir) / _CALIBRATION_DIR
    ).replace(coefficients)


def calibrated_predictions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each model's stored calibration to its holdout predictions and write one CSV per model.

    Runs ``calibrate_scores`` first if the output folder has no calibration table. For a model
    without coefficients, ``calibrated`` is null and no CSV is written.
    """
    folder = resolve_output_folder(spark, output_dir)
    calibration_table = StoredTable(folder / _CALIBRATION_DIR)
    if not calibration_table.exists():
        calibrate_scores(spark, input_dir, folder.path)
    latest_scores = _read_latest_holdout_scores(spark, input_dir).drop("target")
    output_table = StoredTable(folder / "calibrated_predictions")
    stored_predictions = output_table.replace(
        apply_calibration(latest_scores, calibration_table.read())
    )
    export_df = stored_predictions.dropna().selectExpr(
        *_SCORE_KEYS, "calibrated AS prediction"
    )
    ModelExports(folder / "calibrated_files", PREDICTIONS).write(export_df)
    return stored_predictions
