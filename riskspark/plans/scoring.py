"""Jobs that score new customers with saved tree models, and evaluate and explain the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.scores import probability_band
from riskspark.functions.sql import aliased_columns
from riskspark.layout import KEY, Layout
from riskspark.learning.dependence import compute_partial_dependence
from riskspark.learning.ensemble import Ensemble
from riskspark.learning.explain import (
    evaluate_column_ablation,
    compute_family_contributions,
    compare_half_precision_predictions,
)
from riskspark.learning.saved_models import (
    get_used_features,
    select_last_fold,
    load_last_fold,
    score_all_folds,
)
from riskspark.operators.features import (
    build_customer_features,
    feature_exprs,
    build_month_end_snapshots,
)
from riskspark.operators.labels import join_resolved_labels
from riskspark.operators.metrics import ranking_metrics
from riskspark.plans.features import load_or_build_scoring_features
from riskspark.sources.csv_files import PREDICTIONS, CsvExport, ModelExports
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import materialize, resolve_output_folder

PRODUCTION_MODEL = "dart_main"


def load_saved_model(spark: SparkSession, input_dir: str, model_name: str) -> Ensemble:
    """Load the last fold of the named model from the ``saved_trees`` table."""
    return load_last_fold(read_table(spark, input_dir, "saved_trees"), model_name)


def _build_model_features(
    spark: SparkSession, input_dir: str, model: Ensemble
) -> tuple[DataFrame, Layout]:
    """Return scoring features for only the columns that the model uses, plus the full layout."""
    statements, layout = read_statements(spark, input_dir, "test_statements")
    return (
        build_customer_features(statements, layout.needed_for(model.features)),
        layout,
    )


def _build_features_for_trees(
    spark: SparkSession, input_dir: str, trees: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Return scoring features for only the columns the trees use, plus SQL expressions by name."""
    statements, layout = read_statements(spark, input_dir, "test_statements")
    exprs = feature_exprs(layout)
    return (
        build_customer_features(
            statements, layout.needed_for(get_used_features(trees, exprs))
        ),
        exprs,
    )


def score_with_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Apply a saved model's last fold to the stored scoring features and export the result as CSV.

    Tree splits resolve features by name. Predictions are probabilities, with no threshold applied.
    The output path is logged, and the returned DataFrame is read back from the exported files.
    """
    trees, _ = select_last_fold(read_table(spark, input_dir, "saved_trees"), model_name)
    output_path = resolve_output_folder(spark, output_dir)
    features = load_or_build_scoring_features(
        spark, input_dir, FeatureStore(output_path)
    )
    scored = score_all_folds(
        features, feature_exprs(Layout.of_features(features.schema)), trees
    )
    return PREDICTIONS.read(
        spark, CsvExport(output_path / "predictions", PREDICTIONS).write(scored)
    )


def score_with_fold_average(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each saved model's predictions across all its folds and write one CSV per model.

    ``prediction`` is the mean of the per-fold probabilities. ``lowest`` and ``highest`` give their
    range, which shows how sensitive the prediction is to the choice of fold.
    """
    trees = read_table(spark, input_dir, "saved_trees")
    fold_averages = (
        score_all_folds(*_build_features_for_trees(spark, input_dir, trees), trees)
        .groupBy("model_name", KEY)
        .agg(
            *aliased_columns(
                folds="INT(count(*))",
                prediction="avg(prediction)",
                lowest="min(prediction)",
                highest="max(prediction)",
                last_fold_prediction="max_by(prediction, fold)",
            )
        )
    )
    output_path = resolve_output_folder(spark, output_dir)
    stored_averages = StoredTable(output_path / "fold_averages").replace(fold_averages)
    ModelExports(output_path / "fold_average_files", PREDICTIONS).write(stored_averages)
    return stored_averages


def holdout_evaluation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate every fold of every saved model on the scoring customers that now have a label.

    These customers postdate all training data, so this is an out-of-time test score. The ranking
    metrics are null unless both classes are present.
    """
    trees = read_table(spark, input_dir, "saved_trees")
    features, exprs = _build_features_for_trees(spark, input_dir, trees)
    labelled_features = join_resolved_labels(
        features, read_table(spark, input_dir, "default_labels")
    )
    scored = materialize(score_all_folds(labelled_features, exprs, trees, ["target"]))
    return (
        trees.select("model_name", "fold")
        .distinct()
        .join(
            ranking_metrics(scored, ["model_name", "fold"]),
            ["model_name", "fold"],
            "left",
        )
        .selectExpr(
            "model_name",
            "fold",
            "coalesce(n_rows, 0) AS customers",
            "coalesce(positives, 0) AS positives",
            "capture_rate",
            "normalized_gini",
            "risk_score",
            "log_loss",
        )
    )


def half_precision_score_shift(
    spark: SparkSession, input_dir: str, model_name: str = PRODUCTION_MODEL
) -> DataFrame:
    """Measure how predictions change when inputs are rounded to half precision, as in training.

    ``trees_changed`` counts the trees in which rounding routes the customer to a different leaf.
    """
    model = load_saved_model(spark, input_dir, model_name)
    return compare_half_precision_predictions(
        *_build_model_features(spark, input_dir, model), model
    )


def column_ablation_importance(
    spark: SparkSession, input_dir: str, model_name: str = PRODUCTION_MODEL
) -> DataFrame:
    """Measure a saved model's holdout performance with each statement column ablated in turn.

    All features derived from the column are set to null, simulating an upstream feed failure. The
    ``none`` row is the baseline, and ``mean_shift`` is the mean absolute prediction change from it.
    """
    model = load_saved_model(spark, input_dir, model_name)
    features, layout = _build_model_features(spark, input_dir, model)
    labelled_features = join_resolved_labels(
        features, read_table(spark, input_dir, "default_labels")
    )
    return evaluate_column_ablation(labelled_features, layout, model)


def explain_scores_by_family(
    spark: SparkSession, input_dir: str, model_name: str = PRODUCTION_MODEL
) -> DataFrame:
    """Decompose each customer's margin into Shapley contributions by feature family.

    The families are delinquency, spend, payment, balance and risk. A family is masked by setting
    all its features to null. The five contributions sum to ``margin`` minus ``base_margin``, the
    margin with every family masked.
    """
    model = load_saved_model(spark, input_dir, model_name)
    return compute_family_contributions(
        *_build_model_features(spark, input_dir, model), model
    )


def partial_dependence(
    spark: SparkSession, input_dir: str, model_name: str = PRODUCTION_MODEL
) -> DataFrame:
    """Compute the partial dependence of a saved model's default probability on each used feature.

    Latest-value categorical features are evaluated at every category, and all others at their nine
    deciles. ``mean_prediction`` is the mean over all scoring customers with the feature set to that
    value and all other features, including derived ones, held fixed.
    """
    model = load_saved_model(spark, input_dir, model_name)
    return compute_partial_dependence(
        *_build_model_features(spark, input_dir, model), model
    )


def _compute_score_history(
    spark: SparkSession, input_dir: str, model_name: str
) -> DataFrame:
    model = load_saved_model(spark, input_dir, model_name)
    statements, layout = read_statements(spark, input_dir, "test_statements")
    layout = layout.needed_for(model.features)
    probability = model.probability(feature_exprs(layout))
    customer_window = f"OVER (PARTITION BY {KEY} ORDER BY as_of)"
    return (
        build_month_end_snapshots(statements, layout)
        .select(KEY, "as_of", "n_rows", probability.alias("prediction"))
        .selectExpr(
            "*",
            f"lag(prediction) {customer_window} AS previous_prediction",
            f"max(prediction) {customer_window} AS peak_prediction",
        )
    )


def monthly_score_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Backfill and store every customer's default probability at each month end.

    Scores are point-in-time: each uses only the statements loaded by that month end.
    ``previous_prediction`` is the customer's prior score and ``peak_prediction`` the running
    maximum.
    """
    table = StoredTable(
        resolve_output_folder(spark, output_dir) / "score_history",
        partition_by=["as_of"],
    )
    return table.replace(_compute_score_history(spark, input_dir, model_name))


def risk_band_migration(
    spark: SparkSession, input_dir: str, model_name: str = PRODUCTION_MODEL
) -> DataFrame:
    """Compute the transition matrix over ten probability bands for consecutive month-end scores.

    ``moves`` is the number of transitions, and ``share`` is the fraction of all transitions from
    ``from_band`` that end in ``to_band``.
    """
    band_cols = aliased_columns(
        from_band=probability_band("previous_prediction"),
        to_band=probability_band("prediction"),
    )
    return (
        _compute_score_history(spark, input_dir, model_name)
        .filter("previous_prediction IS NOT NULL")
        .groupBy(*band_cols)
        .agg(*aliased_columns(moves="count(*)"))
        .selectExpr("*", "moves / sum(moves) OVER (PARTITION BY from_band) AS share")
    )
