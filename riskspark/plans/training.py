"""Model training jobs.

Jobs that deliver a model train for 10,500 rounds by default; :mod:`riskspark.plans.short_runs` has
variants with only a few rounds. Verification and comparison jobs are short by default.

When rerun with the same ``output_dir``, a job skips any work it has already completed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.sql import nested_literal, create_small_dataframe
from riskspark.layout import KEY
from riskspark.learning.cross_validation import (
    FinishedRun,
    Run,
    cross_validate,
    train_runs,
)
from riskspark.learning.fold_model import FoldModel, score_customers
from riskspark.learning.refit import LEAVES_SCHEMA, refit_leaves
from riskspark.learning.registry import ModelRegistry
from riskspark.learning.saved_models import load_last_fold
from riskspark.learning.selection import eliminate_features, compute_feature_importance
from riskspark.learning.settings import BOOSTING_TYPES, Intervals, Settings
from riskspark.learning.stumps import fit_scorecard
from riskspark.learning.training_set import TrainingSet
from riskspark.operators.features import build_customer_features, feature_exprs
from riskspark.operators.labels import (
    join_resolved_labels,
    resolve_labels,
    deduplicate_training_rows,
)
from riskspark.operators.metrics import roc_auc
from riskspark.plans.features import (
    load_or_build_scoring_features,
    load_or_build_training_features,
    read_training_layout,
)
from riskspark.session import run_concurrently
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.files import Folder, unique_name
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)


def load_training_set(
    input_dir: str, folder: Folder, settings: Settings
) -> TrainingSet:
    """Prepare a training set from an output folder's stored features, building them if missing."""
    store = FeatureStore(folder)
    features_df = load_or_build_training_features(folder.spark, input_dir, store)
    return TrainingSet.prepare(
        features_df, store.codes_folder, settings.seed, settings.bins
    )


def _run_folder(folder: Folder, settings: Settings) -> Folder:
    return folder / "runs" / settings.label


def _compute_oof_predictions(
    input_dir: str, folder: Folder, settings: Settings
) -> DataFrame:
    with scratch_scope():
        training_set = load_training_set(input_dir, folder, settings)
        return cross_validate(
            training_set, settings, _run_folder(folder, settings)
        ).out_of_fold


def cross_validate_dart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rounds: int = Settings.rounds,
    folds: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate boosted trees with dropout; save the models and out-of-fold predictions.

    Returns each training customer's out-of-fold prediction. The predictions are also written as CSV
    to the run's folder under ``runs/``, along with a report of the risk scores.
    """
    settings = Settings("dart", rounds, folds, seed)
    return _compute_oof_predictions(
        input_dir, resolve_output_folder(spark, output_dir), settings
    )


def cross_validate_gbdt(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rounds: int = Settings.rounds,
    folds: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate gradient-boosted trees; save the models and out-of-fold predictions.

    Like :func:`cross_validate_dart`, but a fold stops early once a validation metric has not
    improved for 1,500 rounds, and its model is truncated to the best round.
    """
    settings = Settings("gbdt", rounds, folds, seed)
    return _compute_oof_predictions(
        input_dir, resolve_output_folder(spark, output_dir), settings
    )


def cross_validate_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rounds: int = Settings.rounds,
    folds: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate a random forest; save the models and out-of-fold predictions.

    Like :func:`cross_validate_dart`, but ``rounds`` trees are grown independently, each on its own
    50% sample of the rows, and their margins are averaged.
    """
    settings = Settings("rf", rounds, folds, seed)
    return _compute_oof_predictions(
        input_dir, resolve_output_folder(spark, output_dir), settings
    )


def train_and_score_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    strict: bool = False,
    combine: str = "last",
) -> DataFrame:
    """Build features from raw statements, train, and write predictions using the saved model.

    Customers with a category unseen in training are quarantined, or fail the run if ``strict`` is
    set. ``combine`` selects the ``last`` fold's model or the ``mean`` of all fold models.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_folder = _run_folder(folder, settings)
    store = FeatureStore(folder)

    def load_or_train() -> FinishedRun:
        return FinishedRun.find(run_folder, settings) or cross_validate(
            load_training_set(input_dir, folder, settings), settings, run_folder
        )

    def prepare_scoring_features() -> DataFrame:
        return load_or_build_scoring_features(
            spark, input_dir, store, read_training_layout(spark, input_dir)
        )

    with scratch_scope():
        run, _ = run_concurrently(spark, load_or_train, prepare_scoring_features)
    return run.score(store, combine, strict)[0]


def train_registered_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train every unfitted registered model with its own settings; record its score or failure.

    Progress is persisted in a stored copy of the registry, so a restart skips finished models.
    ``train_score`` is the risk score of the pooled out-of-fold predictions.
    """
    folder = resolve_output_folder(spark, output_dir)
    specs_df = read_table(spark, input_dir, "model_specs")
    registry = ModelRegistry(folder / "models")
    registry.adopt(specs_df)
    with scratch_scope():
        registry.train_unfitted(
            lambda: load_training_set(input_dir, folder, Settings())
        )
    return (
        registry.listing()
        .join(specs_df.filter("NOT fitted"), "model_name", "left_semi")
        .select("model_name", "status", "fold_models", "oof_rows", "train_score")
    )


def evaluate_registered_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = "gbdt_next",
) -> DataFrame:
    """Train a registered model by name, score with the saved model and record its test score.

    Returns one row per scoring customer, with the label if known and the model's train and test
    scores from the stored registry. Scoring uses the last fold's model; valid predictions are also
    written as CSV and the path is logged. Unknown model names and invalid settings are rejected.
    """
    folder = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(folder / "models")
    store = FeatureStore(folder)
    registry.adopt(read_table(spark, input_dir, "model_specs"))
    with scratch_scope():
        registry.train(
            model_name, lambda: load_training_set(input_dir, folder, Settings())
        )
    load_or_build_scoring_features(spark, input_dir, store)
    labels_df = read_table(spark, input_dir, "default_labels")
    scored_df, _ = registry.evaluate(model_name, store, labels_df)
    entry = registry.listing().filter(F.col("model_name") == model_name).first()
    score_columns = [
        F.lit(entry[name]).cast("double").alias(name)
        for name in ("train_score", "test_score")
    ]
    return scored_df.join(resolve_labels(labels_df), KEY, "left").select(
        F.lit(model_name).alias("model_name"),
        KEY,
        "status",
        "prediction",
        "target",
        *score_columns,
    )


def reload_fold_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings("gbdt", rounds=10),
) -> DataFrame:
    """Check that reloaded fold models reproduce their predictions, even with the columns reversed.

    Returns one row per fold and training customer. This guards against a saved model that depends
    on the state of the run that trained it.
    """
    folder = resolve_output_folder(spark, output_dir)
    training_set = load_training_set(input_dir, folder, settings)
    run = Run(training_set, settings, _run_folder(folder, settings))
    train_runs(training_set, [run])
    customers_df = materialize(
        deduplicate_training_rows(FeatureStore(folder).load("train"))
    )
    reversed_columns_df = customers_df.select(customers_df.columns[::-1])

    def compare_predictions(model: FoldModel, model_folder: Folder) -> DataFrame:
        reloaded_df = score_customers(
            [FoldModel.load(model_folder)], reversed_columns_df
        )
        return (
            score_customers([model], customers_df)
            .join(reloaded_df.selectExpr(KEY, "prediction AS reloaded_prediction"), KEY)
            .selectExpr(
                f"{model.fold} AS fold", KEY, "prediction", "reloaded_prediction"
            )
        )

    comparison_df = reduce(
        DataFrame.union,
        map(compare_predictions, run.models(), run.finish().model_folders),
    )
    return comparison_df.selectExpr(
        "*", "abs(prediction - reloaded_prediction) <= 1e-12 AS same"
    )


def resume_cross_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings("dart", rounds=12),
    save_every: int = 6,
) -> DataFrame:
    """Stop the last fold at its first checkpoint, resume, and compare with an uninterrupted run.

    ``prediction`` comes from the restarted run and should equal ``straight_prediction``.
    ``rounds_after_restart`` shows that no round was trained twice.
    """
    folder = resolve_output_folder(spark, output_dir)
    runs_folder = folder / unique_name("restart-rehearsal")
    training_set = load_training_set(input_dir, folder, settings)
    interrupted_run = Run(
        training_set,
        settings,
        runs_folder / "stopped",
        intervals=Intervals(save=save_every),
    )
    train_runs(
        training_set, [interrupted_run], pause_at={settings.folds - 1: save_every}
    )

    # The restart shares only the inputs and the written files with the interrupted run.
    training_set = load_training_set(input_dir, folder, settings)
    resumed_run, baseline_run = (
        Run(training_set, settings, runs_folder / name)
        for name in ("stopped", "straight")
    )
    train_runs(training_set, [resumed_run, baseline_run])
    resumed_result, baseline_result = run_concurrently(
        spark, resumed_run.finish, baseline_run.finish
    )
    rounds_after_restart = nested_literal(resumed_run.rounds_trained, "ARRAY<INT>")[
        F.col("fold")
    ]
    return resumed_result.out_of_fold.join(
        baseline_result.out_of_fold.selectExpr(
            KEY, "prediction AS straight_prediction"
        ),
        KEY,
    ).withColumn("rounds_after_restart", rounds_after_restart)


def train_with_early_stopping(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings("gbdt"),
) -> DataFrame:
    """Train with early stopping, keep each fold's best round and return the learning curves.

    Returns one row per fold and trained round, with training and validation metrics. The saved
    models and the out-of-fold file correspond to the rounds marked ``is_best``.
    """
    folder = resolve_output_folder(spark, output_dir)
    training_set = load_training_set(input_dir, folder, settings)
    run = Run(
        training_set,
        settings,
        folder / "rated_runs" / settings.label,
        intervals=Intervals(curve=1),
    )
    train_runs(training_set, [run])
    run.finish()
    curve_rows = [
        round_metrics
        | {
            "fold": booster.fold,
            "is_best": round_metrics["round_no"] == booster.best_round,
        }
        for booster in run.boosters
        for round_metrics in booster.ratings
    ]
    return create_small_dataframe(
        spark,
        curve_rows,
        "fold int, round_no int, train_log_loss double, valid_log_loss double, "
        "train_risk_score double, valid_risk_score double, is_best boolean",
    )


def record_training_curves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    rate_every: int = Intervals.curve,
) -> DataFrame:
    """Cross-validate all three boosting types and return their stored learning curves.

    Each fold's training and validation sets are evaluated every ``rate_every`` rounds and after the
    last. Metrics are written to the run's folder immediately, so a long run can be monitored.
    """
    folder = resolve_output_folder(spark, output_dir)
    intervals = Intervals(curve=rate_every)
    grid = [replace(settings, boosting=boosting) for boosting in BOOSTING_TYPES]
    with scratch_scope():
        training_set = load_training_set(input_dir, folder, settings)
        runs_dir = f"runs_rated_{rate_every}"
        runs = [
            Run(training_set, s, folder / runs_dir / s.label, intervals=intervals)
            for s in grid
        ]
        train_runs(training_set, runs)
        results = run_concurrently(spark, *[run.finish for run in runs])
    curve_dfs = [
        result.curve.select(F.lit(boosting).alias("boosting_type"), "*")
        for boosting, result in zip(BOOSTING_TYPES, results, strict=True)
    ]
    return reduce(DataFrame.union, curve_dfs)


def detect_population_shift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings("gbdt", rounds=20),
) -> DataFrame:
    """Run adversarial validation of scoring against training customers and store the results.

    Returns one row per cohort and customer, with the out-of-fold probability of being a scoring
    customer. A ``fold_auc`` near 0.5 means cross-validation is representative of the scoring
    customers; higher values indicate more shift. The probability and the AUC are null unless each
    cohort has at least two customers. The table ``shifted_inputs`` gives each feature's share of
    the split gain.
    """
    folder = resolve_output_folder(spark, output_dir) / "population_shift"
    layout = read_training_layout(spark, input_dir)

    def build_cohort(name: str, target: int) -> DataFrame:
        statements_df, cohort_layout = read_statements(
            spark, input_dir, f"{name}_statements"
        )
        features_df = build_customer_features(
            statements_df, cohort_layout.matching(layout)
        )
        # A customer can be in both cohorts, so the cohort becomes part of the key.
        composite_key = F.concat_ws(":", F.lit(name), KEY)
        return features_df.withColumns({KEY: composite_key, "target": F.lit(target)})

    with scratch_scope():
        train_df, test_df = run_concurrently(
            spark, lambda: build_cohort("train", 0), lambda: build_cohort("test", 1)
        )
        combined_df = materialize(train_df.unionByName(test_df))
        training_set = TrainingSet.prepare(
            combined_df, folder / "codes", settings.seed, settings.bins
        )
        run = cross_validate(
            training_set,
            settings,
            folder / f"{settings.label}-{training_set.fingerprint[:12]}",
        )
    StoredTable(folder / "shifted_inputs").replace(
        compute_feature_importance(run, training_set.binning.inputs.names)
    )

    oof_df = run.out_of_fold
    auc_by_fold = dict(
        roc_auc(oof_df, ["fold"], group_rows=training_set.customers).collect()
    )
    auc_array = nested_literal(
        [auc_by_fold.get(fold) for fold in range(settings.folds)], "ARRAY<DOUBLE>"
    )
    has_enough_customers = F.lit(
        2 <= training_set.positives <= training_set.customers - 2
    )
    predictions_df = oof_df.select(
        F.substring_index(KEY, ":", 1).alias("cohort"),
        F.substring_index(KEY, ":", -1).cast("bigint").alias(KEY),
        "fold",
        F.when(has_enough_customers, F.col("prediction")).alias("prediction"),
        F.when(has_enough_customers, auc_array[F.col("fold")]).alias("fold_auc"),
    )
    return StoredTable(folder / "predictions").replace(predictions_df)


def tune_model_settings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    round_counts: Sequence[int] = (5, 10),
    settings: Settings = Settings(),
) -> DataFrame:
    """Grid-search boosting types and round counts on the same folds, and flag the best candidate.

    All candidates share the same passes over the data. The stored comparison includes each
    candidate's run folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    training_set = load_training_set(input_dir, folder, settings)
    # Order the grid by preference, because ties go to the first candidate.
    grid = [
        replace(settings, boosting=boosting, rounds=rounds)
        for rounds in sorted(set(round_counts))
        for boosting in BOOSTING_TYPES
    ]
    runs = [
        Run(training_set, candidate, _run_folder(folder, candidate))
        for candidate in grid
    ]
    train_runs(training_set, runs)
    results = run_concurrently(spark, *[run.finish for run in runs])
    best_result = max(
        results,
        key=lambda result: (result.risk_score is not None, result.risk_score or 0),
    )
    comparison_rows = [
        {
            "boosting_type": candidate.boosting,
            "num_boost_round": candidate.rounds,
            "oof_rows": result.oof_rows,
            "risk_score": result.risk_score,
            "log_loss": result.log_loss,
            "is_best": result is best_result,
            "run_folder": result.folder.path,
        }
        for candidate, result in zip(grid, results, strict=True)
    ]
    schema = (
        "boosting_type string, num_boost_round int, oof_rows bigint, risk_score double, "
        "log_loss double, is_best boolean, run_folder string"
    )
    comparison_df = StoredTable(folder / "tuning").replace(
        create_small_dataframe(spark, comparison_rows, schema)
    )
    return comparison_df.drop("run_folder")


def trained_feature_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings("gbdt", rounds=20),
) -> DataFrame:
    """Train and save fold models, and report each feature's split count and gain.

    Gain is the split criterion used to grow the trees, so the shares within a fold sum to 1.
    """
    folder = resolve_output_folder(spark, output_dir)
    training_set = load_training_set(input_dir, folder, settings)
    run = cross_validate(training_set, settings, _run_folder(folder, settings))
    return compute_feature_importance(run, training_set.binning.inputs.names)


def backward_feature_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings("gbdt", rounds=10),
    tolerance: float = 0.01,
) -> DataFrame:
    """Halve the feature set by gain while the out-of-fold risk score stays within ``tolerance``.

    Stores and returns one row per trial. ``is_selected`` marks the smallest set of ``inputs`` whose
    score stayed within tolerance.
    """
    folder = resolve_output_folder(spark, output_dir)
    training_set = load_training_set(input_dir, folder, settings)
    trials = eliminate_features(
        training_set, settings, folder / "trials" / settings.label, tolerance
    )
    selected_trial = [trial for trial in trials if trial.holds][-1]
    trial_rows = [
        {
            "step_no": step_no,
            "n_inputs": len(trial.inputs),
            "risk_score": trial.run.risk_score,
            "log_loss": trial.run.log_loss,
            "is_selected": trial is selected_trial,
            "inputs": sorted(trial.inputs),
        }
        for step_no, trial in enumerate(trials, start=1)
    ]
    schema = (
        "step_no int, n_inputs int, risk_score double, log_loss double, is_selected boolean, "
        "inputs array<string>"
    )
    return StoredTable(folder / "input_selection").replace(
        create_small_dataframe(spark, trial_rows, schema)
    )


def boosted_stumps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings("gbdt", rounds=10),
) -> DataFrame:
    """Fit and store a baseline scorecard of decision stumps on the latest values.

    There is no sampling or binning, so the result is deterministic. Returns the training customers'
    fitted probabilities, which are null if only one class is present.
    """
    statements_df, layout = read_statements(spark, input_dir, "train_statements")
    feature_names = [f"{measure.name}_last" for measure in layout.numeric]
    features_df = build_customer_features(statements_df, layout.numeric_only()).select(
        KEY, *feature_names
    )
    labels_df = read_table(spark, input_dir, "default_labels")
    customers_df = materialize(join_resolved_labels(features_df, labels_df))
    scorecard = fit_scorecard(customers_df, feature_names, settings)
    StoredTable(resolve_output_folder(spark, output_dir) / "scorecard").replace(
        scorecard.as_table(spark)
    )
    return scorecard.score(customers_df).select(KEY, "target", "prediction")


def refit_saved_leaves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = "gbdt_quick",
) -> DataFrame:
    """Refit a saved model's leaf values on current labels, and save it as ``<name>_refit``.

    The last fold's splits are reused, which is far cheaper than retraining. Returns every leaf
    reached by a training customer.
    """
    model = load_last_fold(read_table(spark, input_dir, "saved_trees"), model_name)
    statements_df, layout = read_statements(spark, input_dir, "train_statements")
    layout = layout.needed_for(model.features)
    labels_df = read_table(spark, input_dir, "default_labels")
    customers_df = materialize(
        join_resolved_labels(build_customer_features(statements_df, layout), labels_df)
    )
    refit = refit_leaves(customers_df, feature_exprs(layout), model, Settings("gbdt"))
    if refit is None:
        return create_small_dataframe(spark, [], LEAVES_SCHEMA)
    new_name = F.lit(f"{model_name}_refit")
    trees_df = spark.createDataFrame(refit.trees).withColumn("model_name", new_name)
    StoredTable(resolve_output_folder(spark, output_dir) / "refitted_trees").replace(
        trees_df
    )
    return create_small_dataframe(spark, refit.leaves, LEAVES_SCHEMA)
