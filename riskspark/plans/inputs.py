"""Jobs that prepare model inputs: category encodings, input matrices, folds and bagging samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskspark.layout import KEY
from riskspark.learning.settings import Settings
from riskspark.learning.training_set import fit_training_matrix
from riskspark.operators.encoding import CategoryCodes
from riskspark.operators.features import build_customer_features
from riskspark.operators.labels import join_resolved_labels
from riskspark.operators.matrix import InputNames, build_input_matrix
from riskspark.operators.sampling import (
    validate_fold_assignment,
    stratified_shuffle,
    fold_assignment_sql,
    in_bag,
    summarize_fold_splits,
)
from riskspark.plans.features import (
    load_or_build_scoring_features,
    load_or_build_training_features,
    read_training_layout,
)
from riskspark.plans.screening import build_labelled_categorical_features
from riskspark.session import run_concurrently
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import materialize, resolve_output_folder


def _read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the key and resolved label of every customer with both statements and a label."""
    customers = read_table(spark, input_dir, "train_statements").select(KEY).distinct()
    return join_resolved_labels(
        customers, read_table(spark, input_dir, "default_labels")
    )


def _load_or_fit_codes(
    spark: SparkSession, input_dir: str, store: FeatureStore
) -> CategoryCodes:
    """Load the store's category encodings, fitting them first if they do not exist."""
    if not StoredTable(store.codes_folder).exists():
        fit_category_codes(spark, input_dir, store.folder.path)
    return CategoryCodes.load(store.codes_folder)


def fit_category_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store category encodings from the training customers' latest categorical values.

    Training customers are those with statements and a 0/1 label. Each value is stored in
    ``text_value`` or ``number_value``, depending on its column's type; both are null for the
    missing-value category.
    """
    features, layout = build_labelled_categorical_features(spark, input_dir)
    store = FeatureStore(resolve_output_folder(spark, output_dir))
    return CategoryCodes.fit(features, layout, store.codes_folder).table


def apply_category_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Encode the scoring customers' latest categories; with ``strict``, fail on unseen values.

    Returns one row per customer and categorical column. Unseen values get a null code rather than
    a new or existing one, since the model was not trained on them.
    """
    codes = _load_or_fit_codes(
        spark, input_dir, FeatureStore(resolve_output_folder(spark, output_dir))
    )
    statements, layout = read_statements(spark, input_dir, "test_statements")
    layout = layout.categorical_only()
    features = build_customer_features(statements, layout)
    if strict:
        features = materialize(features)
        codes.refuse_unseen(features, layout)
    return codes.encode_by_column(features, layout).selectExpr(
        KEY, "column_name", "code", "code IS NULL AS unseen"
    )


def training_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the half-precision model inputs and label for every training customer.

    ``inputs`` holds the stored features, with the latest categories encoded, followed by the
    derived features. Feature names are in the column metadata; see ``InputNames.of_matrix``.
    """
    store = FeatureStore(resolve_output_folder(spark, output_dir))
    features = load_or_build_training_features(spark, input_dir, store)
    matrix, _ = fit_training_matrix(features, store.codes_folder)
    return matrix


def scoring_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build full-precision model inputs for every scoring customer, in training feature order.

    An unseen category produces a null input and is counted in ``unseen_columns``.
    """
    store = FeatureStore(resolve_output_folder(spark, output_dir))
    training_layout = read_training_layout(spark, input_dir)
    codes, features = run_concurrently(
        spark,
        lambda: _load_or_fit_codes(spark, input_dir, store),
        lambda: load_or_build_scoring_features(
            spark, input_dir, store, training_layout
        ),
    )
    return build_input_matrix(features, codes, InputNames.of_layout(training_layout))


def stratified_folds(
    spark: SparkSession,
    input_dir: str,
    fold_counts: Sequence[int] = (2, 5),
    seed: int = 42,
) -> DataFrame:
    """Assign training customers to shuffled folds, stratified to preserve the default rate.

    Returns one row per customer and fold count. Assignments depend only on the seed, keys and
    labels, and match the folds used in training.
    """
    fold_structs = ", ".join(
        f"struct({n} AS n_folds, {fold_assignment_sql(n)} AS fold)" for n in fold_counts
    )
    return (
        stratified_shuffle(materialize(_read_training_labels(spark, input_dir)), seed)
        .selectExpr(KEY, "target", f"inline(array({fold_structs}))")
        .select("n_folds", KEY, "target", "fold")
    )


def write_fold_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Write the labelled features partitioned by fold and return train/validation counts per fold.

    Each row is stored once. Reading either split of a fold is a filter on ``fold``, so partition
    pruning skips the other split's files.
    """
    fold_expr = fold_assignment_sql(folds)
    statements, layout = read_statements(spark, input_dir, "train_statements")
    labels = read_table(spark, input_dir, "default_labels")
    labelled_features = materialize(
        join_resolved_labels(build_customer_features(statements, layout), labels)
    )
    table = StoredTable(
        resolve_output_folder(spark, output_dir) / "fold_splits", partition_by=["fold"]
    )
    fold_assignments = stratified_shuffle(
        labelled_features.select(KEY, "target"), seed
    ).selectExpr(KEY, f"{fold_expr} AS fold")
    stored_splits = table.replace(labelled_features.join(fold_assignments, KEY))
    validate_fold_assignment(stored_splits, labelled_features)
    return summarize_fold_splits(stored_splits, folds)


def bagging_sample(
    spark: SparkSession, input_dir: str, settings: Settings = Settings(rounds=30)
) -> DataFrame:
    """Flag the in-bag training customers for each boosting round, matching the trainer's sample."""
    bag_index_expr = f"(round_no - 1) DIV {settings.rounds_per_bag}"
    return (
        _read_training_labels(spark, input_dir)
        .selectExpr(KEY, f"explode(sequence(1, {settings.rounds})) AS round_no")
        .selectExpr(
            "*",
            f"{in_bag(settings.seed, bag_index_expr, settings.bag_fraction)} AS in_bag",
        )
    )
