"""Jobs that build, store and refresh the per-customer feature tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.layout import KEY, Layout
from riskspark.operators.features import (
    build_customer_features,
    build_month_end_snapshots,
    packed_feature_exprs,
    round_to_half_precision,
    statistics_by_column,
)
from riskspark.operators.incremental import IncrementalFeatureTable
from riskspark.operators.labels import attach_labels
from riskspark.operators.merging import split_by_arrival
from riskspark.operators.profiling import half_precision_losses, build_column_catalog
from riskspark.session import run_concurrently
from riskspark.sources.csv_files import LABELS, CsvExport
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.ledger import IngestionLedger
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import materialize, resolve_output_folder


def read_training_layout(spark: SparkSession, input_dir: str) -> Layout:
    """Return the column layout of the training statements."""
    return read_statements(spark, input_dir, "train_statements")[1]


def store_training_features(
    spark: SparkSession, input_dir: str, store: FeatureStore
) -> DataFrame:
    """Build and store the ``train`` dataset, along with the label CSV it was built from."""
    label_export = CsvExport(store.folder / "train_labels", LABELS)
    features, label_path = run_concurrently(
        spark,
        lambda: build_customer_features(
            *read_statements(spark, input_dir, "train_statements")
        ),
        lambda: label_export.write(read_table(spark, input_dir, "default_labels")),
    )
    return store.write("train", attach_labels(features, LABELS.read(spark, label_path)))


def store_scoring_features(
    spark: SparkSession,
    input_dir: str,
    store: FeatureStore,
    training: Layout | None = None,
    statements_path: str | None = None,
) -> DataFrame:
    """Build and store the ``test`` dataset using the ``training`` layout (default: the store's)."""
    statements, layout = read_statements(
        spark, input_dir, "test_statements", statements_path
    )
    layout = layout.matching(training) if training else store.scoring_layout(layout)
    return store.write("test", build_customer_features(statements, layout))


def load_or_build_training_features(
    spark: SparkSession, input_dir: str, store: FeatureStore
) -> DataFrame:
    """Load the ``train`` dataset, building it first if the store does not have it."""
    if store.has("train"):
        return store.load("train")
    return store_training_features(spark, input_dir, store)


def load_or_build_scoring_features(
    spark: SparkSession,
    input_dir: str,
    store: FeatureStore,
    training: Layout | None = None,
) -> DataFrame:
    """Load the ``test`` dataset, building it first if the store does not have it."""
    if store.has("test"):
        return store.load("test")
    return store_scoring_features(spark, input_dir, store, training)


def build_training_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``train_fe``, with one wide feature row per label row whose customer has statements.

    Duplicate labels produce duplicate rows, and targets pass through unchanged, including nulls;
    both are resolved at training time. The result is read back from the table, with the numeric
    features packed into the ``features`` array in column order.
    """
    store = FeatureStore(resolve_output_folder(spark, output_dir))
    features = store_training_features(spark, input_dir, store)
    return features.selectExpr(
        KEY, *packed_feature_exprs(Layout.of_features(features.schema)), "target"
    )


def build_scoring_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    statements_path: str | None = None,
) -> DataFrame:
    """Write ``test_fe``, with one wide feature row per customer to be scored.

    If ``statements_path`` is set, statements are read from it instead of ``input_dir``.
    """
    store = FeatureStore(resolve_output_folder(spark, output_dir))
    features = store_scoring_features(
        spark, input_dir, store, statements_path=statements_path
    )
    return features.selectExpr(
        KEY, *packed_feature_exprs(Layout.of_features(features.schema))
    )


def prepare_feature_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both feature tables, check that their schemas match and report column completeness.

    Rerun this job whenever the statements change: training and scoring jobs on the same
    ``output_dir`` reuse the stored tables without checking for staleness.
    """
    store = FeatureStore(resolve_output_folder(spark, output_dir))
    run_concurrently(
        spark,
        lambda: store_training_features(spark, input_dir, store),
        lambda: store_scoring_features(
            spark, input_dir, store, read_training_layout(spark, input_dir)
        ),
    )
    store.check_alike()
    train_catalog, test_catalog = (
        build_column_catalog(store.load(dataset)).selectExpr(
            f"'{dataset}' AS dataset", "*"
        )
        for dataset in ("train", "test")
    )
    return train_catalog.unionByName(test_catalog)


def build_wide_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write features for ``wide_statements`` and return one row per customer and numeric column.

    Numeric columns are inferred from the schema, so new ones need no code change. The stored table
    ``wide_fe`` has one row per customer.
    """
    statements, layout = read_statements(spark, input_dir, "wide_statements")
    table = StoredTable(resolve_output_folder(spark, output_dir) / "wide_fe")
    features = table.replace(build_customer_features(statements, layout))
    return statistics_by_column(
        features, layout, ["mean", "std", "min", "max", "last", "diff1"]
    )


def refresh_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 7, 20),
) -> DataFrame:
    """Build features from statements loaded before ``cutoff``, then apply the rest incrementally.

    ``outcome`` indicates whether the incremental batch ``inserted``, ``updated`` or ``kept`` a
    customer's row. Later runs on the same ``output_dir`` apply only statements that have not been
    ingested yet, whether or not the input also contains earlier ones.
    """
    statements, layout = read_statements(spark, input_dir, "test_statements")
    folder = resolve_output_folder(spark, output_dir) / "live_features"
    feature_table = IncrementalFeatureTable(folder, layout)
    ledger = IngestionLedger(
        folder / "ledger", ["statement_id", KEY, "loaded_at"], feature_table.has_taken
    )
    for batch in split_by_arrival(statements.dropna(subset=[KEY]), "loaded_at", cutoff):
        feature_table.apply(*ledger.admit(batch))
    is_before_cutoff = F.col("loaded_at").cast("date") < cutoff
    outcome_expr = F.when(F.every(is_before_cutoff), "kept").when(
        F.some(is_before_cutoff), "updated"
    )
    outcomes = (
        ledger.entries()
        .groupBy(KEY)
        .agg(outcome_expr.otherwise("inserted").alias("outcome"))
    )
    refreshed_features = feature_table.table.read().join(outcomes, KEY)
    return refreshed_features.selectExpr(KEY, *packed_feature_exprs(layout), "outcome")


def month_end_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time snapshots of each customer's features at every month end for backtesting.

    A statement is included from the month it was loaded and is then ordered by statement date,
    which avoids look-ahead bias. The table is partitioned by ``as_of``.
    """
    statements, layout = read_statements(spark, input_dir, "test_statements")
    folder = resolve_output_folder(spark, output_dir) / "month_end_features"
    snapshots = build_month_end_snapshots(statements, layout).drop("n_rows")
    stored_snapshots = StoredTable(folder, partition_by=["as_of"]).replace(snapshots)
    return stored_snapshots.selectExpr(KEY, "as_of", *packed_feature_exprs(layout))


def derive_latest_value_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round each latest value to two decimals and compute its difference from the customer's mean.

    Returns one row per training customer and numeric column. Rounding removes noise that trees
    would otherwise split on; integer columns have no rounded feature.
    """
    statements, layout = read_statements(spark, input_dir, "train_statements")
    layout = layout.numeric_only()
    statistics = ["last", "mean", "last_round2", "last_mean_diff"]
    return statistics_by_column(
        build_customer_features(statements, layout), layout, statistics
    )


def quantize_half_precision(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features at half precision, as used in training, and report the quantization error.

    Returns one row per float feature. Overflow or underflow to zero indicates that a column should
    be rescaled before training.
    """
    statements, layout = read_statements(spark, input_dir, "train_statements")
    features = materialize(build_customer_features(statements, layout))
    table = StoredTable(resolve_output_folder(spark, output_dir) / "half_precision_fe")
    table.replace(round_to_half_precision(features, layout))
    return half_precision_losses(features, layout)
