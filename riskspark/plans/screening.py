"""Univariate and pairwise feature screening jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.layout import Layout
from riskspark.learning.settings import Settings
from riskspark.operators.correlation import pairwise_correlation
from riskspark.operators.drift import feature_psi
from riskspark.operators.features import build_customer_features
from riskspark.operators.labels import join_resolved_labels
from riskspark.operators.long_form import unpivot_features, replace_index_with_name
from riskspark.operators.screening import (
    find_best_splits,
    category_rates,
    univariate_feature_metrics,
)
from riskspark.operators.sketches import percentile_edges
from riskspark.session import run_concurrently
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import materialize


def _build_numeric_features(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, list[str]]:
    """Build training features from the numeric columns and return them with their names."""
    statements, layout = read_statements(spark, input_dir, "train_statements")
    layout = layout.numeric_only()
    return build_customer_features(statements, layout), [
        f.name for f in layout.stored_features
    ]


def _with_labels(features: DataFrame, input_dir: str) -> DataFrame:
    labels = read_table(features.sparkSession, input_dir, "default_labels")
    return join_resolved_labels(features, labels)


def build_labelled_categorical_features(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, Layout]:
    """Return labelled training features for the categorical columns, along with their layout."""
    statements, layout = read_statements(spark, input_dir, "train_statements")
    layout = layout.categorical_only()
    return _with_labels(build_customer_features(statements, layout), input_dir), layout


def category_default_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the default rate per category code and the code order used for tree splits.

    ``lift`` is the code's default rate divided by the overall training default rate. ``risk_order``
    ranks the codes within each column by descending default rate.
    """
    return category_rates(*build_labelled_categorical_features(spark, input_dir))


def single_feature_gini(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute univariate ranking metrics for each numeric feature against the default label.

    Each feature is evaluated on the training customers for which it is non-null. ``direction`` is
    -1 when lower values indicate higher risk.
    """
    features, feature_names = _build_numeric_features(spark, input_dir)
    return univariate_feature_metrics(
        materialize(_with_labels(features, input_dir)), feature_names
    )


def best_split_per_feature(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find each numeric feature's best split using the trainer's L2 penalty and minimum leaf size.

    Values at or below ``threshold`` go left, and missing values go to the side with the higher
    gain. Features with no split that meets the minimum leaf size on both sides are omitted.
    """
    features, feature_names = _build_numeric_features(spark, input_dir)
    labelled_features = materialize(_with_labels(features, input_dir))
    return find_best_splits(
        labelled_features, feature_names, settings.min_leaf_rows, settings.l2
    )


def feature_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure drift in each column's latest value between training and scoring customers.

    ``psi`` is the population stability index, binned by training deciles or by category, with a
    separate bin for missing values.
    """
    train_statements, layout = read_statements(spark, input_dir, "train_statements")
    test_statements = read_table(spark, input_dir, "test_statements")
    feature_dfs = run_concurrently(
        spark,
        lambda: build_customer_features(train_statements, layout),
        lambda: build_customer_features(test_statements, layout),
    )
    return feature_psi(*feature_dfs, layout)


def feature_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric features to identify redundant ones.

    Each pair uses only the customers for which both values are finite; nothing is imputed.
    """
    return pairwise_correlation(*_build_numeric_features(spark, input_dir))


def approx_feature_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each numeric feature's percentiles as bin edges for tree splits and monitoring.

    Every feature with at least one non-null value gets 99 edges, each with a rank error of at most
    0.05% of the rows.
    """
    features, feature_names = _build_numeric_features(spark, input_dir)
    return replace_index_with_name(
        percentile_edges(unpivot_features(features, feature_names), ["feature_no"]),
        feature_names,
    )
