"""The encoded and binned training set shared by all models in a run."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scores import log_odds
from riskspark.layout import KEY, Layout
from riskspark.learning.binning import Binning, fit_binning
from riskspark.learning.settings import Settings
from riskspark.operators.encoding import CategoryCodes
from riskspark.operators.labels import deduplicate_training_rows
from riskspark.operators.matrix import build_input_matrix
from riskspark.operators.sampling import stratified_shuffle, fold_class_counts
from riskspark.sources.files import Folder
from riskspark.sources.workspace import cached, materialize

# A small training set is repartitioned across cores only as far as each task gets this many rows.
MIN_ROWS_PER_TASK = 4_000


def fit_training_matrix(
    features: DataFrame, codes_folder: Folder, half: bool = True
) -> tuple[DataFrame, CategoryCodes]:
    """Encode stored features; return per-customer ``inputs`` and ``target``, and category codes.

    The codes are fitted on all training customers. They use no labels, so the target cannot leak.
    """
    layout = Layout.of_features(features.schema)
    categorical_cols = [
        feature.name for feature in layout.stored_features if feature.is_class
    ]
    latest_categories = deduplicate_training_rows(
        features.select(KEY, "target", *categorical_cols)
    )
    codes = CategoryCodes.fit(latest_categories, layout, codes_folder)
    matrix = build_input_matrix(
        deduplicate_training_rows(features), codes, half=half, keep=["target"]
    )
    return matrix.drop("unseen_columns"), codes


@dataclass(frozen=True)
class TrainingSet:
    """A materialized table of key, ``target``, ``bins`` and ``seat``, with its metadata."""

    rows: DataFrame
    codes: CategoryCodes
    binning: Binning
    seed: int
    customers: int
    positives: int
    tasks: int
    fingerprint: str

    @classmethod
    def prepare(
        cls,
        features: DataFrame,
        codes_folder: Folder,
        seed: int,
        bins: int = Settings.bins,
        half: bool = True,
    ) -> TrainingSet:
        """Encode, bin and shuffle stored training features for use with any number of folds."""
        matrix, codes = fit_training_matrix(features, codes_folder, half)
        with cached(matrix):
            binning = fit_binning(matrix, bins)
            binned = matrix.select(
                KEY, "target", binning.apply(F.col("inputs")).alias("bins")
            )
            rows = materialize(stratified_shuffle(binned, seed))

        n_customers, n_positives, n_partitions, checksum = (
            rows.withColumn("task", F.spark_partition_id())
            .selectExpr(
                "count(*)",
                "count_if(target = 1)",
                "coalesce(max(task), 0) + 1",
                f"bit_xor(xxhash64({KEY}, target, bins, seat))",
            )
            .collect()[0]
        )
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        if n_partitions < (
            min_partitions := min(n_cores, max(2, n_customers // MIN_ROWS_PER_TASK))
        ):
            rows = rows.repartition(min_partitions, KEY)
            n_partitions = min_partitions
        digest = hashlib.sha256(
            repr((n_customers, checksum, bins, binning.inputs)).encode()
        )
        digest.update(np.concatenate(binning.marks).tobytes())
        return cls(
            rows,
            codes,
            binning,
            seed,
            n_customers,
            n_positives,
            n_partitions,
            digest.hexdigest(),
        )

    def starting_margin(self, folds: int, fold: int) -> float:
        """Return the log-odds of the default rate in the training split of ``fold``."""
        negatives = self.customers - self.positives
        fold_negatives, fold_positives = fold_class_counts(
            negatives, self.positives, folds, fold
        )
        return log_odds(
            self.positives - fold_positives,
            self.customers - fold_negatives - fold_positives,
        )
