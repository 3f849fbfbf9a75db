"""High-level API for user-supplied files: prepare features, then train and apply named models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from riskspark.layout import KEY, Layout
from riskspark.learning.cross_validation import FinishedRun
from riskspark.learning.registry import ModelRegistry
from riskspark.learning.settings import Settings
from riskspark.learning.training_set import TrainingSet
from riskspark.operators.features import build_customer_features
from riskspark.operators.labels import attach_labels
from riskspark.sources.csv_files import LABELS
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.files import Folder
from riskspark.sources.workspace import scratch_scope


class Portfolio:
    """A folder with a feature store, a model registry and the models' prediction files.

    Statements require a ``customer_id`` of any type and the date ``s_2`` (case-insensitive). All
    other columns are inferred from the schema; ``statement_id``, if present, breaks ties on date.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.features = FeatureStore(folder)
        self.models = ModelRegistry(folder / "models")

    def prepare_training(self, statements_path: str, labels_path: str) -> None:
        """Build the training features from Parquet statements and a label CSV."""
        statements_df = self._folder.spark.read.parquet(statements_path)
        features_df = build_customer_features(
            statements_df, Layout.of_statements(statements_df.schema)
        )
        self.features.write(
            "train", attach_labels(features_df, self._labels(labels_path, features_df))
        )

    def prepare_scoring(self, statements_path: str) -> None:
        """Build the scoring features from Parquet statements, using the training columns."""
        statements_df = self._folder.spark.read.parquet(statements_path)
        layout = self.features.scoring_layout(
            Layout.of_statements(statements_df.schema)
        )
        self.features.write("test", build_customer_features(statements_df, layout))

    def train(self, model_name: str) -> FinishedRun:
        """Cross-validate a registered model on the training features and record its score."""

        def prepare_training_set() -> TrainingSet:
            features_df = self.features.load("train")
            return TrainingSet.prepare(
                features_df, self.features.codes_folder, Settings.seed
            )

        with scratch_scope():
            return self.models.train(model_name, prepare_training_set)

    def predict(
        self, model_name: str, combine: str = "last", strict: bool = False
    ) -> str:
        """Apply a trained model to the scoring features and return the path of the CSV files."""
        return self.models.finished_run(model_name).score(
            self.features, combine, strict
        )[1]

    def evaluate(
        self, model_name: str, labels_path: str, combine: str = "last"
    ) -> float | None:
        """Evaluate a trained model on the scoring customers in a label CSV and record the score."""
        labels_df = self._labels(labels_path, self.features.load("test"))
        return self.models.evaluate(model_name, self.features, labels_df, combine)[1]

    def _labels(self, path: str, customers_df: DataFrame) -> DataFrame:
        """Read a label CSV using the key type of ``customers_df``."""
        file_format = replace(LABELS, key_type=dict(customers_df.dtypes)[KEY])
        return file_format.read(self._folder.spark, path)
