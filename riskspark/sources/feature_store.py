"""Storage for the training and scoring feature tables shared by all models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.layout import Layout
from riskspark.sources.files import Folder
from riskspark.sources.stored_table import StoredTable

TABLE_NAMES = {"train": "train_fe", "test": "test_fe"}


class FeatureStore:
    """A folder with the ``train`` and ``test`` datasets and a subfolder for the category codes."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.codes_folder = folder / "category_codes"
        self._tables = {
            dataset: StoredTable(folder / name) for dataset, name in TABLE_NAMES.items()
        }

    def has(self, dataset: str) -> bool:
        """Return whether the dataset has been completely written."""
        return self._table(dataset).exists()

    def content_id(self, dataset: str) -> str:
        """Return an identifier for the dataset's current content."""
        return self._table(dataset).content_id()

    def write(self, dataset: str, features_df: DataFrame) -> DataFrame:
        """Overwrite the dataset and return it as read back from storage."""
        return self._table(dataset).replace(features_df)

    def load(self, dataset: str) -> DataFrame:
        """Read the dataset."""
        return self._table(dataset).read()

    def scoring_layout(self, source_layout: Layout) -> Layout:
        """Align the scoring statements' layout with the training features, if those are stored."""
        if not self.has("train"):
            return source_layout
        return source_layout.matching(Layout.of_features(self.load("train").schema))

    def check_alike(self) -> None:
        """Raise ``ValueError`` unless both datasets have the same feature names and types."""
        train_dtypes, test_dtypes = (
            set(self.load(dataset).drop("target").dtypes) for dataset in TABLE_NAMES
        )
        if train_dtypes != test_dtypes:
            raise ValueError(
                f"training and scoring features differ in {sorted(train_dtypes ^ test_dtypes)}"
            )

    def _table(self, dataset: str) -> StoredTable:
        if dataset not in self._tables:
            raise ValueError(f"unknown dataset {dataset!r}; expected 'train' or 'test'")
        return self._tables[dataset]
