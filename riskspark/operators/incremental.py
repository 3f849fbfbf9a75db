"""Per-customer summary and feature tables, updated incrementally with each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.layout import KEY, Layout
from riskspark.operators.features import features_from_summaries
from riskspark.operators.summaries import merge_summaries, summarise_customers
from riskspark.sources.files import Folder
from riskspark.sources.stored_table import StoredTable

_COLUMNS_FILE = "_columns.json"


class CustomerSummaryTable:
    """Persisted summaries of all ingested statements. Updates never rescan earlier statements."""

    def __init__(self, folder: Folder, layout: Layout) -> None:
        self._layout = layout
        self.table = StoredTable(folder, key=[KEY], bucketed=True)
        # Summaries store columns by position, so the layout must match the one used to build them.
        column_names = [
            [m.name for m in group] for group in (layout.numeric, layout.categorical)
        ]
        if not folder.has(_COLUMNS_FILE):
            folder.write_json(_COLUMNS_FILE, column_names)
        elif folder.read_json(_COLUMNS_FILE) != column_names:
            raise ValueError(
                f"the summaries in {folder.path} were made from other columns"
            )

    def absorb(self, statements: DataFrame, delivery_id: str) -> DataFrame:
        """Merge a delivery and return the current summaries of the customers in it.

        Duplicate rows are all counted, so a replayed delivery can only be detected by its
        ``delivery_id``. A replay leaves the table unchanged.
        """
        if self.table.has_taken(delivery_id):
            return self.table.rows_for(statements)
        summaries = summarise_customers(statements, self._layout)
        if self.table.exists():
            summaries = merge_summaries(
                summaries.unionByName(self.table.rows_for(statements))
            )
        return self.table.upsert(summaries, delivery_id)


class IncrementalFeatureTable:
    """A persisted feature table that refreshes only the customers present in each delivery."""

    def __init__(self, folder: Folder, layout: Layout) -> None:
        self._layout = layout
        self._histories = CustomerSummaryTable(folder / "summaries", layout)
        self.table = StoredTable(folder / "features", key=[KEY], bucketed=True)

    def apply(self, statements: DataFrame, delivery_id: str) -> DataFrame:
        """Apply a delivery and return the upserted rows. Safe to retry after a failure."""
        summary_table = self._histories.table
        last_delivery_id = summary_table.last_delivery()
        if last_delivery_id not in (None, delivery_id) and not self.table.has_taken(
            last_delivery_id
        ):
            self._publish(summary_table.written_for(last_delivery_id), last_delivery_id)
        return self._publish(
            self._histories.absorb(statements, delivery_id), delivery_id
        )

    def has_taken(self, delivery_id: str) -> bool:
        """Return whether a delivery was ingested. Features may lag until the next :meth:`apply`."""
        return self._histories.table.has_taken(delivery_id)

    def _publish(self, summaries: DataFrame, delivery_id: str) -> DataFrame:
        return self.table.upsert(
            features_from_summaries(summaries, self._layout), delivery_id
        )
