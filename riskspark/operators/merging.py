"""Tables that handle late-arriving, duplicate and restated rows. Every merge is idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numeric import normalize_measure
from riskspark.functions.sql import array_of, aliased_columns, quote
from riskspark.layout import KEY, Layout
from riskspark.operators.labels import resolve_labels
from riskspark.operators.skew import get_latest_rows
from riskspark.sources.files import Folder
from riskspark.sources.stored_table import StoredTable


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``arrival_col`` into those before ``cutoff`` and those on or after it."""
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    return df.filter(f"{quote(arrival_col)} < {cutoff_sql}"), df.filter(
        f"{quote(arrival_col)} >= {cutoff_sql}"
    )


class LatestVersionTable:
    """A table with the latest version of each key and its version count in ``versions``.

    The last column of ``order`` is the version ID. Previously seen IDs are stored in a separate
    table rather than an array column, because the number of versions per key is unbounded.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str], order: Sequence[str]
    ) -> None:
        self._key, self._order = list(key), list(order)
        self._seen = StoredTable(folder / "seen")
        self.table = StoredTable(folder / "current", key=key, bucketed=True)

    def merge(self, delivery: DataFrame) -> None:
        """Merge rows with non-null keys. Deliveries may be replayed or arrive out of order."""
        version_ids = delivery.select(*self._key, self._order[-1]).distinct()
        if self._seen.exists():
            existing_ids = self._seen.candidates_for(delivery.select(*self._key))
            version_ids = existing_ids.union(
                self._seen.append(
                    version_ids.join(existing_ids, version_ids.columns, "left_anti")
                )
            )
        else:
            version_ids = self._seen.append(version_ids)

        # Recompute the counts so a failure between the two writes cannot drop or double-count any.
        version_counts = version_ids.groupBy(*self._key).agg(
            *aliased_columns(_counted="count(*)")
        )

        def get_latest_versions(candidates: DataFrame) -> DataFrame:
            latest_rows = get_latest_rows(candidates, self._key, self._order)
            with_counts = latest_rows.join(version_counts, self._key, "left")
            with_versions = with_counts.withColumn(
                "versions", F.coalesce("_counted", "versions")
            )
            return with_versions.filter("versions IS NOT NULL").drop("_counted")

        self.table.merge(
            delivery.withColumn("versions", F.lit(None).cast("long")),
            get_latest_versions,
        )


class LabelTable:
    """One label per customer, stored with its source line so older lines cannot overwrite it."""

    def __init__(self, folder: Folder) -> None:
        self.table = StoredTable(folder, key=[KEY], bucketed=True)

    def start(self, labels: DataFrame) -> DataFrame:
        """Overwrite the table with the resolved ``labels``, which any delivered line overrides."""
        return self.table.replace(
            resolve_labels(labels).selectExpr(
                "*",
                "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at",
                "STRING(NULL) AS source_file",
                "INT(NULL) AS line_no",
            )
        )

    def merge(self, parsed_lines: DataFrame) -> None:
        """Upsert each customer's latest valid line, unless a newer one is already stored."""
        valid_lines = parsed_lines.filter("status = 'ok'").selectExpr(
            KEY, "target", "delivered_at", "file_name AS source_file", "line_no"
        )
        candidates = valid_lines.unionByName(self.table.rows_for(valid_lines))
        sort_cols = ["delivered_at", "source_file", "line_no", "target"]
        self.table.upsert(get_latest_rows(candidates, [KEY], sort_cols))


class StatementStore:
    """Deduplicated statements: valid rows partitioned by month, invalid rows in a quarantine table.

    A valid statement has a customer, a date and, unless ``accept_empty``, a non-missing measure.
    """

    def __init__(
        self, folder: Folder, layout: Layout, accept_empty: bool = False
    ) -> None:
        self._layout = layout
        self._accept_empty = accept_empty
        self.clean = StoredTable(folder / "clean", partition_by=["statement_month"])
        self.quarantine = StoredTable(folder / "quarantine")

    def load(self, statements: DataFrame, delivery: str | None = None) -> DataFrame:
        """Append statements that are not already stored and return the new valid rows.

        ``copies`` is a statement's row count in the first delivery that contained it. Replaying a
        named delivery returns the valid rows written by its original load.
        """
        if (
            delivery is not None
            and (previously_loaded := self.clean.written_for(delivery)) is not None
        ):
            return previously_loaded
        validated = self._with_status(statements)

        rejected = _deduplicate_statements(validated.filter("status != 'ok'"))
        if self.quarantine.exists():
            quarantined = self.quarantine.candidates_for(
                statements.select("statement_id")
            )
            rejected = rejected.join(quarantined, "statement_id", "left_anti")
        self.quarantine.append(rejected)

        normalized_exprs = {m.name: normalize_measure(m) for m in self._layout.measures}
        accepted = _deduplicate_statements(
            validated.filter("status = 'ok'")
        ).selectExpr(
            *[
                f"{normalized_exprs.get(name, quote(name))} AS {quote(name)}"
                for name in statements.columns
            ],
            "missing_values",
            "copies",
            "trunc(s_2, 'month') AS statement_month",
        )
        if self.clean.exists():
            # Duplicates share a date, so prune to the month partitions present in this delivery.
            months = statements.selectExpr(
                "collect_set(trunc(s_2, 'month'))"
            ).collect()[0][0]
            existing = self.clean.candidates_for(statements.select("statement_id"))
            existing = existing.filter(F.col("statement_month").isin(months))
            accepted = accepted.join(existing, "statement_id", "left_anti")
        return self.clean.append(accepted, delivery)

    def _with_status(self, statements: DataFrame) -> DataFrame:
        measures = self._layout.measures
        null_flags_sql = array_of(
            [f"{normalize_measure(m)} IS NULL" for m in measures], "BOOLEAN"
        )
        status_sql = f"""CASE
            WHEN {KEY} IS NULL THEN 'no_customer'
            WHEN s_2 IS NULL THEN 'no_date'
            WHEN missing_values = {len(measures)} AND NOT {self._accept_empty} THEN 'empty'
            ELSE 'ok' END"""
        with_null_count = statements.selectExpr(
            "*", f"size(array_remove({null_flags_sql}, false)) missing_values"
        )
        return with_null_count.selectExpr("*", f"{status_sql} AS status")


def _deduplicate_statements(statements: DataFrame) -> DataFrame:
    return get_latest_rows(
        statements, ["statement_id"], ["statement_id"], count_as="copies"
    )
