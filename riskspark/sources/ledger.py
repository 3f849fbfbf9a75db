"""Incremental ingestion: separate new input rows from those a table has already ingested."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import quote
from riskspark.sources.files import Folder, ManifestLog, unique_name
from riskspark.sources.workspace import materialize


class IngestionLedger:
    """Tracks ingested rows by storing only their ``identity`` columns.

    Rows with the same identity are duplicates, and every occurrence is counted. An input may mix
    previously ingested and new rows: only occurrences beyond the count already ingested are new.
    Identity columns must be non-null, and the first should increase over time so that a range
    filter can skip old entries.
    """

    def __init__(
        self, folder: Folder, identity: Sequence[str], taken: Callable[[str], bool]
    ) -> None:
        """``taken`` returns whether the target table has committed the named batch."""
        self._folder = folder
        self._identity = list(identity)
        self._taken = taken
        self._versions = ManifestLog(folder)

    def admit(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Return the new rows in ``df`` and the batch name the table must commit them under.

        Rows count as ingested only after that commit, so a failure in between loses no data.
        """
        committed = self._deliveries()
        name = unique_name("delivery")
        ids_df = df.select(*self._identity)
        if committed:
            first_col = F.col(self._identity[0])
            lower, upper = ids_df.agg(F.min(first_col), F.max(first_col)).first()
            ids_df = ids_df.exceptAll(
                self._read(committed).filter(first_col.between(lower, upper))
            )
        ids_df.write.parquet((self._folder / name).path)
        self._versions.commit(
            self._versions.newest()[0] + 1, {"deliveries": [*committed, name]}
        )
        if not committed:
            return df, name
        counts_df = (
            self._read([name])
            .groupBy(*self._identity)
            .agg(F.count("*").alias("_copies"))
        )
        deduped_df = df.dropDuplicates(self._identity).join(counts_df, self._identity)
        return (
            materialize(
                _replicate_rows(deduped_df, "_copies").select(*map(quote, df.columns))
            ),
            name,
        )

    def entries(self) -> DataFrame:
        """Return the identity columns of every ingested row."""
        return self._read(self._deliveries())

    def _deliveries(self) -> list[str]:
        names = self._versions.newest()[1].get("deliveries", [])
        return names if not names or self._taken(names[-1]) else names[:-1]

    def _read(self, names: list[str]) -> DataFrame:
        return self._folder.spark.read.parquet(
            *[(self._folder / name).path for name in names]
        )


def _replicate_rows(
    df: DataFrame, count_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in chunks to avoid large arrays."""
    chunks_df = df.selectExpr(
        "*", f"explode(sequence({count_col}, 1, -{chunk_size})) AS _left"
    )
    return chunks_df.selectExpr(
        "*", f"explode(sequence(1, least(_left, {chunk_size}))) AS _copy"
    )
