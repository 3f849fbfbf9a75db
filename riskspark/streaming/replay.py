"""Replay stored tables to a consumer as file streams, for backfills and restart testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from riskspark.functions.sql import quote
from riskspark.layout import KEY
from riskspark.sources.csv_files import KEY_HEADER, READ_OPTIONS, CsvFormat
from riskspark.sources.files import Folder, ManifestLog, unique_name
from riskspark.sources.workspace import materialize, scratch_scope
from riskspark.streaming.consumers import Consumer

NUM_BATCHES = 3


class FileFeed:
    """A file source that stages a table as Parquet or CSV batches and publishes them one by one.

    Rows are hash-partitioned on the ``spread_by`` column, so batches arrive out of date order.
    Reopening a feed stages only the rows not already in its files, using ``EXCEPT ALL`` semantics
    for duplicates. A later input may therefore contain earlier rows, new rows or both.
    """

    def __init__(
        self,
        folder: Folder,
        rows: DataFrame,
        spread_by: str,
        csv: CsvFormat | None = None,
    ) -> None:
        self._folder = folder
        self._inbox = folder / "inbox"
        self._csv = csv
        rows = csv.project(rows) if csv else rows
        manifest_log = ManifestLog(folder)
        self._schema = rows.schema
        self._batches: list[str] = manifest_log.newest()[1].get("batches", [])
        with scratch_scope():
            if self._batches:
                existing_paths = [
                    self._inbox.path,
                    *((folder / name).path for name in self._batches),
                ]
                rows = materialize(
                    rows.exceptAll(self._files(folder.spark.read, existing_paths))
                )
            if not self._batches or not rows.isEmpty():
                self._batches = [*self._batches, unique_name("waiting")]
                self._lay_out(rows, spread_by, folder / self._batches[-1])
                self._inbox.create()
                manifest_log.commit(len(self._batches), {"batches": self._batches})

    def stream(self) -> DataFrame:
        """Read the inbox folder as a streaming DataFrame with an explicit schema."""
        stream_df = self._files(self._inbox.spark.readStream, self._inbox.path)
        return stream_df.withColumnRenamed(KEY_HEADER, KEY)

    def deliver(self, batch_id: int) -> None:
        """Move the staged files for ``batch_id`` to the inbox, skipping any already published."""
        for staging_idx, name in enumerate(self._batches):
            if (staging_dir := self._folder / name).has(
                partition := f"delivery={batch_id}"
            ):
                (staging_dir / partition).move_to(
                    self._inbox / f"delivery-{staging_idx}-{batch_id}"
                )

    def _files(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        options = (
            {"format": "csv", **READ_OPTIONS} if self._csv else {"format": "parquet"}
        )
        return reader.load(
            path, schema=self._schema, recursiveFileLookup=True, **options
        )

    def _lay_out(self, rows: DataFrame, spread_by: str, staging_dir: Folder) -> None:
        options = (
            {"format": "csv", "header": True} if self._csv else {"format": "parquet"}
        )
        batch_expr = f"pmod(xxhash64({quote(spread_by)}), {NUM_BATCHES}) AS delivery"
        rows.selectExpr("*", batch_expr).write.save(
            staging_dir.path, partitionBy="delivery", **options
        )
        for batch_id in range(NUM_BATCHES):
            if not staging_dir.has(partition := f"delivery={batch_id}"):
                rows.filter("false").write.save(
                    (staging_dir / partition).path, **options
                )


def replay(consumer: Consumer, *feeds: FileFeed) -> DataFrame:
    """Process each batch, restarting the query before the last one, and return the final table."""
    for batch_ids in (range(NUM_BATCHES - 1), [NUM_BATCHES - 1]):
        query = consumer.writer(*[feed.stream() for feed in feeds]).start()
        try:
            for batch_id in batch_ids:
                for feed in feeds:
                    feed.deliver(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
    return consumer.table.read()
