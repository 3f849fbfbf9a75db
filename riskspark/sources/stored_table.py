"""Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.functions.sql import format_column_list, quote
from riskspark.limits import DELIVERY_ROWS, KEY_BUCKETS
from riskspark.sources.files import Folder, ManifestLog, safe_folder_name, unique_name
from riskspark.sources.workspace import materialize, scratch_scope

# Appends to an unkeyed table are compacted into one segment once their count exceeds this limit.
MOST_STACKED_UPSERTS = 8

_BUCKET_COL = "key_bucket"
# True for existing rows that an upsert rewrote unchanged; null for incoming rows.
_CARRIED_OVER_COL = "_carried_over"


class _BucketPart(NamedTuple):
    """The data files for one bucket within a segment."""

    segment: str
    bucket: int | None

    @property
    def name(self) -> str:
        return (
            self.segment
            if self.bucket is None
            else f"{self.segment}/{_BUCKET_COL}={self.bucket}"
        )


class StoredTable:
    """A table stored as Parquet segments, with a manifest listing the active parts.

    Each write adds a segment and then commits a manifest. A table with a ``key`` has one active
    part per bucket, which upserts rewrite (copy-on-write). A ``bucketed`` table is hash-partitioned
    by key, so lookups and upserts touch only the affected buckets; other tables have one bucket.
    Files are never deleted, so previously read DataFrames stay valid. :meth:`unused_folders`
    lists the paths that a retention policy can remove.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucketed: bool = False,
    ) -> None:
        self.folder = folder
        self._versions = ManifestLog(folder)
        self._receipts = folder / "_deliveries"
        self._declared = {"key": list(key), "partition_by": list(partition_by)}
        self._bucketed = bucketed

    @property
    def key(self) -> list[str]:
        """The declared key columns, falling back to those in the manifest."""
        return self._setting("key")

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self._versions.newest()[0] > 0

    def content_id(self) -> str:
        """Return a snapshot ID that changes on every write and is unique across tables."""
        return self._note()["written"].removeprefix("segment=")

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self._parts())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        parts, distinct_keys_df = self._touched_by(keys_df)
        return self._scan(parts).join(distinct_keys_df, self.key, "left_semi")

    def candidates_for(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows that match ``keys_df`` on all of its columns.

        The semi-join runs only if the keys can be broadcast, so skewed keys cause no shuffle skew.
        Files outside the min/max range of the first key column are skipped.
        """
        first_col = F.col(quote(keys_df.columns[0]))
        n_rows, lower, upper = keys_df.agg(
            F.count("*"), F.min(first_col), F.max(first_col)
        ).collect()[0]
        in_range_df = self.read().filter(first_col.between(lower, upper))
        if n_rows > DELIVERY_ROWS.of(keys_df.sparkSession):
            return in_range_df
        return in_range_df.join(
            F.broadcast(keys_df.distinct()), keys_df.columns, "left_semi"
        )

    def last_delivery(self) -> str | None:
        """Return the name of the most recently committed batch, if any."""
        return self._versions.newest()[1].get("delivery", {}).get("name")

    def has_taken(self, delivery: str) -> bool:
        """Return whether the batch named ``delivery`` has ever been committed."""
        return self._segment_of(delivery) is not None

    def written_for(self, delivery: str) -> DataFrame | None:
        """Return the rows of the batch named ``delivery``, or None if it was never committed."""
        segment = self._segment_of(delivery)
        return (
            None
            if segment is None
            else self._scan(self._found_in(segment), carried=False)
        )

    def replace(self, rows: DataFrame, delivery: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._commit(rows, [], delivery)

    def append(self, rows: DataFrame, delivery: str | None = None) -> DataFrame:
        """Append ``rows``, optionally as a named batch, and return the written rows."""
        if self.key:
            return self.upsert(rows, delivery)
        if not self.exists():
            return self.replace(rows, delivery)
        self._check_columns(rows)
        n_compacted = self._note().get("merged", 0)
        written_df = self._commit(rows, self._parts(), delivery, n_compacted)
        parts = self._parts()
        if len(parts) - n_compacted > MOST_STACKED_UPSERTS:
            compacted_df = self._rebalanced(self._scan(parts[n_compacted:]))
            self._commit(compacted_df, parts[:n_compacted], merged=n_compacted + 1)
        return written_df

    def upsert(self, rows: DataFrame, delivery: str | None = None) -> DataFrame:
        """Upsert ``rows`` and return the written rows. Keys must be unique and non-null."""
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        if not self.exists():
            return self.replace(rows, delivery)
        self._check_columns(rows)
        with scratch_scope():
            rows = materialize(rows)
            parts, keys_df = self._touched_by(rows)
            existing_df = self._scan(parts)
            join_cond = [
                existing_df[name].eqNullSafe(keys_df[name])
                for name in map(quote, self.key)
            ]
            unchanged_df = existing_df.join(keys_df, join_cond, "left_anti").withColumn(
                _CARRIED_OVER_COL, F.lit(True)
            )
            merged_df = self._rebalanced(
                rows.unionByName(unchanged_df, allowMissingColumns=True)
            )
            return self._commit(
                merged_df, sorted(set(self._parts()) - set(parts)), delivery
            )

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Union ``rows`` with the affected buckets, apply ``combine`` and commit the result.

        ``combine`` must group by the key and return one row per key. Its shuffle also co-locates
        each bucket, which is far cheaper than :meth:`rows_for` followed by :meth:`upsert`.
        """
        if not self.key:
            raise ValueError("a merge needs a table with a key")
        if not self.exists():
            self._commit(combine(rows), [], grouped=True)
            return
        parts, _ = self._touched_by(rows)
        combined_df = combine(rows.unionByName(self._scan(parts)))
        self._check_columns(combined_df)
        self._commit(combined_df, sorted(set(self._parts()) - set(parts)), grouped=True)

    def compact(self) -> None:
        """Rewrite all current rows as one segment."""
        self._commit(self._rebalanced(self.read()), [], merged=1)

    def unused_folders(self) -> list[str]:
        """List the paths of superseded and uncommitted parts, except those of the latest batch."""
        active = {part.name for part in self._parts()}
        last_segment = self._note()["delivery"].get("segment")
        segments = [
            n
            for n in self.folder.names()
            if n.startswith("segment=") and n != last_segment
        ]
        parts = [part.name for segment in segments for part in self._found_in(segment)]
        return [(self.folder / name).path for name in parts if name not in active]

    def _note(self) -> dict[str, Any]:
        version, manifest = self._versions.newest()
        if not version:
            raise FileNotFoundError(f"no complete table in {self.folder.path}")
        return manifest

    def _check_columns(self, rows: DataFrame) -> None:
        if _column_types(rows.schema) != _column_types(self._schema()):
            raise ValueError(
                f"the new rows do not have the columns of {self.folder.path}"
            )

    def _setting(self, name: str) -> list[str]:
        return self._declared[name] or self._versions.newest()[1].get(name, [])

    def _schema(self) -> StructType:
        return StructType.fromJson(self._note()["schema"])

    def _parts(self) -> list[_BucketPart]:
        manifest = self._note()
        parts = [
            _BucketPart(segment, bucket) for segment, bucket, *_ in manifest["parts"]
        ]
        if manifest["key"] and len(parts) > len({part.bucket for part in parts}):
            raise ValueError(
                f"compact {self.folder.path} with the release that wrote it first"
            )
        return parts

    def _buckets(self) -> int:
        """Return the bucket count, which is fixed by the first write; 0 if not bucketed."""
        if self.exists():
            return self._note()["buckets"]
        return (
            (KEY_BUCKETS.of(self.folder.spark) or self._shuffle_tasks())
            if self._bucketed
            else 0
        )

    def _shuffle_tasks(self) -> int:
        return int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))

    def _bucket(self, schema: StructType) -> Column:
        key_cols = [F.col(quote(name)).cast(schema[name].dataType) for name in self.key]
        return F.pmod(F.hash(*key_cols), self._buckets())

    def _segment_of(self, delivery: str) -> str | None:
        if delivery == self.last_delivery():
            return self._note()["delivery"]["segment"]
        marker = safe_folder_name(delivery)
        return (
            self._receipts.read_json(marker)["segment"]
            if self._receipts.has(marker)
            else None
        )

    def _found_in(self, segment: str) -> list[_BucketPart]:
        if not self._buckets():
            return [_BucketPart(segment, None)]
        names = [
            name
            for name in (self.folder / segment).names()
            if name.startswith(_BUCKET_COL)
        ]
        return [_BucketPart(segment, int(name.partition("=")[2])) for name in names]

    def _touched_by(self, rows: DataFrame) -> tuple[list[_BucketPart], DataFrame]:
        """Return the parts that may contain the keys of ``rows``, and the distinct join keys."""
        keys_df = rows.select(*self.key)
        bucket = (
            self._bucket(self._schema()) if self._buckets() else F.lit(None).cast("int")
        )
        n_rows, buckets = keys_df.agg(F.count("*"), F.collect_set(bucket)).collect()[0]
        affected_buckets = {None, *buckets}
        parts = [part for part in self._parts() if part.bucket in affected_buckets]
        can_broadcast = n_rows <= DELIVERY_ROWS.of(keys_df.sparkSession)
        return parts, (
            F.broadcast(keys_df.distinct()) if can_broadcast else keys_df.distinct()
        )

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small or skewed files. Bucketed tables already do this on write."""
        return (
            rows
            if self._buckets()
            else rows.hint("rebalance", *self._setting("partition_by"))
        )

    def _commit(
        self,
        rows: DataFrame,
        retained_parts: list[_BucketPart],
        delivery: str | None = None,
        merged: int = 0,
        grouped: bool = False,
    ) -> DataFrame:
        """Commit ``rows`` plus ``retained_parts``. The first ``merged`` parts are already compacted.

        If the rows were just ``grouped`` by key and the shuffle partition count equals the bucket
        count, they are already partitioned by bucket, since both use the same hash.
        """
        version, previous_manifest = self._versions.newest()
        segment = unique_name(f"segment={version + 1:010d}")
        settings = {name: self._setting(name) for name in self._declared}
        output_df = rows
        partition_cols = settings["partition_by"]
        if self._buckets():
            output_df = rows.withColumn(_BUCKET_COL, self._bucket(rows.schema))
            partition_cols = [_BUCKET_COL, *partition_cols]
            if not grouped or self._buckets() != self._shuffle_tasks():
                output_df = output_df.hint("rebalance", *partition_cols)
        output_df.write.partitionBy(*partition_cols).parquet(
            (self.folder / segment).path
        )

        # The manifest records only the latest batch. Earlier batches get a permanent commit marker.
        last_batch = previous_manifest.get("delivery", {})
        if delivery is not None:
            if last_batch and not self._receipts.has(
                safe_folder_name(last_batch["name"])
            ):
                self._receipts.write_json(
                    safe_folder_name(last_batch["name"]), last_batch
                )
            last_batch = {"name": delivery, "segment": segment}
        new_parts = self._found_in(segment)
        manifest = {
            **settings,
            "buckets": self._buckets(),
            "schema": rows.drop(_CARRIED_OVER_COL).schema.jsonValue(),
            "written": segment,
            "parts": [*retained_parts, *new_parts],
            "merged": merged,
            "delivery": last_batch,
        }
        self._versions.commit(version + 1, manifest)
        return self._scan(new_parts, carried=False)

    def _scan(self, parts: list[_BucketPart], carried: bool = True) -> DataFrame:
        """Read ``parts``. With ``carried=False``, exclude rows that an upsert rewrote unchanged."""
        schema = (
            self._schema().add(_CARRIED_OVER_COL, "boolean").add("segment", "string")
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*[(self.folder / part.name).path for part in parts]).drop(
            _BUCKET_COL
        )
        if not carried:
            df = df.filter(F.col(_CARRIED_OVER_COL).isNull())
        if self._setting("partition_by"):
            df = df.select(*schema.names)
        return df.drop(_CARRIED_OVER_COL, "segment")


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
