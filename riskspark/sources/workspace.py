"""Output and scratch folders under the shared ``spark.checkpoint.dir`` location."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskspark.sources.files import Folder, unique_name

_SCOPE: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. Requires a checkpoint dir except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskspark-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "riskspark"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output folder, defaulting to a unique path under the shared folder."""
    if output_dir is None:
        return get_shared_folder(spark) / unique_name("run")
    return Folder(spark, output_dir)


class ScratchTable:
    """A DataFrame written to a scratch folder to truncate lineage and survive executor loss.

    The folder is deleted by :meth:`discard`, when the enclosing :func:`scratch_scope` exits, or
    otherwise when the application ends.
    """

    def __init__(self, rows: DataFrame, compression: str = "snappy") -> None:
        spark = rows.sparkSession
        self._folder = get_shared_folder(spark) / unique_name("scratch")
        # Dictionary encoding saves space but takes a third of the time, too costly for temp files.
        writer = rows.write.option("parquet.enable.dictionary", False)
        writer.parquet(self._folder.path, compression=compression)
        fs, path = self._folder.locate()
        fs.deleteOnExit(path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)
        if (scope := _SCOPE.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        """Delete this table's scratch folder."""
        fs, path = self._folder.locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table so that plans can reuse them without recomputation."""
    return ScratchTable(rows).rows


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable]]:
    """Delete the block's scratch tables on exit. All results must be written inside the block."""
    scratch_tables: list[ScratchTable] = []
    token = _SCOPE.set(scratch_tables)
    try:
        yield scratch_tables
    finally:
        _SCOPE.reset(token)
        for table in scratch_tables:
            table.discard()


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    with scratch_scope() as scratch_tables:
        result = ScratchTable(build_df())
        scratch_tables.remove(result)
    if (scope := _SCOPE.get()) is not None:
        scope.append(result)
    return result.rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
