"""Helpers for comparing results and for running SQL over the sample tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskspark.sources.files import ManifestLog
from riskspark.sources.tables import TABLE_COLUMNS


def create_session_with_config(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session that shares the same SparkContext and applies the given config overrides."""
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def started_together(request, run: Callable) -> Iterator[dict[Callable, Future]]:
    """Submit ``run(job)`` for every ``job`` of the selected tests that use the calling fixture.

    On small data, query planning dominates the runtime, so running jobs concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {job: pool.submit(run, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@contextmanager
def collected_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Record the size in bytes of every result collected to the driver within the context."""
    dataframe_cls, sizes = type(spark.range(0)), []

    def patch_action(method_name: str, size_of: Callable):
        original_action = getattr(dataframe_cls, method_name)

        def fetch_and_measure(df: DataFrame):
            result = original_action(df)
            sizes.append(size_of(result))
            return result

        return patch.object(dataframe_cls, method_name, fetch_and_measure)

    with (
        patch_action("collect", lambda rows: len(pickle.dumps(rows))),
        patch_action("toArrow", lambda table: table.nbytes),
    ):
        yield sizes


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise :class:`Stopped` just before, or ``after``, the nth commit across all tables."""
    original_commit = ManifestLog.commit
    call_counter = count(1)

    def commit_or_crash(*args) -> None:
        should_crash = next(call_counter) == number
        if after or not should_crash:
            original_commit(*args)
        if should_crash:
            raise Stopped

    with patch.object(ManifestLog, "commit", commit_or_crash):
        yield


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with every input table registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            if (path := Path(input_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual_col.type):
            actual_col, expected_col = (
                values.to_numpy(zero_copy_only=False)
                for values in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
