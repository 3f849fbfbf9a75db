"""Tests that merges tolerate duplicate or out-of-order batches and a crash at any write."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from riskspark import limits
from riskspark.layout import Layout
from riskspark.operators.features import build_customer_features
from riskspark.operators.incremental import IncrementalFeatureTable
from riskspark.operators.labels import parse_label_lines
from riskspark.operators.merging import (
    LabelTable,
    LatestVersionTable,
    StatementStore,
    split_by_arrival,
)
from riskspark.plans import loading_sql
from riskspark.sources.files import Folder
from riskspark.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    create_session_with_config,
    stopping_at_commit,
)


@pytest.fixture(scope="module")
def statements(spark, odd_dir):
    columns = ["statement_id", "customer_id", "s_2", "loaded_at", "p_2", "d_39", "d_63"]
    return read_table(spark, odd_dir, "train_statements").select(columns)


@pytest.fixture(scope="module")
def layout(statements):
    return Layout.of_statements(statements.schema)


def test_latest_version_merge_handles_reordering_replays_and_crashes(
    statements, odd_dir, folder
):
    valid_df = statements.dropna(subset=["customer_id", "s_2"])
    early_df, late_df = split_by_arrival(valid_df, "loaded_at", date(2022, 10, 20))
    latest = LatestVersionTable(folder, ["customer_id", "s_2"], ["statement_id"])
    latest.merge(late_df)
    with stopping_at_commit(2), pytest.raises(Stopped):
        latest.merge(early_df)
    latest.merge(early_df)
    latest.merge(late_df)

    columns = ["customer_id", "s_2", "statement_id", "versions", "d_39", "d_63"]
    expected = run_sql(odd_dir, loading_sql.CURRENT_STATEMENTS).select(columns)
    assert_tables_equal(latest.table.read().select(columns), expected)


@pytest.mark.parametrize(("buckets", "shuffles"), [(8, 2), (3, 3)])
def test_merge_writes_full_rows_once(spark, tmp_path, monkeypatch, buckets, shuffles):
    session = create_session_with_config(
        spark, {limits.KEY_BUCKETS.key: buckets, "spark.sql.shuffle.partitions": 8}
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        if "amount" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    latest = LatestVersionTable(Folder(session, str(tmp_path)), ["k"], ["id"])
    first_batch = [(k, 100 * n + k, n) for k in range(60) for n in (1, 2)]
    for batch in (first_batch, [(5, 305, None), (6, 6, 0), (7, 207, 2), (70, 70, 9)]):
        latest.merge(session.createDataFrame(batch, "k long, id long, amount int"))

    expected = {k: (k, 200 + k, 2, 2) for k in range(60)}
    expected |= {5: (5, 305, None, 3), 6: (6, 206, 2, 3), 70: (70, 70, 9, 1)}
    assert collect_sorted_rows(latest.table.read()) == sorted(expected.values())
    assert len(latest.table.read().inputFiles()) == buckets
    # One shuffle counts versions and one groups full rows; a third only repartitions by bucket.
    assert len(plans) == 2 and plans[0].count("Exchange hashpartitioning") == shuffles


def test_older_label_file_does_not_override_newer(spark, odd_dir, folder):
    lines_df = parse_label_lines(read_table(spark, odd_dir, "label_lines"))
    labels = LabelTable(folder)
    labels.start(read_table(spark, odd_dir, "default_labels"))
    for condition in (
        "file_name = 'a.csv'",
        "true",
        "file_name != 'a.csv' OR line_no < 5",
    ):
        labels.merge(lines_df.filter(condition))

    columns = ["customer_id", "target", "source_file"]
    expected = run_sql(odd_dir, loading_sql.MERGED_LABELS).select(columns)
    assert_tables_equal(labels.table.read().select(columns), expected)


def test_statement_load_is_idempotent(statements, layout, folder):
    store = StatementStore(folder, layout)
    store.load(statements)
    clean_df = store.clean.read()
    quarantine_df = store.quarantine.read()
    assert store.load(statements).isEmpty()
    assert_tables_equal(store.clean.read(), clean_df)
    assert_tables_equal(store.quarantine.read(), quarantine_df)

    assert clean_df.filter("isnan(p_2)").isEmpty()
    assert all("/statement_month=" in path for path in clean_df.inputFiles())
    assert set(statements.columns) < set(quarantine_df.columns)
    assert {row.status for row in quarantine_df.collect()} == {
        "empty",
        "no_customer",
        "no_date",
    }


@pytest.mark.parametrize("stop_at", [1, 2])
def test_incremental_refresh_applies_each_batch_exactly_once(
    statements, layout, folder, stop_at
):
    first_batch, second_batch = split_by_arrival(
        statements, "loaded_at", date(2023, 2, 1)
    )
    before_df = IncrementalFeatureTable(folder, layout).apply(first_batch, "first")
    with stopping_at_commit(stop_at), pytest.raises(Stopped):
        IncrementalFeatureTable(folder, layout).apply(second_batch, "second")

    features = IncrementalFeatureTable(folder, layout)
    assert_tables_equal(features.table.read(), before_df)
    written_df = features.apply(second_batch, "second")
    features.apply(first_batch, "first")
    batch_customers_df = second_batch.select("customer_id").dropna().distinct()
    assert_tables_equal(written_df.select("customer_id"), batch_customers_df)
    assert_tables_equal(
        features.table.read(), build_customer_features(statements, layout)
    )


def test_incremental_table_rejects_mismatched_layout(layout, folder):
    IncrementalFeatureTable(folder, layout)
    with pytest.raises(ValueError, match="other columns"):
        IncrementalFeatureTable(folder, layout.numeric_only())
