"""Tests that streaming queries recover from a mid-batch crash without data loss or duplicates."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskspark.operators.features import packed_feature_exprs
from riskspark.plans.scoring import load_saved_model
from riskspark.sources.tables import read_statements, read_table
from riskspark.streaming import consumers, jobs, jobs_sql
from tests.support import assert_tables_equal, run_sql, stopping_at_commit


def make_shuffled_stream(spark, input_dir, table_name, source_dir):
    """Stream a table as three single-file micro-batches, with duplicates spread across them."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    indices = random.Random(table_name).sample(range(len(table)), len(table))
    (source_dir / table_name).mkdir()
    for part in range(3):
        pq.write_table(
            table.take(indices[part::3]), source_dir / table_name / f"{part}.parquet"
        )
    reader = spark.readStream.schema(read_table(spark, input_dir, table_name).schema)
    return reader.option("maxFilesPerTrigger", 1).parquet(str(source_dir / table_name))


@pytest.fixture
def run_with_crash(spark, odd_dir, tmp_path):
    def run(make_consumer, table_names, stop_at):
        streams = [
            make_shuffled_stream(spark, odd_dir, name, tmp_path) for name in table_names
        ]

        def run_to_completion():
            consumer = make_consumer()
            consumer.writer(*streams).trigger(
                availableNow=True
            ).start().awaitTermination()
            return consumer

        with stopping_at_commit(stop_at, after=True), pytest.raises(
            StreamingQueryException
        ):
            run_to_completion()
        return run_to_completion()

    return run


@pytest.fixture(scope="module")
def layout(spark, odd_dir):
    return read_statements(spark, odd_dir, "test_statements")[1]


def test_feature_updater_recovers_from_crash(run_with_crash, layout, odd_dir, folder):
    consumer = run_with_crash(
        lambda: consumers.FeatureUpdater(folder, layout), ["test_statements"], 3
    )
    features_df = consumer.table.read().selectExpr(
        "customer_id", *packed_feature_exprs(layout)
    )
    assert_tables_equal(features_df, run_sql(odd_dir, jobs_sql.CURRENT_FEATURES))


def test_customer_scorer_recovers_from_crash(
    run_with_crash, spark, layout, odd_dir, folder
):
    model = load_saved_model(spark, odd_dir, "dart_main")
    consumer = run_with_crash(
        lambda: consumers.CustomerScorer(folder, layout, model), ["test_statements"], 4
    )
    assert_tables_equal(
        consumer.table.read(), run_sql(odd_dir, jobs_sql.CURRENT_PREDICTIONS)
    )


@pytest.mark.parametrize(
    "stop_at", [5, 6], ids=["before the figures", "after the figures"]
)
def test_statement_ingestor_recovers_from_crash(
    run_with_crash, layout, odd_dir, folder, stop_at
):
    consumer = run_with_crash(
        lambda: consumers.StatementIngestor(folder, layout),
        ["train_statements"],
        stop_at,
    )
    assert_tables_equal(
        consumer.table.read(), run_sql(odd_dir, jobs_sql.MONTHLY_INTAKE)
    )
    clean_df = consumer.statements.clean.read()
    quarantine_df = consumer.statements.quarantine.read()
    assert_tables_equal(
        clean_df.select("statement_id").union(quarantine_df.select("statement_id")),
        run_sql(odd_dir, "SELECT DISTINCT statement_id FROM train_statements"),
    )


def test_label_matcher_recovers_from_crash(run_with_crash, odd_dir, folder):
    consumer = run_with_crash(
        lambda: consumers.LabelMatcher(folder),
        ["train_statements", "default_labels"],
        2,
    )
    assert_tables_equal(
        consumer.table.read(), run_sql(odd_dir, jobs_sql.TRAINABLE_CUSTOMERS)
    )


def test_score_monitor_recovers_from_crash(run_with_crash, odd_dir, folder):
    consumer = run_with_crash(
        lambda: consumers.ScoreMonitor(folder), ["past_scores"], 2
    )
    assert_tables_equal(consumer.table.read(), run_sql(odd_dir, jobs_sql.DAILY_SCORES))


def test_replay_runs_three_batches_and_is_idempotent(spark, odd_dir, folder):
    first_result = jobs.stream_score_monitor(spark, odd_dir, folder.path)
    assert_tables_equal(
        jobs.stream_score_monitor(spark, odd_dir, folder.path), first_result
    )
    assert (folder / "score_stream/progress/commits").names() == ["0", "1", "2"]
