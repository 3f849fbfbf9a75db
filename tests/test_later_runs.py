"""Early rows, then the late ones, then the same again, give what one run over all rows gives."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskspark.plans import audits, features
from riskspark.sources.ledger import IngestionLedger
from riskspark.streaming import jobs as streams
from tests.support import (
    Stopped,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    started_together,
    stopping_at_commit,
)
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB

ID_COLUMN_BY_TABLE = {
    "train_statements": "statement_id",
    "test_statements": "statement_id",
    "past_scores": "score_id",
    "default_labels": "customer_id",
}
INCREMENTAL_JOBS = [
    audits.approx_active_customers,
    features.refresh_features,
    streams.stream_customer_features,
    streams.stream_score_customers,
    streams.stream_statement_intake,
    streams.stream_label_matching,
    streams.stream_score_monitor,
]


@pytest.fixture(scope="module")
def parts(odd_dir, tmp_path_factory) -> tuple[str, str]:
    """Two input folders, of which the second has a quarter of the rows, from all months."""
    early = tmp_path_factory.mktemp("early")
    late = tmp_path_factory.mktemp("late")
    for name, row_id in ID_COLUMN_BY_TABLE.items():
        table = pq.read_table(Path(odd_dir, f"{name}.parquet"))
        is_late = pc.equal(pc.bit_wise_and(table[row_id], 3), 0).fill_null(True)
        pq.write_table(table.filter(pc.invert(is_late)), early / f"{name}.parquet")
        pq.write_table(table.filter(is_late), late / f"{name}.parquet")
    for folder in (early, late):
        shutil.copy(Path(odd_dir, "saved_trees.parquet"), folder)
    return str(early), str(late)


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, parts, tmp_path_factory):
    root = tmp_path_factory.mktemp("later")

    def run(job):
        output = str(root / job.__name__)
        return [job(spark, folder, output).toArrow() for folder in (*parts, odd_dir)]

    with started_together(request, run) as started:
        yield started


@pytest.mark.parametrize("job", INCREMENTAL_JOBS, ids=lambda job: job.__name__)
def test_later_runs_neither_lose_nor_double_rows(spark, odd_dir, job, results):
    expected = (
        run_sql(odd_dir, REFERENCE_SQL_BY_JOB[job])
        if job in REFERENCE_SQL_BY_JOB
        else job(spark, odd_dir).toArrow()
    )
    _, after_late_rows, after_all_again = results[job].result()
    assert_tables_equal(after_late_rows, expected)
    assert_tables_equal(after_all_again, expected)


@pytest.mark.parametrize(
    "stop_at", [2, 3], ids=["before the summaries", "before the features"]
)
def test_a_stopped_refresh_is_made_good_by_a_run_on_a_grown_input(
    spark, odd_dir, parts, folder, stop_at
):
    with stopping_at_commit(stop_at), pytest.raises(Stopped):
        features.refresh_features(spark, parts[0], folder.path)
    refreshed = features.refresh_features(spark, odd_dir, folder.path)
    assert_tables_equal(
        refreshed, run_sql(odd_dir, REFERENCE_SQL_BY_JOB[features.refresh_features])
    )


def test_only_the_further_copies_of_a_row_are_new(spark, folder):
    ledger = IngestionLedger(folder, ["id"], taken=lambda delivery: True)
    ledger.admit(spark.range(4).selectExpr("id DIV 2 AS id"))
    new, _ = ledger.admit(spark.range(25_003).selectExpr("least(id, 1) AS id"))
    assert collect_sorted_rows(new.groupBy("id").count()) == [(1, 25_000)]
