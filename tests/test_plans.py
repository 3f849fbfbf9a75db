"""Tests for the physical plan properties that affect performance at scale."""

import re

import pytest

from riskspark import limits
from riskspark.operators.features import build_customer_features
from riskspark.plans import rating, scoring
from riskspark.sources.files import Folder
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_statements
from tests.support import create_session_with_config


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> tuple[list[str], str]:
        """Return the operator names and full text of the DataFrame's physical plan."""
        capsys.readouterr()
        df.explain("formatted")
        plan = capsys.readouterr().out
        return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE), plan

    return explain


def test_features_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    operators, plan = plan_of(
        build_customer_features(*read_statements(spark, sample_dir, "wide_statements"))
    )
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert not re.search("Python|Arrow|Expand|Join|Window", " ".join(operators))
    assert "IsNotNull(customer_id)" in plan and "loaded_at" not in plan


def test_skewed_customer_is_sliced_after_local_sort(spark, sample_dir, plan_of):
    operators, plan = plan_of(
        build_customer_features(*read_statements(spark, sample_dir, "train_statements"))
    )
    assert re.search(r"hashpartitioning\(customer_id#\d+L, _slice", plan)
    assert "Sort" in operators and "SinglePartition" not in plan


def test_small_batch_lookup_uses_broadcast_join(spark, tmp_path, plan_of):
    conf = {"spark.sql.autoBroadcastJoinThreshold": -1, limits.DELIVERY_ROWS.key: 10}
    spark = create_session_with_config(spark, conf)
    table = StoredTable(Folder(spark, str(tmp_path)), key=["id"])
    table.replace(spark.range(100))
    small_ops, large_ops = (
        plan_of(table.rows_for(spark.range(size)))[0] for size in (10, 11)
    )
    assert "BroadcastHashJoin" in small_ops and "SortMergeJoin" in large_ops


def test_risk_score_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    operators, plan = plan_of(rating.oof_risk_score(spark, sample_dir))
    assert operators.count("Exchange") == operators.count("Sort") == 1
    assert "EqualTo(dataset,oof)" in plan and "scored_at" not in plan


def test_large_ranking_is_bucketed_without_join(cramped_spark, sample_dir, plan_of):
    operators, plan = plan_of(rating.oof_risk_score(cramped_spark, sample_dir))
    assert "hashpartitioning(_bucket" in plan and "SinglePartition" not in plan
    assert not re.search("Join|Broadcast", " ".join(operators))


def test_scoring_reads_only_model_columns_and_reuses_one_shuffle(
    spark, odd_dir, plan_of
):
    operators, plan = plan_of(scoring.explain_scores_by_family(spark, odd_dir))
    assert operators.count("Exchange") == operators.count("ArrowEvalPython") == 1
    read_schema = re.search("ReadSchema: (.*)", plan)[1]
    assert "p_2:" in read_schema and "r_1:" not in read_schema
