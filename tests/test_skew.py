"""Tests that skewed keys and large groups are spread across tasks without changing results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark import limits
from riskspark.functions.sql import aliased_columns
from riskspark.operators.ranking import BUCKET_COL, plan_ordering
from riskspark.operators.skew import apply_by_group_size, get_latest_rows, lookup_join
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    create_session_with_config,
)


@pytest.fixture(params=[10, 0], ids=["filtered", "broadcast"])
def either_way_to_single_out_keys(request, monkeypatch):
    monkeypatch.setattr("riskspark.operators.skew.MOST_FILTERED_KEYS", request.param)


@pytest.mark.usefixtures("either_way_to_single_out_keys")
def test_reducer_input_is_bounded_for_skewed_group_of_duplicates(spark):
    spark = create_session_with_config(spark, {limits.MAX_HISTORY_ROWS.key: 50})
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 12) AS key", "1 AS amount"
    )

    def aggregate(input_df, keys):
        return input_df.groupBy(*keys).agg(
            *aliased_columns(total="sum(amount)", widest="count(*)")
        )

    def merge_partials(partial_df, keys):
        max_size = "greatest(max(widest), count(*))"
        return partial_df.groupBy(*keys).agg(
            *aliased_columns(total="sum(total)", widest=max_size)
        )

    reduced_df = apply_by_group_size(
        df,
        ["key"],
        ordinary=lambda small_groups_df: aggregate(small_groups_df, ["key"]),
        oversized=lambda groups: groups.reduce(["key"], aggregate, merge_partials),
    )
    assert_tables_equal(
        reduced_df.drop("widest"), aggregate(df, ["key"]).drop("widest")
    )
    assert reduced_df.agg(F.max("widest")).first()[0] <= 2 * 50


@pytest.mark.usefixtures("either_way_to_single_out_keys")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_and_keeps_hot_keys_distributed(
    cramped_spark, how
):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id + 1 END AS key"
    df = cramped_spark.range(0, 400, 1, 4).selectExpr(key_expr, "id")
    lookup_df = cramped_spark.range(0, 300, 2).selectExpr(
        "id AS key", "id * 10 AS found"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert_tables_equal(joined_df, df.join(lookup_df, "key", how))
    tasks_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 2")
        .select("task")
    )
    assert tasks_df.distinct().count() == 4


def test_get_latest_rows_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 5, "old"), (1, 6, None), (2, None, "only")], "k int, at int, v string"
    )
    assert collect_sorted_rows(get_latest_rows(df, ["k"], ["at"], "n")) == [
        (1, 6, None, 2),
        (2, None, "only", 1),
    ]


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("by", [["model"], []], ids=["grouped", "whole table"])
def test_bucketed_running_sums_match_single_window(cramped_spark, by, descending):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "model": rng.choice(["big", "big", "Big", "\U0001f600", None], 3_000),
            "score": rng.choice(
                [0.5, 0.5, 0.5, 0.1, 0.0, -0.0, np.nan, -np.inf, np.inf], 3_000
            ),
            "id": np.arange(3_000),
        }
    )
    df = cramped_spark.createDataFrame(pdf).withColumn(
        "score", F.expr("nullif(score, 0.1D)")
    )
    bucketed = plan_ordering(df, by, ["score", "id"], descending)
    unbucketed = plan_ordering(df, by, ["score", "id"], descending, group_rows=0)
    assert bucketed.with_bucket and not unbucketed.with_bucket

    ranked_df = bucketed.running_sums(df, place="1", odd="id % 2")
    assert_tables_equal(
        ranked_df.drop(BUCKET_COL), unbucketed.running_sums(df, place="1", odd="id % 2")
    )
    assert (
        ranked_df.groupBy(BUCKET_COL).count().agg(F.max("count")).first()[0]
        < 3_000 / 20
    )


def test_collect_models_raises_above_limit_instead_of_truncating(spark):
    spark = create_session_with_config(spark, {limits.MAX_MODELS.key: 3})
    assert len(limits.collect_models(spark.range(3))) == 3
    with pytest.raises(ValueError, match="more than 3 models"):
        limits.collect_models(spark.range(4))
