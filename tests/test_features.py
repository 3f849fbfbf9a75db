"""Test the customer features aggregated from statement histories."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskspark import limits
from riskspark.functions.numeric import half_precision, round_to_two_decimals
from riskspark.layout import Layout
from riskspark.operators.features import (
    build_customer_features,
    features_from_summaries,
    round_to_half_precision,
)
from riskspark.operators.labels import attach_labels, deduplicate_training_rows
from riskspark.operators.summaries import merge_summaries, summarise_customers
from riskspark.plans import features as jobs
from riskspark.sources.feature_store import FeatureStore
from riskspark.sources.tables import (
    STATEMENT_COLUMNS,
    validate_columns,
    read_statements,
)
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    create_session_with_config,
)

NAN, INF = float("nan"), float("inf")
STATEMENT_SCHEMA = (
    "statement_id bigint, customer_id bigint, s_2 date, x double, d_66 double"
)
FEATURE_COLUMNS = [
    "x_mean",
    "x_std",
    "x_min",
    "x_max",
    "x_last",
    "d_66_count",
    "d_66_nunique",
    "x_diff1",
]

EXPECTED_FEATURES_BY_HISTORY = {
    (1, 2, 4): (7 / 3, 1.527525, 1, 4, 4, 3, 3, 2),
    (5, 7, None): (6, 1.414214, 5, 7, 7, 2, 2, None),
    (1, NAN, 9): (5, 5.656854, 1, 9, 9, 2, 2, None),
    (0.1, 0.1, 0.1): (0.1, 0, 0.1, 0.1, 0.1, 3, 1, 0),
    (3,): (3, None, 3, 3, 3, 1, 1, None),
    (None, NAN): (None, None, None, None, None, 0, 0, None),
    (0.0, -0.0): (0, 0, 0, 0, 0, 2, 1, 0),
    (-INF, INF, INF): (None, None, -INF, INF, INF, 3, 2, None),
    (1e9 + 1, 1e9 + 2, 1e9 + 3): (1e9, 1, 1e9, 1e9, 1e9, 3, 3, 1),
}


def make_statements_df(spark, histories):
    """Return statements and their layout, with one customer per history and newest rows first."""
    rows = [
        (
            -100 * customer_id - day,
            customer_id,
            date(2022, 1, day),
            *[x if x is None else float(x)] * 2,
        )
        for customer_id, history in enumerate(histories)
        for day, x in enumerate(history, start=1)
    ]
    statements_df = spark.createDataFrame(rows[::-1], STATEMENT_SCHEMA)
    return statements_df, Layout.of_statements(statements_df.schema)


@pytest.mark.parametrize(
    "conf",
    [
        {},
        {limits.MAX_HISTORY_ROWS.key: 2},
        {limits.MAX_HISTORY_ROWS.key: 2, limits.MAX_HEAVY_KEYS.key: 1},
    ],
    ids=["whole", "long histories sliced", "all sliced"],
)
def test_known_histories_produce_expected_features(spark, conf):
    features_df = build_customer_features(
        *make_statements_df(
            create_session_with_config(spark, conf), EXPECTED_FEATURES_BY_HISTORY
        )
    )
    actual = collect_sorted_rows(features_df.select("customer_id", *FEATURE_COLUMNS))
    assert [row[1:] for row in actual] == [
        pytest.approx(row) for row in EXPECTED_FEATURES_BY_HISTORY.values()
    ]


values = st.one_of(st.none(), st.just(NAN), st.integers(-800, 800).map(lambda n: n / 8))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(values, min_size=1, max_size=9), min_size=1, max_size=30))
def test_merged_partial_summaries_match_pandas(spark, histories):
    statements_df, layout = make_statements_df(spark, histories)
    left_df, right_df = (
        summarise_customers(statements_df.where(f"day(s_2) % 3 {op} 0"), layout)
        for op in "=>"
    )
    actual = features_from_summaries(
        merge_summaries(left_df.union(right_df)), layout
    ).orderBy("customer_id")

    series = [pd.Series(history, dtype=float) for history in histories]
    expected = [
        (
            x.mean(),
            x.std(),
            x.min(),
            x.max(),
            x.ffill().iloc[-1],
            x.count(),
            x.nunique(),
            x.diff().iloc[-1],
        )
        for x in series
    ]
    np.testing.assert_allclose(
        actual.toPandas()[FEATURE_COLUMNS].astype(float), expected, rtol=1e-6
    )


def test_null_dates_sort_first_and_duplicate_last_row_is_retained(spark):
    day = date(2022, 1, 1)
    rows = [(9, 1, None, 50.0, None), (2, 1, day, 7.0, None), (1, 1, day, 3.0, None)]
    rows += [(4, 2, None, 1.0, None), (3, 2, day, 5.0, None), (3, 2, day, 5.0, None)]
    statements_df = spark.createDataFrame(rows, STATEMENT_SCHEMA)
    features_df = build_customer_features(
        statements_df, Layout.of_statements(statements_df.schema)
    )
    assert collect_sorted_rows(
        features_df.select("customer_id", "x_last", "x_diff1")
    ) == [(1, 7, 4), (2, 5, 0)]


def test_feature_dtypes_and_model_input_count(spark, odd_dir):
    statements_df, layout = read_statements(spark, odd_dir, "train_statements")
    features_df = build_customer_features(statements_df, layout)
    expected = {
        "b_5_max": "float",
        "d_44_min": "tinyint",
        "d_44_mean": "float",
        "s_8_last": "int",
        "s_8_diff1": "float",
        "d_63_last": "string",
        "d_66_last": "float",
        "b_30_nunique": "int",
    }
    assert expected.items() <= dict(features_df.dtypes).items()
    assert len(layout.model_inputs) == 188
    assert Layout.of_features(features_df.schema).model_inputs == layout.model_inputs


def evaluate_expression(spark, expression, floats):
    indexed_df = spark.createDataFrame(
        pa.table({"i": np.arange(len(floats)), "x": floats})
    )
    result = (
        indexed_df.selectExpr("i", f"FLOAT({expression}) AS y").toArrow().sort_by("i")
    )
    return result["y"].to_numpy()


def test_half_precision_is_exact_at_every_value_midpoint_and_neighbour(spark):
    float16_values = (
        np.arange(0x7C00, dtype=np.uint16).view(np.float16).astype(np.float32)
    )
    midpoints = np.append(
        (float16_values[1:] + float16_values[:-1]) / 2, np.float32([65520, 1e30, INF])
    )
    neighbours = [
        np.nextafter(midpoints, np.float32(direction)) for direction in (0, INF)
    ]
    magnitudes = np.concatenate([float16_values, midpoints, *neighbours])
    floats = np.concatenate([magnitudes, -magnitudes])
    with np.errstate(over="ignore"):
        expected = floats.astype(np.float16)
    np.testing.assert_array_equal(
        evaluate_expression(spark, half_precision("x"), floats), expected
    )


def test_round_to_two_decimals_matches_float32_rounding(spark):
    ties = np.arange(-20_000, 20_000) / 200
    random_values = np.random.default_rng(0).lognormal(0, 8, 20_000)
    floats = np.concatenate([[0.125, 0.025, 2.675], ties, random_values]).astype(
        np.float32
    )
    actual = evaluate_expression(spark, round_to_two_decimals("x"), floats)
    np.testing.assert_array_equal(actual, floats.round(2))
    np.testing.assert_array_equal(actual[:3], np.float32([0.12, 0.02, 2.68]))


def test_half_precision_rounds_only_non_categorical_float_columns(spark, odd_dir):
    statements_df, layout = read_statements(spark, odd_dir, "wide_statements")
    features = build_customer_features(statements_df, layout).toArrow()
    rounded_df = round_to_half_precision(spark.createDataFrame(features), layout)
    for index, field in enumerate(features.schema):
        if field.type == pa.float32() and field.name != "d_66_last":
            with np.errstate(over="ignore"):
                float16_values = (
                    features[field.name]
                    .to_numpy()
                    .astype(np.float16)
                    .astype(np.float32)
                )
            features = features.set_column(
                index, field, pa.array(float16_values, from_pandas=True)
            )
    assert_tables_equal(rounded_df, features)
    assert_tables_equal(round_to_half_precision(rounded_df, layout), features)


def test_duplicate_labels_fan_out_rows_until_deduplicated(spark):
    features_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3)], "customer_id string, x int"
    )
    label_rows = [("a", None), ("b", 0), ("b", 1), ("b", 7), ("z", 1), (None, 0)]
    labelled_df = attach_labels(
        features_df, spark.createDataFrame(label_rows, "customer_id string, target int")
    )
    assert collect_sorted_rows(labelled_df) == [
        ("a", 1, None),
        ("b", 2, 0),
        ("b", 2, 1),
        ("b", 2, 7),
    ]
    assert collect_sorted_rows(deduplicate_training_rows(labelled_df)) == [("b", 2, 1)]


def test_rejects_statements_with_missing_column_or_type_mismatch(spark, odd_dir):
    statements_df, layout = read_statements(spark, odd_dir, "train_statements")
    invalid_df = statements_df.drop("b_1").withColumn(
        "p_2", statements_df.p_2.cast("string")
    )
    with pytest.raises(
        ValueError, match="p_2 is string, expected float; b_1 is absent"
    ):
        validate_columns(invalid_df, STATEMENT_COLUMNS, "statements")
    with pytest.raises(ValueError, match="neither categorical nor numbers"):
        Layout.of_statements(invalid_df.schema)
    with pytest.raises(ValueError, match="lack the training columns.*b_1"):
        Layout.of_statements(statements_df.drop("b_1").schema).matching(layout)


def test_feature_store_is_overwritten_on_rerun(spark, odd_dir, folder):
    first_result = jobs.prepare_feature_store(spark, odd_dir, folder.path).toArrow()
    assert_tables_equal(
        jobs.prepare_feature_store(spark, odd_dir, folder.path), first_result
    )

    store = FeatureStore(folder)
    with pytest.raises(ValueError, match="unknown dataset 'valid'"):
        store.load("valid")
    store.write("test", store.load("test").drop("p_2_std"))
    with pytest.raises(ValueError, match="differ in.*p_2_std"):
        store.check_alike()
