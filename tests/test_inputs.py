"""Test categorical encoding, input matrices, cross-validation folds and bagging."""

import math

import pytest

from riskspark.layout import Layout
from riskspark.operators.encoding import CategoryCodes, UnseenCategoryError
from riskspark.operators.matrix import InputNames, build_input_matrix
from riskspark.operators.sampling import (
    validate_fold_assignment,
    stratified_shuffle,
    fold_class_counts,
    train_valid_split,
    in_bag,
)
from riskspark.plans import inputs as jobs
from riskspark.plans import shared_sql
from riskspark.sources.stored_table import StoredTable
from tests.support import collect_sorted_rows, run_sql


def make_categorical_features_df(spark, *category_pairs):
    """Build one customer feature row per ``(b_38_last, d_63_last)`` pair."""
    rows = [(i, *pair) for i, pair in enumerate(category_pairs)]
    categories_df = spark.createDataFrame(
        rows, "customer_id int, b_38_last int, d_63_last string"
    )
    return categories_df.selectExpr(
        "*",
        *[
            f"FLOAT(0.1) AS x_{s}"
            for s in ("mean", "std", "min", "max", "last", "diff1")
        ],
        *[
            f"2049 AS {name}_{s}"
            for name in ("b_38", "d_63")
            for s in ("count", "nunique")
        ],
    )


@pytest.fixture
def codes(spark, folder):
    train_df = make_categorical_features_df(
        spark, (10, "b"), (-1, "B"), (2, ""), (None, "b "), (2, "b")
    )
    CategoryCodes.fit(train_df, Layout.of_features(train_df.schema), folder)
    return CategoryCodes.load(folder)


def test_codes_follow_natural_sort_order_with_nulls_last(codes):
    entries = collect_sorted_rows(codes.table)
    assert [(e[2], e[4]) for e in entries[:4]] == [(-1, 1), (2, 2), (10, 1), (None, 1)]
    assert [e[3] for e in entries[4:]] == ["", "B", "b", "b "]


@pytest.mark.parametrize(
    ("classes", "message"),
    [
        ((7, "b"), "b_38 has the unseen value 7"),
        ((None, None), "d_63 has the unseen value None"),
    ],
)
def test_strict_encoding_reports_column_and_unseen_value(
    spark, codes, classes, message
):
    features_df = make_categorical_features_df(spark, (2, "B"), classes)
    layout = Layout.of_features(features_df.schema)
    codes.refuse_unseen(features_df.where("customer_id = 0"), layout)
    with pytest.raises(UnseenCategoryError, match=message):
        codes.refuse_unseen(features_df, layout)


def test_input_matrix_records_and_selects_inputs_by_name(spark, codes):
    features_df = make_categorical_features_df(spark, (10, "new"))
    matrix_df = build_input_matrix(features_df, codes, half=True)
    input_names = InputNames.of_matrix(matrix_df)
    row = matrix_df.first()
    values = dict(zip(input_names.names, row.inputs, strict=True))
    assert (
        input_names.categorical == ("b_38_last", "d_63_last")
        and row.unseen_columns == 1
    )
    expected = {
        "x_mean": 0.0999755859375,
        "b_38_count": 2049,
        "b_38_last": 2,
        "d_63_last": None,
    }
    assert expected.items() <= values.items()

    reordered_df = features_df.select(features_df.columns[::-1])
    assert (
        build_input_matrix(reordered_df, codes, input_names, half=True).first() == row
    )
    with pytest.raises(ValueError, match="lack the model inputs.*x_std"):
        build_input_matrix(features_df.drop("x_std"), codes, input_names)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_folds_are_balanced_overall_and_by_label(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(
        input_dir,
        f"FROM {shared_sql.LABELS} SEMI JOIN train_statements USING (customer_id)",
    )
    labels = expected.to_pandas().set_index("customer_id").target.sort_index()
    for n_folds, assignments_df in (
        jobs.stratified_folds(spark, input_dir).toPandas().groupby("n_folds")
    ):
        assert (
            assignments_df.set_index("customer_id").target.sort_index().equals(labels)
        )
        counts = assignments_df.groupby(["fold", "target"]).size().unstack()
        assert counts.index.tolist() == list(range(n_folds))
        for sizes in (counts[0], counts[1], counts.sum(axis=1)):
            assert sizes.max() - sizes.min() <= 1
        expected_counts = [
            fold_class_counts(*counts.sum(), n_folds, fold) for fold in range(n_folds)
        ]
        assert list(counts.itertuples(index=False)) == expected_counts


def test_stratified_shuffle_depends_on_seed_not_partitioning(spark):
    customers_df = spark.range(500).selectExpr(
        "id AS customer_id", "INT(id % 4 = 0) AS target"
    )
    shuffled_rows = collect_sorted_rows(stratified_shuffle(customers_df, 42))
    assert sorted(position for *_, position in shuffled_rows) == list(range(500))
    assert (
        collect_sorted_rows(stratified_shuffle(customers_df.repartition(7), 42))
        == shuffled_rows
    )
    same_fold_count = sum(
        a[2] % 2 == b[2] % 2
        for a, b in zip(
            shuffled_rows,
            collect_sorted_rows(stratified_shuffle(customers_df, 43)),
            strict=True,
        )
    )
    assert 200 < same_fold_count < 300


def test_rejects_single_fold(spark, odd_dir):
    with pytest.raises(ValueError, match="at least two folds"):
        jobs.stratified_folds(spark, odd_dir, fold_counts=[1])


def test_loads_train_and_validation_splits_of_stored_fold(spark, odd_dir, folder):
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            jobs.write_fold_splits(spark, odd_dir, folder.path)
        )
    }
    train_df, valid_df = train_valid_split(
        StoredTable(folder / "fold_splits").read(), 3
    )
    assert (train_df.count(), valid_df.count()) == (
        counts[3, "train"],
        counts[3, "valid"],
    )
    assert (
        train_df.join(valid_df, "customer_id", "left_semi").isEmpty()
        and "p_2_mean" in train_df.columns
    )


@pytest.mark.parametrize(("assigned", "times"), [([0, 1], 0), ([0, 1, 2, 2], 2)])
def test_rejects_missing_or_duplicate_fold_assignment(spark, assigned, times):
    assignments_df = spark.createDataFrame(
        [(customer_id,) for customer_id in assigned], "customer_id bigint"
    )
    with pytest.raises(ValueError, match=f"customer 2 is validated {times} times"):
        validate_fold_assignment(assignments_df, spark.range(3).toDF("customer_id"))


def test_bagging_samples_half_and_resamples_every_ten_rounds(spark, sample_dir):
    samples_df = jobs.bagging_sample(spark, sample_dir).toPandas()
    bags = samples_df.pivot(index="customer_id", columns="round_no", values="in_bag")
    approx_half = pytest.approx(len(bags) / 2, abs=2.5 * math.sqrt(len(bags)))
    assert bags.columns.tolist() == list(range(1, 31))
    assert all(
        bags[r].equals(bags[(r - 1) // 10 * 10 + 1]) and bags[r].sum() == approx_half
        for r in bags
    )
    assert all(
        (bags[a] == bags[b]).sum() == approx_half
        for a, b in [(1, 11), (1, 21), (11, 21)]
    )


def test_bagging_respects_fraction_and_seed(spark):
    customers_df = spark.range(10_000).selectExpr("id AS customer_id")
    conditions = [
        in_bag(1, 0, 1.0),
        in_bag(1, 0, 0.1),
        f"({in_bag(1, 0, 0.5)}) = ({in_bag(2, 0, 0.5)})",
    ]
    full_count, ten_percent_count, match_count = customers_df.selectExpr(
        *[f"count_if({c})" for c in conditions]
    ).first()
    assert (
        full_count == 10_000
        and 900 < ten_percent_count < 1_100
        and 4_800 < match_count < 5_200
    )
