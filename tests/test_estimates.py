"""Test that sketch and bootstrap estimates stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from riskspark.operators import bootstrap
from riskspark.operators.correlation import pairwise_correlation
from riskspark.operators.sketches import estimate_risk_score, estimate_top_threshold
from riskspark.plans import audits, rating, screening, shared_sql
from riskspark.sources.tables import read_valid_labelled_scores
from tests import brute_force
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql

GROUP_KEYS = ["model_name", "dataset"]


@pytest.fixture(scope="module")
def awkward_scores(spark):
    """Return synthetic scores that exceed sketch capacity, with one edge case per model."""
    rng, size = np.random.default_rng(2), 60_000
    common_defaults, rare_defaults = (rng.random(size) < rate for rate in (0.25, 0.002))
    noise = rng.random(size)
    cases = {
        "smooth": (
            common_defaults,
            brute_force.sigmoid(rng.normal(2 * common_defaults, 1)),
        ),
        "rare defaults": (
            rare_defaults,
            np.where(rare_defaults, 0.96 + noise / 1e4, noise),
        ),
        "narrow": (common_defaults, 0.25 + 1e-9 * (noise + common_defaults / 2)),
        "few values": (
            common_defaults,
            np.round((noise + common_defaults / 2) / 1.5, 1),
        ),
    }
    frames = [
        pd.DataFrame(
            {
                "model_name": name,
                "dataset": "oof",
                "target": t.astype(int),
                "prediction": p,
            }
        )
        for name, (t, p) in cases.items()
    ]
    return spark.createDataFrame(pd.concat(frames)).repartition(7)


@pytest.fixture(params=["sample_dir", "odd_dir", "awkward_scores"])
def estimates(request, spark, cramped_spark):
    """Return scored rows and callables that estimate their risk scores and thresholds."""
    source = request.getfixturevalue(request.param)
    if isinstance(source, str):
        session = spark if request.param == "sample_dir" else cramped_spark
        return (
            read_valid_labelled_scores(session, source),
            lambda: rating.approx_risk_score(session, source),
            lambda: rating.approx_review_threshold(session, source),
        )
    return (
        source,
        lambda: estimate_risk_score(source, GROUP_KEYS),
        lambda: estimate_top_threshold(source, GROUP_KEYS),
    )


def pair_results_with_scores(results_df, scores_df):
    groups = dict(
        list(
            scores_df.select(*GROUP_KEYS, "target", "prediction")
            .toPandas()
            .groupby(GROUP_KEYS)
        )
    )
    rows = results_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    return [(row, groups[row[:2]]) for row in rows]


def test_risk_score_estimate_is_within_tie_breaking_bounds(estimates):
    scores_df, get_risk_scores, _ = estimates
    for row, group in pair_results_with_scores(get_risk_scores(), scores_df):
        assert (row.n_rows, row.positives) == (len(group), group.target.sum())
        upper_bound = brute_force.risk_score(group, ["prediction", "target"])
        lower_bound = brute_force.risk_score(
            group.assign(good=-group.target), ["prediction", "good"]
        )
        if upper_bound is None:
            assert row.risk_score is None
        else:
            tolerance = 0.003 + 1 / row.positives
            assert lower_bound - tolerance <= row.risk_score <= upper_bound + tolerance


def test_top_threshold_selects_four_percent_of_total_weight(estimates):
    scores_df, _, get_thresholds = estimates
    for row, group in pair_results_with_scores(get_thresholds(), scores_df):
        weight = np.where(group.target == 0, 20, 1)
        assert row.total_weight == weight.sum()
        assert row.threshold in set(group.prediction)
        assert weight[group.prediction > row.threshold].sum() <= 0.041 * weight.sum()
        assert weight[group.prediction >= row.threshold].sum() >= 0.039 * weight.sum()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_percentile_edges_are_within_rank_error(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    long_table = run_sql(
        input_dir,
        f"SELECT feature, value FROM {shared_sql.numeric_feature_cells('train_statements')}",
    )
    values = {
        name: np.sort(g.value)
        for name, g in long_table.to_pandas().dropna().groupby("feature")
    }
    result = (
        screening.approx_feature_bins(spark, input_dir)
        .toPandas()
        .sort_values("edge_no")
    )
    assert set(result.feature) == set(values)
    for name, edges in result.groupby("feature"):
        n = len(values[name])
        quantiles = edges.edge_no.to_numpy() / 100
        assert edges.edge_no.tolist() == list(range(1, 100)) and set(
            edges.n_values
        ) == {n}
        assert (
            edges.edge.is_monotonic_increasing and edges.edge.isin(values[name]).all()
        )
        assert (
            values[name].searchsorted(edges.edge, "left") <= (quantiles + 0.002) * n + 1
        ).all()
        assert (
            values[name].searchsorted(edges.edge, "right")
            >= (quantiles - 0.002) * n - 1
        ).all()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_active_customers_are_estimated_from_stored_sketches(
    request, spark, tables, empty_dir, folder
):
    input_dir = request.getfixturevalue(tables)
    estimated = audits.approx_active_customers(spark, input_dir, folder.path).toArrow()
    for dataset, rows in estimated.to_pandas().groupby("dataset"):
        columns = "customer_id, date_trunc('month', s_2)::DATE AS month"
        exact_df = (
            run_sql(input_dir, f"SELECT {columns} FROM {dataset}_statements")
            .to_pandas()
            .dropna()
        )
        assert sorted(rows.statement_month) == sorted(set(exact_df.month))
        for row in rows.itertuples():
            month_df = exact_df[exact_df.month == row.statement_month]
            cumulative_df = exact_df[exact_df.month <= row.statement_month]
            assert row.n_rows == len(month_df)
            assert row.customers == pytest.approx(
                month_df.customer_id.nunique(), rel=0.05, abs=3
            )
            assert row.customers_so_far == pytest.approx(
                cumulative_df.customer_id.nunique(), rel=0.05, abs=3
            )
    assert_tables_equal(
        audits.approx_active_customers(spark, empty_dir, folder.path), estimated
    )


def test_bootstrap_matches_naive_resampling(spark, sample_dir):
    sort_cols = ["prediction", "customer_id", "score_id"]
    scores_df = read_valid_labelled_scores(spark, sample_dir, "oof").toPandas()
    rng = np.random.default_rng(3)
    rows = rating.bootstrap_risk_score(spark, sample_dir).collect()
    assert sorted(row.model_name for row in rows) == sorted(set(scores_df.model_name))
    for row in rows:
        ranked_df = scores_df[scores_df.model_name == row.model_name].sort_values(
            sort_cols, ascending=False
        )
        resample_indices = np.sort(
            rng.integers(len(ranked_df), size=(600, len(ranked_df))), axis=1
        )
        naive_scores = [
            brute_force.risk_score_from_ranked_targets(ranked_df.target.to_numpy()[idx])
            for idx in resample_indices
        ]
        std_error = np.std(naive_scores)
        assert row.risk_score == pytest.approx(
            brute_force.risk_score(ranked_df, sort_cols), abs=1e-12
        )
        assert row.boot_mean == pytest.approx(np.mean(naive_scores), abs=std_error / 2)
        assert 0.6 * std_error <= row.std_error <= 1.5 * std_error
        assert (row.low, row.high) == pytest.approx(
            np.percentile(naive_scores, [2.5, 97.5]), abs=1.5 * std_error
        )


def test_resample_scores_are_exact_across_chunks(cramped_spark, odd_dir, monkeypatch):
    monkeypatch.setattr(bootstrap, "STRETCH_ROWS", 7)
    monkeypatch.setattr(
        bootstrap, "_copies", lambda draw, resample, rows: np.full(rows, resample + 1)
    )
    sort_cols = ["prediction", "customer_id", "score_id"]
    scores_df = read_valid_labelled_scores(cramped_spark, odd_dir, "oof")
    ranked_df = scores_df.toPandas().sort_values(sort_cols, ascending=False)
    resampled_df = bootstrap.resampled_risk_scores(
        scores_df, ["model_name"], sort_cols, resamples=3, seed=0
    )
    for model, resample, score in collect_sorted_rows(resampled_df):
        targets = ranked_df.target[ranked_df.model_name == model].repeat(resample + 1)
        assert score == pytest.approx(
            brute_force.risk_score_from_ranked_targets(targets), abs=1e-12
        )


def test_correlation_is_numerically_stable_with_outliers(spark):
    """``far`` has outliers only where ``part`` is null; ``step`` is constant on the other rows."""
    rows = [(1e30, None, 5.0, 0.0)] * 9 + [
        (1.0 + i / 1024, i / 3, 0.1, 2.0 * i) for i in range(4)
    ]
    features_df = spark.createDataFrame(
        rows, "far double, part double, step double, twice double"
    )
    for partitioned_df in (features_df.coalesce(1), features_df.repartition(5)):
        actual = {
            (a, b): (n, r)
            for a, b, n, r in collect_sorted_rows(
                pairwise_correlation(partitioned_df, features_df.columns)
            )
        }
        assert actual["far", "part"] == pytest.approx((4, 1))
        assert actual["part", "step"] == (4, None)
        assert actual["far", "step"] == pytest.approx((13, 1))
