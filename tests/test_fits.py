"""Test deterministic iterative jobs against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskspark.learning import refit
from riskspark.learning.calibration import apply_calibration, fit_calibration
from riskspark.learning.saved_models import load_last_fold
from riskspark.operators.blending import select_blend
from riskspark.operators.features import build_customer_features, feature_exprs
from riskspark.plans import publishing, publishing_sql, shared_sql, training
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_valid_labelled_scores, read_statements
from tests import brute_force
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture(
    params=[("spark", "sample_dir"), ("cramped_spark", "odd_dir")],
    ids=["sample", "odd"],
)
def source(request):
    """Return a Spark session and an input directory."""
    return tuple(map(request.getfixturevalue, request.param))


def compute_base_margins(targets):
    return np.full(len(targets), np.log(targets.mean() / (1 - targets.mean())))


def test_boosted_stumps_match_reference(source, folder):
    statistics_sql = shared_sql.numeric_statistics("train_statements")
    long_df = run_sql(
        source[1], f"FROM {statistics_sql} JOIN {shared_sql.LABELS} USING (customer_id)"
    ).to_pandas()
    features_df = long_df.pivot(
        index=["customer_id", "target"], columns="column_name", values="x_last"
    )
    features_df = features_df.add_suffix("_last").sort_index(axis=1)
    targets = features_df.index.get_level_values("target").to_numpy()
    left_masks = np.array(
        [
            np.where(np.isnan(values), missing_left, values <= threshold)
            for values in features_df.to_numpy().T
            for threshold in np.unique(values[~np.isnan(values)])
            for missing_left in (False, True)
        ]
    )
    left_masks = left_masks[
        np.minimum(left_masks.sum(axis=1), (~left_masks).sum(axis=1)) >= 40
    ]

    margins = compute_base_margins(targets)
    for _ in range(10):
        p = brute_force.sigmoid(margins)
        grad_hess = np.stack([p - targets, p * (1 - p)], axis=1)
        (g_left, h_left), (g_right, h_right) = (left_masks @ grad_hess).T, (
            ~left_masks @ grad_hess
        ).T
        gains = g_left**2 / (h_left + 2) + g_right**2 / (h_right + 2)
        i = np.flatnonzero(gains >= gains.max() * (1 - 1e-9))[0]
        margins -= 0.01 * np.where(
            left_masks[i], g_left[i] / (h_left[i] + 2), g_right[i] / (h_right[i] + 2)
        )

    actual = collect_sorted_rows(training.boosted_stumps(*source, folder.path))
    assert [row[:2] for row in actual] == features_df.index.tolist()
    np.testing.assert_allclose(
        [row[2] for row in actual], brute_force.sigmoid(margins), rtol=1e-12
    )
    assert StoredTable(folder / "scorecard").read().dropna().count() == 10


def test_refitted_leaves_match_reference(source, folder, monkeypatch):
    monkeypatch.setattr(refit, "TREES_PER_LOOKUP", 7)
    trees_sql = "(FROM saved_trees WHERE model_name = 'gbdt_quick' QUALIFY fold = max(fold) OVER ())"
    scores_sql = shared_sql.tree_scores(
        trees_sql, shared_sql.feature_cells("train_statements")
    )
    customers_df = run_sql(
        source[1], f"FROM {scores_sql} JOIN {shared_sql.LABELS} USING (customer_id)"
    ).to_pandas()
    targets = customers_df.target.to_numpy()

    margins = compute_base_margins(targets)
    expected = []
    for round_no, leaf_ids in enumerate(np.stack(customers_df.leaves).T, start=1):
        p = brute_force.sigmoid(margins)
        for leaf in np.unique(leaf_ids):
            in_leaf = leaf_ids == leaf
            leaf_value = -(p - targets)[in_leaf].sum() / (
                (p * (1 - p))[in_leaf].sum() + 2
            )
            margins[in_leaf] += 0.01 * leaf_value
            expected.append((round_no, leaf, in_leaf.sum(), leaf_value))
    actual = collect_sorted_rows(training.refit_saved_leaves(*source, folder.path))
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-12)

    model = load_last_fold(
        StoredTable(folder / "refitted_trees").read(), "gbdt_quick_refit"
    )
    statements_df, layout = read_statements(*source, "train_statements")
    scored_df = build_customer_features(statements_df, layout).select(
        "customer_id", model.margin(feature_exprs(layout))
    )
    np.testing.assert_allclose(
        customers_df.customer_id.map(dict(scored_df.collect())), margins
    )


def compute_greedy_blend_steps(latest_df):
    predictions = latest_df.pivot(
        index="customer_id", columns="model_name", values="prediction"
    )
    predictions = predictions.dropna()
    labels_df = (
        latest_df.groupby("customer_id").target.max()[predictions.index].reset_index()
    )
    selected_models = []
    for _ in range(6):
        blends = {
            m: predictions[[*selected_models, m]].mean(axis=1).round(9).values
            for m in predictions
        }
        risk_scores = {
            m: brute_force.risk_score(labels_df.assign(prediction=blends[m]))
            for m in blends
        }
        selected_models.append(
            min(
                m
                for m in risk_scores
                if risk_scores[m] >= max(risk_scores.values()) - 1e-9
            )
        )
        yield selected_models[-1], pytest.approx(
            risk_scores[selected_models[-1]], abs=1e-12
        )


def get_latest_scores(spark, input_dir):
    scores_df = read_valid_labelled_scores(spark, input_dir, "oof").toPandas()
    sorted_df = scores_df.sort_values(["scored_at", "score_id"])
    return sorted_df.drop_duplicates(["model_name", "customer_id"], keep="last")


def test_greedy_blend_matches_reference(spark, sample_dir, folder):
    steps = collect_sorted_rows(
        publishing.greedy_blend_selection(spark, sample_dir, folder.path)
    )
    assert steps == [
        (i, *s)
        for i, s in enumerate(
            compute_greedy_blend_steps(get_latest_scores(spark, sample_dir)), 1
        )
    ]
    weights = (
        pd.Series([model for _, model, _ in steps])
        .value_counts(normalize=True)
        .to_dict()
    )
    assert dict(
        collect_sorted_rows(StoredTable(folder / "blend_weights").read())
    ) == pytest.approx(weights)


def test_stored_blend_weights_are_applied_to_holdout(source, folder):
    latest_df = run_sql(source[1], publishing_sql.LATEST_PREDICTIONS).to_pandas()
    weights_df = pd.DataFrame(
        {"model_name": sorted(set(latest_df.model_name))[:2], "weight": [0.75, 0.25]}
    )
    StoredTable(folder / "blend_weights").replace(source[0].createDataFrame(weights_df))
    expected = [
        (
            customer_id,
            len(g),
            g.weight.sum(),
            np.average(g.prediction, weights=g.weight),
        )
        for customer_id, g in latest_df.merge(weights_df).groupby("customer_id")
    ]
    actual = collect_sorted_rows(
        publishing.score_with_selected_blend(*source, folder.path)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-13)


def test_greedy_blend_on_edge_case_data(cramped_spark, odd_dir):
    """One model labels every customer as a default, leaving a single class unless it is excluded."""
    assert publishing.greedy_blend_selection(cramped_spark, odd_dir).isEmpty()
    filtered_df = get_latest_scores(cramped_spark, odd_dir).query(
        "model_name != 'only_ones'"
    )
    assert select_blend(cramped_spark.createDataFrame(filtered_df), 6) == list(
        compute_greedy_blend_steps(filtered_df)
    )


def test_calibration_converges_to_zero_gradient(source, folder):
    calibration_df = publishing.calibrate_scores(*source, folder.path)
    scores_df = apply_calibration(
        read_valid_labelled_scores(*source, "oof"), calibration_df
    ).toPandas()
    assert calibration_df.count() == scores_df.model_name.nunique()
    for fit in calibration_df.collect():
        rows = scores_df[scores_df.model_name == fit.model_name]
        clipped = rows.prediction.clip(1e-6, 0.999999)
        logits = np.log(clipped / (1 - clipped))
        assert fit.n_rows == len(rows)
        assert fit.loss_before == pytest.approx(
            brute_force.log_loss(rows.target, clipped), rel=1e-9
        )
        if fit.model_name in ("only_ones", "tied"):
            assert (fit.intercept, fit.slope, fit.loss_after) == (None, None, None)
            continue
        residuals = (
            brute_force.sigmoid(fit.intercept + fit.slope * logits) - rows.target
        )
        assert (residuals.mean(), (residuals * logits).mean()) == pytest.approx(
            (0, 0), abs=1e-10
        )
        assert fit.loss_after == pytest.approx(
            brute_force.log_loss(rows.target, rows.calibrated), rel=1e-9
        )


def test_stored_calibration_is_applied_to_holdout(source, folder):
    actual = publishing.calibrated_predictions(*source, folder.path)
    calibration_df = StoredTable(folder / "calibration").read().toPandas()
    latest_df = run_sql(source[1], publishing_sql.LATEST_PREDICTIONS).to_pandas()
    joined_df = latest_df.merge(calibration_df, how="left")
    clipped = joined_df.prediction.clip(1e-6, 0.999999)
    margins = joined_df.intercept + joined_df.slope * np.log(clipped / (1 - clipped))
    expected = joined_df.assign(calibrated=brute_force.sigmoid(margins))[actual.columns]
    assert_tables_equal(actual, pa.Table.from_pandas(expected))


def test_calibration_of_separable_reversed_and_narrow_range_predictions(spark):
    cases = {
        "separated": [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.9)],
        "separated the other way": [(1, 0.1), (0, 0.9)],
        "barely overlapping": [(0, 0.0)] * 500
        + [(1, 0.49), (0, 0.5)]
        + [(1, 1.0)] * 500,
        "narrow and reversed": [
            (1, 0.25),
            (1, 0.25),
            (0, 0.25),
            (1, 0.2500001),
            *[(0, 0.2500001)] * 3,
        ],
    }
    rows = [(name, *row) for name, case in cases.items() for row in case]
    scored_df = spark.createDataFrame(
        rows, "model_name string, target int, prediction double"
    )
    calibration_df = fit_calibration(scored_df)
    slopes = dict(collect_sorted_rows(calibration_df.select("model_name", "slope")))
    assert slopes["separated"] is None and slopes["separated the other way"] is None
    assert slopes["barely overlapping"] > 0.5

    narrow_range_df = apply_calibration(
        scored_df.where("model_name = 'narrow and reversed'"), calibration_df
    )
    calibrated = dict(
        collect_sorted_rows(narrow_range_df.select("prediction", "calibrated"))
    )
    assert calibrated == pytest.approx({0.25: 2 / 3, 0.2500001: 1 / 4})
