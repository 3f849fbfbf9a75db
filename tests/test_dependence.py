"""Test partial dependence against a brute-force traversal of the trees at each grid point."""

import numpy as np
import pytest

from riskspark.layout import CATEGORICAL
from riskspark.plans import scoring, shared_sql
from tests.brute_force import sigmoid
from tests.support import run_sql


def predict_leaf_values(nodes, node_id, features):
    node = nodes[node_id]
    if node["feature"] is None:
        return node["leaf_value"] or 0.0
    goes_left = bool(node["missing_left"])
    if node["feature"] in features:
        value, string_value, is_missing = features[node["feature"]]
        if node["categories"] is not None:
            matches_split = np.isin(
                string_value, np.array(node["categories"], dtype=object)
            )
        else:
            matches_split = node["threshold"] is not None and value <= node["threshold"]
        goes_left = np.where(is_missing, goes_left, matches_split)
    child_values = (
        predict_leaf_values(nodes, node[f"{side}_node"], features)
        for side in ("left", "right")
    )
    return np.where(goes_left, *child_values)


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample"), ("cramped_spark", "odd")]
)
def test_grid_points_and_mean_predictions_match_brute_force(request, session, tables):
    input_dir = request.getfixturevalue(f"{tables}_dir")
    trees = run_sql(input_dir, f"FROM {shared_sql.PRODUCTION_TREES}").to_pylist()
    long_df = run_sql(
        input_dir, f"FROM {shared_sql.feature_cells('test_statements')}"
    ).to_pandas()
    split_features_df = long_df[
        long_df.feature.isin({node["feature"] for t in trees for node in t["nodes"]})
    ]
    rows_by_feature = dict(
        iter(split_features_df.sort_values("customer_id").groupby("feature"))
    )
    features = {
        name: (
            group.value.to_numpy(),
            group.spelling.to_numpy(),
            group.spelling.isna().to_numpy(),
        )
        for name, group in rows_by_feature.items()
    }

    def compute_margin(selected_trees, values):
        return sum(
            tree["weight"] * predict_leaf_values(tree["nodes"], 0, values)
            for tree in selected_trees
        )

    expected = []
    total_margin = compute_margin(trees, features)
    for name, group in rows_by_feature.items():
        non_null_df = group.dropna(subset="spelling").sort_values(["value", "spelling"])
        decile_indices = [
            -(-k * len(non_null_df) // 10) - 1 for k in range(1, 10) if len(non_null_df)
        ]
        is_categorical = name.removesuffix("_last") in CATEGORICAL
        grid = (
            non_null_df.drop_duplicates("spelling")
            if is_categorical
            else non_null_df.iloc[decile_indices]
        )
        affected_trees = [
            t for t in trees if any(node["feature"] == name for node in t["nodes"])
        ]
        unaffected_margin = total_margin - compute_margin(affected_trees, features)
        for point_number, point in enumerate(grid.itertuples(), start=1):
            modified_features = features | {
                name: (point.value, np.array(point.spelling, object), False)
            }
            value_and_category = (
                (None, point.spelling) if np.isnan(point.value) else (point.value, None)
            )
            mean = sigmoid(
                unaffected_margin + compute_margin(affected_trees, modified_features)
            ).mean()
            expected.append(
                (
                    name,
                    point_number,
                    *value_and_category,
                    pytest.approx(mean, abs=1e-12),
                )
            )

    actual = scoring.partial_dependence(
        request.getfixturevalue(session), input_dir
    ).collect()
    assert sorted(map(tuple, actual)) == expected
