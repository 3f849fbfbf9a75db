"""Test reports on tiny synthetic tables against hand-computed expected values."""

from datetime import date, datetime
from math import log

import pytest

from riskspark.plans import loading, publishing, rating, scoring, screening
from tests import odd_tables
from tests.brute_force import sigmoid
from tests.support import collect_sorted_rows


def make_statement_row(customer_id, month, p_2, b_1=None):
    return {
        "statement_id": 100 * customer_id + month,
        "customer_id": customer_id,
        "p_2": p_2,
        "b_1": b_1,
        "s_2": date(2024, month, 1),
        "loaded_at": datetime(2024, month, 2),
    }


def make_score_rows(model_name, dataset, predictions, defaulted_ids=()):
    return [
        {
            "model_name": model_name,
            "dataset": dataset,
            "customer_id": customer_id,
            "prediction": value,
            "target": int(customer_id in defaulted_ids),
            "scored_at": datetime(2024, 9, 1),
        }
        for customer_id, value in enumerate(predictions)
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    # The margin is -2 if p_2 is above 0.5 or missing, else 2 if b_1 is above 0.5, else 0.
    nodes = [
        {"feature": "p_2_last", "threshold": 0.5, "left_node": 1, "right_node": 2},
        {"feature": "b_1_last", "threshold": 0.5, "left_node": 3, "right_node": 4},
        *({"leaf_value": value} for value in (-2.0, 0.0, 2.0)),
    ]
    nodes[1]["missing_left"] = True
    tree = {
        "tree_id": 1,
        "model_name": "dart_main",
        "fold": 0,
        "round_no": 1,
        "weight": 1.0,
    }
    # With 3 defaults and 27 non-defaults, the top 4% by weight holds one of each, or three defaults.
    descending_scores = [0.9 - customer_id / 100 for customer_id in range(30)]
    score_rows = make_score_rows("a", "oof", descending_scores, (0, 5, 6))
    score_rows += make_score_rows(
        "b", "oof", [0.9 if c in (0, 5, 6) else 0.1 for c in range(30)], (0, 5, 6)
    )
    score_rows += make_score_rows("b", "test", [0.1, 0.9])
    lines = ["target,customer_ID", "wrong", "1,7", "1,7"]
    rows_by_table = {
        "saved_trees": [tree | {"nodes": nodes}],
        "train_statements": [
            make_statement_row(c, 1, p) for c, p in enumerate((0.25, 0.75, 0.75, 0.75))
        ],
        "test_statements": [
            make_statement_row(1, 1, 0.75, 1.0),
            make_statement_row(1, 2, 0.25, 1.0),
            make_statement_row(2, 1, 0.25, 0.0),
            make_statement_row(3, 1, 0.75, 1.0),
            make_statement_row(3, 2, 0.75, 1.0),
            make_statement_row(3, 3, 0.75, 1.0),
        ],
        "default_labels": [
            {"customer_id": c, "target": int(c == 1)} for c in (1, 2, 3)
        ],
        "past_scores": [row | {"score_id": n} for n, row in enumerate(score_rows)],
        "label_lines": [
            {"line_id": n, "file_name": "f", "line_no": n // 2 + 1, "line_text": text}
            for n, text in enumerate(lines)
        ],
    }
    folder = tmp_path_factory.mktemp("by_hand")
    for name, rows in rows_by_table.items():
        odd_tables.write_table(folder, name, rows)
    return str(folder)


def test_family_contributions(spark, tables):
    rows = (
        scoring.explain_scores_by_family(spark, tables)
        .filter("customer_id = 1")
        .collect()
    )
    # Marginal contributions: payment is 2 alone and 4 after balance; balance is 0 alone and 2 after payment.
    contributions = {row.family: row.contribution for row in rows}
    assert contributions == pytest.approx({"p": 3, "b": 1, "d": 0, "s": 0, "r": 0})
    assert (rows[0].margin, rows[0].base_margin) == (2, -2)


def test_column_ablation(spark, tables):
    rows = {
        r.column_name: r
        for r in scoring.column_ablation_importance(spark, tables).collect()
    }
    prediction_delta = sigmoid(2) - 0.5
    shifts = [rows[name].mean_shift for name in ("none", "d_39", "b_1", "p_2")]
    assert shifts == pytest.approx([0, 0, prediction_delta / 3, prediction_delta])
    assert rows["b_1"].log_loss == pytest.approx(-(2 * log(0.5) + log(sigmoid(2))) / 3)


def test_partial_dependence(spark, tables):
    rows = (
        scoring.partial_dependence(spark, tables)
        .orderBy("feature", "point_no")
        .collect()
    )
    assert [row.number_value for row in rows] == [0] * 3 + [1] * 6 + [0.25] * 6 + [
        0.75
    ] * 3
    high, low = sigmoid(2), sigmoid(-2)
    expected_means = [(1 + low) / 3] * 3 + [(2 * high + low) / 3] * 6
    expected_means += [(2 * high + 0.5) / 3] * 6 + [low] * 3
    assert [row.mean_prediction for row in rows] == pytest.approx(expected_means)


def test_band_migration(spark, tables):
    to_same_band, to_high_band = collect_sorted_rows(
        scoring.risk_band_migration(spark, tables)
    )
    assert (to_same_band, to_high_band) == ((1, 1, 2, 2 / 3), (1, 8, 1, 1 / 3))


def test_feature_drift(spark, tables):
    rows = {
        row.column_name: row for row in screening.feature_drift(spark, tables).collect()
    }
    assert rows["p_2"][1:] == pytest.approx((2, 5 / 12 * log(6), 0, 0))
    assert (rows["b_1"].bins, rows["b_1"].train_missing, rows["d_39"].psi) == (2, 1, 0)


def test_prediction_drift(spark, tables):
    oof_only, drifted = collect_sorted_rows(rating.prediction_drift(spark, tables))
    assert oof_only == ("a", 10, None) and drifted == (
        "b",
        2,
        pytest.approx(0.4 * log(9)),
    )


def test_swap_sets(spark, tables):
    assert collect_sorted_rows(publishing.top_risk_swap_sets(spark, tables)) == [
        ("a", "b", 1, 1, 2, 0, 2)
    ]


def test_uses_first_header_and_keeps_duplicate_lines(spark, tables):
    parsed = collect_sorted_rows(loading.read_label_files(spark, tables))
    assert parsed == [(2, "f", 2, "ok", 7, 1), (3, "f", 2, "ok", 7, 1)]
