"""Tests for ranking metrics and early stopping against hand-computed results."""

import pytest

from riskspark.functions.sql import create_small_dataframe
from riskspark.operators.metrics import ranking_metrics, risk_score_sql, roc_auc
from riskspark.operators.stopping import EarlyStoppingMonitor
from riskspark.sources.tables import read_valid_labelled_scores
from tests.support import assert_tables_equal, collect_sorted_rows

DESCENDING_PREDICTIONS = (0.9, 0.7, 0.5, 0.3, 0.1)

# Each case holds the targets and predictions for customers 0 to 4, followed by the expected
# capture rate, normalised Gini, risk score and AUC.
METRIC_CASES = {
    "perfect": ((1, 1, 0, 0, 0), DESCENDING_PREDICTIONS, (1, 1, 1, 1)),
    "one inversion": (
        (1, 0, 1, 0, 0),
        DESCENDING_PREDICTIONS,
        (0.5, 67 / 129, 0.509690, 5 / 6),
    ),
    "reversed": ((0, 0, 0, 1, 1), DESCENDING_PREDICTIONS, (0, -1.883721, -0.941860, 0)),
    "budget of one row": (
        (1, 1, 1, 0, 0),
        DESCENDING_PREDICTIONS,
        (1 / 3, 1, 2 / 3, 1),
    ),
    "ties go by customer": (
        (1, 1, 0, 0, 0),
        (0.5,) * 5,
        (0, -1.883721, -0.941860, 0.5),
    ),
    "only defaults": ((1,) * 5, DESCENDING_PREDICTIONS, (None,) * 4),
    "no defaults": ((0,) * 5, DESCENDING_PREDICTIONS, (None,) * 4),
}


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_ranking_metrics_match_known_values(request, session):
    rows = [
        {
            "ranking": name,
            "customer_id": customer_id,
            "target": target,
            "prediction": predictions[customer_id],
        }
        for name, (targets, predictions, _) in METRIC_CASES.items()
        for customer_id, target in enumerate(targets)
    ]
    schema = "ranking string, customer_id int, target int, prediction double"
    df = create_small_dataframe(request.getfixturevalue(session), rows, schema)
    metrics_df = ranking_metrics(df, ["ranking"]).join(
        roc_auc(df, ["ranking"]), "ranking"
    )
    actual = metrics_df.select(
        "ranking", "capture_rate", "normalized_gini", "risk_score", "auc"
    )
    expected = {
        name: pytest.approx(case[2], abs=1e-6) for name, case in METRIC_CASES.items()
    }
    assert {
        name: tuple(metrics) for name, *metrics in collect_sorted_rows(actual)
    } == expected


def test_risk_score_from_counts_matches_rank_based_score(spark):
    score_sql = risk_score_sql(
        positives="2", negatives="3", inversions="1", captured="1"
    )
    assert spark.sql(f"SELECT {score_sql}").first()[0] == pytest.approx(
        (67 / 129 + 0.5) / 2
    )


def test_risk_score_is_invariant_to_monotonic_transform_and_repartitioning(
    spark, sample_dir
):
    scores_df = read_valid_labelled_scores(spark, sample_dir)
    rescaled_df = scores_df.withColumn(
        "prediction", scores_df.prediction * 8 - 100
    ).repartition(5)
    before, after = (
        ranking_metrics(df, ["model_name"], ("prediction", "customer_id", "score_id"))
        for df in (scores_df, rescaled_df)
    )
    assert_tables_equal(
        after.select("model_name", "risk_score"),
        before.select("model_name", "risk_score"),
    )


def run_early_stopping(patience, losses, scores):
    monitor = EarlyStoppingMonitor(patience)
    for round_no, (loss, score) in enumerate(zip(losses, scores, strict=True), start=1):
        assert monitor.stalled or monitor.earliest_stop >= round_no
        monitor.observe(round_no, {"log_loss": loss, "risk_score": score})
    return monitor.verdict()


@pytest.mark.parametrize(
    ("patience", "losses", "scores", "verdict"),
    [
        (2, [0.6, 0.5, 0.5, 0.52, 0.4, 0.45], range(6), (4, "log_loss", 2, 0.5)),
        (3, [0.6, 0.5, 0.5, 0.52, 0.4, 0.45], range(6), (6, "rounds_ended", 5, 0.4)),
        (2, [4, 3, 2, 1], [0.1, 0.3, 0.3 + 1e-13, None], (4, "risk_score", 2, 0.3)),
        (1, [1, 1], [1, 1], (2, "log_loss", 1, 1)),
        (1, [3, 2, 1], [None, float("nan"), None], (3, "rounds_ended", 3, 1)),
    ],
)
def test_early_stopping(patience, losses, scores, verdict):
    assert run_early_stopping(patience, losses, scores) == verdict
