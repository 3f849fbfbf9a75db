"""Naive reference implementations of the metrics, used to verify the distributed versions."""

from __future__ import annotations

import numpy as np
import pandas as pd


def risk_score_from_ranked_targets(targets) -> float | None:
    """Compute the risk score from targets sorted by descending prediction."""
    targets = np.asarray(targets, dtype=int)
    if len(set(targets)) < 2:
        return None

    def compute_cumulative_sums(ranked_targets):
        weights = np.array([1 if target else 20 for target in ranked_targets])
        return weights, weights.cumsum(), ranked_targets.cumsum()

    def compute_gini(ranked_targets):
        weights, cum_weights, cum_defaults = compute_cumulative_sums(ranked_targets)
        return weights @ (
            cum_defaults / cum_defaults[-1] - cum_weights / cum_weights[-1]
        )

    _, cum_weights, cum_defaults = compute_cumulative_sums(targets)
    capture_rate = targets[cum_weights * 25 <= cum_weights[-1]].sum() / cum_defaults[-1]
    return (capture_rate + compute_gini(targets) / compute_gini(-np.sort(-targets))) / 2


def risk_score(
    scored_df: pd.DataFrame, order_by=("prediction", "customer_id")
) -> float | None:
    """Compute the risk score of rows sorted by ``order_by`` in descending order."""
    return risk_score_from_ranked_targets(
        scored_df.sort_values(list(order_by), ascending=False).target
    )


def auc(scored_df: pd.DataFrame, score_col: str = "prediction") -> float:
    """Compute ROC AUC by pairwise comparison of defaults and non-defaults."""
    positives, negatives = (
        scored_df[score_col][scored_df.target == target].to_numpy() for target in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def log_loss(targets, predictions) -> float:
    """Compute the mean binary cross-entropy."""
    true_class_probs = np.where(
        np.asarray(targets) == 1, predictions, 1 - np.asarray(predictions)
    )
    return -np.log(np.maximum(true_class_probs, 1e-15)).mean()


def sigmoid(margins):
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-margins))
