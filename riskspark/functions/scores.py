"""SQL expressions for scored rows, which have ``target`` and ``prediction`` columns."""

from __future__ import annotations

import math

# Negatives (non-defaulters) are downsampled to 5% in the labelled data, so metrics weight them 20x.
NEGATIVE_WEIGHT = 20
# Percentage of the total weight that makes up the highest-risk segment.
TOP_PERCENT = 4
# Probabilities are clipped to this lower bound before taking the logarithm.
MIN_PROBABILITY = 1e-15

VALID_TARGET = "target IN (0, 1)"
VALID_PREDICTION = "prediction BETWEEN 0 AND 1"
VALID_TARGET_AND_PREDICTION = f"({VALID_TARGET} AND {VALID_PREDICTION})"
CLASS_WEIGHT = f"IF(target = 0, {NEGATIVE_WEIGHT}, 1)"
ROW_LOG_LOSS = (
    f"-ln(greatest(IF(target = 1, prediction, 1 - prediction), {MIN_PROBABILITY}D))"
)


def top_weight_cutoff(total_weight: str) -> str:
    """Return the cumulative weight cutoff of the highest-risk segment, rounded down."""
    return f"({total_weight} * {TOP_PERCENT} DIV 100)"


def probability_band(prediction: str, bands: int = 10) -> str:
    """Return the zero-based equal-width bucket of a probability. 1.0 falls in the top bucket."""
    return f"least(INT(floor({prediction} * {bands})), {bands - 1})"


def sigmoid(margin: str) -> str:
    """Convert a log-odds margin to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def log_odds(n_positives: int, n_customers: int) -> float:
    """Return the log-odds of the default rate, clipped to stay finite when a class is absent."""
    rate = n_positives / n_customers if n_customers else 0.5
    rate = min(max(rate, MIN_PROBABILITY), 1 - MIN_PROBABILITY)
    return math.log(rate / (1 - rate))
