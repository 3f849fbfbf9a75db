"""Logistic calibration of predictions (Platt scaling on their log-odds)."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskspark.functions.scores import log_odds, sigmoid
from riskspark.functions.sql import (
    nested_literal,
    aliased_columns,
    create_small_dataframe,
)
from riskspark.limits import collect_models
from riskspark.operators.skew import lookup_join
from riskspark.sources.workspace import ScratchTable

# Predictions are clipped to [CLIP_EPSILON, 1 - CLIP_EPSILON].
CLIP_EPSILON = 0.000001
MAX_ITERATIONS = 200
# Newton's method converges quadratically, so after a step this small the error is near 1e-12.
STEP_TOLERANCE = 1e-6

CALIBRATION_SCHEMA = (
    "model_name string, n_rows bigint, intercept double, slope double, "
    "loss_before double, loss_after double"
)

_CLIPPED_PREDICTION = (
    f"least(greatest(prediction, {CLIP_EPSILON}D), {1 - CLIP_EPSILON}D)"
)
_LOG_ODDS = f"ln({_CLIPPED_PREDICTION} / (1 - {_CLIPPED_PREDICTION}))"


def _mean_log_loss(margin: str) -> str:
    """Return overflow-safe SQL for the mean log-loss over aggregated label counts."""
    softplus_term = f"(ones + zeros) * log1p(exp(-abs({margin})))"
    misclassified_term = (
        f"ones * greatest(-{margin}, 0) + zeros * greatest({margin}, 0)"
    )
    return f"sum({softplus_term} + {misclassified_term}) / sum(ones + zeros)"


@dataclass
class _NewtonSolver:
    """Newton's method for one model, halving any step that increases the loss."""

    point: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = np.inf
    done: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.point + self.step

    def advance(self, trial_stats: Row) -> None:
        if trial_stats.loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2
            return
        self.point, self.loss = self.trial, trial_stats.loss
        hessian = [[trial_stats.h0, trial_stats.h1], [trial_stats.h1, trial_stats.h2]]
        self.step = -np.linalg.lstsq(hessian, [trial_stats.g0, trial_stats.g1])[0]
        self.done = bool(
            np.all(np.abs(self.step) <= STEP_TOLERANCE * (1 + np.abs(self.point)))
        )


def _compute_derivatives(
    label_counts: DataFrame, trial_params: dict[str, list[float]]
) -> list[Row]:
    """Compute each model's loss, gradient and Hessian at its trial parameters.

    ``trial_params`` maps each model name to ``[intercept, slope, mean, stddev]``.
    """
    return (
        label_counts.withColumn(
            "t",
            nested_literal(trial_params, "MAP<STRING, ARRAY<DOUBLE>>")[
                F.col("model_name")
            ],
        )
        .filter("t IS NOT NULL")
        .selectExpr(
            "*", "(z - t[2]) / t[3] AS x", "t[0] + t[1] * (z - t[2]) / t[3] AS margin"
        )
        .selectExpr("*", f"{sigmoid('margin')} AS p", f"{sigmoid('-margin')} AS q")
        .groupBy("model_name")
        .agg(
            *aliased_columns(
                loss=_mean_log_loss("margin"),
                g0="sum(zeros * p - ones * q)",
                g1="sum((zeros * p - ones * q) * x)",
                h0="sum((ones + zeros) * p * q)",
                h1="sum((ones + zeros) * p * q * x)",
                h2="sum((ones + zeros) * p * q * x * x)",
            )
        )
        .collect()
    )


def _summarize_models(label_counts: DataFrame) -> dict[str, Row]:
    """Return each model's counts, uncalibrated loss and whether a unique finite optimum exists."""
    positive_z = "IF(ones > 0, z, NULL)"
    negative_z = "IF(zeros > 0, z, NULL)"
    classes_overlap = f"max({positive_z}) > min({negative_z}) AND max({negative_z}) > min({positive_z})"
    stats_df = label_counts.groupBy("model_name").agg(
        *aliased_columns(
            n_rows="sum(ones + zeros)",
            positives="sum(ones)",
            loss_before=_mean_log_loss("z"),
            mean="avg(z)",
            spread="stddev_pop(z)",
            solvable=classes_overlap,
        )
    )
    return {row.model_name: row for row in collect_models(stats_df)}


def fit_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit the intercept and slope that minimise each model's log-loss.

    Both are null if the classes are separable. Labels are counted per distinct prediction once, so
    each Newton step is a single aggregation over those counts for all models. The log-odds are
    standardised to keep the fit well conditioned when predictions span a narrow range.
    """
    label_counts = ScratchTable(
        scored_df.groupBy("model_name", F.expr(f"{_LOG_ODDS} AS z")).agg(
            *aliased_columns(ones="count_if(target = 1)", zeros="count_if(target = 0)")
        )
    )
    model_stats = _summarize_models(label_counts.rows)
    solvers = {
        name: _NewtonSolver(np.array([log_odds(stats.positives, stats.n_rows), 0.0]))
        for name, stats in model_stats.items()
        if stats.solvable
    }
    for _ in range(MAX_ITERATIONS):
        trial_params = {
            name: [
                *solver.trial.tolist(),
                model_stats[name].mean,
                model_stats[name].spread,
            ]
            for name, solver in solvers.items()
            if not solver.done
        }
        if not trial_params:
            break
        for row in _compute_derivatives(label_counts.rows, trial_params):
            solvers[row.model_name].advance(row)
    else:
        raise ArithmeticError(
            f"the calibration of {sorted(trial_params)} does not converge"
        )
    label_counts.discard()

    fits = {name: stats.asDict() for name, stats in model_stats.items()}
    for name, solver in solvers.items():
        centered_intercept = solver.trial[0]
        slope = solver.trial[1] / model_stats[name].spread
        intercept = centered_intercept - slope * model_stats[name].mean
        loss_after = min(solver.loss, model_stats[name].loss_before)
        fits[name] |= {"intercept": intercept, "slope": slope, "loss_after": loss_after}
    return create_small_dataframe(
        scored_df.sparkSession, list(fits.values()), CALIBRATION_SCHEMA
    )


def apply_calibration(scored_df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column, null for invalid predictions or models without coefficients."""
    coefficients = calibration_df.select("model_name", "intercept", "slope")
    calibrated_sql = sigmoid(f"intercept + slope * {_LOG_ODDS}")
    return lookup_join(scored_df, coefficients, ["model_name"], "left").selectExpr(
        *scored_df.columns,
        f"IF(prediction BETWEEN 0 AND 1, {calibrated_sql}, NULL) AS calibrated",
    )
