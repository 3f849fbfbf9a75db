"""Early stopping for live training runs and recorded learning curves."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Monitored metrics in priority order: 1 if higher is better, -1 if lower is better.
METRIC_DIRECTIONS = {"log_loss": -1, "risk_score": 1}
# A change must exceed this to count as an improvement.
MIN_DELTA = 1e-12

_STOPPING_RESULT_SCHEMA = (
    "patience int, stop_round int, reason string, best_round int, best_value double"
)


class StoppingResult(NamedTuple):
    """The round and reason a run stopped, with its best round and metric value."""

    stop_round: int
    reason: str
    best_round: int | None
    best_value: float | None


class EarlyStoppingMonitor:
    """Tracks validation metrics until one has not improved for ``patience`` rounds."""

    def __init__(self, patience: int) -> None:
        self._patience = patience
        self._best: dict[str, tuple[int, float]] = {}
        self._round = 0
        self.stalled: str | None = None

    def observe(self, round_no: int, metrics: Mapping[str, float | None]) -> None:
        """Record the next round's metrics. Does nothing once early stopping has triggered."""
        if self.stalled:
            return
        self._round = round_no
        for metric, sign in METRIC_DIRECTIONS.items():
            value = metrics.get(metric)
            best = self._best.get(metric)
            is_valid = value is not None and not math.isnan(value)
            if is_valid and (best is None or sign * (value - best[1]) > MIN_DELTA):
                self._best[metric] = round_no, value
            elif best and round_no - best[0] >= self._patience:
                self.stalled = self.stalled or metric

    @property
    def earliest_stop(self) -> int:
        """The earliest round at which early stopping could trigger."""
        best_rounds = [round_no for round_no, _ in self._best.values()]
        return min([*best_rounds, self._round + 1]) + self._patience

    def verdict(self) -> StoppingResult:
        """Return the current result. If no metric has stalled, log-loss selects the best round."""
        best = self._best.get(self.stalled or "log_loss", (None, None))
        return StoppingResult(self._round, self.stalled or "rounds_ended", *best)


def find_stopping_rounds(
    curves_df: DataFrame, by: Sequence[str], patience_values: Sequence[int]
) -> DataFrame:
    """Return the stopping result per curve and patience. Curves have one row per ``round_no``."""
    schema = StructType(
        [*curves_df.select(*by).schema, *StructType.fromDDL(_STOPPING_RESULT_SCHEMA)]
    )

    def evaluate_curve(group_key: tuple, curve_pdf: pd.DataFrame) -> pd.DataFrame:
        records = curve_pdf.sort_values("round_no").to_dict("records")
        results = []
        for patience in patience_values:
            monitor = EarlyStoppingMonitor(patience)
            for record in records:
                monitor.observe(record["round_no"], record)
            results.append((*group_key, patience, *monitor.verdict()))
        return pd.DataFrame(results, columns=schema.names)

    return (
        curves_df.select(*by, "round_no", *METRIC_DIRECTIONS)
        .groupBy(*by)
        .applyInPandas(evaluate_curve, schema)
    )
