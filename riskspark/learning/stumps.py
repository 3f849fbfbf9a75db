"""An additive scorecard of gradient-boosted decision stumps, with exact splits and no sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.scores import log_odds, sigmoid
from riskspark.functions.sql import (
    array_of,
    nested_literal,
    quote,
    create_small_dataframe,
)
from riskspark.learning.settings import Settings
from riskspark.operators.long_form import unpivot_features
from riskspark.operators.splits import (
    select_best_candidates,
    plan_threshold_ordering,
    split_candidates,
)

_STUMP_SCHEMA = (
    "round_no int, feature string, threshold double, missing_left boolean, "
    "left_value double, right_value double"
)


@dataclass
class Scorecard:
    """A base margin plus additive stumps. ``start`` is None if the training data has one class."""

    inputs: list[str]
    start: float | None
    stumps: list[dict[str, Any]] = field(default_factory=list)

    def score(self, features: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a DataFrame that has one column per input feature."""
        base_margin = "DOUBLE(NULL)" if self.start is None else f"{self.start!r}D"
        feature_values = array_of(
            [quote(stump["feature"]) for stump in self.stumps], "DOUBLE"
        )
        leaf_value = "IF(coalesce(x <= s.threshold, s.missing_left), s.left_value, s.right_value)"
        leaf_values = f"zip_with(_stumps, {feature_values}, (s, x) -> {leaf_value})"
        margin = (
            f"aggregate({leaf_values}, {base_margin}, (so_far, step) -> so_far + step)"
        )
        stumps = nested_literal(self.stumps, f"ARRAY<STRUCT<{_STUMP_SCHEMA}>>")
        return features.withColumn("_stumps", stumps).selectExpr(
            "* EXCEPT (_stumps)", f"{sigmoid(margin)} AS prediction"
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per stump, each including the base margin as ``start_margin``."""
        rows = [stump | {"start_margin": self.start} for stump in self.stumps]
        return create_small_dataframe(
            spark, rows, f"{_STUMP_SCHEMA}, start_margin double"
        )


def fit_scorecard(
    customers: DataFrame, inputs: Sequence[str], settings: Settings
) -> Scorecard:
    """Fit boosted stumps on materialized, labelled features. Ties are broken by feature name."""
    n_rows, n_positives = customers.selectExpr(
        "count(*)", "count_if(target = 1)"
    ).collect()[0]
    if not 0 < n_positives < n_rows:
        return Scorecard(sorted(inputs), None)
    model = Scorecard(sorted(inputs), log_odds(n_positives, n_rows))
    thresholds = plan_threshold_ordering(
        unpivot_features(customers, model.inputs), group_rows=n_rows
    )
    steps = {
        side: f"{side}_g / ({side}_h + {settings.l2}D)" for side in ("left", "right")
    }
    gain = " + ".join(f"{side}_g * {step}" for side, step in steps.items())
    leaf_values = [
        f"-{settings.learning_rate}D * {steps[side]} AS {side}_value" for side in steps
    ]

    for round_no in range(1, settings.rounds + 1):
        long_df = unpivot_features(
            model.score(customers), model.inputs, keep=["target", "prediction"]
        )
        candidates = split_candidates(
            long_df,
            thresholds,
            settings.min_leaf_rows,
            g="prediction - target",
            h="prediction * (1 - prediction)",
        ).selectExpr("*", f"{gain} AS gain", *leaf_values)
        best = select_best_candidates(candidates, thresholds, by=[]).collect()
        if not best:
            break
        feature = model.inputs[best[0].feature_no]
        model.stumps.append(
            best[0].asDict() | {"round_no": round_no, "feature": feature}
        )
    return model
