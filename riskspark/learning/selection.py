"""Feature importance and recursive feature elimination."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from riskspark.functions.sql import aliased_columns, create_small_dataframe
from riskspark.learning.cross_validation import FinishedRun, cross_validate
from riskspark.learning.fold_model import TREES_FILE
from riskspark.learning.settings import Settings
from riskspark.learning.training_set import TrainingSet
from riskspark.sources.files import Folder

_SPLIT_SCHEMA = "feature string, gain double"


def compute_feature_importance(run: FinishedRun, features: Sequence[str]) -> DataFrame:
    """Return the split count and gain share per saved fold and feature, including unused features."""
    spark = run.folder.spark
    reader = spark.read.schema(f"nodes ARRAY<STRUCT<{_SPLIT_SCHEMA}>>")
    all_features_df = create_small_dataframe(
        spark, [{"feature": name} for name in features], _SPLIT_SCHEMA
    )
    node_dfs = [
        reader.parquet((folder / TREES_FILE).path)
        .selectExpr("inline(nodes)")
        .union(all_features_df)
        .selectExpr(f"{fold} AS fold", "*")
        for fold, folder in enumerate(run.model_folders)
    ]
    gain_share_expr = (
        "coalesce(try_divide(gain, sum(gain) OVER (PARTITION BY fold)), 0)"
    )
    return (
        reduce(DataFrame.union, node_dfs)
        .filter("feature IS NOT NULL")
        .groupBy("fold", "feature")
        .agg(*aliased_columns(splits="INT(count(gain))", gain="sum(gain)"))
        .selectExpr("fold", "feature", "splits", f"{gain_share_expr} AS gain_share")
    )


@dataclass(frozen=True)
class EliminationTrial:
    """One cross-validation on a feature subset. ``holds`` marks a risk score within tolerance."""

    inputs: list[str]
    run: FinishedRun
    holds: bool


def eliminate_features(
    data: TrainingSet,
    settings: Settings,
    folder: Folder,
    tolerance: float = 0.01,
    keep_fraction: float = 0.5,
    min_features: int = 20,
) -> list[EliminationTrial]:
    """Retrain repeatedly on the same folds, keeping only the highest-gain features each time.

    Stops at the first trial that falls more than ``tolerance`` below the best risk score so far, or
    when the next would have fewer than ``min_features`` features. Selection uses the labels of all
    folds, so later scores are slightly optimistic; confirm the final choice on a hold-out set.
    """
    trials: list[EliminationTrial] = []
    features = list(data.binning.inputs.names)
    best_score = -math.inf
    while True:
        run = cross_validate(
            data, settings, folder / f"{len(features)}-inputs", features
        )
        within_tolerance = (
            run.risk_score is not None and run.risk_score >= best_score - tolerance
        )
        trials.append(EliminationTrial(features, run, within_tolerance or not trials))
        num_to_keep = min(math.ceil(len(features) * keep_fraction), len(features) - 1)
        if not within_tolerance or num_to_keep < max(min_features, 1):
            return trials
        best_score = max(best_score, run.risk_score)
        gain_shares = dict(
            compute_feature_importance(run, features)
            .groupBy("feature")
            .sum("gain_share")
            .collect()
        )
        features = sorted(
            features, key=lambda name: (-round(gain_shares[name], 12), name)
        )[:num_to_keep]
