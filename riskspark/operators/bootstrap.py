"""Poisson bootstrap of the risk score.

Resampling duplicates and drops rows but preserves their order. Rows are therefore ranked once and
split into short segments, and a task reduces each segment to three counts per resample. Only the
segment containing a resample's top-weight cutoff is rescanned. Resampled rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.functions.scores import NEGATIVE_WEIGHT, top_weight_cutoff
from riskspark.functions.sql import format_column_list, aliased_columns
from riskspark.operators.metrics import risk_score_sql
from riskspark.operators.ranking import plan_ordering
from riskspark.sources.workspace import materialize

STRETCH_ROWS = 16_384
# Resample ID for the original data, which includes every row once and gives the exact score.
ORIGINAL_SAMPLE_ID = 0


def _copies(draw: int, resample_id: int, rows: int) -> np.ndarray:
    """Return how often each segment row occurs in a resample, deterministic for the seed ``draw``."""
    if resample_id == ORIGINAL_SAMPLE_ID:
        return np.ones(rows, dtype=np.int64)
    return np.random.default_rng([draw % 2**64, resample_id]).poisson(1.0, rows)


def _count_classes_and_inversions(
    targets: np.ndarray, copies: np.ndarray
) -> tuple[int, int, int]:
    """Count defaults, non-defaults, and pairs in which a non-default ranks ahead of a default."""
    positives = copies * targets
    negatives = copies * (1 - targets)
    return positives.sum(), negatives.sum(), positives @ negatives.cumsum()


def _count_captured_defaults(
    targets: np.ndarray, copies: np.ndarray, budget: int
) -> int:
    """Count a segment's defaults within the first ``budget`` of cumulative class weight."""
    weights = copies * np.where(targets == 0, NEGATIVE_WEIGHT, 1)
    remaining_budget = budget - (weights.cumsum() - weights)
    return int(np.clip(remaining_budget, 0, copies) @ targets)


def _compute_segment_counts(
    segments: DataFrame, by: Sequence[str], resamples: int
) -> DataFrame:
    fields = StructType.fromDDL(
        "resample int, ones bigint, zeros bigint, inversions bigint"
    )
    schema = StructType([*segments.select(*by, "stretch").schema, *fields])

    def compute_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for *keys, segment_seed, targets in batch.itertuples(index=False):
                counts = (
                    (
                        *keys,
                        r,
                        *_count_classes_and_inversions(
                            targets, _copies(segment_seed, r, len(targets))
                        ),
                    )
                    for r in range(resamples + 1)
                )
                yield pd.DataFrame(counts, columns=schema.names)

    return segments.select(*by, "stretch", "draw", "targets").mapInPandas(
        compute_counts, schema
    )


def resampled_risk_scores(
    scored: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the ``risk_score`` per group and ``resample``. Resample 0 is the original data."""
    segments = materialize(
        plan_ordering(scored, by, order)
        .rank(scored, "place")
        .groupBy(*by, F.expr(f"place DIV {STRETCH_ROWS} AS stretch"))
        .agg(
            *aliased_columns(
                targets="sort_array(collect_list(struct(place, TINYINT(target) AS t))).t"
            )
        )
        .selectExpr(
            "*", f"xxhash64({seed}L, {format_column_list(by)}, stretch) AS draw"
        )
    )
    segment_counts = materialize(_compute_segment_counts(segments, by, resamples))

    @F.pandas_udf("bigint")
    def count_boundary_defaults(
        targets: pd.Series, draw: pd.Series, resample_ids: pd.Series, budgets: pd.Series
    ) -> pd.Series:
        captured_counts = (
            (
                0
                if t is None
                else _count_captured_defaults(t, _copies(d, r, len(t)), budget)
            )
            for t, d, r, budget in zip(
                targets, draw, resample_ids, budgets, strict=True
            )
        )
        return pd.Series(captured_counts, dtype="int64")

    weight_sql = f"(ones + {NEGATIVE_WEIGHT} * zeros)"
    ordering = plan_ordering(
        segment_counts, [*by, "resample"], ["stretch"], descending=False
    )
    cumulative_df = (
        ordering.running_sums(segment_counts, zeros="zeros", weight=weight_sql)
        .selectExpr(
            "*",
            f"{top_weight_cutoff('total_weight')} - cum_weight + {weight_sql} AS room",
        )
        .join(segments, [*by, "stretch"])
    )
    boundary_targets = F.expr(f"IF(room > 0 AND room < {weight_sql}, targets, NULL)")
    score_sql = risk_score_sql(
        positives="sum(ones)",
        negatives="sum(zeros)",
        inversions="sum(inversions + DOUBLE(ones) * (cum_zeros - zeros))",
        captured=f"sum(IF(room >= {weight_sql}, ones, partly))",
    )
    return (
        cumulative_df.withColumn(
            "partly",
            count_boundary_defaults(boundary_targets, "draw", "resample", "room"),
        )
        .groupBy(*by, "resample")
        .agg(*aliased_columns(risk_score=score_sql))
    )


def risk_score_intervals(
    scored: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    resamples: int,
    seed: int,
) -> DataFrame:
    """Return each group's exact score and its bootstrap mean, standard error and 95% interval.

    Groups that do not contain both classes are omitted.
    """
    resampled_score = f"IF(resample = {ORIGINAL_SAMPLE_ID}, NULL, risk_score)"
    return (
        resampled_risk_scores(scored, by, order, resamples, seed)
        .groupBy(*by)
        .agg(
            *aliased_columns(
                risk_score=f"max(IF(resample = {ORIGINAL_SAMPLE_ID}, risk_score, NULL))",
                boot_mean=f"avg({resampled_score})",
                std_error=f"stddev_samp({resampled_score})",
                low=f"percentile({resampled_score}, 0.025)",
                high=f"percentile({resampled_score}, 0.975)",
            )
        )
        .where("risk_score IS NOT NULL")
    )
