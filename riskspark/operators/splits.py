"""Exact search for the best single split, over every value of every feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskspark.functions.sql import format_column_list, aliased_columns
from riskspark.operators.ranking import BucketedOrdering, plan_ordering

# Gains within this relative tolerance of the maximum are treated as ties.
GAIN_TOLERANCE = 1e-9


def plan_threshold_ordering(
    long_df: DataFrame, group_rows: int | None = None
) -> BucketedOrdering:
    """Plan the ordering of ``value`` within ``feature_no``, reusable while values are unchanged."""
    return plan_ordering(
        long_df, ["feature_no"], ["value"], descending=False, group_rows=group_rows
    )


def split_candidates(
    long_df: DataFrame, ordering: BucketedOrdering, min_rows: int, **sum_exprs: str
) -> DataFrame:
    """Return every ``threshold`` and null direction with at least ``min_rows`` rows on each side.

    ``left_<name>`` and ``right_<name>`` hold the sums of the row count ``n`` and of each SQL
    expression. Rows are pre-aggregated by value, so frequent values cost no more than rare ones.
    """
    sum_exprs = {"n": "1L", **sum_exprs}
    value_totals_df = long_df.groupBy("feature_no", "value").agg(
        *aliased_columns(**{name: f"sum({sql})" for name, sql in sum_exprs.items()})
    )
    # Nulls sort first, so running sums include missing values unless they are subtracted.
    running_exprs = {name: name for name in sum_exprs}
    running_exprs |= {
        f"missing_{name}": f"IF(value IS NULL, {name}, 0)" for name in sum_exprs
    }
    left_exprs = {
        name: f"cum_{name} - IF(missing_left, 0, cum_missing_{name})"
        for name in sum_exprs
    }
    null_directions_sql = "IF(cum_missing_n > 0, array(false, true), array(false))"
    return (
        ordering.running_sums(value_totals_df, **running_exprs)
        .filter("value IS NOT NULL")
        .selectExpr("*", f"explode({null_directions_sql}) AS missing_left")
        .selectExpr(
            *ordering.pieces,
            "value AS threshold",
            "missing_left",
            *[f"{left_sql} AS left_{name}" for name, left_sql in left_exprs.items()],
            *[
                f"total_{name} - ({left_sql}) AS right_{name}"
                for name, left_sql in left_exprs.items()
            ],
        )
        .filter(f"left_n >= {min_rows} AND right_n >= {min_rows}")
    )


def select_best_candidates(
    candidates_df: DataFrame, ordering: BucketedOrdering, by: Sequence[str]
) -> DataFrame:
    """Select the highest-``gain`` candidate per feature, or overall if ``by`` is empty.

    Ties are broken by the first feature, then the lowest threshold, then sending nulls right.
    """

    def filter_near_max_gain(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        partition_clause = (
            f"PARTITION BY {format_column_list(partition_cols)}"
            if partition_cols
            else ""
        )
        with_max_gain_df = df.selectExpr(
            "*", f"max(gain) OVER ({partition_clause}) AS _top"
        )
        return with_max_gain_df.filter(f"gain >= _top * (1 - {GAIN_TOLERANCE}D)").drop(
            "_top"
        )

    tiebreak_cols = ["feature_no", "threshold", "missing_left"]
    columns = tiebreak_cols + [
        name for name in candidates_df.columns if name not in tiebreak_cols
    ]
    # Prune each window partition to its near-maximum gains, keeping the first candidate per gain.
    local_best_df = (
        filter_near_max_gain(candidates_df, ordering.pieces)
        .groupBy(*ordering.pieces, "gain")
        .agg(*aliased_columns(split=f"min(struct({format_column_list(columns)}))"))
    )
    best_df = (
        filter_near_max_gain(local_best_df, by)
        .groupBy(*by)
        .agg(*aliased_columns(split="min(split)"))
    )
    return best_df.filter("split IS NOT NULL").select("split.*")
