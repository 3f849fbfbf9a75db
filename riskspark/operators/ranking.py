"""Exact ranks and running sums over groups of any size.

A plain window sorts each group in a single task, and all predictions of a model form one group.
When a group exceeds the average number of rows per task, the sort order is range-partitioned into
buckets. Each bucket is then ranked independently, offset by the sums of the preceding buckets.
Bucket boundaries are sampled, but they only affect how work is distributed, not the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskspark.functions.sql import (
    nested_literal,
    format_column_list,
    aliased_columns,
    quote,
)
from riskspark.limits import RANKING_ROWS

BUCKET_COL = "_bucket"
BUCKETS_PER_TASK = 8
MAX_BUCKET_BITS = 15
SAMPLES_PER_BUCKET = 20

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_bucket_bits(spark: SparkSession) -> int:
    """Return log2 of a bucket count that balances the load across shuffle partitions."""
    return min(
        math.ceil(math.log2(BUCKETS_PER_TASK * _shuffle_tasks(spark))), MAX_BUCKET_BITS
    )


def _window_clause(partition_cols: Sequence[str], order_sql: str, frame: str) -> str:
    partition_clause = (
        f"PARTITION BY {format_column_list(partition_cols)} " if partition_cols else ""
    )
    return f"OVER ({partition_clause}ORDER BY {order_sql} {frame})"


@dataclass(frozen=True)
class BucketedOrdering:
    """An ordering by the ``order`` columns within groups of ``by``. Null is the lowest value.

    ``with_bucket`` adds ``BUCKET_COL``, which must be non-decreasing in ``order`` within a group.
    Without it, each group is ranked in a single window partition.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool
    with_bucket: Callable[[DataFrame], DataFrame] | None = None

    @property
    def pieces(self) -> list[str]:
        """The columns by which the result of :meth:`running_sums` is already partitioned."""
        return [BUCKET_COL, *self.by] if self.with_bucket else list(self.by)

    def running_sums(self, rows: DataFrame, **sum_exprs: str) -> DataFrame:
        """Add an inclusive running sum ``cum_<name>`` and group sum ``total_<name>`` per keyword.

        The values are SQL expressions that must not evaluate to null; ``"1"`` gives the rank.
        ``rows`` is read twice when bucketing is used.
        """
        direction = "DESC" if self.descending else "ASC"
        order_sql = ", ".join(f"{quote(name)} {direction}" for name in self.order)
        if not self.with_bucket:
            running_window, total_window = _window_clause(
                self.by, order_sql, _CUMULATIVE_FRAME
            ), _window_clause(self.by, order_sql, _UNBOUNDED_FRAME)
            return rows.selectExpr(
                "*",
                *[
                    f"sum({sql}) {running_window} AS cum_{name}"
                    for name, sql in sum_exprs.items()
                ],
                *[
                    f"sum({sql}) {total_window} AS total_{name}"
                    for name, sql in sum_exprs.items()
                ],
            )

        rows = self.with_bucket(rows)
        values_df = rows.selectExpr(
            "*",
            "false AS _carried",
            *[f"{sql} AS _{name}" for name, sql in sum_exprs.items()],
        )
        # Add one offset row per bucket with the sums of the preceding buckets to avoid a join.
        preceding_window, total_window = (
            _window_clause(self.by, f"{BUCKET_COL} {direction}", frame)
            for frame in (_PRECEDING_FRAME, _UNBOUNDED_FRAME)
        )
        offsets_df = (
            values_df.groupBy(*self.pieces)
            .agg(
                *aliased_columns(**{f"_{name}": f"sum(_{name})" for name in sum_exprs})
            )
            .selectExpr(
                *map(quote, self.pieces),
                "true AS _carried",
                *[
                    f"sum(_{name}) {total_window} AS _total_{name}"
                    for name in sum_exprs
                ],
                *[
                    f"coalesce(sum(_{name}) {preceding_window}, 0) AS _{name}"
                    for name in sum_exprs
                ],
            )
        )
        running_window = _window_clause(
            self.pieces, f"_carried DESC, {order_sql}", _CUMULATIVE_FRAME
        )
        return (
            values_df.unionByName(offsets_df, allowMissingColumns=True)
            .selectExpr(
                *map(quote, rows.columns),
                "_carried",
                *[f"sum(_{name}) {running_window} AS cum_{name}" for name in sum_exprs],
                *[
                    f"first(_total_{name}) {running_window} AS total_{name}"
                    for name in sum_exprs
                ],
            )
            .filter("NOT _carried")
            .drop("_carried")
        )

    def rank(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group, with no gaps or tied ranks."""
        ranked_df = self.running_sums(rows, place="1")
        return ranked_df.withColumnRenamed("cum_place", output_col).drop(
            "total_place", BUCKET_COL
        )


def plan_ordering(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    descending: bool = True,
    group_rows: int | None = None,
    always_fine: int | None = None,
) -> BucketedOrdering:
    """Count the rows per group and choose bucket boundaries if a group is too large for one task.

    Boundaries use all ``order`` columns, so frequent ties in the first column are distributed too.
    Pass a known upper bound on group size as ``group_rows`` to skip the count for small inputs.
    Groups of up to ``always_fine`` rows (default ``RANKING_ROWS``) never trigger bucketing.
    """
    spark = rows.sparkSession
    by = tuple(by)
    order = tuple(order)
    always_fine = RANKING_ROWS.of(spark) if always_fine is None else always_fine
    if group_rows is not None and group_rows <= always_fine:
        return BucketedOrdering(by, order, descending)
    size_stats_df = rows.groupBy(*by).count().selectExpr("sum(count)", "max(count)")
    total_rows, max_group_rows = size_stats_df.collect()[0]
    if not total_rows or max_group_rows <= max(
        always_fine, total_rows / _shuffle_tasks(spark)
    ):
        return BucketedOrdering(by, order, descending)
    return BucketedOrdering(
        by, order, descending, _build_range_bucketizer(rows, by + order, total_rows)
    )


def _build_range_bucketizer(
    rows: DataFrame, columns: tuple[str, ...], total_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Sample range boundaries and return a function that assigns buckets by binary search."""
    bits = choose_bucket_bits(rows.sparkSession)
    num_buckets = 2**bits
    sort_key_sql = f"struct({format_column_list(columns)}) AS _position"
    fraction = min(1.0, num_buckets * SAMPLES_PER_BUCKET / total_rows)
    sample_df = rows.selectExpr(sort_key_sql).sample(fraction, seed=0)
    quantiles_sql = f"transform(sequence(1L, {num_buckets - 1}), i -> get(s, INT(i * size(s) DIV {num_buckets})))"
    sorted_sample_df = sample_df.selectExpr("sort_array(collect_list(_position)) AS s")
    boundaries = json.loads(
        sorted_sample_df.selectExpr(f"to_json({quantiles_sql})").collect()[0][0]
    )
    boundaries_type = ArrayType(sample_df.schema["_position"].dataType)

    def with_bucket(df: DataFrame) -> DataFrame:
        df = df.selectExpr("*", sort_key_sql, f"0 AS {BUCKET_COL}")
        for level in range(bits):
            stride = num_buckets >> level
            boundary = F.get(
                nested_literal(boundaries[stride // 2 - 1 :: stride], boundaries_type),
                BUCKET_COL,
            )
            next_bit = F.when(boundary <= F.col("_position"), 1).otherwise(0)
            df = df.withColumn(
                BUCKET_COL, F.shiftleft(BUCKET_COL, 1).bitwiseOR(next_bit)
            )
        return df.drop("_position")

    return with_bucket
