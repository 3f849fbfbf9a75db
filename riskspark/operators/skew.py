"""Aggregations and joins for skewed data, where a few hot keys hold a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import format_column_list, aliased_columns, quote
from riskspark.limits import MAX_HEAVY_KEYS, MAX_HISTORY_ROWS, MAX_JOIN_KEY_ROWS
from riskspark.sources.workspace import materialize

# Maximum lookup rows to broadcast. Any other key holds under 1/5,000 of the rows and is shuffled.
MAX_BROADCAST_KEYS = 5_000
# Up to this many hot keys are selected with a filter instead of a join, which allows file skipping.
MOST_FILTERED_KEYS = 10

Reducer = Callable[[DataFrame, list[str]], DataFrame]


def _find_hot_keys(
    df: DataFrame, keys: list[str], row_threshold: int, max_keys: int
) -> pa.Table:
    """Return keys over ``row_threshold`` rows, largest first, with ``_rows`` and ``_last_task``."""
    return (
        df.selectExpr(*map(quote, keys), "spark_partition_id() AS _task")
        .groupBy(*keys)
        .agg(*aliased_columns(_rows="count(*)", _last_task="max(_task)"))
        .filter(f"_rows > {row_threshold}")
        .orderBy("_rows", ascending=False)
        .limit(max_keys)
        .toArrow()
    )


def _split_hot_keys(df: DataFrame, hot_keys: pa.Table) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-hot-key rows and hot-key rows, without a shuffle."""
    keys = hot_keys.column_names
    if len(keys) == 1 and hot_keys.num_rows <= MOST_FILTERED_KEYS:
        is_hot = F.col(keys[0]).isin(hot_keys[0].to_pylist())
        return df.filter(~is_hot | F.isnull(keys[0])), df.filter(is_hot)
    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    return df.join(hot_keys_df, keys, "left_anti"), df.join(
        hot_keys_df, keys, "left_semi"
    )


@dataclass(frozen=True)
class OversizedGroups:
    """The rows of groups too large for one task, and the estimated number of slices per group."""

    rows: DataFrame
    slices: int

    def reduce(
        self, keys: Sequence[str], summarise: Reducer, merge: Reducer
    ) -> DataFrame:
        """Aggregate slices of each group in parallel, then merge the results by tree reduction.

        ``summarise(rows, keys)`` and ``merge(summaries, keys)`` can safely collect their groups
        into arrays: neither receives a group much larger than ``MAX_HISTORY_ROWS``. Rows are sliced
        by position rather than by value, so even exact duplicates are distributed.
        """
        slice_size = MAX_HISTORY_ROWS.of(self.rows.sparkSession)
        value_cols = [quote(name) for name in self.rows.columns if name not in keys]
        # Sort within partitions so that a retried task produces the same slices.
        sliced_df = self.rows.sortWithinPartitions(*keys, *value_cols).selectExpr(
            "*", f"monotonically_increasing_id() DIV {slice_size} AS _slice"
        )
        partials_df = summarise(sliced_df, [*keys, "_slice"])
        num_slices = self.slices
        while num_slices > slice_size:
            num_slices = math.ceil(num_slices / max(slice_size, 2))
            regrouped_df = partials_df.withColumn(
                "_slice", F.expr(f"pmod(xxhash64(_slice), {num_slices})")
            )
            partials_df = merge(regrouped_df, [*keys, "_slice"])
        return merge(partials_df.drop("_slice"), list(keys))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    oversized: Callable[[OversizedGroups], DataFrame],
) -> DataFrame:
    """Count rows per non-null key, process small and large groups separately, and union the results.

    ``ordinary`` receives only groups of up to ``MAX_HISTORY_ROWS`` rows. If there are too many hot
    keys to broadcast, ``oversized`` receives all rows.
    """
    spark, keys = df.sparkSession, list(keys)
    max_group_rows = MAX_HISTORY_ROWS.of(spark)
    max_hot_keys = MAX_HEAVY_KEYS.of(spark)
    hot_keys = _find_hot_keys(df, keys, max_group_rows, max_hot_keys + 1)
    if not hot_keys.num_rows:
        return ordinary(df)
    num_tasks = pc.max(hot_keys["_last_task"]).as_py() + 1
    num_slices = pc.max(hot_keys["_rows"]).as_py() // max_group_rows + 2 * num_tasks
    if hot_keys.num_rows > max_hot_keys:
        return oversized(OversizedGroups(df, num_slices))
    non_hot_df, hot_df = _split_hot_keys(df, hot_keys.select(keys))
    return ordinary(non_hot_df).unionByName(
        oversized(OversizedGroups(hot_df, num_slices))
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table of any size that has one row per key.

    Hot keys use a broadcast join, so their rows are not shuffled. Adaptive query execution cannot
    be relied on for this: it does not split a skewed join that follows an aggregate.
    """
    spark, keys = df.sparkSession, list(keys)
    joinable_df = df.dropna(subset=keys)
    hot_keys = _find_hot_keys(
        joinable_df, keys, MAX_JOIN_KEY_ROWS.of(spark), MAX_BROADCAST_KEYS
    )
    if not hot_keys.num_rows:
        return df.join(lookup_df, keys, how)
    lookup_df = materialize(lookup_df)
    non_hot_df, hot_df = _split_hot_keys(df, hot_keys.select(keys))
    _, hot_lookup_df = _split_hot_keys(lookup_df, hot_keys.select(keys))
    return non_hot_df.join(lookup_df, keys, how).unionByName(
        hot_df.join(F.broadcast(hot_lookup_df), keys, how)
    )


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order``, optionally with the key's row count.

    Spark evaluates both variants map-side first, so each task shuffles at most one row per key.
    """
    if count_as is None:
        order_sql = ", ".join(f"{quote(name)} DESC" for name in order)
        row_number_sql = f"row_number() OVER (PARTITION BY {format_column_list(keys)} ORDER BY {order_sql})"
        return (
            df.selectExpr("*", f"{row_number_sql} AS _age")
            .filter("_age = 1")
            .drop("_age")
        )
    value_cols = [name for name in df.columns if name not in keys]
    latest_row_sql = f"max_by(struct({format_column_list(value_cols)}), struct({format_column_list(order)}))"
    output_cols = [
        quote(name) if name in keys else f"_row.{quote(name)}" for name in df.columns
    ]
    aggregated_df = df.groupBy(*keys).agg(
        *aliased_columns(_row=latest_row_sql, _rows="count(*)")
    )
    return aggregated_df.selectExpr(*output_cols, f"_rows AS {quote(count_as)}")
