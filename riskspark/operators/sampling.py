"""Deterministic cross-validation folds and bagging, based on seeded hashes of the customer key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import aliased_columns, create_small_dataframe
from riskspark.layout import KEY
from riskspark.operators.ranking import BUCKET_COL, BucketedOrdering, choose_bucket_bits


def stratified_shuffle(customers: DataFrame, seed: int) -> DataFrame:
    """Add ``seat``, a 0-based index over customers shuffled within each label, label 0 first.

    Round-robin assignment to any number of folds (:func:`fold_assignment_sql`) keeps fold sizes and
    class counts within one of each other. Hashes are uniform, so their top bits give balanced
    buckets.
    """
    bits = choose_bucket_bits(customers.sparkSession) - 1
    bucket = F.expr(f"shiftleft(target, {bits}) + INT(shiftright(_draw, {64 - bits}))")
    ordering = BucketedOrdering(
        by=(),
        order=("target", "_draw", KEY),
        descending=False,
        with_bucket=lambda df: df.withColumn(BUCKET_COL, bucket),
    )
    hashed_df = customers.selectExpr("*", f"xxhash64('fold', {seed}L, {KEY}) AS _draw")
    return (
        ordering.rank(hashed_df, "seat")
        .withColumn("seat", F.expr("seat - 1"))
        .drop("_draw")
    )


def fold_assignment_sql(num_folds: int) -> str:
    """Return SQL that assigns customers to folds round-robin by their shuffled index ``seat``."""
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, not {num_folds}")
    return f"INT(seat % {num_folds})"


def fold_class_counts(
    negatives: int, positives: int, num_folds: int, fold: int
) -> tuple[int, int]:
    """Return the number of label-0 and label-1 customers assigned to ``fold``."""
    fold_negatives, fold_size = (
        len(range(fold, n, num_folds)) for n in (negatives, negatives + positives)
    )
    return fold_negatives, fold_size - fold_negatives


def train_valid_split(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for ``fold``, using the ``fold`` column."""
    return df.filter(f"fold != {fold}"), df.filter(f"fold = {fold}")


def validate_fold_assignment(assignments_df: DataFrame, customers: DataFrame) -> None:
    """Raise unless every customer has exactly one row, and so one fold, in ``assignments_df``."""
    occurrences_df = assignments_df.selectExpr(KEY, "1 AS rows").union(
        customers.selectExpr(KEY, "0")
    )
    for row in (
        occurrences_df.groupBy(KEY)
        .agg(*aliased_columns(n="sum(rows)"))
        .filter("n != 1")
        .take(1)
    ):
        raise ValueError(f"customer {row[KEY]} is validated {row.n} times")


def summarize_fold_splits(assignments_df: DataFrame, num_folds: int) -> DataFrame:
    """Return customers, defaults and default rate for each fold's ``train`` and ``valid`` sets."""
    placeholder_rows = [
        {"fold": fold, "n": 0, "target": 0} for fold in range(num_folds)
    ]
    unpivot_sql = """stack(2,
        'valid', n, ones,
        'train', all_n - n, all_ones - ones) AS (dataset, customers, positives)"""
    return (
        assignments_df.selectExpr("fold", "1 AS n", "target")
        .union(
            create_small_dataframe(
                assignments_df.sparkSession,
                placeholder_rows,
                "fold int, n int, target int",
            )
        )
        .groupBy("fold")
        .agg(*aliased_columns(n="sum(n)", ones="sum(target)"))
        .selectExpr("*", "sum(n) OVER () AS all_n", "sum(ones) OVER () AS all_ones")
        .selectExpr("fold", unpivot_sql)
        .selectExpr("*", "try_divide(positives, customers) AS default_rate")
    )


def in_bag(seed: int, bag_id: int | str, fraction: float) -> str:
    """Return a SQL predicate for membership in bag ``bag_id``, an integer or SQL expression."""
    hash_sql = f"xxhash64('bag', {seed}L, INT({bag_id}), {KEY})"
    return f"shiftrightunsigned({hash_sql}, 11) < {round(fraction * 2**53)}L"
