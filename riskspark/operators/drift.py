"""Population stability index (PSI) for measuring drift between training and later customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numeric import category_to_string
from riskspark.functions.sql import array_of, aliased_columns, quote
from riskspark.layout import Layout
from riskspark.operators.long_form import reindex_by_column
from riskspark.operators.ranking import plan_ordering
from riskspark.sources.workspace import materialize

# Number of equal-frequency bins for numeric values, based on the training distribution.
DRIFT_BINS = 10
# Lower bound on a bin's fraction, which keeps the PSI finite when a bin is empty.
MIN_BIN_FRACTION = 0.0001


def _latest_value_counts(
    train: DataFrame, test: DataFrame, layout: Layout
) -> DataFrame:
    """Count ``train`` and ``test`` customers per column and latest value."""
    latest_cols = {m: quote(f"{m.name}_last") for m in layout.measures}
    structs = [f"struct({latest_cols[m]}, NULL)" for m in layout.numeric]
    structs += [
        f"struct(NULL, {category_to_string(latest_cols[m], m)})"
        for m in layout.categorical
    ]
    array_sql = f"{array_of(structs, 'STRUCT<number DOUBLE, text STRING>')} AS cells"
    return (
        train.selectExpr(array_sql, "true AS in_train")
        .union(test.selectExpr(array_sql, "false"))
        .selectExpr("in_train", "posexplode_outer(cells) AS (position, cell)")
        .groupBy("position", "cell.number", "cell.text")
        .agg(
            *aliased_columns(train="count_if(in_train)", test="count_if(NOT in_train)")
        )
    )


def _compute_psi(counts: DataFrame, by: str) -> DataFrame:
    """Compute the PSI per group from the ``train`` and ``test`` counts of each value.

    ``number`` is binned by training deciles. Each ``text`` value gets its own bin, as does null.
    """
    counts = materialize(counts)
    ordering = plan_ordering(counts, [by], ["number", "text"], descending=False)
    # A decile edge is below a value if and only if that fraction of the training values is. The
    # bin can therefore be derived from the value's rank, which avoids joining the edges back.
    edges_below = f"{DRIFT_BINS} * (cum_known - train) DIV greatest(total_known, 1)"
    decile = (
        f"IF(number IS NULL, NULL, least({edges_below}, {DRIFT_BINS - 1})) AS decile"
    )
    fractions = {
        f"{s}_share": f"try_divide(sum({s}), max(total_{s}))" for s in ("train", "test")
    }
    expected, actual = (
        f"greatest({fraction}, {MIN_BIN_FRACTION}D)" for fraction in fractions
    )
    has_both_datasets = "count(train_share) > 0 AND count(test_share) > 0"
    sum_exprs = {
        "known": "IF(number IS NULL, 0, train)",
        "train": "train",
        "test": "test",
    }
    return (
        ordering.running_sums(counts, **sum_exprs)
        .groupBy(by, "text", F.expr(decile))
        .agg(*aliased_columns(**fractions))
        .selectExpr("*", "text IS NULL AND decile IS NULL AS missing")
        .groupBy(by)
        .agg(
            *aliased_columns(
                bins="count(*)",
                psi=f"IF({has_both_datasets}, sum(({expected} - {actual}) * ln({expected} / {actual})), NULL)",
                train_missing=f"IF({has_both_datasets}, sum(IF(missing, train_share, 0)), NULL)",
                test_missing=f"IF({has_both_datasets}, sum(IF(missing, test_share, 0)), NULL)",
            )
        )
    )


def feature_psi(train: DataFrame, test: DataFrame, layout: Layout) -> DataFrame:
    """Compute the PSI of each column's latest value between two feature tables."""
    psi_df = _compute_psi(_latest_value_counts(train, test, layout), "position")
    return reindex_by_column(
        psi_df, [m.name for m in layout.measures], "position"
    ).selectExpr(
        "column_name", "INT(bins) AS bins", "psi", "train_missing", "test_missing"
    )


def prediction_psi(scores: DataFrame) -> DataFrame:
    """Compute the PSI between each model's ``oof`` and ``test`` predictions."""
    counts = scores.groupBy(
        "model_name", *aliased_columns(number="prediction", text="STRING(NULL)")
    ).agg(
        *aliased_columns(
            train="count_if(dataset = 'oof')", test="count_if(dataset = 'test')"
        )
    )
    psi_df = _compute_psi(counts.filter("train + test > 0"), "model_name")
    return psi_df.selectExpr("model_name", "INT(bins) AS bins", "psi")
