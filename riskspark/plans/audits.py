"""Data quality jobs that audit the input tables before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.sql import aliased_columns
from riskspark.layout import KEY
from riskspark.operators.profiling import profile_columns, audit_history, label_coverage
from riskspark.operators.sketches import (
    active_customers,
    merge_customer_sketches,
    monthly_customer_sketches,
)
from riskspark.sources.ledger import IngestionLedger
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import resolve_output_folder

_DATASETS = ("train", "test")


def statement_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the role, missing count, cardinality and range of each training and scoring column.

    All rows are counted, including duplicates and rows with a null customer key. NaN is treated as
    missing, but empty strings are not.
    """
    train_df, test_df = (
        profile_columns(
            *read_statements(spark, input_dir, f"{dataset}_statements")
        ).selectExpr(f"'{dataset}' AS dataset", "*")
        for dataset in _DATASETS
    )
    return train_df.union(test_df)


def statement_history_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicates, gaps and out-of-order statements for each training customer.

    These issues distort latest-value features. ``out_of_order`` flags customers whose last
    delivered statement is not the latest by date.
    """
    return audit_history(read_table(spark, input_dir, "train_statements"))


def label_coverage_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and persist the customers that a join to the labels would drop or duplicate.

    Returns one row per ``cohort`` and ``label_state``. The ``both`` cohort indicates overlap
    between training and scoring customers. The ``label_problems`` table lists every customer
    without exactly one valid label.
    """
    train_df, test_df = (
        read_table(spark, input_dir, f"{dataset}_statements") for dataset in _DATASETS
    )
    coverage_df = label_coverage(
        train_df, test_df, read_table(spark, input_dir, "default_labels")
    )
    output_path = resolve_output_folder(spark, output_dir)
    customers_df = StoredTable(output_path / "label_coverage").replace(coverage_df)
    StoredTable(output_path / "label_problems").replace(
        customers_df.filter("label_state != 'single'")
    )
    return customers_df.groupBy("cohort", "label_state").agg(
        *aliased_columns(
            customers="count(*)",
            label_rows="sum(label_rows)",
            statement_rows="sum(statement_rows)",
        )
    )


def approx_active_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts from persisted monthly sketches.

    Later runs on the same ``output_dir`` are incremental: they need only the new statements,
    including late arrivals for earlier months, and merge them into the stored sketches. Previously
    ingested statements are ignored.
    """
    train_df, test_df = (
        read_table(spark, input_dir, f"{dataset}_statements").selectExpr(
            f"'{dataset}' AS dataset", "statement_id", KEY, "s_2"
        )
        for dataset in _DATASETS
    )
    output_path = resolve_output_folder(spark, output_dir) / "customer_sketches"
    sketch_table = StoredTable(output_path / "months")
    ledger = IngestionLedger(
        output_path / "ledger", ["statement_id", "dataset"], sketch_table.has_taken
    )
    new_statements_df, batch_id = ledger.admit(train_df.union(test_df))
    sketches_df = monthly_customer_sketches(new_statements_df, ["dataset"])
    if sketch_table.exists():
        sketches_df = merge_customer_sketches(
            sketches_df.unionByName(sketch_table.read()), ["dataset"]
        )
    sketch_table.replace(sketches_df, batch_id)
    return active_customers(sketch_table.read(), ["dataset"])
