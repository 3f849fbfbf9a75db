"""Jobs that validate, load and merge statements and labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.numeric import nan_as_null
from riskspark.layout import KEY
from riskspark.operators.labels import parse_label_lines
from riskspark.operators.merging import (
    LabelTable,
    LatestVersionTable,
    StatementStore,
    split_by_arrival,
)
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.tables import read_statements, read_table
from riskspark.sources.workspace import resolve_output_folder


def load_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw statements into clean and quarantine tables and report each statement's status.

    Returns one row per ``statement_id``. ``status`` is the first match among ``no_customer``,
    ``no_date``, ``empty`` and ``ok``. The load is idempotent for both tables.
    """
    statements, layout = read_statements(spark, input_dir, "train_statements")
    store = StatementStore(
        resolve_output_folder(spark, output_dir) / "statements", layout
    )
    store.load(statements)
    columns = ["statement_id", KEY, "s_2", "status", "copies", "missing_values"]
    clean_statements = store.clean.read().selectExpr("*", "'ok' AS status")
    return clean_statements.select(columns).union(
        store.quarantine.read().select(columns)
    )


def merge_restated_statements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2022, 12, 1),
) -> DataFrame:
    """Upsert the latest statement per customer and date, in two batches split at ``cutoff``.

    The row with the highest ``statement_id`` is kept in full, and ``versions`` counts the distinct
    statement IDs. Rows with a null customer or date are dropped.
    """
    statements = read_table(spark, input_dir, "train_statements")
    folder = resolve_output_folder(spark, output_dir) / "current_statements"
    latest_table = LatestVersionTable(folder, key=[KEY, "s_2"], order=["statement_id"])
    for batch in split_by_arrival(
        statements.dropna(subset=[KEY, "s_2"]), "loaded_at", cutoff
    ):
        latest_table.merge(batch)
    payment_expr = f"{nan_as_null('p_2', 'float')} AS p_2"
    return latest_table.table.read().selectExpr(
        KEY, "s_2", "statement_id", "versions", payment_expr, "d_39", "d_63"
    )


def read_label_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming label files into a typed table and quarantine invalid lines with a reason.

    Returns one row per non-header line. ``status`` is the first match among ``bad_header``,
    ``blank``, ``bad_shape``, ``bad_id``, ``bad_target`` and ``ok``.
    """
    parsed_lines = parse_label_lines(read_table(spark, input_dir, "label_lines"))
    folder = resolve_output_folder(spark, output_dir) / "delivered_labels"
    valid_lines = parsed_lines.filter("status = 'ok'").drop("line_text")
    invalid_lines = parsed_lines.filter("status != 'ok'").drop(KEY, "target")
    return (
        StoredTable(folder / "labels")
        .replace(valid_lines)
        .unionByName(
            StoredTable(folder / "quarantine").replace(invalid_lines),
            allowMissingColumns=True,
        )
        .select("line_id", "file_name", "line_no", "status", KEY, "target")
    )


def upsert_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected labels into the label table and report the outcome per customer.

    Each customer's latest valid line is used, ordered by delivery time, file name and line number.
    A correction may change a default back to a non-default.
    """
    labels = LabelTable(resolve_output_folder(spark, output_dir) / "labels")
    previous_labels = labels.start(read_table(spark, input_dir, "default_labels"))
    labels.merge(parse_label_lines(read_table(spark, input_dir, "label_lines")))
    outcome_expr = """CASE
        WHEN source_file IS NULL THEN 'kept'
        WHEN former IS NULL THEN 'inserted'
        WHEN former = target THEN 'confirmed'
        ELSE 'updated' END"""
    return (
        labels.table.read()
        .join(previous_labels.selectExpr(KEY, "target AS former"), KEY, "left")
        .selectExpr(KEY, "target", f"{outcome_expr} AS outcome", "source_file")
    )
