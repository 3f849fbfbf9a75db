"""Schemas and readers for the input tables, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.scores import VALID_TARGET_AND_PREDICTION
from riskspark.layout import Layout

# Required columns of every statement table. Any additional columns are treated as numeric.
STATEMENT_COLUMNS = {
    "statement_id": "bigint",
    "customer_id": "bigint",
    "s_2": "date",
    "loaded_at": "timestamp_ntz",
    "p_2": "float",
    "d_39": "smallint",
    "b_1": "float",
    "b_2": "float",
    "r_1": "float",
    "s_3": "float",
    "d_41": "float",
    "b_3": "float",
    "d_42": "float",
    "d_44": "tinyint",
    "b_4": "smallint",
    "b_5": "double",
    "r_2": "tinyint",
    "s_5": "double",
    "d_48": "float",
    "b_9": "float",
    "r_3": "float",
    "p_3": "float",
    "s_8": "int",
    "d_87": "float",
    "b_30": "int",
    "b_38": "int",
    "d_114": "int",
    "d_116": "int",
    "d_117": "int",
    "d_120": "int",
    "d_126": "int",
    "d_63": "string",
    "d_64": "string",
    "d_66": "float",
    "d_68": "int",
}

NODES_TYPE = (
    "array<struct<feature:string,threshold:double,categories:array<string>,missing_left:boolean,"
    "left_node:int,right_node:int,leaf_value:double>>"
)

TABLE_COLUMNS = {
    # Monthly statements for training customers, scoring customers and a full-width portfolio.
    # Rows sharing a statement_id are duplicates; for a customer and date, a higher id is newer.
    "train_statements": STATEMENT_COLUMNS,
    "test_statements": STATEMENT_COLUMNS,
    "wide_statements": STATEMENT_COLUMNS,
    # Labels: target is 1 if the customer did not pay within 120 days of the last statement.
    "default_labels": {"customer_id": "bigint", "target": "int"},
    # Label files received later, one row per raw CSV line.
    "label_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "delivered_at": "timestamp_ntz",
        "line_text": "string",
    },
    # Archived predictions; dataset is 'oof' (out-of-fold) or 'test' (hold-out).
    "past_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "dataset": "string",
        "fold": "int",
        "customer_id": "bigint",
        "target": "int",
        "prediction": "double",
        "scored_at": "timestamp_ntz",
    },
    # Archived predictions after each boosting round, for each fold's 'train' and 'valid' splits.
    "round_scores": {
        "trace_id": "bigint",
        "model_name": "string",
        "fold": "int",
        "dataset": "string",
        "customer_id": "bigint",
        "target": "int",
        "predictions": "array<double>",
    },
    # Model registry.
    "model_specs": {
        "model_name": "string",
        "model_type": "string",
        "boosting_type": "string",
        "n_cv_fold": "int",
        "num_boost_round": "int",
        "fitted": "boolean",
    },
    # Saved fold models, one row per tree. Nodes are indexed by array position; 0 is the root.
    "saved_trees": {
        "tree_id": "bigint",
        "model_name": "string",
        "fold": "int",
        "round_no": "int",
        "weight": "double",
        "nodes": NODES_TYPE,
    },
}


def validate_columns(
    df: DataFrame, expected: Mapping[str, str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise a ValueError listing every missing column and type mismatch."""
    actual = dict(df.dtypes)
    errors = [
        f"{name} is {actual.get(name, 'absent')}, expected {sql_type}"
        for name, sql_type in expected.items()
        if actual.get(name) != sql_type
    ]
    if errors:
        raise ValueError(f"{table_name}: " + "; ".join(errors))
    return df


def read_table(
    spark: SparkSession, input_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read an input table and validate its schema. ``path`` overrides the default location.

    The schema is inferred from the files, because an explicit one would read missing columns as null.
    """
    df = spark.read.parquet(path or f"{str(input_dir).rstrip('/')}/{name}.parquet")
    return validate_columns(df, TABLE_COLUMNS[name], name)


def read_statements(
    spark: SparkSession, input_dir: str, name: str, path: str | None = None
) -> tuple[DataFrame, Layout]:
    """Read a statement table and return it with the layout describing its column roles."""
    statements = read_table(spark, input_dir, name, path)
    return statements, Layout.of_statements(statements.schema)


def read_valid_labelled_scores(
    spark: SparkSession, input_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read the archived predictions that have a valid probability and a known label."""
    scores = read_table(spark, input_dir, "past_scores").filter(
        VALID_TARGET_AND_PREDICTION
    )
    return scores if dataset is None else scores.filter(scores.dataset == dataset)
