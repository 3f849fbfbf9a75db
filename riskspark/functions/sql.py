"""Helpers for building expressions as SQL strings.

Feature tables have hundreds to thousands of columns. Building each from ``Column`` objects costs
several JVM round trips, so wide projections are written as SQL strings and parsed once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def array_of(items: Iterable[str], element_type: str) -> str:
    """Build an array expression with each item cast to ``element_type``. ``items`` may be empty."""
    elements = ", ".join(f"CAST({item} AS {element_type})" for item in items)
    return f"CAST(array({elements}) AS ARRAY<{element_type}>)"


def struct_of(**fields: str) -> str:
    """Build a struct expression with one field per keyword argument."""
    return (
        "struct("
        + ", ".join(f"{sql} AS {quote(name)}" for name, sql in fields.items())
        + ")"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, e.g. ``aliased_columns(n_rows="count(*)")``."""
    return [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]


def nested_literal(value: Any, data_type: str | DataType) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM in one call and constant-folded."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with the DDL ``schema`` from a few local rows, such as column names."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(rows, f"ARRAY<STRUCT<{schema}>>"))
    )
