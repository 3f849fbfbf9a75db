"""Ordinal encoding of each categorical column's latest value, with zero-based codes."""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import array_of, nested_literal, aliased_columns, quote
from riskspark.layout import KEY, Layout
from riskspark.limits import MAX_INLINE_CODES
from riskspark.operators.long_form import replace_index_with_name
from riskspark.operators.ranking import plan_ordering
from riskspark.operators.skew import lookup_join
from riskspark.sources.files import Folder
from riskspark.sources.stored_table import StoredTable
from riskspark.sources.workspace import materialize

CODES_SCHEMA = "column_name string, code int, number_value double, text_value string, customers bigint"

# A numeric or string category. Struct comparison is null-safe, so nulls need no special case.
_CATEGORY_TYPE = "STRUCT<number_value: DOUBLE, text_value: STRING>"


class UnseenCategoryError(ValueError):
    """Raised when a customer has a category that was not present in the training data."""


def _latest_categories_sql(layout: Layout) -> str:
    """Return SQL for an array holding the latest value of every categorical column."""
    is_string_by_col = {
        quote(f"{m.name}_last"): m.type == "string" for m in layout.categorical
    }
    structs = [
        f"struct(NULL, {c})" if is_string else f"struct({c}, NULL)"
        for c, is_string in is_string_by_col.items()
    ]
    return array_of(structs, _CATEGORY_TYPE)


def count_categories(
    features: DataFrame, layout: Layout, **extra_aggs: str
) -> DataFrame:
    """Return each category's code, customer count and the SQL aggregates in ``extra_aggs``.

    Codes follow the sort order of the values in their native type, with nulls last. The feature
    rows are scanned once.
    """
    counts = materialize(
        features.selectExpr(
            "*", f"posexplode({_latest_categories_sql(layout)}) AS (column_no, class)"
        )
        .groupBy("column_no", "class.number_value", "class.text_value")
        .agg(*aliased_columns(customers="count(*)", **extra_aggs))
        .selectExpr("*", "number_value IS NULL AND text_value IS NULL AS missing")
    )
    sort_cols = ["missing", "number_value", "text_value"]
    ranked = plan_ordering(counts, ["column_no"], sort_cols, descending=False).rank(
        counts, "place"
    )
    entries = ranked.selectExpr(
        "column_no",
        "INT(place - 1) AS code",
        "number_value",
        "text_value",
        "customers",
        *extra_aggs,
    )
    return replace_index_with_name(
        entries, [m.name for m in layout.categorical], "column_no", "column_name"
    )


class CategoryCodes:
    """Persisted category-to-code mappings, matched to feature columns by name."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    @classmethod
    def fit(cls, features: DataFrame, layout: Layout, folder: Folder) -> CategoryCodes:
        """Fit on one feature row per training customer and store the result as a table."""
        return cls(StoredTable(folder).replace(count_categories(features, layout)))

    @classmethod
    def load(cls, folder: Folder) -> CategoryCodes:
        """Load the mappings that :meth:`fit` stored in ``folder``."""
        return cls(StoredTable(folder).read())

    @classmethod
    def load_copy(cls, folder: Folder) -> CategoryCodes:
        """Load the mappings written by :meth:`save_copy`."""
        return cls(folder.spark.read.schema(CODES_SCHEMA).parquet(folder.path))

    def save_copy(self, folder: Folder) -> None:
        """Export the mappings to a new folder as plain Parquet, for packaging with a model."""
        if self._entries is None:
            self.table.write.parquet(folder.path)
        else:
            folder.write_arrow("entries.parquet", self._entries)

    @cached_property
    def _entries(self) -> pa.Table | None:
        """All entries collected to the driver, or ``None`` if there are too many to inline."""
        max_entries = MAX_INLINE_CODES.of(self.table.sparkSession)
        entries = (
            self.table.orderBy("column_name", "code").limit(max_entries + 1).toArrow()
        )
        return entries if entries.num_rows <= max_entries else None

    def encode(self, features: DataFrame, layout: Layout) -> DataFrame:
        """Add ``codes``, an array with one code per categorical column (null for unseen values).

        Small mappings are inlined as literals to avoid a shuffle. Large ones are joined.
        """
        column_names = [m.name for m in layout.categorical]
        if self._entries is None and column_names:
            return self._encode_by_join(features, layout)
        entries = self._entries.to_pylist() if column_names else []
        vocabularies = [
            [e for e in entries if e["column_name"] == name] for name in column_names
        ]
        lookup_sql = (
            "(known, class) -> INT(nullif(array_position(known, class), 0)) - 1"
        )
        with_vocabularies = features.withColumn(
            "codes", nested_literal(vocabularies, f"ARRAY<ARRAY<{_CATEGORY_TYPE}>>")
        )
        codes_sql = f"zip_with(codes, {_latest_categories_sql(layout)}, {lookup_sql})"
        return with_vocabularies.withColumn("codes", F.expr(codes_sql))

    def _encode_by_join(self, features: DataFrame, layout: Layout) -> DataFrame:
        column_names = nested_literal(
            [m.name for m in layout.categorical], "ARRAY<STRING>"
        )
        exploded = features.selectExpr(
            KEY, f"posexplode({_latest_categories_sql(layout)}) AS (position, class)"
        ).withColumn("column_name", column_names[F.col("position")])
        entries = self.table.selectExpr(
            "column_name", "struct(number_value, text_value) AS class", "code"
        )
        codes = (
            lookup_join(exploded, entries, ["column_name", "class"], "left")
            .groupBy(KEY)
            .agg(
                *aliased_columns(
                    codes="sort_array(collect_list(struct(position, code))).code"
                )
            )
        )
        return features.join(codes, KEY)

    def encode_by_column(self, features: DataFrame, layout: Layout) -> DataFrame:
        """Return one row per customer and categorical column, with its ``class`` and ``code``."""
        exploded = (
            self.encode(features, layout)
            .selectExpr(KEY, "codes", f"{_latest_categories_sql(layout)} AS classes")
            .selectExpr(KEY, "classes", "posexplode_outer(codes) AS (column_no, code)")
            .filter("column_no IS NOT NULL")
            .selectExpr(KEY, "column_no", "classes[column_no] AS class", "code")
        )
        return replace_index_with_name(
            exploded, [m.name for m in layout.categorical], "column_no", "column_name"
        )

    def refuse_unseen(self, features: DataFrame, layout: Layout) -> None:
        """Raise :class:`UnseenCategoryError` with the column and value if a value has no code."""
        for row in (
            self.encode_by_column(features, layout).filter("code IS NULL").take(1)
        ):
            number_value, text_value = row["class"]
            value = text_value if number_value is None else number_value
            raise UnseenCategoryError(
                f"{row.column_name} has the unseen value {value!r}"
            )
