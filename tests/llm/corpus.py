"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

import pyarrow as pa

# Column names that could collide with the operators' temporary and output columns.
CONFLICTING_COLUMNS = (
    "_record",
    "_salt",
    "_salts",
    "_doc_id",
    "_version",
    "_finding",
    "_key",
    "_copies",
    "_item",
    "_place",
    "_language",
    "_features",
    "_domain",
    "_picked_doc_id",
    "version",
    "finding",
    "size",
    "place",
    "line",
    "n_rows",
    "label",
    "features",
    "fold",
    "key",
    "rest",
    "odd.name",
    "_move",
    "_draw",
)


def table(spark, rows, schema):
    """Create a DataFrame from tuples, with three partitions unless it is empty."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    arrow_table = pa.table(
        dict(zip(column_names, map(list, zip(*rows, strict=True)), strict=True))
    )
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def make_documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, list(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(row):
    return all(row[name] == "kept" for name in CONFLICTING_COLUMNS)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def sentences(rng: random.Random, count: int, length: int = 10) -> str:
    return " ".join(" ".join(words(rng, length)) + "." for _ in range(count))


def mutate_words(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of the word list with random substitutions, insertions and deletions."""
    mutated = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(mutated))
        mutated[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return mutated
