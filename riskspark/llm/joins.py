"""Join helpers that handle data skew, where one key accounts for much of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.limits import Limit

# Maximum number of keys to broadcast when filtering a table; above this, the table is shuffled.
MAX_BROADCAST_KEYS = Limit("spark.riskspark.llm.pickedKeys", 1_000_000)

# Salt buckets are sized so that this many of them add up to the average row count per task.
SALTS_PER_TASK = 4
MIN_ROWS_PER_SALT = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it collides with no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys with a hash of ``salt_cols``.

    ``counts`` defaults to ``lookup_df`` and has one row per key, where ``n_rows`` is the key's
    frequency in ``df``. The lookup rows of a skewed key are replicated once per salt. Only the
    skewed keys are broadcast, and their number is bounded by the total salts across all tasks.
    """
    counts = lookup_df if counts is None else counts
    total_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    rows_per_salt = counts.selectExpr(
        f"greatest(sum(n_rows) / {total_salts}, {MIN_ROWS_PER_SALT})"
    ).scalar()
    required_salts = F.ceil(F.col("n_rows") / rows_per_salt).cast("int").alias("_salts")
    skewed_keys_df = F.broadcast(
        counts.select(*keys, required_salts).filter("_salts > 1")
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(skewed_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(*salt_cols), n_salts).cast("int"))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join (or with ``left_anti``, anti-join) ``df`` to a narrow table of distinct keys.

    The keys are counted first, and broadcast only if there are at most ``MAX_BROADCAST_KEYS``.
    """
    can_broadcast = keys_df.count() <= MAX_BROADCAST_KEYS.of(keys_df.sparkSession)
    renamed_df = keys_df.toDF(
        *(unique_column_name(df, f"_picked_{name}") for name in keys_df.columns)
    )
    column_pairs = zip(keys_df.columns, renamed_df.columns, strict=True)
    join_conditions = [F.col(left) == F.col(right) for left, right in column_pairs]
    return df.join(
        F.broadcast(renamed_df) if can_broadcast else renamed_df, join_conditions, how
    )


def text_version_hash() -> Column:
    """Return a hash of ``text`` that distinguishes different texts sharing a ``doc_id``."""
    return F.hash("text").alias("version")


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_updates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``findings`` to ``docs`` and set the columns returned by ``build_updates``.

    ``findings`` has ``doc_id``, ``version`` and ``finding``, with at most one row per document.
    ``build_updates`` receives the finding column, which is null for unmatched documents.
    """
    doc_id_col, version_col, finding_col = (
        unique_column_name(docs, n) for n in ("_doc_id", "_version", "_finding")
    )
    renamed_df = findings.select("doc_id", "version", "finding").toDF(
        doc_id_col, version_col, finding_col
    )
    join_conditions = [
        F.col("doc_id") == F.col(doc_id_col),
        text_version_hash() == F.col(version_col),
    ]
    joined_df = docs.join(renamed_df, join_conditions, "left")
    return joined_df.withColumns(dict(build_updates(F.col(finding_col)))).drop(
        doc_id_col, version_col, finding_col
    )


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "_record")
    fields = {name: F.col(temp_col)[name] for name in field_names}
    # explode() stops the optimizer from inlining the struct into each filter and projection.
    return (
        df.withColumn(temp_col, F.explode(F.array(struct_expr)))
        .withColumns(fields)
        .drop(temp_col)
    )
