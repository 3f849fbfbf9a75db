"""Mix corpus sources to target weights using systematic sampling.

Each source gets a target word count. Its documents are sorted, their expected copy counts are
accumulated from a single random offset, and a document is sampled each time the cumulative sum
crosses an integer (Madow, "On the Theory of Systematic Sampling"). Unlike independent sampling, this
gives each document its expected copy count rounded up or down, and each source almost exactly its
target. Only built-in SQL functions are used; large sources are split into ranges summed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import nested_literal
from riskspark.llm.expressions import word_count
from riskspark.llm.joins import salted_join, unique_column_name
from riskspark.operators.ranking import BUCKET_COL, plan_ordering
from riskspark.sources.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Weight sources by name, or by ``default_weight`` if unlisted; ``None`` is the null source."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("a weight must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        mapped_weight = F.try_element_at(
            nested_literal(named_weights, "MAP<STRING, DOUBLE>"), F.col("source")
        )
        weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
            mapped_weight
        )
        return sources.withColumn(
            "weight", F.coalesce(weight, F.lit(float(default_weight)))
        )

    return add_weights


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Weight sources by cycling through ``pattern`` in code point order, nulls last."""
    if not pattern or min(pattern) < 0:
        raise ValueError("the pattern needs at least one weight, and no negative one")

    def add_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
        ordering = plan_ordering(
            with_null_flag, [], ["unnamed", "source"], descending=False
        )
        pattern_idx = ((F.col("place") - 1) % len(pattern)).cast("int")
        weight = nested_literal(list(pattern), "ARRAY<DOUBLE>")[pattern_idx]
        return (
            ordering.rank(with_null_flag, "place")
            .withColumn("weight", weight)
            .drop("unnamed", "place")
        )

    return add_weights


def compute_source_targets(
    sources: DataFrame, total_share: float, most_copies: float
) -> DataFrame:
    """Add a ``target`` word count to rows of ``source``, ``source_size`` and ``weight``.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped
    at ``most_copies`` times its source's size, and the excess is redistributed until no cap is exceeded.
    """
    word_budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    ceiling = F.col("source_size") * float(most_copies)
    weighted_sources = sources.filter("weight > 0").select(
        "source",
        "weight",
        ceiling.alias("ceiling"),
        (ceiling / F.col("weight")).alias("full_at"),
    )
    # Water-filling: sources reach their caps in full_at order. For each source, assuming that exactly
    # the preceding ones are capped gives a lower bound on words per unit weight; the maximum is exact.
    ordering = plan_ordering(
        weighted_sources, [], ["full_at", "source"], descending=False
    )
    cumulative = ordering.running_sums(
        weighted_sources, ceiling="ceiling", weight="weight"
    )
    remaining_budget = F.lit(float(word_budget)) - F.expr("cum_ceiling - ceiling")
    words_per_weight = cumulative.agg(
        F.max(remaining_budget / F.expr("total_weight - cum_weight + weight"))
    ).first()[0]
    return sources.withColumn(
        "target", F.least(ceiling, F.col("weight") * (words_per_weight or 0.0))
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float = 1.0,
    most_copies: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``source`` and ``text``.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, ``source``,
    ``size`` in words, the source's ``source_size`` and ``target``, ``copies`` (at most
    ``most_copies``) and ``taken``, the total word count of those copies. Null is treated as a
    separate source. Documents with no words are never sampled.

    Documents are sorted by size with ties broken randomly, so a source's sampled word count differs
    from its target by less than its longest document. The result is deterministic for a given seed.

    Words are counted without truncation, and null text has zero words. Empty input produces empty
    output. Other columns are ignored.
    """
    if total_share < 0 or most_copies < 0:
        raise ValueError("total_share and most_copies must not be negative")
    # Wrap the source in an array to make the join key null-safe.
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    doc_sizes = doc_sizes.withColumns(
        {"key": F.array("source"), "draw": F.xxhash64(F.lit(seed), "doc_id")}
    )
    source_aggs = [F.sum("size").alias("source_size"), F.count("*").alias("n_rows")]
    sources = materialize(
        weight_fn(materialize(doc_sizes.groupBy("source").agg(*source_aggs)))
    )
    targets = compute_source_targets(sources, total_share, most_copies).select(
        F.array("source").alias("key"), "source_size", "target", "n_rows"
    )

    ordering = plan_ordering(
        doc_sizes, ["source"], ["size", "draw", "doc_id"], always_fine=0
    )
    with_counts = ordering.running_sums(doc_sizes, documents="INT(size > 0)").drop(
        BUCKET_COL
    )
    with_targets = salted_join(with_counts, targets, ["key"], ["draw", "cum_documents"])

    # All documents in a source have the same expected copy count, so the prefix sum is that value
    # times a running count. The integer part is left out, as it would only add rounding error.
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    base_copies = F.floor(F.least(expected_copies, F.lit(float(most_copies))))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**32)) / 2**32

    def count_extra_copies(n_docs: Column) -> Column:
        return F.floor(offset + n_docs * (expected_copies - base_copies))

    running_count = F.col("cum_documents")
    uncapped_copies = (
        base_copies
        + count_extra_copies(running_count)
        - count_extra_copies(running_count - 1)
    )
    copies = F.when(
        F.col("size") > 0, F.least(uncapped_copies, F.lit(most_copies))
    ).otherwise(0)
    return with_targets.withColumn("copies", copies.cast("int")).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, numbering the copies in ``copy_no``.

    ``plan`` comes from :func:`plan_mix`. Rows with the same id and source share a join key, so each
    gets the rounded mean of their copy counts. This also applies to a source's rows with null ids.
    """
    key_col = unique_column_name(docs, "_key")
    copies_col = unique_column_name(docs, "_copies")
    join_key = F.struct("doc_id", "source")
    mean_copies = F.round(F.avg("copies")).cast("int")
    copy_counts = plan.groupBy(join_key.alias(key_col)).agg(
        mean_copies.alias(copies_col)
    )
    # The plan grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting texts.
    sampled_keys = materialize(copy_counts.filter(F.col(copies_col) > 0)).hint(
        "shuffle_hash"
    )
    return (
        docs.join(sampled_keys, join_key == F.col(key_col))
        .withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1)))
        .drop(key_col, copies_col)
    )
