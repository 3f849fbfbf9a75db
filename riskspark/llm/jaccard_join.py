"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join":

1. Documents with too many unique shingles are pruned, and identical sets are deduplicated.
2. Shingles are sorted by ascending frequency, and each set's prefix goes into an inverted index.
   Posting lists are split into blocks by set size and position, and a probe skips any block whose
   best entry is positioned too late in its set to reach the required overlap.
3. Highly similar sets are clustered around an anchor. Each cluster probes the index once, and each
   member's overlaps are derived from the anchor's (see :mod:`riskspark.llm.set_families`).
4. Members close enough to their anchor that they must link are counted without comparison.

No step samples or caps candidate pairs; shingles are compared by a 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import aliased_columns
from riskspark.llm.components import connected_components
from riskspark.llm.expressions import let
from riskspark.llm.joins import filter_by_keys, salted_join
from riskspark.llm.set_families import compare_clusters, cluster_sets
from riskspark.llm.shingles import build_shingle_table, prefilter_documents
from riskspark.sources.workspace import (
    ScratchTable,
    materialize,
    materialize_with_cleanup,
)

# Approximate maximum entries per posting list block, and the maximum ratio between the ``size``
# values, and between the ``reach`` values, within a block.
BLOCK_ENTRIES = 512
BLOCK_RATIO = 1.1


def _build_frequency_ordered_sets(
    doc_shingles: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct sets with enough shared ``shingles`` to link, listed rarest first."""
    representatives = distinct_sets.selectExpr("set_id AS doc_id", "digest")
    deduplicated = filter_by_keys(
        doc_shingles.filter("shingles IS NOT NULL"), representatives
    )
    postings = deduplicated.selectExpr(
        "doc_id AS set_id", "explode(shingles) AS shingle"
    )
    counts = postings.groupBy("shingle").agg(*aliased_columns(n_rows="count(*)"))
    shared_shingles = materialize(counts.filter("n_rows > 1"))

    def filter_near_median(median: Column) -> Column:
        return F.filter(
            "ranked", lambda entry: entry["n_rows"].between(median / 2, median * 2)
        )

    median_frequency = F.expr(
        "ranked[INT(greatest(size(ranked) - 1 - size DIV 2, 0))].n_rows"
    )
    return (
        salted_join(postings, shared_shingles, ["shingle"], ["set_id"])
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            *aliased_columns(ranked="sort_array(collect_list(struct(n_rows, shingle)))")
        )
        .join(distinct_sets.selectExpr("set_id", "size", "n_rows AS copies"), "set_id")
        .filter(f"100L * size(ranked) >= {percent} * size")
        .select(
            "set_id",
            "size",
            "copies",
            F.array_distinct("ranked.shingle").alias("shingles"),
            F.array_distinct(
                let(median_frequency, filter_near_median)["shingle"]
            ).alias("typical"),
        )
    )


def _find_candidate_cluster_pairs(
    sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return the cluster pairs (``family``, ``other_family``) that pass the prefix filter.

    An entry's ``reach`` is the size of the largest set that its own set could link with if the
    entry were their first common shingle. It decreases with position, so one comparison applies
    both the length and positional filters. A cluster keeps its members' best values per shingle.
    """
    max_mismatches = f"size(shingles) - ceil(size * {percent} / 100)"
    prefix = f"slice(shingles, 1, INT(greatest({max_mismatches} + 1, 0)))"
    max_match_size = f"(n_shared - position) * {100 + percent}L DIV {percent} - size"
    entries = materialize(
        sets.selectExpr(
            "set_id", "size", "size(shingles) AS n_shared", f"{prefix} AS prefix"
        )
        .join(members.select("set_id", "family"), "set_id")
        .selectExpr(
            "family", "size", "n_shared", "posexplode(prefix) AS (position, shingle)"
        )
        .withColumn("reach", F.expr(max_match_size))
        .groupBy("shingle", "family")
        .agg(
            *aliased_columns(
                size="min(size)",
                reach="max(reach)",
                is_indexed="bool_or(reach >= size)",
            )
        )
    )
    posting_counts = materialize(
        entries.groupBy("shingle")
        .agg(*aliased_columns(n_rows="count(*)", n_indexed="count_if(is_indexed)"))
        .filter("n_rows > 1 AND n_indexed > 0")
    )
    probes = materialize(salted_join(entries, posting_counts, ["shingle"], ["family"]))
    block_keys = aliased_columns(
        size_band=f"floor(log({BLOCK_RATIO}, size))",
        position_band=f"floor(log({BLOCK_RATIO}, reach))",
        part=f"pmod(hash(family), ceil(n_indexed / {BLOCK_ENTRIES}))",
    )
    block_stats = aliased_columns(least_size="min(size)", best_reach="max(reach)")
    blocks = (
        probes.filter("is_indexed")
        .groupBy("shingle", *block_keys)
        .agg(
            *block_stats,
            *aliased_columns(block="collect_list(struct(family, size, reach))"),
        )
    )
    candidates = (
        "filter(block, e -> e.reach >= size AND reach >= e.size AND e.family != family)"
    )
    return (
        salted_join(probes, blocks, ["shingle"], ["family"], counts=posting_counts)
        .filter("best_reach >= size AND reach >= least_size")
        .selectExpr("family", f"explode({candidates}.family) AS found")
        .selectExpr(
            "least(family, found) AS family", "greatest(family, found) AS other_family"
        )
        .distinct()
    )


def _find_set_links(sets: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Return edges from ``set_id`` to a connected set, ``reaches``, with partial ``links`` counts."""
    # By the triangle inequality, sets within half the maximum Jaccard distance of their anchor all
    # link with each other. If only components are needed, linking with the anchor is enough.
    is_core = (
        f"200 * overlap >= {100 + percent if count_links else 2 * percent} * joint"
    )
    members = materialize_with_cleanup(
        lambda: cluster_sets(sets).withColumn("is_core", F.expr(is_core))
    )
    pairs = materialize_with_cleanup(
        lambda: _find_candidate_cluster_pairs(sets, members, percent)
    )
    core_members = members.filter("is_core").select("family", "set_id", "copies")
    core_counts = core_members.groupBy("family").agg(
        *aliased_columns(n_rows="count(*)", documents="sum(copies)")
    )
    core_links = salted_join(
        core_members, core_counts, ["family"], ["set_id"]
    ).selectExpr("set_id", "family AS reaches", "documents - copies AS links")
    return core_links.union(compare_clusters(sets, members, pairs, percent))


def _classes(docs: DataFrame, width: int, percent: int, count_links: bool) -> DataFrame:
    prefiltered = materialize(prefilter_documents(docs, width, percent))
    candidates = filter_by_keys(docs, prefiltered.filter("may_link").select("doc_id"))
    shingle_table = ScratchTable(build_shingle_table(candidates, width))
    largest_set_aggs = aliased_columns(
        size="max(size)", digest="max(struct(size, digest)).digest"
    )
    doc_digests = materialize(
        shingle_table.rows.groupBy("doc_id").agg(*largest_set_aggs)
    )
    dedup_aggs = aliased_columns(
        set_id="min(doc_id)", size="min(size)", n_rows="count(*)"
    )
    distinct_sets = materialize(doc_digests.groupBy("digest").agg(*dedup_aggs))
    sets = materialize_with_cleanup(
        lambda: _build_frequency_ordered_sets(
            shingle_table.rows, distinct_sets, percent
        )
    )
    shingle_table.discard()

    links = materialize_with_cleanup(
        lambda: _find_set_links(sets, percent, count_links)
    )
    components = connected_components(
        links.selectExpr("set_id AS node", "reaches AS other")
    )
    set_results = (
        distinct_sets.join(
            links.groupBy("set_id").agg(*aliased_columns(links="sum(links)")),
            "set_id",
            "left",
        )
        .join(components.toDF("set_id", "component"), "set_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, set_id) AS component",
            "n_rows - 1 + coalesce(links, 0) AS links",
        )
    )
    doc_results = salted_join(
        doc_digests.drop("size"),
        set_results,
        ["digest"],
        ["doc_id"],
        counts=distinct_sets,
    )
    return prefiltered.join(doc_results, "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        *["coalesce(links, 0L) AS n_links"] * count_links,
    )


def group_by_jaccard_similarity(
    docs: DataFrame, width: int = 5, percent: int = 75, count_links: bool = True
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    has one shingle; a null text or one without words has an empty set and links with nothing. The
    ``percent`` threshold is inclusive.

    Returns one row per distinct non-null ``doc_id``, with ``n_shingles``, ``component_id`` (the
    smallest id in its connected component) and ``n_links`` (the number of other documents it links
    with). If several texts share an id, the one with the largest shingle set is used.

    Counting links takes quadratic time, distributed across all tasks, in the size of a group of
    near-duplicates that lie more than half the maximum distance from their anchor. Without
    ``count_links``, only members that do not link with their anchor are compared.

    Text is never truncated, and duplicate rows count once. Empty input produces an empty result,
    and other columns are ignored.
    """
    if width < 1 or not 1 <= percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "BIGINT(doc_id) AS doc_id", "text"
    )
    return materialize_with_cleanup(
        lambda: _classes(texts, width, percent, count_links)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each group, and any rows with a null id."""
    groups = group_by_jaccard_similarity(docs, width, percent, count_links=False)
    return filter_by_keys(
        docs, groups.filter("doc_id != component_id").select("doc_id"), "left_anti"
    )
