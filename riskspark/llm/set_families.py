"""Cluster similar sets and delta-encode each set against its cluster's anchor.

Given anchors P and Q and members A = P + a and B = Q + b, where the deltas a and b encode added
shingles as +1 and missing ones as -1, the intersection size of A and B is P.Q + a.Q + P.b + a.b.
The overlap of two anchors is therefore computed once, and the overlaps of all their members are
derived from the small deltas. Anchor selection affects only performance, never which sets match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import aliased_columns
from riskspark.llm.joins import salted_join
from riskspark.llm.worker_memory import releases_memory
from riskspark.sources.workspace import materialize

# Number of shingles per set used as join keys to find an anchor.
ANCHOR_KEYS = 8
# Sets too dissimilar to their anchor are reclustered if any one anchor has at least this many.
MIN_UNASSIGNED_PER_ROUND = 32
ANCHOR_ROUNDS = 4
# Approximate upper limits on the members and delta entries in one page of a cluster.
PAGE_MEMBERS = 256
DIFFERENCES_PER_PAGE = 200_000
_COLUMNS_PER_PRODUCT = 4096


def _assign_anchors(sets: DataFrame, seed: int) -> DataFrame:
    """Assign each set the most central set that shares one of its keys as its anchor.

    The keys are the lowest hashes of the set's ``typical`` shingles: those about as frequent as its
    median shingle, which excludes both its own edits and boilerplate. Near-duplicates have almost
    the same typical shingles, so they share some of these keys.
    """
    min_hashes = f"slice(sort_array(transform(typical, s -> xxhash64({seed}, s))), 1, {ANCHOR_KEYS})"
    centrality = (
        "struct(2 * size(typical) - size AS centrality, ~set_id AS earliness) AS offer"
    )
    keyed = materialize(
        sets.selectExpr("set_id", centrality, f"explode_outer({min_hashes}) AS key")
    )
    candidates = keyed.groupBy("key").agg(
        *aliased_columns(offer="max(offer)", n_rows="count(*)")
    )
    assignments = materialize(
        salted_join(keyed.drop("offer"), candidates, ["key"], ["set_id"])
        .groupBy("set_id")
        .agg(*aliased_columns(family="~max(offer).earliness"))
    )
    non_anchors = assignments.filter("family != set_id")
    anchors = sets.selectExpr(
        "set_id AS family", "size AS anchor_size", "shingles AS base"
    )
    member_counts = non_anchors.groupBy("family").agg(
        *aliased_columns(n_rows="count(*)")
    )
    with_base = salted_join(
        assignments, anchors, ["family"], ["set_id"], counts=member_counts
    )
    return (
        sets.join(with_base, "set_id")
        .selectExpr(
            "family",
            "set_id",
            "size",
            "copies",
            "anchor_size",
            "size(shingles) AS n_shared",
            "array_except(base, shingles) AS missing",
            "array_except(shingles, base) AS added",
        )
        .withColumn(
            "overlap", F.expr("IF(family = set_id, size, n_shared - size(added))")
        )
        .withColumn("joint", F.expr("size + anchor_size - overlap"))
        .drop("anchor_size")
    )


def cluster_sets(sets: DataFrame) -> DataFrame:
    """Return each set's ``family`` (its anchor's id) and its ``missing`` and ``added`` shingles.

    ``overlap`` and ``joint`` are the sizes of its intersection and union with the anchor. A set
    that finds no anchor with a Jaccard similarity of at least 0.5 becomes its own anchor.
    """
    assigned = []
    for seed in range(ANCHOR_ROUNDS):
        members = materialize(_assign_anchors(sets, seed))
        assigned.append(members.filter("2 * overlap >= joint"))
        unassigned = members.filter("2 * overlap < joint")
        sets = sets.join(unassigned, "set_id", "left_semi")
        max_unassigned = (
            unassigned.groupBy("family").count().agg(F.max("count")).first()[0] or 0
        )
        if max_unassigned < MIN_UNASSIGNED_PER_ROUND:
            break
        sets = materialize(sets)
    empty = F.array().cast("array<long>")
    singleton_cols = {
        "family": F.col("set_id"),
        "overlap": F.col("size"),
        "joint": F.col("size"),
    }
    assigned.append(
        unassigned.withColumns({**singleton_cols, "missing": empty, "added": empty})
    )
    return reduce(DataFrame.unionByName, assigned)


class _Page(NamedTuple):
    """A page of one cluster's members, with their deltas from ``base`` in sparse (COO) format.

    Entry n means that ``member[n]`` adds (``sign[n]`` is +1) or lacks (-1) ``shingle[n]``.
    """

    base: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    member: np.ndarray
    shingle: np.ndarray
    sign: np.ndarray

    @classmethod
    def of(cls, page: pa.StructScalar) -> _Page:
        members = page["members"].values
        added = members.field("added")
        missing = members.field("missing")
        member_indices = [
            np.repeat(np.arange(len(members)), lists.value_lengths())
            for lists in (added, missing)
        ]
        return cls(
            page["base"].values.to_numpy(),
            *(members.field(name).to_numpy() for name in ("set_id", "size", "copies")),
            np.concatenate(member_indices),
            np.concatenate([added.flatten().to_numpy(), missing.flatten().to_numpy()]),
            np.repeat([1, -1], [len(indices) for indices in member_indices]),
        )

    def change_in_overlap(self, other_base: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_base`` minus its anchor's overlap with it."""
        deltas = self.sign * np.isin(self.shingle, other_base)
        return np.bincount(self.member, deltas, len(self.ids))

    def differences(self, shingles: np.ndarray) -> np.ndarray:
        """Return the members' deltas for the given sorted shingles as a dense matrix."""
        matrix = np.zeros((len(self.ids), len(shingles)), dtype=np.float32)
        column = np.minimum(np.searchsorted(shingles, self.shingle), len(shingles) - 1)
        found = shingles[column] == self.shingle
        matrix[self.member[found], column[found]] = self.sign[found]
        return matrix


def _compute_overlaps(left: _Page, right: _Page) -> np.ndarray:
    """Compute the pairwise intersection sizes between the members of two pages."""
    anchor_overlap = len(np.intersect1d(left.base, right.base, assume_unique=True))
    deltas = left.change_in_overlap(right.base)[:, None] + right.change_in_overlap(
        left.base
    )
    overlaps = deltas + float(anchor_overlap)
    common_shingles = np.intersect1d(left.shingle, right.shingle)
    for start in range(0, len(common_shingles), _COLUMNS_PER_PRODUCT):
        shingles = common_shingles[start : start + _COLUMNS_PER_PRODUCT]
        overlaps += left.differences(shingles) @ right.differences(shingles).T
    return overlaps


def _summarize_tile(left: _Page, right: _Page, percent: int) -> dict[str, np.ndarray]:
    """Return the link count and minimum reachable id for each linked member of two pages."""
    threshold = percent * (left.sizes[:, None] + right.sizes)
    linked = ((100 + percent) * _compute_overlaps(left, right) >= threshold) & (
        left.ids[:, None] != right.ids
    )
    sentinel = np.iinfo(np.int64).max
    left_min = left.ids
    right_min = right.ids
    previous = None
    while previous is None or (left_min != previous).any():
        previous = left_min
        right_min = np.minimum(
            right_min, np.where(linked, previous[:, None], sentinel).min(axis=0)
        )
        left_min = np.minimum(
            previous, np.where(linked, right_min, sentinel).min(axis=1)
        )
    sides = [(left.ids, left_min, linked @ right.copies)]
    if left.ids[0] not in right.ids:
        sides.append((right.ids, right_min, left.copies @ linked))
    ids, min_ids, links = (
        np.concatenate(column) for column in zip(*sides, strict=True)
    )
    return {
        "set_id": ids[links > 0],
        "reaches": min_ids[links > 0],
        "links": links[links > 0],
    }


def _plan_tiles(groups: DataFrame, cluster_pairs: DataFrame) -> DataFrame:
    """Return the page pairs (``name``, ``other_name``) that may contain an undiscovered link."""
    self_pairs = groups.filter("NOT kind.is_core").select("family", "family").distinct()
    groups = groups.select("family", "kind", "n_pages")
    same_cluster = "family = other_family"
    return (
        cluster_pairs.union(self_pairs)
        .join(groups, "family")
        .join(groups.toDF("other_family", "other_kind", "other_pages"), "other_family")
        .filter("kind.can_lead OR other_kind.can_lead")
        .filter(f"NOT {same_cluster} OR (kind <= other_kind AND NOT kind.is_core)")
        .selectExpr("*", "explode(sequence(0, n_pages - 1)) AS page_no")
        .hint("rebalance")
        .selectExpr("*", "explode(sequence(0, other_pages - 1)) AS other_no")
        .filter(f"NOT ({same_cluster} AND kind = other_kind AND page_no > other_no)")
        .selectExpr(
            "struct(family, kind, page_no) AS name",
            "struct(other_family AS family, other_kind AS kind, other_no AS page_no) AS other_name",
        )
    )


def _build_pages(
    sets: DataFrame, members: DataFrame, groups: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Build each ``page`` that the tiles use, with its ``name`` and reference count ``n_rows``."""
    page_refs = tiles.selectExpr("explode(array(name, other_name)) AS name")
    ref_counts = page_refs.groupBy("name").agg(*aliased_columns(n_rows="count(*)"))
    anchors = sets.select("set_id", F.col("shingles").alias("base"))
    page_key = (
        "struct(family, kind, INT(pmod(hash(set_id), n_pages)) AS page_no) AS name"
    )
    return (
        salted_join(members, groups, ["family", "kind"], ["set_id"])
        .groupBy(F.expr(page_key))
        .agg(
            *aliased_columns(
                members="collect_list(struct(set_id, size, copies, added, missing))"
            )
        )
        .join(ref_counts.join(anchors, F.expr("name.family = set_id")), "name")
        .selectExpr("name", "struct(base, members) AS page", "n_rows")
    )


def compare_clusters(
    sets: DataFrame, members: DataFrame, cluster_pairs: DataFrame, percent: int
) -> DataFrame:
    """Find all links within clusters and between the given pairs, except those within one core.

    ``members`` is the output of :func:`cluster_sets` plus an ``is_core`` flag. Clusters are split
    into pages, and a task compares one pair of pages (a tile) at a time. Links are aggregated
    rather than listed: each row gives a ``set_id``, its number of additional ``links`` to
    documents, and the id of a set that it ``reaches`` through them.
    """

    @releases_memory
    def compare_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                map(_Page.of, batch["page"]), map(_Page.of, batch["other"]), strict=True
            )
            results = [_summarize_tile(left, right, percent) for left, right in pairs]
            yield pa.record_batch(
                {col: np.concatenate([r[col] for r in results]) for col in results[0]}
            )

    # In any linked pair, at least one set must share enough shingles to match a set of equal size.
    can_lead = f"{100 + percent}L * n_shared >= {2 * percent} * size"
    members = members.withColumn(
        "kind", F.expr(f"struct(is_core, {can_lead} AS can_lead)")
    )
    page_estimates = f"count(*) / {PAGE_MEMBERS}, sum(size(added) + size(missing)) / {DIFFERENCES_PER_PAGE}"
    size_aggs = aliased_columns(
        n_rows="count(*)", n_pages=f"INT(ceil(greatest({page_estimates})))"
    )
    groups = materialize(members.groupBy("family", "kind").agg(*size_aggs))
    tiles = materialize(_plan_tiles(groups, cluster_pairs))
    pages = materialize(_build_pages(sets, members, groups, tiles))
    with_left_page = salted_join(tiles, pages, ["name"], ["other_name"]).drop("n_rows")
    other_pages = pages.toDF("other_name", "other", "n_rows")
    return (
        salted_join(with_left_page, other_pages, ["other_name"], ["name"])
        .select("page", "other")
        .mapInArrow(compare_pages, "set_id long, reaches long, links long")
        .groupBy("set_id", "reaches")
        .agg(*aliased_columns(links="sum(links)"))
    )
