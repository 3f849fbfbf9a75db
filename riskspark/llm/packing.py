"""Pack document pieces into training sequences with little padding and no unnecessary truncation.

Each partition packs its own pieces using best-fit decreasing (Ding et al., "Fewer Truncations Improve
Language Modeling"). Nearly full bins are finalized, and their token ids are never shuffled. Underfull
bins become items themselves and are hash-partitioned into groups and repacked recursively until one
group remains. Repacking uses only lengths; the bin assignments are joined back to the pieces at the end.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.joins import unique_column_name
from riskspark.sources.workspace import (
    ScratchTable,
    materialize,
    materialize_with_cleanup,
)

# Number of groups whose underfull bins are merged into one group at the next level.
FAN_IN = 8


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in, opening a new bin if needed.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: defaultdict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        fit_idx = bisect.bisect_left(free_sizes, length)
        if fit_idx == len(free_sizes):
            bin_id, free_size = item_idx, capacity
        else:
            free_size = free_sizes[fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            bisect.insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return np.array(bins), np.array(offsets)


def _pack_locally(
    item_col: str, capacity: int, fill_threshold: float, group_items: int
) -> Column:
    """Pack each Arrow batch, returning a struct of ``bin``, ``offset`` and ``residue`` per row.

    ``residue`` is the total length of an underfull bin and is null otherwise. The result depends on
    batch boundaries, so the column must be materialized before use.
    """

    @F.arrow_udf("bin long, offset long, residue long")
    def pack_batch(item_ids: pa.Array, item_lengths: pa.Array) -> pa.Array:
        ids = item_ids.to_numpy()
        lengths = item_lengths.fill_null(-1).to_numpy()
        is_invalid = (lengths < 0) | (lengths > capacity)
        valid_indices = np.flatnonzero(~is_invalid)
        bins = np.arange(len(ids))
        offsets = np.zeros(len(ids), dtype=np.int64)
        for start in range(0, len(valid_indices), group_items):
            group = valid_indices[start : start + group_items]
            group = group[np.argsort(-lengths[group], kind="stable")]
            group_bins, offsets[group] = pack_best_fit(
                lengths[group].tolist(), capacity
            )
            bins[group] = group[group_bins]
        bin_sizes = np.bincount(bins, lengths, len(ids)).astype(np.int64)[bins]
        residue = pa.array(bin_sizes, mask=bin_sizes >= fill_threshold * capacity)
        return pa.StructArray.from_arrays(
            [ids[bins], offsets, residue],
            ["bin", "offset", "residue"],
            mask=pa.array(is_invalid),
        )

    return pack_batch.asNondeterministic()(item_col, F.col("length").cast("long"))


def _place(
    items: DataFrame,
    n_groups: int,
    capacity: int,
    fill_threshold: float,
    group_items: int,
) -> DataFrame:
    """Recursively assign each ``item`` a ``bin`` and ``offset``; a bin uses one of its items' ids."""
    max_promoted = max(1, group_items // FAN_IN)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_sizes = np.bincount(bins, lengths, len(ids)).astype(np.int64)
        underfull = np.flatnonzero(
            (bins == np.arange(len(ids))) & (bin_sizes < fill_threshold * capacity)
        )
        # No two bins in a group can be merged, so only the emptiest are worth promoting to the next
        # level. Finalizing the rest here keeps the group size from growing between levels.
        is_promoted = np.zeros(len(ids), dtype=bool)
        is_promoted[
            underfull[np.argsort(bin_sizes[underfull], kind="stable")[:max_promoted]]
        ] = True
        residue = pa.array(bin_sizes, mask=~is_promoted)
        return pa.table(
            {"item": ids, "bin": ids[bins], "offset": offsets, "residue": residue}
        )

    bucketed = items.withColumn("draw", F.xxhash64("item")).withColumn(
        "part", F.pmod("draw", n_groups)
    )
    schema = "item long, bin long, offset long, residue long"
    packed = bucketed.groupBy("part").applyInArrow(pack_group, schema)
    if n_groups == 1:
        return packed.drop("residue")
    packed = materialize(packed)
    promoted_bins = packed.filter("residue IS NOT NULL").selectExpr(
        "item", "residue AS length"
    )
    next_level = _place(
        promoted_bins,
        math.ceil(n_groups / FAN_IN),
        capacity,
        fill_threshold,
        group_items,
    )
    reassignments = next_level.selectExpr(
        "item AS bin", "bin AS merged", "offset AS shift"
    )
    return packed.join(reassignments, "bin", "left").selectExpr(
        "item", "coalesce(merged, bin) AS bin", "offset + coalesce(shift, 0) AS offset"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.98,
    group_items: int = 20_000,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` to each.

    The pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Every row is assigned exactly once, including duplicates. Rows whose length is null, negative or
    above the capacity get nulls. A task packs at most about ``group_items`` pieces at a time.
    Adjacent rows are packed together and input order breaks ties, so call :func:`shuffle_rows` first
    if the input is sorted by length. Sequence ids are arbitrary, and the packing is deterministic
    for the same input splits.

    Empty input produces empty output. Other columns pass through unless their names collide with an
    output column.
    """
    if capacity < 1 or group_items < 1:
        raise ValueError("capacity and group_items must be at least 1")
    item_col, assignment_col, reassignment_col = (
        unique_column_name(pieces, name) for name in ("_item", "_place", "_move")
    )
    with_ids = pieces.withColumn(item_col, F.monotonically_increasing_id())
    locally_packed = with_ids.withColumn(
        assignment_col, _pack_locally(item_col, capacity, fill_threshold, group_items)
    )
    # Materialize the assignments before use so that task retries see the same values.
    materialized = ScratchTable(locally_packed, "zstd").rows
    local_bin, offset, residue = (
        F.col(assignment_col)[name] for name in ("bin", "offset", "residue")
    )
    finalized = materialized.filter(residue.isNull())
    pending = materialized.filter(residue.isNotNull())

    underfull_bins = (
        pending.filter(local_bin == F.col(item_col))
        .select(local_bin, residue)
        .toDF("item", "length")
    )
    n_groups = max(1, math.ceil(underfull_bins.count() / group_items))
    reassignments = materialize_with_cleanup(
        lambda: _place(underfull_bins, n_groups, capacity, fill_threshold, group_items)
    )
    reassignments = reassignments.select(
        F.struct("item", "bin", "offset").alias(reassignment_col)
    ).hint("shuffle_hash")
    repacked = pending.join(
        reassignments, local_bin == F.col(reassignment_col)["item"]
    ).withColumns(
        {
            "sequence_id": F.col(reassignment_col)["bin"],
            "offset": offset + F.col(reassignment_col)["offset"],
        }
    )
    unchanged = finalized.withColumns({"sequence_id": local_bin, "offset": offset})
    return unchanged.unionByName(repacked.drop(reassignment_col)).drop(
        item_col, assignment_col
    )


def shuffle_rows(df: DataFrame) -> DataFrame:
    """Randomize row order, spreading out duplicates, so any contiguous range is an unbiased sample."""
    shuffle_key = unique_column_name(df, "_draw")
    # Materialize the shuffle keys so that task retries send each row to the same partition.
    keyed_df = materialize(
        df.withColumn(shuffle_key, F.xxhash64(F.monotonically_increasing_id()))
    )
    return (
        keyed_df.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .drop(shuffle_key)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``ids``, ``length`` and ``segments``.

    ``segments`` lists each piece's offset, length, document id and piece number, for attention masks.
    """
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.expr(
                "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
            ),
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids)) AS ids",
            "length",
            "transform(parts, p -> struct(p.offset, p.length, p.doc_id, p.piece)) AS segments",
        )
    )
