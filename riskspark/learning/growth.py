"""Distributed tree growth, one level per pass over the data.

Each task aggregates gradients by leaf, feature and bin. These partial histograms are shuffled by
leaf, and the task that merges them also finds the leaf's best split, so the driver collects only
splits, never histograms. One pass is shared by the trees of all folds and settings being trained.
Deep in a tree, the rows in the open leaves take less memory than their histograms, so they are
shuffled to one task per tree, which finishes it locally (as in Panda et al., "PLANET"). Both
strategies produce the same tree.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructType

from riskspark.learning.passes import (
    BLOCKS_SCHEMA,
    GradientBlock,
    TreeSampleSpec,
    TrainingRows,
)
from riskspark.learning.tally import HistogramAccumulator, as_records
from riskspark.learning.training_set import TrainingSet
from riskspark.learning.tree import GrowingTree, Split, Tree
from riskspark.limits import MAX_COLLECTED_BYTES, MAX_GATHERED_ROWS, MAX_HISTOGRAM_BYTES
from riskspark.sources.workspace import cached

_BYTES_PER_BIN = 3 * 8
_HISTOGRAMS_PER_BATCH = 32
_HISTOGRAMS_SCHEMA = (
    StructType()
    .add("tree_no", IntegerType())
    .add("leaf", IntegerType())
    .add("rows", BinaryType())
    .add("filled", BinaryType())
    .add("sums", BinaryType())
)
_SPLITS_SCHEMA = (
    "tree_no long, leaf long, gain double, position long, "
    "sums array<double>, left_sums array<double>, goes_left binary"
)
_TREES_SCHEMA = StructType().add("tree_no", IntegerType()).add("tree", BinaryType())


class _HistogramRequest(NamedTuple):
    """The leaves of one tree to compute histograms for."""

    shape: Tree
    leaves: list[int]
    offsets: np.ndarray

    def blank(self) -> np.ndarray:
        return np.zeros((3, len(self.leaves), self.offsets[-1]))

    def places(self, block: GradientBlock) -> np.ndarray:
        """Return the index of each row's leaf in ``leaves``, or -1 if it was not requested."""
        leaf_index = np.full(len(self.shape.value), -1)
        leaf_index[self.leaves] = np.arange(len(self.leaves))
        return leaf_index[self.shape.leaves(block.bins, np.arange(len(block.bins)))]

    def add(self, histograms: np.ndarray, block: GradientBlock) -> None:
        leaf_index = self.places(block)
        rows = np.flatnonzero(leaf_index >= 0)
        bin_index = (
            block.bins[rows]
            + self.offsets[:-1]
            + leaf_index[rows, None] * self.offsets[-1]
        )
        weights = np.repeat(
            block.derivatives[:, rows].astype(float), bin_index.shape[1], axis=1
        )
        for total, weight in zip(
            histograms.reshape(3, -1), (*weights, 1.0), strict=True
        ):
            np.add.at(total, bin_index.ravel(), weight)

    def by_leaf(self, histograms: np.ndarray) -> dict[int, np.ndarray]:
        return dict(zip(self.leaves, histograms.transpose(1, 0, 2), strict=True))

    def records(self, block: GradientBlock) -> Iterator[tuple[int, bytes]]:
        """Yield ``(leaf, serialized rows)`` for each requested leaf with rows in the block."""
        leaf_index = self.places(block)
        order = leaf_index.argsort(kind="stable")
        records = as_records(block).take(order)
        starts = np.searchsorted(leaf_index[order], np.arange(len(self.leaves) + 1))
        for i in np.flatnonzero(np.diff(starts)):
            yield self.leaves[i], records[starts[i] : starts[i + 1]].tobytes()


def _encode_histograms(
    accumulators: dict[tuple[int, int], HistogramAccumulator],
) -> Iterator[pa.RecordBatch]:
    """Serialize the accumulators to Arrow batches, with one row per tree and leaf."""
    remaining = (
        (*key, *accumulator.written()) for key, accumulator in accumulators.items()
    )
    while batch_rows := list(islice(remaining, _HISTOGRAMS_PER_BATCH)):
        tree_numbers, leaves, *payload = map(list, zip(*batch_rows, strict=True))
        keys = [pa.array(column, pa.int32()) for column in (tree_numbers, leaves)]
        yield pa.record_batch([*keys, *payload], _HISTOGRAMS_SCHEMA.names)


def _finish_tree(partial_tree: GrowingTree, blocks: Sequence[GradientBlock]) -> Tree:
    """Finish growing a tree locally, given all rows in its open leaves."""
    tree_numbers, bins, derivatives = zip(*blocks, strict=True)
    merged = GradientBlock(
        tree_numbers[0], np.concatenate(bins), np.concatenate(derivatives, axis=1)
    )
    while partial_tree.open_leaves:
        request = _HistogramRequest(
            partial_tree.shape, partial_tree.leaves_to_fill(), partial_tree.offsets
        )
        histograms = request.blank()
        request.add(histograms, merged)
        partial_tree.examine(request.by_leaf(histograms))
    return partial_tree.tree


class TreeGrower:
    """Grows trees on one training set, within the session's memory limits."""

    def __init__(self, data: TrainingSet) -> None:
        spark = data.rows.sparkSession
        self._customers = data.customers
        self._cell_type = data.binning.cell_type
        self._cores = spark.sparkContext.defaultParallelism
        self._most_collected = MAX_COLLECTED_BYTES.of(spark)
        self._most_filled = MAX_HISTOGRAM_BYTES.of(spark)
        self._most_gathered = MAX_GATHERED_ROWS.of(spark)

    def grow(
        self,
        rows: TrainingRows,
        trees: Sequence[GrowingTree],
        sample_specs: Sequence[TreeSampleSpec],
    ) -> list[Tree]:
        """Grow each tree on its sample, in batches sized to the histogram memory limit."""
        root_rows = max(
            math.ceil(self._customers * (1 - 1 / spec.folds)) for spec in sample_specs
        )
        if all(self._is_small(tree, root_rows) for tree in trees):
            return self._grow_together(rows.blocks(sample_specs), trees, root_rows)
        batch_size = max(
            1, min(self._room(tree) // tree.settings.max_leaves for tree in trees)
        )
        grown_trees = []
        for start in range(0, len(trees), batch_size):
            with cached(
                rows.blocks(sample_specs[start : start + batch_size])
            ) as blocks_df:
                grown_trees += self._grow_together(
                    blocks_df, trees[start : start + batch_size], root_rows
                )
        return grown_trees

    def _room(self, tree: GrowingTree) -> int:
        """Return how many of the tree's histograms a task may hold in memory."""
        return max(1, self._most_filled // (tree.offsets[-1] * _BYTES_PER_BIN))

    def _is_small(self, tree: GrowingTree, root_rows: int) -> bool:
        histograms_fit = self._room(tree) >= tree.settings.max_leaves
        return histograms_fit and tree.open_rows(root_rows) <= self._most_gathered

    def _grow_together(
        self, blocks_df: DataFrame, trees: Sequence[GrowingTree], root_rows: int
    ) -> list[Tree]:
        while requests := {
            tree_no: _HistogramRequest(
                tree.shape, tree.open_leaves[: self._room(tree)], tree.offsets
            )
            for tree_no, tree in enumerate(trees)
            if tree.open_leaves and not self._is_small(tree, root_rows)
        }:
            splits = self._add_up(blocks_df, trees, requests)
            for tree_no, request in requests.items():
                tree, leaf_splits = trees[tree_no], splits[tree_no]
                for leaf in set(request.leaves) - set(leaf_splits):
                    leaf_splits[leaf] = tree.search.best(
                        np.zeros((3, tree.offsets[-1]))
                    )
                tree.accept(leaf_splits)
        unfinished = {
            tree_no: tree for tree_no, tree in enumerate(trees) if tree.open_leaves
        }
        finished = (
            self._finish_in_tasks(blocks_df, unfinished, len(trees))
            if unfinished
            else {}
        )
        return [finished.get(tree_no, tree.tree) for tree_no, tree in enumerate(trees)]

    def _add_up(
        self,
        blocks_df: DataFrame,
        trees: Sequence[GrowingTree],
        requests: dict[int, _HistogramRequest],
    ) -> dict[int, dict[int, Split]]:
        """Aggregate the requested histograms in a shuffle and return the best split per tree and leaf.

        Leaves with no rows are omitted.
        """
        bin_dtype = self._cell_type
        split_finders = {n: trees[n].search for n in requests}
        max_leaf_bytes = self._most_collected // sum(
            len(r.leaves) for r in requests.values()
        )

        def get_accumulator(
            accumulators: dict[tuple[int, int], HistogramAccumulator],
            tree_no: int,
            leaf: int,
        ) -> HistogramAccumulator:
            if (tree_no, leaf) not in accumulators:
                accumulators[tree_no, leaf] = HistogramAccumulator(
                    split_finders[tree_no].offsets, bin_dtype, max_leaf_bytes
                )
            return accumulators[tree_no, leaf]

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            accumulators = {}
            for block in GradientBlock.read(batches, bin_dtype):
                if block.tree_no in requests:
                    for leaf, records in requests[block.tree_no].records(block):
                        get_accumulator(accumulators, block.tree_no, leaf).add(records)
            yield from _encode_histograms(accumulators)

        def find_best_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            accumulators = {}
            for batch in batches:
                for row in range(batch.num_rows):
                    tree_no, leaf, *payload = (
                        column[row].as_py() for column in batch.columns
                    )
                    get_accumulator(accumulators, tree_no, leaf).add(*payload)
            if best_splits := [
                {
                    "tree_no": n,
                    "leaf": leaf,
                    **split_finders[n].best(accumulator.histogram())._asdict(),
                }
                for (n, leaf), accumulator in accumulators.items()
            ]:
                yield pa.RecordBatch.from_pylist(best_splits)

        histograms_df = blocks_df.mapInArrow(
            build_histograms, _HISTOGRAMS_SCHEMA
        ).repartition("tree_no", "leaf")
        splits = {tree_no: {} for tree_no in requests}
        for tree_no, leaf, *split in histograms_df.mapInArrow(
            find_best_splits, _SPLITS_SCHEMA
        ).collect():
            splits[tree_no][leaf] = Split(*split)
        return splits

    def _finish_in_tasks(
        self, blocks_df: DataFrame, trees: dict[int, GrowingTree], total_trees: int
    ) -> dict[int, Tree]:
        """Shuffle the few rows in each tree's open leaves to a single task that finishes the tree."""
        bin_dtype = self._cell_type
        requests = {
            n: _HistogramRequest(t.shape, t.open_leaves, t.offsets)
            for n, t in trees.items()
        }

        def filter_open_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in GradientBlock.read(batches, bin_dtype):
                if block.tree_no in requests:
                    in_open_leaf = requests[block.tree_no].places(block) >= 0
                    bins = block.bins[in_open_leaf]
                    derivatives = block.derivatives[:, in_open_leaf]
                    yield from GradientBlock(block.tree_no, bins, derivatives).written()

        def finish_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks_by_tree = defaultdict(list)
            for block in GradientBlock.read(batches, bin_dtype):
                blocks_by_tree[block.tree_no].append(block)
            for tree_no, tree_blocks in blocks_by_tree.items():
                payload = pickle.dumps(
                    tuple(_finish_tree(trees.pop(tree_no), tree_blocks))
                )
                yield pa.record_batch(
                    [pa.array([tree_no], pa.int32()), [payload]], _TREES_SCHEMA.names
                )

        if len(trees) < total_trees or any(
            tree.open_leaves != [0] for tree in trees.values()
        ):
            blocks_df = blocks_df.mapInArrow(filter_open_rows, BLOCKS_SCHEMA)
        partitioned_df = blocks_df.repartitionById(
            min(total_trees, self._cores), "tree_no"
        )
        tree_rows = partitioned_df.mapInArrow(finish_trees, _TREES_SCHEMA).collect()
        return {tree_no: Tree(*pickle.loads(payload)) for tree_no, payload in tree_rows}
