"""Passes over the training rows that compute gradients, margins and predictions.

Gradients and margins are rounded to a fixed-point grid on which addition is exact, so a model does
not depend on partitioning, task order, retries or when its margins are materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    StructType,
)

from riskspark.functions.arrays import as_byte_matrix, as_lists, as_matrix
from riskspark.functions.sql import array_of
from riskspark.learning.tree import Tree

# Sums of gradients on this grid are exact in a double for up to 2**33 rows.
GRADIENT_GRID = 2.0**-20
MARGIN_GRID = 2.0**-44

_MAX_CACHED_TRAVERSALS = 64

BLOCKS_SCHEMA = (
    StructType()
    .add("tree_no", IntegerType())
    .add("bins", BinaryType())
    .add("derivatives", BinaryType())
)


def round_to_grid(values: np.ndarray, grid: float) -> np.ndarray:
    """Round to the nearest multiple of ``grid``."""
    return np.rint(values / grid) * grid


class Batch:
    """A batch of training rows with its columns exposed as NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch, bin_dtype: np.dtype) -> None:
        self.arrow = batch
        self.target = batch["target"].to_numpy()
        self.seat = batch["seat"].to_numpy()
        self.bins = as_byte_matrix(batch["bins"], len(batch["bins"][0].as_py())).view(
            bin_dtype
        )
        self.margins = as_matrix(batch["margins"], len(batch["margins"][0]))


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], bin_dtype: np.dtype
) -> Iterator[Batch]:
    return (Batch(batch, bin_dtype) for batch in batches if batch.num_rows)


class GradientBlock(NamedTuple):
    """The binned features, gradients and hessians for a block of one tree's training rows."""

    tree_no: int
    bins: np.ndarray
    derivatives: np.ndarray

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch], bin_dtype: np.dtype
    ) -> Iterator[GradientBlock]:
        """Deserialize blocks from Arrow batches that follow ``BLOCKS_SCHEMA``."""
        for batch in batches:
            for tree_no, bin_bytes, derivative_bytes in zip(
                *batch.to_pydict().values(), strict=True
            ):
                derivatives = np.frombuffer(derivative_bytes, np.float32).reshape(2, -1)
                bins = np.frombuffer(bin_bytes, bin_dtype).reshape(
                    derivatives.shape[1], -1
                )
                yield cls(tree_no, bins, derivatives)

    def written(self) -> Iterator[pa.RecordBatch]:
        """Serialize the block as one row, unless it is empty. Grid values are exact in float32."""
        if len(self.bins):
            payload = [
                [self.bins.tobytes()],
                [self.derivatives.astype(np.float32).tobytes()],
            ]
            yield pa.record_batch(
                [pa.array([self.tree_no], pa.int32()), *payload], BLOCKS_SCHEMA.names
            )


class MarginSpec(NamedTuple):
    """A margin defined as the sum of ``start``, any stored ``column`` and the ``pending`` trees."""

    start: float
    column: int | None
    pending: tuple[Tree, ...]

    def from_trees(
        self, batch: Batch, rows: np.ndarray, leaf_cache: dict | None = None
    ) -> np.ndarray:
        """Return the margins of the given rows, excluding the base margin ``start``.

        ``leaf_cache`` reuses tree traversals across margins computed for the same rows.
        """
        margins = (
            np.zeros(len(rows))
            if self.column is None
            else batch.margins[rows, self.column]
        )
        for tree in self.pending:
            if (leaves := (leaf_cache or {}).get(id(tree.turns))) is None:
                leaves = tree.leaves(batch.bins, rows)
            if leaf_cache is not None and len(leaf_cache) < _MAX_CACHED_TRAVERSALS:
                leaf_cache[id(tree.turns)] = leaves
            margins += tree.value.take(leaves)
        return margins

    def probability(
        self, batch: Batch, rows: np.ndarray, leaf_cache: dict | None = None
    ) -> np.ndarray:
        """Return the probability of default for the given rows."""
        return 1 / (
            1 + np.exp(-(self.start + self.from_trees(batch, rows, leaf_cache)))
        )


class TreeSampleSpec(NamedTuple):
    """One tree's training sample: the features in ``inputs`` for in-bag rows outside ``fold``."""

    margin: MarginSpec
    folds: int
    fold: int
    bag: str
    inputs: np.ndarray

    def block(self, tree_no: int, batch: Batch, in_bag: np.ndarray) -> GradientBlock:
        """Select the sample from a batch and compute log-loss gradients and hessians at its margin."""
        rows = np.flatnonzero(in_bag & (batch.seat % self.folds != self.fold))
        p = self.margin.probability(batch, rows)
        derivatives = round_to_grid(
            np.stack([p - batch.target[rows], p * (1 - p)]), GRADIENT_GRID
        )
        return GradientBlock(
            tree_no,
            batch.bins.take(rows, axis=0).take(self.inputs, axis=1),
            derivatives,
        )


class ModelSnapshot(NamedTuple):
    """A fold model at one point in training, to score validation and optionally training rows."""

    margin: MarginSpec
    folds: int
    fold: int
    both_sides: bool = False


class TrainingRows(NamedTuple):
    """Training rows with an array column of stored ``margins``, plus the dtype of their bins."""

    rows: DataFrame
    cell_type: np.dtype

    def blocks(self, sample_specs: Sequence[TreeSampleSpec]) -> DataFrame:
        """Build gradient blocks containing only the rows and features that each tree needs."""
        bags = list(dict.fromkeys(spec.bag for spec in sample_specs))
        bin_dtype = self.cell_type

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _unpack_batches(batches, bin_dtype):
                bag_masks = as_matrix(batch.arrow["bags"], len(bags))
                for tree_no, spec in enumerate(sample_specs):
                    in_bag = bag_masks[:, bags.index(spec.bag)]
                    yield from spec.block(tree_no, batch, in_bag).written()

        bags_expr = f"{array_of(bags, 'BOOLEAN')} AS bags"
        projected_df = self.rows.selectExpr(
            "target", "seat", "bins", "margins", bags_expr
        )
        return projected_df.mapInArrow(build_blocks, BLOCKS_SCHEMA)

    def with_margins(self, margins: Sequence[MarginSpec]) -> DataFrame:
        """Add pending trees to the stored margins. ``margins`` must be given in column order."""
        bin_dtype = self.cell_type

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _unpack_batches(batches, bin_dtype):
                rows = np.arange(batch.arrow.num_rows)
                updated = as_lists(
                    np.column_stack([m.from_trees(batch, rows) for m in margins])
                )
                column_index = batch.arrow.schema.get_field_index("margins")
                yield batch.arrow.set_column(column_index, "margins", updated)

        return self.rows.mapInArrow(update_margins, self.rows.schema.toNullable())

    def predictions(self, snapshots: Sequence[ModelSnapshot]) -> DataFrame:
        """Return the key, ``target``, ``prediction`` and ``validating`` flag per row and ``stage``."""
        base_schema = self.rows.drop("seat", "bins", "margins").schema
        bin_dtype = self.cell_type
        schema = (
            StructType(list(base_schema))
            .add("stage", IntegerType())
            .add("validating", BooleanType())
        )

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _unpack_batches(batches, bin_dtype):
                leaf_caches: dict[tuple[int | None, bool], dict] = {}
                for stage_no, snapshot in enumerate(snapshots):
                    is_validation = batch.seat % snapshot.folds == snapshot.fold
                    rows = np.flatnonzero(is_validation | snapshot.both_sides)
                    leaf_cache = leaf_caches.setdefault(
                        (snapshot.margin.column, snapshot.both_sides), {}
                    )
                    yield pa.record_batch(
                        {
                            **{
                                name: batch.arrow[name].take(rows)
                                for name in base_schema.names
                            },
                            "stage": np.full(len(rows), stage_no, dtype=np.int32),
                            "validating": is_validation[rows],
                            "prediction": snapshot.margin.probability(
                                batch, rows, leaf_cache
                            ),
                        }
                    )

        return self.rows.mapInArrow(predict, schema.add("prediction", DoubleType()))
