"""A regression tree over binned features, with histogram-based splits and best-first growth.

Sums are triples of gradient, Hessian (``CURVATURE``) and row count.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from riskspark.learning.binning import MISSING_BIN
from riskspark.learning.settings import Settings

GRADIENT, CURVATURE, COUNT = range(3)

# Categories are sorted by gradient / (Hessian + smoothing), and need this many rows to go left.
CATEGORY_SMOOTHING = 10
# Smaller gains are treated as rounding noise.
MIN_GAIN = 1e-9
# Keeps leaf values finite when both the Hessian and the L2 penalty are zero.
MIN_HESSIAN = 1e-6


class Tree(NamedTuple):
    """A flat tree: node ``n`` splits on ``input_no[n]`` into ``left[n]`` and ``left[n] + 1``.

    ``turns`` is a bitmap with one bit per bin of each split, starting at bit ``first_turn[n]``; set
    bits go right. A leaf is its own left child and uses bit 0, which is never set, for all bins.
    """

    input_no: np.ndarray
    left: np.ndarray
    first_turn: np.ndarray
    turns: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    def goes_left(self, node_id: int, n_bins: int) -> np.ndarray:
        """Return a mask over the ``n_bins`` bins of a split's feature, true for those going left."""
        byte, bit = divmod(int(self.first_turn[node_id]), 8)
        return np.unpackbits(self.turns[byte:], count=bit + n_bins)[bit:] == 0

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index of each given row; ``bins`` has shape (rows, features)."""
        goes_right = np.unpackbits(self.turns)
        is_split = self.first_turn > 0
        node = np.zeros(len(rows), dtype=int)
        row_start = rows * bins.shape[1]
        for _ in range(self.depth):
            bin_idx = bins.take(row_start + self.input_no.take(node)) * is_split.take(
                node
            )
            node = self.left.take(node) + goes_right.take(
                self.first_turn.take(node) + bin_idx
            )
        return node


def leaf_value(sums: np.ndarray, l2: float) -> np.ndarray:
    """Compute the L2-regularized Newton step for log-loss."""
    return -sums[GRADIENT] / np.maximum(sums[CURVATURE] + l2, MIN_HESSIAN)


def _leaf_gain(sums: np.ndarray, l2: float) -> np.ndarray:
    return -sums[GRADIENT] * leaf_value(sums, l2)


def find_best_split(
    histogram: np.ndarray, categorical: np.ndarray, settings: Settings
) -> np.ndarray:
    """Find a node's best split from its sums by feature and bin.

    Numeric features are split at a threshold, trying missing values on both sides. Categories are
    sorted by risk and split the same way. Returns one flat array of the gain, the feature index,
    the node's sums, the left child's sums and a mask of the bins that go left.
    """
    _, n_features, n_bins = histogram.shape
    total = histogram[:, 0].sum(axis=1)
    bin_order = np.tile(np.arange(1, n_bins), (n_features, 1))
    sorted_sums = histogram[:, :, 1:].copy()
    if categorical.any():
        sums = sorted_sums[:, categorical]
        is_frequent = sums[COUNT] >= min(CATEGORY_SMOOTHING, settings.min_leaf_rows)
        risk = np.where(
            is_frequent, sums[GRADIENT] / (sums[CURVATURE] + CATEGORY_SMOOTHING), np.inf
        )
        risk_order = risk.argsort(axis=1, kind="stable")
        bin_order[categorical] = risk_order + 1
        sorted_sums[:, categorical] = np.take_along_axis(
            sums * is_frequent, risk_order[None], axis=2
        )

    missing = histogram[:, :, MISSING_BIN, None] * ~categorical[:, None]
    cumulative = sorted_sums.cumsum(axis=2)
    left = np.stack([cumulative, cumulative + missing], axis=1)
    right = total[:, None, None, None] - left
    is_valid = np.minimum(left[COUNT], right[COUNT]) >= settings.min_leaf_rows
    scores = np.where(
        is_valid,
        _leaf_gain(left, settings.l2) + _leaf_gain(right, settings.l2),
        -np.inf,
    )
    best = missing_left, feature_idx, threshold_idx = np.unravel_index(
        scores.argmax(), scores.shape
    )

    goes_left = np.zeros(n_bins)
    goes_left[bin_order[feature_idx, : threshold_idx + 1]] = 1
    # If the node saw no missing values in training, they default to the larger child.
    missing_unseen = not categorical[feature_idx] and not missing[COUNT, feature_idx, 0]
    goes_left[MISSING_BIN] = (
        left[COUNT][best] > right[COUNT][best] if missing_unseen else missing_left
    )
    gain = scores[best] - _leaf_gain(total, settings.l2)
    return np.concatenate([[gain, feature_idx], total, left[:, *best], goes_left])


class Split(NamedTuple):
    """A node's best split, with the node and left-child sums and a bitmap of bins that go left."""

    gain: float
    position: int
    sums: list[float]
    left_sums: list[float]
    goes_left: bytes


class SplitSearch(NamedTuple):
    """The tree metadata that a task needs to find a split from a histogram."""

    offsets: np.ndarray
    is_categorical: np.ndarray
    equally_wide: list[tuple[int, int]]
    settings: Settings

    def best(self, histogram: np.ndarray) -> Split:
        """Return the best split across all features, choosing the first on ties."""
        splits = {}
        for start, end in self.equally_wide:
            sums = histogram[:, self.offsets[start] : self.offsets[end]].reshape(
                3, end - start, -1
            )
            splits[start] = find_best_split(
                sums, self.is_categorical[start:end], self.settings
            )
        start = max(splits, key=lambda start: splits[start][0])
        (gain, feature_idx), total, left, goes_left = np.split(splits[start], [2, 5, 8])
        bitmap = np.packbits(goes_left > 0).tobytes()
        return Split(
            float(gain), start + int(feature_idx), total.tolist(), left.tolist(), bitmap
        )


@dataclass(eq=False)
class _Node:
    depth: int = 0
    sums: np.ndarray = field(default_factory=lambda: np.zeros(3))
    examined: bool = False
    gain: float = 0.0
    position: int = 0
    goes_left: np.ndarray | None = None
    children: tuple[_Node, ...] = ()


class GrowingTree:
    """A tree that grows best-first (highest gain next) but evaluates a whole level at a time.

    ``shape`` is the best-first tree over the splits found so far, with features indexed by their
    position in ``inputs``. ``open_leaves`` are its unevaluated leaves. Once none remain, the tree
    is identical to one grown by evaluating a single leaf at a time.

    A histogram has three rows, in which the bins of feature ``n`` start at ``offsets[n]``.
    """

    def __init__(
        self,
        inputs: np.ndarray,
        bin_counts: np.ndarray,
        is_categorical: np.ndarray,
        settings: Settings,
    ) -> None:
        """Start a tree on ``inputs``, which index into ``bin_counts`` and ``is_categorical``."""
        self.inputs = inputs[np.argsort(bin_counts[inputs], kind="stable")]
        self.settings = settings
        self.offsets = np.concatenate([[0], np.cumsum(bin_counts[self.inputs])])
        group_starts = np.unique(bin_counts[self.inputs], return_index=True)[1].tolist()
        group_ranges = list(
            zip(group_starts, [*group_starts[1:], len(inputs)], strict=True)
        )
        self.search = SplitSearch(
            self.offsets, is_categorical[self.inputs], group_ranges, settings
        )
        self._nodes = [_Node()]
        self._last_level: dict[_Node, np.ndarray] = {}
        self._choose()

    @property
    def tree(self) -> Tree:
        """The current tree, with feature indices mapped back to the full feature set."""
        return self.shape._replace(input_no=self.inputs[self.shape.input_no])

    def open_rows(self, max_root_rows: int) -> float:
        """Count the rows in open leaves, or return ``max_root_rows`` if the root is unevaluated."""
        if not self._nodes[0].examined:
            return max_root_rows
        return sum(self._nodes[leaf].sums[COUNT] for leaf in self.open_leaves)

    def leaves_to_fill(self) -> list[int]:
        """Return the leaves whose histograms are needed to evaluate all open leaves.

        If the parent's histogram is cached, histogram subtraction needs only the smaller sibling.
        """
        required = set(self.open_leaves)
        for smaller, larger, _ in self._siblings():
            if larger in required:
                required = required - {larger} | {smaller}
        return sorted(required)

    def examine(self, histograms: dict[int, np.ndarray]) -> None:
        """Find the best splits for the leaves in ``histograms`` and for their siblings."""
        for smaller, larger, parent_histogram in self._siblings():
            if smaller in histograms:
                histograms = histograms | {
                    larger: parent_histogram - histograms[smaller]
                }
        self._last_level = {}
        for leaf in set(self.open_leaves) & set(histograms):
            node = self._nodes[leaf]
            self._split(node, self.search.best(histograms[leaf]))
            if not all(child.examined for child in node.children):
                self._last_level[node] = histograms[leaf]
        self._choose()

    def accept(self, splits: dict[int, Split]) -> None:
        """Apply splits for open leaves that were computed elsewhere with ``search``."""
        for leaf, split in splits.items():
            self._split(self._nodes[leaf], split)
        self._choose()

    def _siblings(self) -> Iterator[tuple[int, int, np.ndarray]]:
        for node_id, (node, left) in enumerate(
            zip(self._nodes, self.shape.left, strict=True)
        ):
            if left != node_id and node in self._last_level:
                left_is_larger = (
                    node.children[0].sums[COUNT] > node.children[1].sums[COUNT]
                )
                smaller = int(left + left_is_larger)
                larger = int(left + 1 - left_is_larger)
                yield smaller, larger, self._last_level[node]

    def _split(self, node: _Node, split: Split) -> None:
        node.sums, node.examined = np.array(split.sums), True
        if split.gain > MIN_GAIN:
            node.gain, node.position, left = (
                split.gain,
                split.position,
                np.array(split.left_sums),
            )
            n_bins = self.offsets[split.position + 1] - self.offsets[split.position]
            node.goes_left = (
                np.unpackbits(np.frombuffer(split.goes_left, np.uint8))[:n_bins] > 0
            )
            node.children = tuple(
                _Node(node.depth + 1, s) for s in (left, node.sums - left)
            )
        for child in node.children:
            too_small = child.sums[COUNT] < 2 * self.settings.min_leaf_rows
            child.examined = too_small or child.depth == self.settings.max_depth

    def _choose(self) -> None:
        nodes, first_child = self._nodes[:1], {}
        heap = [(-nodes[0].gain, 0)]
        while heap and len(first_child) + 1 < self.settings.max_leaves:
            _, node_id = heapq.heappop(heap)
            if children := nodes[node_id].children:
                first_child[node_id] = len(nodes)
                for child in children:
                    heapq.heappush(heap, (-child.gain, len(nodes)))
                    nodes.append(child)

        left = np.arange(len(nodes))
        gain = np.zeros(len(nodes))
        feature_idx, bit_offsets = np.zeros((2, len(nodes)), dtype=np.int64)
        right_masks, n_bits = [np.zeros(1, dtype=bool)], 1
        for node_id, child_id in first_child.items():
            node = nodes[node_id]
            left[node_id], gain[node_id], feature_idx[node_id] = (
                child_id,
                node.gain,
                node.position,
            )
            bit_offsets[node_id], n_bits = n_bits, n_bits + len(node.goes_left)
            right_masks.append(~node.goes_left)
        self._nodes = nodes
        self.open_leaves = [
            node_id for node_id, node in enumerate(nodes) if not node.examined
        ]
        self.shape = Tree(
            feature_idx,
            left,
            bit_offsets,
            np.packbits(np.concatenate(right_masks)),
            leaf_value(np.array([node.sums for node in nodes]).T, self.settings.l2),
            gain,
            max(node.depth for node in nodes),
        )
