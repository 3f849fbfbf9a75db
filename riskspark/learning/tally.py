"""Accumulate and serialize partial leaf histograms for the shuffle to the split-finding task."""

from __future__ import annotations

import numpy as np

from riskspark.learning.passes import GRADIENT_GRID, GradientBlock
from riskspark.learning.tree import COUNT

# Approximate size of one histogram bin in a compressed shuffle, including empty bins.
_SHUFFLED_BYTES_PER_BIN = 4
# Gradient sums, Hessian sums and row counts are integer multiples of these steps.
_QUANTIZATION_STEPS = np.array([[GRADIENT_GRID], [GRADIENT_GRID], [1.0]])


def _row_type(bin_dtype: np.dtype, n_features: int) -> np.dtype:
    return np.dtype(
        [("bins", bin_dtype, (n_features,)), ("derivatives", np.float32, (2,))]
    )


def as_records(block: GradientBlock) -> np.ndarray:
    """Convert a block to one record per row, in the layout :class:`HistogramAccumulator` reads."""
    records = np.empty(
        len(block.bins), _row_type(block.bins.dtype, block.bins.shape[1])
    )
    records["bins"], records["derivatives"] = block.bins, block.derivatives.T
    return records


class HistogramAccumulator:
    """Buffer a leaf's raw rows while they are smaller than a histogram, then aggregate them by bin.

    At most ``max_bytes`` of rows stay buffered. Both representations yield the same histogram.
    """

    def __init__(
        self, offsets: np.ndarray, bin_dtype: np.dtype, max_bytes: int
    ) -> None:
        self._offsets = offsets
        self._row_type = _row_type(bin_dtype, len(offsets) - 1)
        self._most_bytes = min(max_bytes, int(offsets[-1]) * _SHUFFLED_BYTES_PER_BIN)
        self._rows = bytearray()
        self._sums: np.ndarray | None = None

    def add(self, rows: bytes, bin_bitmap: bytes = b"", sums: bytes = b"") -> None:
        """Add row records, or merge the :meth:`written` output of an accumulator for this leaf."""
        self._rows += rows
        if len(self._rows) > self._most_bytes:
            self.histogram()
        if bin_bitmap:
            bins = np.flatnonzero(np.unpackbits(np.frombuffer(bin_bitmap, np.uint8)))
            self.histogram()[:, bins] += (
                _decode_byte_planes(sums, 3 * len(bins)).reshape(3, -1)
                * _QUANTIZATION_STEPS
            )

    def histogram(self) -> np.ndarray:
        """Aggregate any buffered rows and return the per-bin sums."""
        if self._sums is None:
            self._sums = np.zeros((3, self._offsets[-1]))
        if self._rows:
            rows, self._rows = np.frombuffer(self._rows, self._row_type), bytearray()
            bin_indices = rows["bins"] + self._offsets[:-1]
            derivatives = np.repeat(
                rows["derivatives"].T.astype(float), bin_indices.shape[1], axis=1
            )
            for total, weights in zip(self._sums, (*derivatives, None), strict=True):
                total += np.bincount(bin_indices.ravel(), weights, len(total))
        return self._sums

    def written(self) -> tuple[bytes, bytes, bytes]:
        """Serialize as either the raw rows, or a bitmap of non-empty bins and their sums."""
        if self._sums is None:
            return bytes(self._rows), b"", b""
        non_empty = self.histogram()[COUNT] > 0
        quantized = (
            self._sums.compress(non_empty, axis=1) / _QUANTIZATION_STEPS
        ).astype(np.int64)
        return (
            b"",
            np.packbits(non_empty).tobytes(),
            _encode_byte_planes(quantized.ravel()),
        )


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Zigzag-encode and split into byte planes, lowest first, so small values give runs of zeros."""
    zigzag = (values << 1) ^ (values >> 63)
    n_planes = (int(zigzag.max()).bit_length() + 7) // 8
    return zigzag.astype("<i8").view(np.uint8).reshape(-1, 8).T[:n_planes].tobytes()


def _decode_byte_planes(planes: bytes, n_values: int) -> np.ndarray:
    value_bytes = np.zeros((n_values, 8), np.uint8)
    value_bytes[:, : len(planes) // n_values] = (
        np.frombuffer(planes, np.uint8).reshape(-1, n_values).T
    )
    zigzag = value_bytes.view("<i8").ravel()
    return (zigzag >> 1) ^ -(zigzag & 1)
