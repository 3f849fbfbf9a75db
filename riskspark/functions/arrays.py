"""Conversions between Arrow columns and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a matrix. Null elements become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_byte_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a binary column whose values are all ``width`` bytes long to a byte matrix."""
    fixed_width = column.cast(pa.binary(width))
    flat_bytes = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(fixed_width) * width,
        fixed_width.offset * width,
    )
    return flat_bytes.reshape(len(fixed_width), width)


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary column with one value per row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )
