"""Vectorized helpers for tokenizing Arrow text columns in a task without per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so tasks process slices of this size.
SLICE_BYTES = 4 * 2**20


def slices(lengths: np.ndarray, max_total: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_total``; a longer item gets its own slice."""
    ends, start = np.cumsum(lengths), 0
    while start < len(lengths):
        limit = ends[start] - lengths[start] + max_total
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slices(byte_lengths(batch["text"]), SLICE_BYTES):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text as a uint64 array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, with the word count of each text."""

    vocabulary: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pc.dictionary_encode(tokens.flatten())
        codes = encoded.indices.to_numpy()
        is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
        counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False), codes[is_word], counts
        )
