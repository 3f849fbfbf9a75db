"""Hashed character n-gram features for language identification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskspark.llm.text_arrays import (
    byte_lengths,
    code_points,
    lengths_to_offsets,
    run_positions,
    splitmix64,
    slices,
)

NGRAM_LENGTHS = (2, 3, 4)
_BOUNDARY = " "
# Hashing uses tens of bytes per character, so distinct words are processed in chunks of this size.
_RUN_BYTES = 2**16


def _hash_ngrams(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' n-gram hash buckets, concatenated in order, and each word's n-gram count."""
    joined = _BOUNDARY.join(["", *words.to_numpy(zero_copy_only=False), ""])

    # Row p holds the n-grams that start at character p, with one column per n-gram length.
    max_length = max(NGRAM_LENGTHS)
    chars = code_points(joined + _BOUNDARY * max(NGRAM_LENGTHS))
    n_starts = len(joined) - 1
    is_letter = chars != ord(_BOUNDARY)
    within_word = is_letter[:n_starts] | is_letter[1:][:n_starts]
    running_hash = splitmix64(chars[:n_starts])
    hashes = []
    is_valid = []
    for length in range(2, max_length + 1):
        running_hash = splitmix64(running_hash ^ chars[length - 1 :][:n_starts])
        if length in NGRAM_LENGTHS:
            hashes.append((running_hash % np.uint64(buckets)).astype(np.int32))
            is_valid.append(within_word)
        within_word = within_word & is_letter[length - 1 :][:n_starts]
    is_valid = np.column_stack(is_valid)
    word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    return np.column_stack(hashes)[is_valid], np.diff(
        lengths_to_offsets(is_valid.sum(axis=1))[word_starts]
    )


class Subwords:
    """Character n-grams of a text column, computed once per distinct word.

    Words are lowercased and padded with a boundary marker, which also replaces any sequence of
    non-letter characters. Digits and punctuation therefore contribute no features.
    """

    def __init__(self, texts: pa.Array, buckets: int) -> None:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        words = pc.dictionary_encode(tokens.flatten())
        self._words = words.indices.to_numpy()
        self._text_offsets = tokens.offsets.to_numpy()
        letters = pc.replace_substring_regex(words.dictionary, r"[^\pL\pM]+", _BOUNDARY)
        normalized = pc.utf8_trim(pc.utf8_lower(letters), _BOUNDARY)
        self._runs = list(slices(byte_lengths(normalized), _RUN_BYTES)) or [slice(0, 0)]
        hashes, counts = zip(
            *(_hash_ngrams(normalized[chunk], buckets) for chunk in self._runs),
            strict=True,
        )
        self._buckets = np.concatenate(hashes)
        self._word_offsets = lengths_to_offsets(np.concatenate(counts))

    def counts(self) -> np.ndarray:
        """Return the number of n-grams in each text."""
        return np.diff(
            lengths_to_offsets(np.diff(self._word_offsets)[self._words])[
                self._text_offsets
            ]
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the integer weights of each text's n-grams, once per row of ``weights``.

        Integer arithmetic keeps a text's sums independent of the other texts in the batch.
        """
        columns = []
        for row in weights:
            word_sums = np.concatenate(
                [self._word_sums(row, chunk) for chunk in self._runs]
            )
            columns.append(
                np.diff(lengths_to_offsets(word_sums[self._words])[self._text_offsets])
            )
        return np.column_stack(columns)

    def _word_sums(self, weights: np.ndarray, chunk: slice) -> np.ndarray:
        bounds = self._word_offsets[chunk.start : chunk.stop + 1]
        ngram_weights = weights.take(self._buckets[bounds[0] : bounds[-1]])
        return np.diff(lengths_to_offsets(ngram_weights)[bounds - bounds[0]])

    def n_words(self, text_idx: int) -> int:
        """Return the number of words in one text."""
        return int(self._text_offsets[text_idx + 1] - self._text_offsets[text_idx])

    def bag(self, text_idx: int, word_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram buckets and their counts for a slice of one text's words."""
        word_ids = self._words[
            self._text_offsets[text_idx] : self._text_offsets[text_idx + 1]
        ][word_slice]
        unique_ids, word_counts = np.unique(word_ids, return_counts=True)
        starts = self._word_offsets[unique_ids]
        lengths = self._word_offsets[unique_ids + 1] - starts
        bucket_ids, inverse = np.unique(
            self._buckets[run_positions(starts, lengths)], return_inverse=True
        )
        return bucket_ids, np.bincount(inverse, np.repeat(word_counts, lengths)).astype(
            np.float32
        )
