"""Candidate detection for duplicate fixed-length word windows at any offset in a document.

A window's seed is the minimum hash of its half-length n-grams (Schleimer, Wilkerson and Aiken,
"Winnowing"). Identical windows have the same seed, so a window whose seed is unique in the corpus
cannot be a duplicate. Adjacent windows usually share a seed, which leaves few rows to aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskspark.llm.joins import filter_by_keys, salted_join
from riskspark.llm.text_arrays import (
    lengths_to_offsets,
    run_positions,
    splitmix64,
    split_batches,
)
from riskspark.sources.workspace import materialize, materialize_with_cleanup


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window to one value by repeated doubling. Combined spans may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(first) + second)


def word_offsets(text: str) -> np.ndarray:
    """Return the start offset of each word, followed by the length of the text."""
    return np.array(
        [*map(re.Match.start, re.finditer(r"\S+", text)), len(text)], dtype=np.int32
    )


class WordWindows(NamedTuple):
    """Parallel arrays of each window's text index, first word index, hash and seed."""

    owner: np.ndarray
    first_word: np.ndarray
    hashes: np.ndarray
    seeds: np.ndarray

    @classmethod
    def of(cls, texts: list[str], window_size: int) -> WordWindows:
        """Build all sliding windows of ``window_size`` words, ignoring whitespace differences."""
        word_hashes = [
            np.fromiter(
                map(xxh3_64_intdigest, map(str.encode, text.split())), np.uint64
            )
            for text in texts
        ]
        ngram_size = (window_size + 1) // 2
        ngram_hashes = _rolling_reduce(
            np.concatenate(word_hashes), ngram_size, _combine_hashes
        )
        seeds = _rolling_reduce(ngram_hashes, window_size - ngram_size + 1, np.minimum)

        text_offsets = lengths_to_offsets(
            [len(text_hashes) for text_hashes in word_hashes]
        )
        window_counts = np.maximum(np.diff(text_offsets) - window_size + 1, 0)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = run_positions(text_offsets[:-1], window_counts)
        hashes = _combine_hashes(
            ngram_hashes[starts], ngram_hashes[starts + window_size - ngram_size]
        )
        return cls(
            text_idx,
            starts - text_offsets[text_idx],
            hashes.view(np.int64),
            seeds[starts].view(np.int64),
        )


def flag_duplicate_hashes(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that already occurred in the same group. ``group_ids`` must be ascending."""
    order = np.argsort(hashes, kind="stable")
    is_duplicate = np.zeros(len(hashes), dtype=bool)
    is_duplicate[order[1:]] = (np.diff(hashes[order]) == 0) & (
        np.diff(group_ids[order]) == 0
    )
    return is_duplicate


def _find_shared_seeds(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each document's ``seeds`` that occur more than once in the corpus."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            windows = WordWindows.of(batch["text"].to_pylist(), window_size)
            is_run_start = (windows.first_word == 0) | (
                windows.seeds != np.roll(windows.seeds, 1)
            )
            # Text with a short period forms one run with a single seed, so emit that seed twice.
            run_ids = np.cumsum(is_run_start) - 1
            run_starts = np.flatnonzero(is_run_start)
            periodic_runs = np.unique(
                run_ids[flag_duplicate_hashes(run_ids, windows.hashes)]
            )
            window_idx = np.concatenate([run_starts, run_starts[periodic_runs]])
            keys = {
                name: batch[name].take(windows.owner[window_idx])
                for name in ("doc_id", "version")
            }
            yield pa.record_batch({**keys, "seed": windows.seeds[window_idx]})

    seeds = materialize(
        texts.mapInArrow(extract_seeds, "doc_id long, version int, seed long")
    )
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("n_rows"))
    shared_seeds = materialize(seed_counts.filter("n_rows > 1"))
    return (
        salted_join(seeds, shared_seeds, ["seed"], ["doc_id"])
        .groupBy("doc_id", "version")
        .agg(F.collect_set("seed").alias("seeds"))
    )


def with_shared_seeds(texts: DataFrame, window_size: int) -> DataFrame:
    """Keep the (``doc_id``, ``version``, ``text``) rows that have shared seeds and add ``seeds``."""
    candidates = materialize_with_cleanup(
        lambda: _find_shared_seeds(texts, window_size)
    )
    candidate_texts = filter_by_keys(texts, candidates.select("doc_id").distinct())
    return candidate_texts.join(candidates, ["doc_id", "version"])
