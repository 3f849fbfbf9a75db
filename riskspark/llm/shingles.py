"""Document shingling, and an exact prefilter for documents that cannot have a near-duplicate."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskspark.llm.text_arrays import (
    TokenizedTexts,
    list_column,
    lengths_to_offsets,
    splitmix64,
    split_batches,
)
from riskspark.llm.worker_memory import release_unused_memory, releases_memory

# Approximate input text size per prefilter bucket. A task counts one bucket's shingles at a time.
TEXT_BYTES_PER_BUCKET = 32 * 2**20
MIN_BUCKETS = 64
# Size limit of the per-task cache of emitted sets or shingles, which avoids shuffling duplicates.
MAX_CACHED_HASHES = 500_000


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle
    of all its words, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    vocab_hashes = (xxh3_64_intdigest(word.encode()) for word in words.vocabulary)
    hashes = np.fromiter(vocab_hashes, np.uint64, len(words.vocabulary))[words.codes]
    # Zero-pad each text so that no shingle spans two texts and short texts still fill one shingle.
    padded = np.insert(hashes, np.repeat(np.cumsum(words.counts), width - 1), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), dtype=np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles ^ padded[offset : offset + len(shingles)])

    sets = []
    for start, count in zip(
        lengths_to_offsets(words.counts + width - 1), words.counts, strict=False
    ):
        doc_hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )
        )
    return sets


def build_shingle_table(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id`` with its set's 128-bit ``digest``, ``size`` and ``shingles``.

    ``shingles`` is null if the task has already emitted the same set with an equal or smaller id.
    """

    @releases_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted_ids: dict[bytes, int] = {}
        for batch in split_batches(batches):
            emitted_ids = emitted_ids if len(emitted_ids) < MAX_CACHED_HASHES else {}
            sets = compute_shingle_sets(batch["text"], width)
            digests = [xxh3_128_digest(hashes.tobytes()) for hashes in sets]
            shingle_lists = []
            for doc_id, digest, hashes in zip(
                batch["doc_id"].to_pylist(), digests, sets, strict=True
            ):
                should_emit = doc_id < emitted_ids.get(digest, math.inf)
                shingle_lists.append(hashes.view(np.int64) if should_emit else None)
                if should_emit:
                    emitted_ids[digest] = doc_id
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": digests,
                    "size": [len(hashes) for hashes in sets],
                    "shingles": pa.array(shingle_lists, pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(
        shingle_batches, "doc_id long, digest binary, size long, shingles array<long>"
    )


class _DuplicateShingleCache:
    """Cache of shingles a task has emitted twice. Two copies suffice to prove a duplicate."""

    def __init__(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)

    def worth_sending(self, shingles: np.ndarray) -> np.ndarray:
        """Return sorted indices of up to two copies of each uncached shingle, caching duplicates."""
        order = np.argsort(shingles)
        sorted_shingles = shingles[order]
        occurrence = np.arange(len(sorted_shingles)) - np.searchsorted(
            sorted_shingles, sorted_shingles
        )
        lower, upper = (
            np.searchsorted(self._known, sorted_shingles, side)
            for side in ("left", "right")
        )
        new_duplicates = sorted_shingles[(occurrence == 1) & (lower == upper)]
        retained = (
            self._known if len(self._known) < MAX_CACHED_HASHES else self._known[:0]
        )
        self._known = np.sort(np.concatenate([retained, new_duplicates]))
        return np.sort(order[(occurrence < 2) & (lower == upper)])


def _partition_shingles(
    doc_ids: np.ndarray,
    sets: list[np.ndarray],
    fraction: float,
    num_buckets: int,
    cache: _DuplicateShingleCache,
) -> pa.Table:
    """Hash-partition a batch's sampled shingles into one row per bucket, with their ``owners``.

    Each document's set size and number of emitted shingles are also recorded in a single bucket.
    """
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    sampled = [
        hashes[: np.searchsorted(hashes, max_hash, side="right")] for hashes in sets
    ]
    rehashed = splitmix64(np.concatenate(sampled))
    emit_idx = cache.worth_sending(rehashed)
    row_idx = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sampled])[
        emit_idx
    ]
    shingle_buckets, doc_buckets = (
        ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        for hashes in (rehashed[emit_idx], splitmix64(doc_ids.view(np.uint64)))
    )
    used_buckets = np.union1d(shingle_buckets, doc_buckets)

    def group_by_bucket(
        bucket_ids: np.ndarray, **columns: np.ndarray
    ) -> dict[str, pa.Array]:
        order = np.argsort(bucket_ids, kind="stable")
        lengths = np.diff(
            np.searchsorted(bucket_ids[order], used_buckets), append=len(order)
        )
        return {
            name: list_column(values[order], lengths)
            for name, values in columns.items()
        }

    shingles = rehashed[emit_idx].astype(np.uint32).view(np.int32)
    sizes = np.array([len(hashes) for hashes in sets])
    n_sent = np.bincount(row_idx, minlength=len(sets))
    return pa.table(
        {
            "bucket": used_buckets.astype(np.int64),
            **group_by_bucket(
                shingle_buckets, owners=doc_ids[row_idx], shingles=shingles
            ),
            **group_by_bucket(doc_buckets, doc_ids=doc_ids, sizes=sizes, n_sent=n_sent),
        }
    )


def _count_unique_shingles(bucket_rows: pa.Table) -> pa.Table:
    """Return partial ``n_unique`` counts per document: +1 per emitted shingle, -1 per duplicate."""
    owners, shingles, doc_ids, sizes, n_sent = (
        pc.list_flatten(bucket_rows[name]).to_numpy()
        for name in ("owners", "shingles", "doc_ids", "sizes", "n_sent")
    )
    packed = np.sort(shingles.astype(np.int64) << 32 | np.arange(len(shingles)))
    is_duplicate = np.zeros(len(packed), dtype=bool)
    equals_next = np.diff(packed >> 32) == 0
    is_duplicate[1:] |= equals_next
    is_duplicate[:-1] |= equals_next
    dup_doc_ids, n_duplicates = np.unique(
        owners[packed[is_duplicate] & 0xFFFFFFFF], return_counts=True
    )
    return pa.table(
        {
            "doc_id": np.concatenate([doc_ids, dup_doc_ids]),
            "size": pa.concat_arrays(
                [pa.array(sizes), pa.nulls(len(dup_doc_ids), pa.int64())]
            ),
            "n_unique": np.concatenate([n_sent, -n_duplicates]),
        }
    )


def prefilter_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each ``doc_id`` with its set ``size`` and whether it ``may_link`` to another document.

    A Jaccard similarity of ``percent`` requires that share of a set to occur in other documents,
    so a document is ruled out once more than ``100 - percent`` percent of its shingles are proven
    unique. The check samples only part of the hash range and compares only 32 bits within a bucket.
    Both shortcuts can undercount unique shingles but never overcount them, so no match is lost.
    """
    fraction = min(1.0, 1.6 * (100 - percent) / 100 + 0.02)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(MIN_BUCKETS, math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET))

    @releases_memory
    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = _DuplicateShingleCache()
        for batch in split_batches(batches):
            doc_ids = batch["doc_id"].to_numpy()
            sets = compute_shingle_sets(batch["text"], width)
            yield from _partition_shingles(
                doc_ids, sets, fraction, num_buckets, cache
            ).to_batches()

    def count_bucket(bucket_rows: pa.Table) -> pa.Table:
        counts = _count_unique_shingles(bucket_rows)
        release_unused_memory()
        return counts

    bucket_schema = (
        "bucket long, owners array<long>, shingles array<int>, "
        "doc_ids array<long>, sizes array<long>, n_sent array<long>"
    )
    may_reach_threshold = f"100 * (max(size) - sum(n_unique)) >= {percent} * max(size)"
    return (
        docs.mapInArrow(partition_batches, bucket_schema)
        .groupBy("bucket")
        .applyInArrow(count_bucket, "doc_id long, size long, n_unique long")
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            F.expr(
                f"max(size) > 0 AND (count(size) > 1 OR {may_reach_threshold}) AS may_link"
            ),
        )
    )
