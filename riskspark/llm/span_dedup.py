"""Deduplicate passages by finding repeated spans of sentences or words.

Every sentence starts a span of consecutive sentences. Spans are hashed and grouped across the
corpus, and all occurrences but the first are removed (following Raffel et al., "Exploring the
Limits of Transfer Learning"). Every word also starts a longer span, so a long passage is removed in
full even if it begins or ends mid-sentence; :mod:`riskspark.llm.word_windows` first filters out
word spans that cannot be duplicates. Only hashes and offsets are shuffled for the grouping.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from xxhash import xxh3_64_intdigest

from riskspark.llm.joins import apply_findings, salted_join, text_version_hash
from riskspark.llm.text_arrays import lengths_to_offsets, split_batches
from riskspark.llm.word_windows import (
    WordWindows,
    flag_duplicate_hashes,
    with_shared_seeds,
    word_offsets,
)
from riskspark.sources.workspace import (
    ScratchTable,
    materialize,
    materialize_with_cleanup,
)

# A sentence ends at a newline, or at terminal punctuation plus any closing quotes or brackets when
# whitespace follows. Full-width punctuation needs no whitespace. Trailing whitespace belongs to
# the preceding sentence.
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*\s+|[。！？\n]\s*"""

_RANGE_SCHEMA = StructType().add("start", IntegerType()).add("end", IntegerType())
_TRIMMED_TEXT_SCHEMA = (
    StructType().add("text", StringType()).add("removed", ArrayType(_RANGE_SCHEMA))
)


@dataclass(frozen=True)
class SpanRule:
    """Length settings for the span that starts at each sentence.

    A span covers ``sentences`` sentences and is extended until it has ``least_words`` words,
    because a few short sentences can repeat by chance. It ends early once it has ``enough_words``
    words, so passages of one or two long sentences are also detected. No span is produced if the
    text ends first.

    Any ``passage_words`` consecutive words also form a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    least_words: int = 25
    enough_words: int = 35
    passage_words: int = 51

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.least_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= least_words <= enough_words"
            )
        if self.passage_words < 1:
            raise ValueError(
                f"passage_words must be positive, not {self.passage_words}"
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sentence span's whitespace-normalized hash, start offset and end offset."""
        text_start = len(text) - len(text.lstrip())
        bounds = [
            text_start,
            *(
                m.end()
                for m in re.compile(_SENTENCE_END_PATTERN).finditer(text, text_start)
            ),
        ]
        bounds += [len(text)] * (bounds[-1] < len(text))
        words = [
            text[start:end].split()
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]
        normalized = [(" ".join(sentence) + " ").encode() for sentence in words]

        words_before = lengths_to_offsets([len(w) for w in words])
        start_idx = np.arange(len(words))
        min_end, max_end = (
            np.searchsorted(words_before, words_before[:-1] + n)
            for n in (self.least_words, self.enough_words)
        )
        end_idx = np.minimum(np.maximum(start_idx + self.sentences, min_end), max_end)
        start_idx = start_idx[end_idx <= len(words)]
        end_idx = end_idx[end_idx <= len(words)]

        data = b"".join(normalized)
        byte_offsets = lengths_to_offsets([len(sentence) for sentence in normalized])
        byte_ranges = zip(
            byte_offsets[start_idx].tolist(),
            byte_offsets[end_idx].tolist(),
            strict=True,
        )
        hashes = np.array(
            [xxh3_64_intdigest(data[a:b]) for a, b in byte_ranges], dtype=np.uint64
        )
        char_offsets = np.array(bounds, dtype=np.int32)
        return hashes.view(np.int64), char_offsets[start_idx], char_offsets[end_idx]


def _build_span_table(
    texts: DataFrame, find_spans: Callable[[pa.RecordBatch], tuple]
) -> DataFrame:
    """Return each span's document, hash and offsets; ``again`` flags duplicates within a document.

    ``find_spans`` returns the row index, hash, start and end of a batch's spans, in text order.
    """

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_idx, hashes, starts, ends = find_spans(batch)
            keys = {name: batch[name].take(row_idx) for name in ("doc_id", "version")}
            span_cols = {
                "start": starts,
                "end": ends,
                "again": flag_duplicate_hashes(row_idx, hashes),
            }
            yield pa.record_batch({**keys, "span": hashes, **span_cols})

    return texts.mapInArrow(
        emit_spans,
        "doc_id long, version int, span long, start int, end int, again boolean",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return texts.select(F.col("doc_id").cast("long"), text_version_hash(), "text")


def extract_sentence_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Extract all spans of whole sentences."""

    def find_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        hashes, starts, ends = zip(
            *map(rule.spans, batch["text"].to_pylist()), strict=True
        )
        row_idx = np.repeat(
            np.arange(len(batch)), [len(doc_hashes) for doc_hashes in hashes]
        )
        return (
            row_idx,
            np.concatenate(hashes),
            np.concatenate(starts),
            np.concatenate(ends),
        )

    return _build_span_table(_select_texts(docs), find_spans)


def extract_word_spans(docs: DataFrame, length: int) -> DataFrame:
    """Extract candidate spans of ``length`` words, including every occurrence of each duplicate."""

    def find_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        texts = batch["text"].to_pylist()
        windows = WordWindows.of(texts, length)
        bounds = [word_offsets(text) for text in texts]
        is_candidate = np.isin(windows.seeds, batch["seeds"].flatten().to_numpy())
        row_idx = windows.owner[is_candidate]
        char_offsets = np.concatenate(bounds)
        word_idx = (
            lengths_to_offsets(list(map(len, bounds)))[row_idx]
            + windows.first_word[is_candidate]
        )
        return (
            row_idx,
            windows.hashes[is_candidate],
            char_offsets[word_idx],
            char_offsets[word_idx + length],
        )

    return _build_span_table(with_shared_seeds(_select_texts(docs), length), find_spans)


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the document and offsets of every occurrence of a span after its first."""
    spans = ScratchTable(spans, "zstd").rows
    first_per_doc = spans.filter("NOT again")
    shared_spans = materialize(
        first_per_doc.groupBy("span")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    duplicates = salted_join(first_per_doc, shared_spans, ["span"], ["doc_id"]).filter(
        "doc_id > first_doc"
    )
    return (
        duplicates.select(spans.columns)
        .union(spans.filter("again"))
        .drop("span", "again")
    )


def _group_duplicates_by_document(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Collect the offsets of each document's duplicate spans."""
    # Process word spans before sentence spans so their scratch tables are never on disk together.
    word_duplicates = materialize_with_cleanup(
        lambda: _find_duplicate_spans(extract_word_spans(docs, rule.passage_words))
    )
    return (
        word_duplicates.union(_find_duplicate_spans(extract_sentence_spans(docs, rule)))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias("finding"))
    )


def remove_ranges(
    text: str, ranges: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the given ranges from a text and return the result with the merged ranges removed.

    A range that starts mid-line keeps its trailing newline, so separate lines are never joined.
    """
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    segments, removed, position = [], [], 0
    for start, end in merged:
        line_break = text.find("\n", start + len(text[start:end].rstrip()), end)
        if line_break >= 0 and start and text[start - 1] != "\n":
            end = line_break
        segments.append(text[position:start])
        removed.append((start, end))
        position = end
    return "".join(segments) + text[position:], removed


def remove_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from each ``text`` the words covered by a span that occurred earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Every row is returned, with the trimmed ``text``, the ``removed`` ranges (``start`` and ``end``
    as code point offsets into the original) and their total length, ``removed_chars``. An exact
    duplicate of a document becomes empty unless it is too short to contain a span. Rows with a null
    id or text are skipped and returned unchanged. Spans are compared by 64-bit hash.

    Texts are never truncated, and empty texts stay empty. Rows with the same id and text count as
    one document and all get the same result. Empty input produces empty output. Other columns pass
    through unless an output column has the same name.
    """

    @F.arrow_udf(_TRIMMED_TEXT_SCHEMA)
    def trim_texts(texts: pa.Array, duplicates: pa.Array) -> pa.Array:
        flattened = duplicates.flatten()
        ranges = list(
            zip(*(flattened.field(i).to_numpy().tolist() for i in (0, 1)), strict=True)
        )
        offsets = lengths_to_offsets(duplicates.value_lengths().fill_null(0).to_numpy())
        trimmed = [
            (
                (None, [])
                if text is None
                else remove_ranges(text, ranges[offsets[i] : offsets[i + 1]])
            )
            for i, text in enumerate(texts.to_pylist())
        ]
        removed_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        return pa.array(
            trimmed, pa.struct({"text": pa.string(), "removed": removed_type})
        )

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        result = trim_texts("text", duplicates)
        removed_chars = F.aggregate(
            result["removed"], F.lit(0), lambda acc, r: acc + r["end"] - r["start"]
        )
        return {
            "text": result["text"],
            "removed": result["removed"],
            "removed_chars": removed_chars,
        }

    findings = materialize_with_cleanup(
        lambda: _group_duplicates_by_document(docs, rule)
    )
    return apply_findings(docs, findings, build_output_columns)
