"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskspark.llm.expressions import null_as_empty
from riskspark.llm.text_arrays import byte_lengths, lengths_to_offsets, split_batches
from riskspark.llm.worker_memory import release_unused_memory, releases_memory

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# A task clears its cache of encoded words once the cache exceeds this size.
REMEMBERED_BYTES = 48 * 2**20
# Tokenizer throughput is highest on inputs of about this many words.
_WORDS_PER_CALL = 64
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def _get_data_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated value bytes of a large string or binary array without nulls."""
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def _array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


class BatchEncoder:
    """Encodes text columns with the same output as running the tokenizer on each text.

    No special tokens are added, and special token strings in the input are treated as plain text.
    A plain byte-level tokenizer never merges a word with the whitespace after it, so each distinct
    word is encoded once and cached. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._by_words = self._is_plain_byte_level(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @staticmethod
    def _is_plain_byte_level(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(model.get(option) for option in unsupported_options)
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_words:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
        data = _get_data_bytes(texts.cast(pa.large_string()))
        text_offsets = lengths_to_offsets(byte_lengths(texts))
        word_offsets = self._word_cuts(data, text_offsets)
        words = pc.dictionary_encode(
            _array_from_offsets(data, word_offsets, pa.large_string())
        )
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        id_offsets = lengths_to_offsets(byte_lengths(ids_per_word))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            _get_data_bytes(ids_per_word).view(ID_TYPE),
            np.diff(id_offsets) // ID_TYPE.itemsize,
        )

    @staticmethod
    def _word_cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text boundaries and spaces or newlines known to follow a non-space."""
        candidates = (
            np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        )
        last_byte = data[candidates - 1]
        second_last_byte = data[candidates - 2]
        may_be_wide_space = (last_byte >= 0x80) & np.isin(
            second_last_byte, _WIDE_SPACE_BYTES
        )
        may_be_space = (last_byte <= ord(" ")) | may_be_wide_space
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[candidates[~may_be_space]] = is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding only the cache misses."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        matches = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(matches.is_valid())
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_ids) + np.arange(len(new_words))

        ids = self._ids_of_words(new_words)
        # Tokens cover the input bytes without gaps, so byte offsets show where each word's ids end.
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(byte_lengths(new_words)),
        )
        encoded = _array_from_offsets(
            ids, id_offsets * ID_TYPE.itemsize, pa.large_binary()
        )
        if len(new_words):
            # Appending to a table only adds a chunk, whereas an array would be copied in full.
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": encoded})]
            )
        return pa.concat_arrays([*cached_ids.chunks, encoded]).take(indices)

    def _ids_of_words(self, words: pa.Array) -> np.ndarray:
        """Return the words' concatenated token ids, batching words only across safe split points."""
        if not len(words):
            return np.empty(0, dtype=ID_TYPE)
        data = _get_data_bytes(words)
        offsets = lengths_to_offsets(byte_lengths(words))
        is_chunk_boundary = ~np.isin(
            offsets, self._word_cuts(data, offsets[:0]), kind="table"
        )
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = _array_from_offsets(
            data, offsets[is_chunk_boundary], pa.large_string()
        )
        return np.concatenate([self._ids(chunk) for chunk in chunks.to_pylist()])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, dtype=ID_TYPE)


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, piece_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``piece_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (bytes of ``ID_TYPE``). Only the first piece of a split document may be short, which
    maximizes context for the pieces that lack the document's beginning. A null or empty text yields
    one piece containing ``end_id``. Every row yields its own pieces, even if its id is duplicated
    or null. ``tokenizer_file`` is read on the driver and broadcast to the executors.

    Texts are never truncated. Empty input produces empty output, and other columns are
    ignored.
    """
    if piece_tokens < 1:
        raise ValueError(f"piece_tokens must be at least 1, not {piece_tokens}")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    @releases_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            # Loading the tokenizer and encoding a batch both free far more memory than they retain.
            release_unused_memory()
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            doc_lengths = counts + 1
            n_pieces = -(-doc_lengths // piece_tokens)
            row_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(n_pieces)[row_idx]
            end = (
                doc_lengths[row_idx]
                - (n_pieces[row_idx] - 1 - piece_idx) * piece_tokens
            )
            length = np.minimum(end, piece_tokens)
            piece_bytes = _array_from_offsets(
                ids, lengths_to_offsets(length) * ID_TYPE.itemsize, pa.large_binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": piece_bytes.cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), null_as_empty("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)
