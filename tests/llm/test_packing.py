"""Tests for tokenization against a reference tokenizer, and packing invariants and efficiency."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskspark.llm import jobs
from riskspark.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    shuffle_rows,
)
from riskspark.llm.tokens import ID_TYPE, BatchEncoder, tokenize_documents
from tests.llm import corpus

EDGE_CASE_STRINGS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x00",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "à",
    "ß",
    "語",
    "😀",
    "7",
    ".",
    "<|endoftext|>",
]


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    path = Path(jobs.default_tokenizer_file()).with_name(name)
    encoder = BatchEncoder(path.read_text("utf-8"))
    reference_encode = load_reference_tokenizer(path)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == [reference_encode(text) for text in texts]

    assert_matches_reference()


def sequence_fills(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(6)
    path = jobs.default_tokenizer_file()
    texts = {n: " ".join(corpus.words(rng, rng.randint(1, 40))) for n in range(100)}
    texts |= {
        100: None,
        101: "",
        102: " a" * 63,
        103: " a" * 64,
        104: " a" * 127,
        None: "no id",
    }
    texts[105] = corpus.sentences(rng, 3_000)
    docs = corpus.make_documents(spark, [*texts.items(), (103, texts[103])])
    packed_df = pack_pieces(
        tokenize_documents(corpus.with_conflicting_columns(docs), path, 64), 64
    )
    pieces_by_doc = defaultdict(list)
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sequence.length <= 64
        for segment in sequence.segments:
            pieces_by_doc[segment.doc_id].append(
                (segment.piece, ids[segment.offset : segment.offset + segment.length])
            )
    reference_encode = load_reference_tokenizer(path)
    assert [len(ids) for _, ids in sorted(pieces_by_doc.pop(103))] == [1, 1, 64, 64]
    assert pieces_by_doc.keys() == texts.keys() - {103}
    for doc_id, pieces in pieces_by_doc.items():
        assert sum((ids for _, ids in sorted(pieces)), []) == [
            *reference_encode(texts[doc_id]),
            0,
        ]
        assert all(len(ids) == 64 for piece_index, ids in pieces if piece_index)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = pack_best_fit([6, 7, 3, 4, 1], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_underfull_bins_are_merged_hierarchically(spark):
    rng = random.Random(7)
    lengths = [rng.randint(0, 30) for _ in range(2_000)] + [None, -1, 1_001]
    pieces_df = corpus.table(spark, [(n,) for n in lengths], "length int")
    rows = pack_pieces(
        corpus.with_conflicting_columns(pieces_df), 1_000, group_items=16
    ).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert {row.length for row in rows if row.sequence_id is None} == {None, -1, 1_001}
    assert corpus.conflicting_columns_preserved(rows[0])
    sequence_lengths = sequence_fills(
        [row for row in rows if row.sequence_id is not None], 1_000
    )
    assert len(sequence_lengths) <= 1.3 * sum(sequence_lengths.values()) / 1_000


def test_unmergeable_bins_are_preserved(spark):
    rows = pack_pieces(
        spark.range(500).selectExpr("6 AS length"), 10, group_items=50
    ).collect()
    assert list(sequence_fills(rows, 10).values()) == [6] * 500


def test_only_underfull_bins_are_merged_across_partitions(spark):
    pieces_df = spark.range(100, numPartitions=4).selectExpr(
        "id DIV 25 AS part", "5 AS length"
    )
    rows = pack_pieces(pieces_df, 10).collect()
    partitions_by_sequence = defaultdict(set)
    for row in rows:
        partitions_by_sequence[row.sequence_id].add(row.part)
    assert list(sequence_fills(rows, 10).values()) == [10] * 50
    assert Counter(map(len, partitions_by_sequence.values())) == {1: 48, 2: 2}


def test_length_sorted_rows_pack_efficiently_after_shuffle(spark):
    pieces_df = spark.range(2_000, numPartitions=2).selectExpr(
        "IF(id < 1000, 7, 3) AS length"
    )
    rows = pack_pieces(
        shuffle_rows(corpus.with_conflicting_columns(pieces_df)), 10
    ).collect()
    assert Counter(row.length for row in rows) == {7: 1_000, 3: 1_000}
    assert len(
        sequence_fills(rows, 10)
    ) <= 1_020 and corpus.conflicting_columns_preserved(rows[0])


def test_job_packs_sample_data_with_minimal_padding(spark, sample_dir):
    reference_encode = load_reference_tokenizer(jobs.default_tokenizer_file())
    rows = jobs.pack_documents(spark, sample_dir).collect()
    docs = jobs.read_corpus_table(spark, sample_dir, "documents").collect()
    token_ids = {
        doc.doc_id: np.array([*reference_encode(doc.text), 0], ID_TYPE) for doc in docs
    }
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    sequence_lengths = sequence_fills(rows, 2048)
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )


def test_empty_input(spark):
    pieces_df = tokenize_documents(
        corpus.make_documents(spark, []), jobs.default_tokenizer_file()
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []
