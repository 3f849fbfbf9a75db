"""Tests for the algebraic properties of multiset fingerprints."""

import random

import pytest
from pyspark.sql import functions as F

from riskspark.llm import fingerprints
from riskspark.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
)
from tests.llm import corpus


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    paragraphs = corpus.words(random.Random(9), 20_000)
    groups = [
        [None, "", "\n \n"],
        ["a\nb", "b\na", "\nb\n\na\n", "a\nb"],
        ["a\nb\na"],
        ["ab"],
        ["\n".join(paragraphs), "\n".join(reversed(paragraphs))],
        ["\n".join(paragraphs) + "!"],
    ]
    texts = [
        (group_id, text) for group_id, group in enumerate(groups) for text in group
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    rows = fingerprint_documents(docs.withColumn("fingerprint", F.lit(1))).collect()
    actual = {(row.doc_id, row.fingerprint) for row in rows}
    assert len(actual) == len({value for _, value in actual}) == len(groups)
    assert set(dict(actual)[0]) == {"0"} and corpus.conflicting_columns_preserved(
        rows[0]
    )


def test_incremental_update_matches_recomputed_fingerprint(spark):
    cases = [
        ("a\nb\nc\nb", "d\ne", "b\na", "e\nc\nb\nd"),
        ("a", None, "a", ""),
        ("", "x", "", "x"),
    ]
    df = corpus.table(
        spark, cases, "text string, added string, gone string, after string"
    )
    updated = fingerprints.update_fingerprint(
        F.col("fingerprint"), F.col("added"), F.col("gone")
    )
    null_sum = fingerprints.add(F.col("fingerprint"), F.lit(None).cast("string"))
    actual = (
        fingerprint_documents(df)
        .select(updated == fingerprint("after"), null_sum)
        .collect()
    )
    assert set(map(tuple, actual)) == {(True, None)}


def test_similarity_approximates_paragraph_jaccard(spark):
    lines = [f"paragraph {n}" for n in range(200)]
    cases = [
        ("\n".join(lines[:100]), "\n".join(lines[n : n + 100]))
        for n in (0, 10, 50, 100)
    ]
    rows = [(n, *case) for n, case in enumerate([*cases, ("", None), ("", "a")])]
    pairs_df = corpus.table(spark, rows, "n int, a string, b string")
    hashed_df = pairs_df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    actual = dict(
        hashed_df.select(
            "n", fingerprints.estimate_similarity(hashed_df.a, hashed_df.b)
        ).collect()
    )
    assert [actual[n] for n in (1, 2, 3)] == pytest.approx(
        [90 / 110, 50 / 150, 0], abs=0.15
    )
    assert (actual[0], actual[4], actual[5]) == (1, 1, 0)


def test_group_fingerprint_matches_concatenated_texts(spark):
    texts = [(1, "a\nb"), (1, "c"), (1, "c"), (1, None), (None, "c\nb\nc\na"), (2, "a")]
    docs = corpus.make_documents(spark, texts)
    by_group = dict(fingerprint_groups(docs, ["doc_id"]).collect())
    by_doc = dict(fingerprint_documents(docs).select("doc_id", "fingerprint").collect())
    assert by_group == {1: by_doc[None], None: by_doc[None], 2: by_doc[2]}


def test_empty_input(spark):
    docs = corpus.make_documents(spark, [])
    assert fingerprint_documents(docs).collect() == []
    assert set(fingerprint_groups(docs).first().fingerprint) == {"0"}
