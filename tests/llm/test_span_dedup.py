"""Tests for span deduplication using injected duplicates and a sequential brute-force reference."""

import random

from riskspark.llm.span_dedup import SpanRule, remove_ranges, remove_duplicate_spans
from tests.llm import corpus


def test_removes_duplicate_spans_and_preserves_other_text(spark):
    rng = random.Random(4)
    passage = corpus.sentences(rng, 6)
    long_sentence = corpus.sentences(rng, 1, 55)
    unique = [corpus.sentences(rng, 4) for _ in range(12)]
    long_text = corpus.sentences(rng, 5_000)
    cases = {
        1: (f"{unique[0]} {passage}", f"{unique[0]} {passage}"),
        2: (f"{unique[1]} {passage} {unique[2]}", f"{unique[1]} {unique[2]}"),
        3: (
            f"{unique[3]}\n{passage.replace(' ', '  ')}\n{unique[4]}",
            f"{unique[3]}\n{unique[4]}",
        ),
        4: (f"😀 {unique[5]} {passage}\n{unique[6]}", f"😀 {unique[5]} \n{unique[6]}"),
        5: (f"{unique[7]} {unique[8]} {unique[7]}", f"{unique[7]} {unique[8]} "),
        6: (long_sentence, long_sentence),
        7: (f"{unique[9]} {long_sentence} {unique[10]}", f"{unique[9]} {unique[10]}"),
        8: ("Yes. No. Thank you.", "Yes. No. Thank you."),
        9: ("Yes. No. Thank you.", "Yes. No. Thank you."),
        10: (long_text, long_text),
        11: (f"{long_text} {unique[11]}", unique[11]),
        12: (None, None),
        13: ("", ""),
        14: (" \n ", " \n "),
        None: (passage, passage),
    }
    cases |= {doc_id: (passage, "") for doc_id in range(100, 500)}
    texts = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts + texts[:2])
    )
    rows = remove_duplicate_spans(docs).collect()
    assert len(rows) == len(texts) + 2 and corpus.conflicting_columns_preserved(rows[0])
    for row in rows:
        original, expected = cases[row.doc_id]
        assert row.text == expected
        assert row.removed_chars == len(original or "") - len(expected or "")
    (removed_range,) = next(row.removed for row in rows if row.doc_id == 4)
    assert cases[4][0][removed_range.start : removed_range.end] == passage


def test_sentence_ngram_dedup_matches_brute_force(spark):
    rng = random.Random(5)
    sentence_pool = [corpus.sentences(rng, 1, rng.randint(1, 5)) for _ in range(12)]
    sentences_by_doc = {
        doc_id: rng.choices(sentence_pool, k=rng.randint(1, 14))
        for doc_id in range(150)
    }
    seen, expected = set(), {}
    for doc_id, sentences in sentences_by_doc.items():
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            duplicate_indices |= set(range(start, start + 3)) if span in seen else set()
            seen.add(span)
        expected[doc_id] = " ".join(
            s for i, s in enumerate(sentences) if i not in duplicate_indices
        )
    docs = corpus.make_documents(
        spark, ((d, " ".join(s)) for d, s in sentences_by_doc.items())
    )
    rows = remove_duplicate_spans(
        docs, SpanRule(3, least_words=1, enough_words=1_000)
    ).collect()
    assert {row.doc_id: row.text.strip() for row in rows} == expected


def test_fully_removes_spans_that_start_and_end_mid_sentence(spark):
    rng, texts, expected = random.Random(6), [], []
    for length in range(50, 61):
        for sentence_ends in ((), (24,), (18, 22, 26, 30)):
            words = corpus.words(rng, length)
            passage = [
                word + "." * (i in sentence_ends) for i, word in enumerate(words)
            ]
            for is_duplicate, separator in (
                (False, " "),
                (True, " "),
                (True, "\u00a0\t"),
            ):
                prefix, suffix = (
                    " ".join(corpus.words(rng, rng.randint(1, 40))) for _ in range(2)
                )
                texts.append(f"😀 {prefix} {separator.join(passage)} {suffix}.")
                expected.append(
                    f"😀 {prefix} {suffix}."
                    if is_duplicate and length > 50
                    else texts[-1]
                )
    rows = remove_duplicate_spans(
        corpus.make_documents(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.text for row in rows} == dict(enumerate(expected))


def test_word_ngram_dedup_matches_brute_force(spark):
    rng = random.Random(7)
    source_words, texts = corpus.words(rng, 4_000), []
    for _ in range(80):
        starts = rng.choices(range(len(source_words)), k=rng.randint(1, 4))
        texts.append(
            [
                word
                for offset in starts
                for word in source_words[offset : offset + rng.randint(20, 120)]
            ]
        )
    for period in (1, 2, 7, 25, 26, 27, 51, 80):
        texts += [
            (corpus.words(rng, period) * 200)[: period + repeat_length]
            for repeat_length in (50, 51, 130)
        ]
    seen, expected = set(), {}
    for doc_id, words in enumerate(texts):
        duplicate_indices = set()
        for start in range(len(words) - 50):
            span = tuple(words[start : start + 51])
            duplicate_indices |= (
                set(range(start, start + 51)) if span in seen else set()
            )
            seen.add(span)
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    docs = corpus.make_documents(spark, enumerate(map(" ".join, texts)))
    rows = remove_duplicate_spans(docs).collect()
    assert {row.doc_id: row.text.split() for row in rows} == expected


def test_overlapping_ranges_are_merged():
    assert remove_ranges("A. B. C. D. E.", [(6, 12), (3, 9)]) == ("A. E.", [(3, 12)])


def test_empty_input(spark):
    assert remove_duplicate_spans(corpus.make_documents(spark, [])).collect() == []
