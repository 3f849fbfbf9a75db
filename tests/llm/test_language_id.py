"""Tests for language identification using held-out sample data and synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskspark.llm import jobs
from riskspark.llm.language_id import (
    TrainingSettings,
    _Example,
    _pack_bucket_counts,
    fit_language_model,
    identify_languages,
)
from riskspark.llm.subwords import Subwords
from tests.llm import corpus
from tests.support import collected_sizes

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {
    "aa": "aaeeiklmnt",
    "bb": "aeoourstnb",
    "cc": "éeaiuvrslç",
    "dd": "абвгдежзик",
}


def generate_labelled_docs(rng, count, most_words=80):
    for doc_id in range(count):
        lang = rng.choice(list(ALPHABETS))
        yield doc_id, " ".join(
            corpus.words(rng, rng.randint(5, most_words), ALPHABETS[lang])
        ), lang


@pytest.fixture(scope="module")
def training_docs(spark):
    rows = [
        *generate_labelled_docs(random.Random(15), 500),
        (None, None, "aa"),
        (1, "12", "zz"),
        (2, "a", None),
    ]
    return corpus.with_conflicting_columns(corpus.table(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def model(training_docs):
    return fit_language_model(training_docs, TrainingSettings(sample_texts=400))


def test_held_out_texts_are_identified_and_accepted(spark, model):
    docs = corpus.table(
        spark, list(generate_labelled_docs(random.Random(16), 400)), SCHEMA
    )
    rows = identify_languages(corpus.with_conflicting_columns(docs), model).collect()
    assert model.languages == tuple(ALPHABETS) and corpus.conflicting_columns_preserved(
        rows[0]
    )
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows])
        >= 0.99
    )


def test_collected_sample_uses_under_three_bytes_per_subword_count(spark):
    rows = list(generate_labelled_docs(random.Random(18), 40, most_words=2_000))
    subwords = Subwords(
        pa.array([text for _, text, _ in rows]), TrainingSettings.buckets
    )
    num_nonzero = sum(
        len(subwords.bag(text_index, slice(None))[0]) for text_index in range(len(rows))
    )
    with collected_sizes(spark) as sizes:
        fit_language_model(corpus.table(spark, rows, SCHEMA))
    assert 0 < sum(sizes) < 3 * num_nonzero


def test_packed_subword_counts_round_trip():
    bag = np.array([0, 1, 300, 70_000, 2**30]), np.array(
        [1, 255, 256, 70_000, 2**25], np.float32
    )
    np.testing.assert_equal(_Example(0, _pack_bucket_counts(*bag)).bag(), bag)


def test_rejects_texts_without_letters_and_unknown_scripts(spark, model):
    rng = random.Random(17)
    prefix, body = (
        corpus.words(rng, n, ALPHABETS[lang])
        for n, lang in ((5_000, "aa"), (90_000, "bb"))
    )
    texts = [
        None,
        "",
        " \n",
        "12 + 3 😀",
        "γλώσσα που δεν έμαθε ποτέ",
        " ".join(prefix + body),
    ]
    rows = sorted(
        identify_languages(
            corpus.make_documents(spark, enumerate(texts)), model
        ).collect()
    )
    assert {(row.lang_pred, row.score, row.rejected) for row in rows[:4]} == {
        ("und", 0, True)
    }
    assert rows[4].rejected and rows[4].lang_pred in ALPHABETS
    assert (rows[5].lang_pred, rows[5].rejected) == ("bb", False)


def test_label_noise_does_not_cause_clean_texts_to_be_rejected(spark):
    rows = list(generate_labelled_docs(random.Random(21), 800))
    noisy_rows = [
        (n, text, rows[n - 1][2] if n % 12 == 0 else lang) for n, text, lang in rows
    ]
    docs = corpus.table(spark, noisy_rows, SCHEMA)
    assert (
        identify_languages(docs, fit_language_model(docs)).filter("rejected").count()
        <= 8
    )


def test_filtering_on_predictions_evaluates_udf_once(training_docs, model, capsys):
    identify_languages(training_docs, model).filter("NOT rejected").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_model_is_invariant_to_partitioning_and_duplicates(training_docs, model):
    retrained = fit_language_model(
        training_docs.union(training_docs), TrainingSettings(sample_texts=400)
    )
    assert (
        np.array_equal(retrained.logits, model.logits)
        and retrained.least_score == model.least_score
    )


def test_subwords_ignore_case_and_punctuation():
    subwords = Subwords(
        pa.array(["Ab, cd", "(ab) 12 CD!", "ab-cd", "", None, "ab"]), 2**20
    )
    assert subwords.counts().tolist() == [12, 12, 12, 0, 0, 6]
    assert len({tuple(subwords.bag(n, slice(None))[0]) for n in range(3)}) == 1


def test_job_is_accurate_and_calibrated_on_sample_data(spark, sample_dir):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    held_out_df = jobs.predict_languages(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(docs, "doc_id").collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy >= 0.97 and np.mean([row.rejected for row in rows]) <= 0.03
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.02)


def test_model_trained_on_empty_input_rejects_all_texts(spark, model):
    empty_df = corpus.table(spark, [], SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    untrained_model = fit_language_model(empty_df)
    (row,) = identify_languages(
        corpus.make_documents(spark, [(1, "a")]), untrained_model
    ).collect()
    assert (row.lang_pred, row.rejected) == ("und", True)
