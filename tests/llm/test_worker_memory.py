"""Test peak and retained memory of text operators in a Python worker. All texts are synthetic."""

import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from riskspark.llm import tokens
from riskspark.llm.jobs import default_tokenizer_file
from riskspark.llm.language_id import LanguageModel, identify_languages
from riskspark.llm.shingles import build_shingle_table, prefilter_documents
from riskspark.llm.subwords import Subwords
from tests.llm import corpus

LOGITS = np.arange(2_000, dtype=np.int32).reshape(2, -1)
STEPS = {
    "languages": lambda docs: identify_languages(
        docs, LanguageModel(("aa", "bb"), LOGITS)
    ),
    "screen": lambda docs: prefilter_documents(docs, 5, 75),
    "sets": lambda docs: build_shingle_table(docs, 5),
    "tokens": lambda docs: tokens.tokenize_documents(docs, default_tokenizer_file()),
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    return [" ".join(corpus.words(rng, 1_000)) for _ in range(600)]


def get_worker_memory_mb(spark):
    """Return the current anonymous RSS and peak RSS, in MB, of the worker that runs the next task."""

    def read_memory_usage(batches):
        list(batches)
        sizes_kb = dict(
            re.findall(r"(\w+):\s+(\d+) kB", Path("/proc/self/status").read_text())
        )
        yield pa.record_batch(
            {"size": [int(sizes_kb[name]) / 1024 for name in ("RssAnon", "VmHWM")]}
        )

    rows = (
        spark.range(1, numPartitions=1)
        .mapInArrow(read_memory_usage, "size double")
        .collect()
    )
    return np.array([row.size for row in rows])


@pytest.mark.parametrize(
    ("name", "most_kept"),
    [("languages", 15), ("screen", 15), ("sets", 25), ("tokens", 45)],
)
def test_worker_releases_memory_after_task(spark, monkeypatch, texts, name, most_kept):
    # Workers are pooled by environment, so a unique value gives these tasks a fresh, dedicated worker.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKER_POOL", name)

    def run_and_measure(input_texts):
        result_df = STEPS[name](
            corpus.make_documents(spark, enumerate(input_texts)).coalesce(1)
        )
        result_df.coalesce(1).write.format("noop").mode("append").save()
        return get_worker_memory_mb(spark)

    baseline_mb = run_and_measure(texts[:1])
    retained_mb, peak_mb = run_and_measure(texts) - baseline_mb
    assert retained_mb < most_kept < peak_mb


def test_subwords_peak_memory_is_bounded_for_large_vocabulary(texts):
    column = pa.array(texts)
    Subwords(column[:1], LOGITS.shape[1])
    tracemalloc.start()
    try:
        subwords = Subwords(column, LOGITS.shape[1])
        sums = subwords.sums(LOGITS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for text_idx in range(len(texts)):
        single_text = Subwords(column[text_idx : text_idx + 1], LOGITS.shape[1])
        buckets, counts = single_text.bag(0, slice(None))
        np.testing.assert_equal(subwords.bag(text_idx, slice(None)), (buckets, counts))
        np.testing.assert_equal(sums[text_idx], LOGITS[:, buckets] @ counts)
    assert peak_bytes < 35 * column.nbytes


def test_word_cache_eviction_preserves_token_ids(monkeypatch, texts):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 100_000)
    tokenizer_definition = Path(default_tokenizer_file()).read_text("utf-8")
    repeated_texts = [texts[i] for i in (0, 1, 0, 2, 3, 1, 4, 4, 0)]
    single_batch_ids, _ = tokens.BatchEncoder(tokenizer_definition).encode(
        pa.array(repeated_texts)
    )
    encoder = tokens.BatchEncoder(tokenizer_definition)
    per_text_ids = [encoder.encode(pa.array([text]))[0] for text in repeated_texts]
    np.testing.assert_equal(np.concatenate(per_text_ids), single_batch_ids)
