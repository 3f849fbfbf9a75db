"""Test URL rules on handwritten cases and the tree model on held-out URLs. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskspark.llm import jobs
from riskspark.llm.url_filter import entropy, filter_urls, train_url_model
from tests.llm import corpus

CASES = {
    "http://example.com/": ("example.com", "/", "com/", "allow"),
    "http://A.Example.COM/en/X?q=/de/#f": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
    "http://example.com?x=/": ("example.com", "", None),
    "http://example.com:80/": ("example.com:80", "/", None),
    "http://É.example.org/"
    + "a" * 100_000: ("É.example.org", "/" + "a" * 100_000, None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def generate_urls(rng, count):
    for _ in range(count):
        name, topic, page = corpus.words(rng, 3)
        kind = rng.randrange(5)
        if kind == 0:
            yield f"http://{name}{rng.randrange(10**6)}-{topic}.example/{page}", "block"
        elif kind == 1:
            query = "&".join(
                f"{key}={rng.randrange(99)}" for key in corpus.words(rng, 4)
            )
            yield f"http://{name}.example/{page}?{query}", "block"
        elif kind == 2:
            yield f"http://{name}.invalid/{topic}/{page}", "block"
        else:
            yield f"http://{name}.example/{topic}/{page}", "allow"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_urls(random.Random(10), 900),
        (None, "block"),
        ("http://a.example/", None),
    ]
    labelled_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, "url string, verdict string")
    )
    return train_url_model(labelled_df, sample_urls=600, n_trees=5)


def test_model_classifies_held_out_urls(spark, model):
    held_out = list(generate_urls(random.Random(11), 500))
    pages_df = corpus.table(spark, held_out, "url string, truth string")
    rows = filter_urls(pages_df, {}, model).collect()
    assert sum(row.verdict == row.truth for row in rows) >= 0.98 * len(rows)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    pages_df = corpus.table(
        spark, [(url, "stale") for url in CASES] * 2, "url string, verdict string"
    )
    rows = filter_urls(
        corpus.with_conflicting_columns(pages_df), jobs.URL_RULES, model
    ).collect()
    assert len(rows) == 2 * len(CASES) and corpus.conflicting_columns_preserved(rows[0])
    for row in rows:
        expected = (*CASES[row.url], "block" if row.block_score > 0.5 else "allow")[:4]
        assert (row.host, row.path, row.rule, row.verdict) == expected


@pytest.mark.parametrize(
    ("rules", "verdict"), [({}, "allow"), ({"com/": "block"}, "block")]
)
def test_insufficient_labels_produce_constant_model(spark, rules, verdict):
    pages_df = corpus.table(
        spark, [("http://example.com/",), ("http://example.org/",)], "url string"
    )
    assert {row.verdict for row in filter_urls(pages_df, rules).collect()} == {verdict}


def test_entropy(spark):
    texts_df = corpus.table(
        spark, [("",), ("aaaa",), ("abab",), ("a😀c",)], "text string"
    )
    actual = dict(texts_df.select("text", entropy(F.col("text"))).collect())
    assert actual == pytest.approx({"": 0, "aaaa": 0, "abab": 1, "a😀c": math.log2(3)})


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(corpus.table(spark, [], "url string"), jobs.URL_RULES).collect()
        == []
    )
