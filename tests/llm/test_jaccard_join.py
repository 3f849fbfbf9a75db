"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from riskspark.llm import jobs, set_families
from riskspark.llm.components import connected_components
from riskspark.llm.jaccard_join import drop_near_duplicates, group_by_jaccard_similarity
from riskspark.llm.joins import MAX_BROADCAST_KEYS
from tests.llm import corpus
from tests.support import create_session_with_config

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def smallest_reachable(adjacency):
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


def brute_force(texts, width=5, percent=75):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in texts if doc_id is not None
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    adjacency = {
        doc_id: [
            other_id
            for other_id, overlap in Counter(
                d for shingle in doc_shingles for d in inverted_index[shingle]
            ).items()
            if other_id != doc_id
            and 100 * overlap
            >= percent * (len(doc_shingles) + len(shingle_sets[other_id]) - overlap)
        ]
        for doc_id, doc_shingles in shingle_sets.items()
    }
    component_ids = smallest_reachable(adjacency)
    return sorted(
        (d, len(shingle_sets[d]), component_ids[d], len(adjacency[d]))
        for d in shingle_sets
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    word_lists = [corpus.words(rng, rng.randint(1, 60)) for _ in range(60)]
    original = corpus.words(rng, 150)
    word_lists += [
        corpus.mutate_words(rng, original, rng.randint(0, 9)) for _ in range(400)
    ]
    word_lists += [word_lists[70]] * 150
    for _ in range(25):
        base = corpus.words(rng, rng.randint(8, 200))
        word_lists += [
            corpus.mutate_words(rng, base, rng.randint(0, 4))
            for _ in range(rng.randint(2, 5))
        ]
    chain = corpus.words(rng, 500)
    word_lists += [chain[start : start + 100] for start in range(0, 400, 10)]
    template = corpus.words(rng, 80)
    word_lists += [template + corpus.words(rng, rng.randint(0, 30)) for _ in range(130)]
    parts = [corpus.words(rng, 25) for _ in range(7)]
    word_lists += [sum(rng.sample(parts, rng.randint(1, 6)), []) for _ in range(120)]
    # Sets of 40, 30 and 29 shingles: the 40/30 pair is exactly at the similarity threshold.
    for prefix_length in (34, 33):
        boundary_doc = corpus.words(rng, 44)
        word_lists += [boundary_doc, boundary_doc[:prefix_length]]
    long_doc = corpus.words(rng, 40_000)
    word_lists += [
        long_doc,
        corpus.mutate_words(rng, long_doc, 500),
        long_doc[:20_000] + corpus.words(rng, 20_000),
    ]
    doc_texts = [" ".join(words) for words in word_lists]
    doc_texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two two",
        "É",
        "é",
    ]
    doc_texts += ["a\u00a0b", "a b", "a\x1cb", "x " * 50, "x " * 9]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(doc_texts))
    rows = list(zip(ids, doc_texts, strict=True))
    return [*rows, rows[0], rows[80], (None, "a b")]


def test_components_and_link_counts_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(set_families, "PAGE_MEMBERS", 40)
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    assert sorted(
        map(tuple, group_by_jaccard_similarity(docs).collect())
    ) == brute_force(texts)


def test_custom_shingle_width_and_threshold(spark, texts):
    short_texts = [(doc_id, text) for doc_id, text in texts if len(text or "") < 900]
    result_df = group_by_jaccard_similarity(
        corpus.make_documents(spark, short_texts), width=2, percent=40
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(short_texts, 2, 40)


def test_keeps_lowest_id_per_component_with_broadcast_disabled(spark, texts):
    session = create_session_with_config(
        spark, {MAX_BROADCAST_KEYS.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    docs = corpus.with_conflicting_columns(corpus.make_documents(session, texts))
    deduplicated = drop_near_duplicates(docs).drop("text").collect()
    expected_ids = {
        None,
        *(component_id for _, _, component_id, _ in brute_force(texts)),
    }
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        d for d, _ in texts if d in expected_ids
    )
    assert corpus.conflicting_columns_preserved(deduplicated[0])


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = jobs.read_corpus_table(spark, sample_dir, "documents")[
        "doc_id", "text"
    ].collect()
    actual = jobs.group_near_duplicates(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force(texts)


def test_empty_input(spark):
    result_df = group_by_jaccard_similarity(corpus.make_documents(spark, []))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert result_df.collect() == []


def test_connected_components_of_path_and_star_with_max_id_hub(spark):
    path = random.Random(2).sample(range(100), 30)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 800)),
    ]
    edges_df = corpus.table(
        spark, [*edges, edges[0], (7000, 7000), (None, 5)], "node long, other long"
    )
    expected = {node: min(path) for node in path} | {
        n: 500 for n in (999, *range(500, 800))
    }
    actual = dict(connected_components(edges_df).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}
