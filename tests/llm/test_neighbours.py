"""Tests for nearest neighbour search against exact brute-force inner products."""

from collections import defaultdict

import numpy as np
import pytest

from riskspark.llm import jobs, vector_scan
from riskspark.llm.neighbours import find_nearest_neighbours
from riskspark.llm.vector_scan import (
    RandomRotation,
    VectorBatch,
    distance_fraction_quantile,
)
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>"


def recall_and_hits(rows, vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), dtype=float)
    hits, true_positives = defaultdict(list), 0
    for row in sorted(rows, key=lambda row: row.rank):
        hits[row.query_id].append(row)
    assert set(hits) == set(query_ids)
    for query_id, query_hits in hits.items():
        scores = (matrix * vectors[query_id]).sum(axis=1)
        exact_top_k = [i for i in ids[np.lexsort((ids, -scores))] if i != query_id][:k]
        assert [row.rank for row in query_hits] == list(range(1, len(exact_top_k) + 1))
        assert query_hits == sorted(
            query_hits, key=lambda row: (-row.score, row.vec_id)
        )
        for row in query_hits:
            assert row.score == pytest.approx(
                scores[ids == row.vec_id][0], rel=1e-12, abs=1e-15
            )
        true_positives += len(set(exact_top_k) & {row.vec_id for row in query_hits})
    return true_positives / len(rows), {
        query: [r.vec_id for r in query_hits] for query, query_hits in hits.items()
    }


def test_recall_on_clustered_vectors_with_varied_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(30, 40))[rng.integers(30, size=4_000)] + rng.normal(
        size=(4_000, 40)
    )
    points *= rng.lognormal(0, 0.3, (4_000, 1))
    points[:1_500] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    df = corpus.table(spark, list(vectors.items()), SCHEMA)
    rows = find_nearest_neighbours(df, df.filter("vec_id % 4 = 0"), k=10).collect()
    recall, hits = recall_and_hits(rows, vectors, range(0, 4_000, 4), 10)
    assert recall >= 0.9 and rows[0].trial_recall == pytest.approx(recall, abs=0.05)
    assert hits[4] == [0, 1, 2, 3, 5, 6, 7, 8, 9, 10]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {
        0: [1.0, 2.0],
        1: [-1.0, -2.0],
        2: [1e-30, 0.0],
        3: [3e30, 1.0],
        4: [5.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    input_rows = [*(vectors | {4: [5.0]}).items(), (0, vectors[0]), (None, [1.0, 1.0])]
    df = corpus.with_conflicting_columns(
        corpus.table(spark, [*input_rows, *enumerate(invalid_vectors, 5)], SCHEMA)
    )
    assert (
        recall_and_hits(
            find_nearest_neighbours(df, df).collect(), vectors, vectors, 20
        )[0]
        == 1
    )


def test_job_meets_recall_target_on_sample_data(spark, sample_dir):
    embeddings_df = jobs.read_corpus_table(spark, sample_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    rows = jobs.search_embeddings(spark, sample_dir).collect()
    assert (
        recall_and_hits(rows, vectors, [i for i in vectors if i % 20 == 0], 20)[0]
        >= 0.9
    )


def test_distance_fraction_quantile_matches_empirical_tail_probability():
    squares = np.random.default_rng(13).normal(size=(100_000, 64)) ** 2
    fractions = squares[:, :16].sum(axis=1) / squares.sum(axis=1)
    assert (
        fractions > distance_fraction_quantile(16, 64, 0.01)
    ).mean() == pytest.approx(0.01, abs=0.002)


def test_prunes_most_candidates_within_first_half_of_dimensions():
    rotation = RandomRotation.draw(64, 16, 0.002, 0)
    rng = np.random.default_rng(14)
    points = vector_scan.normalize_vectors(rng.normal(size=(256, 64)))[0]
    batch = VectorBatch.of(np.arange(256), points, rotation)
    half_batch = batch._replace(blocks=batch.blocks[:2])
    half_rotation = rotation._replace(critical_shares=rotation.critical_shares[:2])
    candidates, _ = vector_scan.prune_candidate_pairs(
        half_batch, half_batch, slice(0, 256), np.full(256, 0.6), half_rotation
    )
    assert 256 <= len(candidates) < 0.05 * 256**2


def test_empty_input(spark):
    df = corpus.table(spark, [], SCHEMA)
    assert find_nearest_neighbours(df, df).collect() == []
