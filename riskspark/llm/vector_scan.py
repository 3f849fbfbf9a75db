"""Top-k search of one page of vectors for a batch of queries, with early candidate pruning.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` coordinates
follows a Beta(d/2, (D-d)/2) distribution. A partial distance therefore gives a hypothesis test of
whether a candidate is within the distance threshold (Gao and Long, "High-Dimensional Approximate
Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations"). The test runs
after each block of columns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Candidates per tile. Score thresholds are tightened after each tile.
TILE_ROWS = 256
# Maximum number of coordinates gathered at once for query-candidate pairs.
_MAX_GATHER_ELEMENTS = 2**21
# Tolerance for float32 rounding error in distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-5


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of ``vectors``, which must be non-zero."""
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return vectors / scale / norms, (scale * norms)[:, 0]


def distance_fraction_quantile(
    prefix_dims: int, dimensions: int, alpha: float
) -> float:
    """Return the ``1 - alpha`` quantile of the squared-distance fraction in ``prefix_dims`` dimensions."""
    if prefix_dims >= dimensions or not alpha:
        return 1.0
    # Substituting fraction = sin(angle)**2 removes the Beta density's poles, allowing grid integration.
    angle = (np.arange(20_000) + 0.5) * np.pi / 40_000
    remaining_dims = dimensions - prefix_dims
    log_density = (prefix_dims - 1) * np.log(np.sin(angle)) + (
        remaining_dims - 1
    ) * np.log(np.cos(angle))
    cdf = np.cumsum(np.exp(log_density - log_density.max()))
    return float(np.sin(angle[np.searchsorted(cdf, (1 - alpha) * cdf[-1])]) ** 2)


class RandomRotation(NamedTuple):
    """A random rotation with the end offset and critical distance fraction of each column block."""

    matrix: np.ndarray
    block_ends: list[int]
    critical_shares: list[float]

    @classmethod
    def draw(
        cls, dimensions: int, block_columns: int, alpha: float, seed: int
    ) -> RandomRotation:
        """Sample a rotation. ``alpha`` is the probability that one test prunes a borderline match."""
        matrix, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        ends = [*range(block_columns, dimensions, block_columns), dimensions]
        return cls(
            matrix,
            ends,
            [distance_fraction_quantile(end, dimensions, alpha) for end in ends],
        )

    def blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate unit vectors and return one float32 matrix per column block."""
        parts = np.split(unit_vectors @ self.matrix, self.block_ends[:-1], axis=1)
        return [np.ascontiguousarray(part, dtype=np.float32) for part in parts]


class VectorBatch(NamedTuple):
    """Vector ids, original vectors, L2 norms, and rotated unit vectors in column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, rotation: RandomRotation
    ) -> VectorBatch:
        """Normalize and rotate the vectors, then split them into column blocks."""
        unit_vectors, norms = normalize_vectors(vectors)
        return cls(ids, vectors, norms, rotation.blocks(unit_vectors))


class SearchHits(NamedTuple):
    """Parallel arrays of query index, candidate id and inner product score."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> SearchHits:
        """Return the top ``k`` hits per query by descending score, breaking ties by smaller id."""
        order = np.lexsort((self.vec_id, -self.score, self.query))
        query_idx = self.query[order]
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return SearchHits(*(column[top_k_idx] for column in self))


def paired_inner_products(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of the selected row pairs. Results do not depend on row position."""
    chunk_size = max(1, _MAX_GATHER_ELEMENTS // a.shape[1])
    products = np.empty(len(a_rows), dtype=a.dtype)
    for start in range(0, len(a_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = (
            a.take(a_rows[chunk], axis=0) * b.take(b_rows[chunk], axis=0)
        ).sum(axis=1)
    return products


def prune_candidate_pairs(
    queries: VectorBatch,
    page: VectorBatch,
    tile: slice,
    min_scores: np.ndarray,
    rotation: RandomRotation,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the test after every block."""
    # Convert each inner product threshold to a squared distance between the unit vectors.
    cosine = np.clip(
        (min_scores / queries.lengths)[:, None] / page.lengths[tile], -2, 2
    )
    shape = cosine.shape
    sq_radius = np.where(cosine < -1, np.inf, 2 - 2 * cosine).ravel()
    active = np.arange(sq_radius.size)
    partial_dist = np.zeros(sq_radius.size, dtype=np.float32)
    for block_idx, critical_fraction in enumerate(rotation.critical_shares):
        query_block = queries.blocks[block_idx]
        page_block = page.blocks[block_idx][tile]
        query_sq_norms = (query_block * query_block).sum(axis=1)
        page_sq_norms = (page_block * page_block).sum(axis=1)
        # While many pairs are active, one matrix product is cheaper than gathering their rows.
        if len(active) * 16 > shape[0] * shape[1]:
            distances = (
                query_sq_norms[:, None]
                + page_sq_norms
                - 2 * (query_block @ page_block.T)
            )
            partial_dist += distances.ravel().take(active)
        else:
            query_idx, row_idx = np.divmod(active, shape[1])
            partial_dist += query_sq_norms[query_idx] + page_sq_norms[row_idx]
            partial_dist -= 2 * paired_inner_products(
                query_block, query_idx, page_block, row_idx
            )
        passed = np.flatnonzero(
            partial_dist <= critical_fraction * sq_radius + _ROUNDING_TOLERANCE
        )
        active = active.take(passed)
        partial_dist = partial_dist.take(passed)
        sq_radius = sq_radius.take(passed)
    query_idx, row_idx = np.divmod(active, shape[1])
    return query_idx, row_idx + tile.start


def search_page_top_k(
    queries: VectorBatch,
    page: VectorBatch,
    min_scores: np.ndarray,
    k: int,
    rotation: RandomRotation,
) -> SearchHits:
    """Return each query's top ``k`` candidates scoring at least ``min_scores``, excluding itself.

    Candidates that survive pruning are scored exactly, using the original vectors.
    """
    min_scores = min_scores.copy()
    top_k = SearchHits(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))
    for start in range(0, len(page.ids), TILE_ROWS):
        query_idx, row_idx = prune_candidate_pairs(
            queries, page, slice(start, start + TILE_ROWS), min_scores, rotation
        )
        scores = paired_inner_products(
            queries.originals, query_idx, page.originals, row_idx
        )
        is_hit = (scores >= min_scores[query_idx]) & (
            queries.ids[query_idx] != page.ids[row_idx]
        )
        new_hits = (query_idx[is_hit], page.ids[row_idx[is_hit]], scores[is_hit])
        top_k = SearchHits(
            *map(np.concatenate, zip(top_k, new_hits, strict=True))
        ).best(k)
        is_kth = (
            np.arange(len(top_k.query)) - np.searchsorted(top_k.query, top_k.query)
            == k - 1
        )
        min_scores[top_k.query[is_kth]] = top_k.score[is_kth]
    return top_k
