"""Approximate maximum inner product search using an inverted file (IVF) index of rotated vectors.

Each vector is assigned to the inverted list of its nearest centroid. Lists are stored in pages of
bounded size, with the vectors rotated and laid out in column blocks. Queries are shuffled in bounded
blocks to the pages of the lists they probe, where :mod:`riskspark.llm.vector_scan` prunes most
candidates using partial distances. The nearest lists are probed first to establish a tight score
threshold for scanning the rest.

Input rows have a ``vec_id`` and an ``embedding``. A row is excluded if its id or vector is null, or
if the vector is empty, all zeros, or has a null, infinite or NaN component. Shorter vectors are
zero-padded. Rows with the same id are deduplicated, keeping the highest score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.sql import aliased_columns
from riskspark.llm.samples import sample_by_hash
from riskspark.llm.shipping import PortableBroadcast
from riskspark.llm.text_arrays import list_column
from riskspark.llm.vector_scan import (
    RandomRotation,
    VectorBatch,
    search_page_top_k,
    normalize_vectors,
)
from riskspark.sources.workspace import materialize, materialize_with_cleanup

# Approximate row limits for the one page and one query block that a task holds at a time.
ROWS_PER_PAGE = 1_024
QUERIES_PER_BLOCK = 512
KMEANS_ROUNDS = 10
SAMPLE_ROWS_PER_LIST = 16
# The first search round covers 1 / FIRST_ROUND_DIVISOR of the lists to probe.
FIRST_ROUND_DIVISOR = 8
_SIMILARITIES_PER_BATCH = 2**22


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Centroids are fitted on at most ``sample_cells`` vector components.

    ``lists`` defaults to the square root of the row count and is limited by the sample size.
    ``risk`` is the probability that one partial distance test prunes a borderline neighbour.
    """

    lists: int | None = None
    sample_cells: int = 2**21
    block_columns: int = 16
    risk: float = 0.002
    seed: int = 42


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and a double-precision ``embedding``, dropping invalid rows."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('Infinity'))"
    return df.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    ).filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")


def _to_padded_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert an Arrow list column to a matrix, zero-padding shorter lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = np.zeros((len(column), dimensions))
    matrix[np.arange(dimensions) < column.value_lengths().to_numpy()[:, None]] = (
        column.flatten()
    )
    return matrix


def _iter_cosine_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities between vectors and centroids in batches of bounded size."""
    batch_size = max(1, _SIMILARITIES_PER_BATCH // len(centroids))
    for start in range(0, len(vectors), batch_size):
        yield normalize_vectors(vectors[start : start + batch_size])[0] @ centroids.T


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            batch.argmax(axis=1)
            for batch in _iter_cosine_similarities(vectors, centroids)
        ]
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized from the first distinct rows of a shuffled sample."""
    if not len(sample):
        return np.eye(1, sample.shape[1])
    unit_vectors = normalize_vectors(sample)[0]
    centroids = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:n_lists]
    ]
    for _ in range(KMEANS_ROUNDS):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(
            cluster_sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors
        )
        is_nonzero = cluster_sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(cluster_sums[is_nonzero])[0]
    return centroids


def _best(hits: DataFrame, k: int) -> DataFrame:
    """Deduplicate hits and return the top ``k`` per query with their ``rank``."""
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    agg_exprs = aliased_columns(score="max(score)", place="min(place)")
    distinct_hits = hits.groupBy("query_id", "vec_id").agg(*agg_exprs)
    return distinct_hits.selectExpr(
        "query_id", rank_expr, "vec_id", "score", "place"
    ).filter(f"rank <= {k}")


def _build_index_pages(
    vectors: DataFrame, centroids: np.ndarray, rotation: RandomRotation, page_size: int
) -> DataFrame:
    """Assign vectors to their nearest centroids and split lists into pages of about ``page_size``."""
    broadcast_model = PortableBroadcast(vectors.sparkSession, (centroids, rotation))
    dimensions = centroids.shape[1]

    @F.arrow_udf("long")
    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                _to_padded_matrix(embeddings, dimensions), broadcast_model.value[0]
            )
        )

    def build_page(key: tuple[pa.Scalar, ...], page: pa.Table) -> pa.Table:
        originals = _to_padded_matrix(page["embedding"], dimensions)
        batch = VectorBatch.of(
            page["vec_id"].to_numpy(), originals, broadcast_model.value[1]
        )
        flat_columns = {
            name: [getattr(batch, name).ravel()]
            for name in ("ids", "originals", "lengths")
        }
        blocks = [[block.ravel() for block in batch.blocks]]
        return pa.table(
            {"list_no": [key[0]], "page_no": [key[1]], **flat_columns, "blocks": blocks}
        )

    assigned = materialize(
        vectors.distinct().withColumn("list_no", find_nearest_list("embedding"))
    )
    page_counts = assigned.groupBy("list_no").agg(
        *aliased_columns(n_pages=f"ceil(count(*) / {page_size})")
    )
    return (
        assigned.join(F.broadcast(page_counts), "list_no")
        .withColumn("page_no", F.pmod(F.xxhash64("vec_id"), "n_pages"))
        .groupBy("list_no", "page_no")
        .applyInArrow(
            build_page,
            "list_no long, page_no long, ids array<long>, originals array<double>, "
            "lengths array<double>, blocks array<array<float>>",
        )
    )


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """IVF index of materialized vector ``pages``, page counts per list and a query routing model.

    ``model`` holds the centroids, the row count of each list and the rotation. The sizes of both
    ``model`` and ``lists`` are bounded by the sample used to fit the centroids.
    """

    pages: DataFrame
    lists: DataFrame
    model: PortableBroadcast[tuple[np.ndarray, np.ndarray, RandomRotation]]
    n_lists: int
    dimensions: int

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Build an index over all valid rows. Searching an empty index returns no results."""
        vectors = select_valid_vectors(df)
        n_vectors, dimensions = vectors.selectExpr(
            "count(*)", "nvl(max(size(embedding)), 1)"
        ).first()
        sample_hash = F.xxhash64(F.lit(settings.seed), "vec_id")
        max_samples = settings.sample_cells // dimensions
        sample = sample_by_hash(
            vectors, sample_hash, max(1, max_samples), n_vectors
        ).toArrow()["embedding"]
        max_lists = max(1, len(sample) // SAMPLE_ROWS_PER_LIST)
        n_lists = min(settings.lists or math.isqrt(n_vectors), max_lists)
        centroids = _fit_centroids(_to_padded_matrix(sample, dimensions), n_lists)
        rotation = RandomRotation.draw(
            dimensions, settings.block_columns, settings.risk, settings.seed
        )

        page_size = min(ROWS_PER_PAGE, 2 * n_vectors // len(centroids) + 1)
        pages = materialize_with_cleanup(
            lambda: _build_index_pages(vectors, centroids, rotation, page_size)
        )
        size_aggs = aliased_columns(
            n_pages="max(page_no) + 1", n_vectors="sum(size(ids))"
        )
        lists = materialize(pages.groupBy("list_no").agg(*size_aggs))
        list_stats = lists.toArrow()
        list_sizes = np.zeros(len(centroids), dtype=np.int64)
        list_sizes[list_stats["list_no"].to_numpy()] = list_stats[
            "n_vectors"
        ].to_numpy()
        model = PortableBroadcast(df.sparkSession, (centroids, list_sizes, rotation))
        return cls(pages, lists.drop("n_vectors"), model, len(centroids), dimensions)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its ``probes`` nearest lists.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``. Self-matches
        are excluded and ties go to the smaller id. More lists are probed if these hold too few rows,
        so a query gets fewer than ``k`` results only if the index has no more candidates.
        """
        return self._search(self._prepared(queries), k, probes).drop("place")

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force :meth:`search` over all lists with pruning disabled.

        The extra ``place`` column is the zero-based position of the hit's list in the probe order.
        """
        centroids, list_sizes, rotation = self.model.value
        exact_rotation = rotation._replace(
            critical_shares=[1.0] * len(rotation.block_ends)
        )
        model = PortableBroadcast(
            self.pages.sparkSession, (centroids, list_sizes, exact_rotation)
        )
        return replace(self, model=model)._search(
            self._prepared(queries), k, self.n_lists
        )

    def probes_for(self, ground_truth: DataFrame, recall: float) -> int:
        """Return the fewest probes that cover a ``recall`` fraction of :meth:`exact_search` hits."""
        percentile_expr = f"percentile_disc({recall}) WITHIN GROUP (ORDER BY place)"
        return int(ground_truth.selectExpr(percentile_expr).first()[0] or 0) + 1

    def _prepared(self, queries: DataFrame) -> DataFrame:
        """Return the distinct valid queries, truncated to the index's dimensions."""
        truncated = F.slice("embedding", 1, self.dimensions)
        valid_queries = select_valid_vectors(
            select_valid_vectors(queries).withColumn("embedding", truncated)
        )
        return valid_queries.withColumnRenamed("vec_id", "query_id").distinct()

    def _search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        if k < 1 or probes < 1:
            raise ValueError("k and probes must be at least 1")
        routed = materialize(queries.withColumn("route", self._route(k, probes)))
        no_threshold = "DOUBLE('-Infinity')"
        first_round = routed.select(
            "*", *aliased_columns(to_beat=no_threshold, lists="route.near", skip="0")
        )
        first_round_hits = materialize(_best(self._probe(first_round, k), k))
        thresholds = first_round_hits.filter(f"rank = {k}").select("query_id", "score")
        second_round = routed.join(thresholds, "query_id", "left").select(
            "*",
            *aliased_columns(
                to_beat=f"nvl(score, {no_threshold})",
                lists="route.far",
                skip="size(route.near)",
            ),
        )
        return _best(
            self._probe(second_round, k).unionByName(first_round_hits.drop("rank")), k
        )

    def _route(self, k: int, probes: int) -> Column:
        """Select each query's lists, nearest first, for round one (``near``) and two (``far``)."""
        model, dimensions = self.model, self.dimensions

        @F.arrow_udf("near array<long>, far array<long>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            centroids, list_sizes, _ = model.value
            batches = []
            probe_rank = np.arange(len(centroids))
            for similarities in _iter_cosine_similarities(
                _to_padded_matrix(embeddings, dimensions), centroids
            ):
                probe_order = np.argsort(-similarities, axis=1, kind="stable")
                needs_more_rows = (
                    np.cumsum(list_sizes[probe_order], axis=1) - list_sizes[probe_order]
                    <= k
                )
                in_first_round = needs_more_rows | (
                    probe_rank < math.ceil(probes / FIRST_ROUND_DIVISOR)
                )
                round_masks = [in_first_round, ~in_first_round & (probe_rank < probes)]
                lists = [
                    list_column(probe_order[mask], mask.sum(axis=1))
                    for mask in round_masks
                ]
                batches.append(pa.StructArray.from_arrays(lists, ["near", "far"]))
            return pa.concat_arrays(batches)

        return route_queries("embedding")

    def _probe(self, queries: DataFrame, k: int) -> DataFrame:
        """Scan every page of each query's ``lists`` for scores of at least ``to_beat``."""
        model, dimensions = self.model, self.dimensions

        def scan_page(query_block: pa.Table, page_table: pa.Table) -> pa.Table:
            rotation, hits = model.value[2], [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
            if len(query_block) and len(page_table):
                ids, originals, norms = (
                    page_table[name][0].values.to_numpy()
                    for name in ("ids", "originals", "lengths")
                )
                blocks = [
                    b.values.to_numpy().reshape(len(ids), -1)
                    for b in page_table["blocks"][0]
                ]
                page = VectorBatch(ids, originals.reshape(len(ids), -1), norms, blocks)
                query_matrix = _to_padded_matrix(query_block["embedding"], dimensions)
                query_batch = VectorBatch.of(
                    query_block["query_id"].to_numpy(), query_matrix, rotation
                )
                hits = search_page_top_k(
                    query_batch, page, query_block["to_beat"].to_numpy(), k, rotation
                )
            query_id, probe_rank = (
                query_block[name].take(hits[0]) for name in ("query_id", "place")
            )
            return pa.table(
                [query_id, *hits[1:], probe_rank],
                ["query_id", "vec_id", "score", "place"],
            )

        probes = queries.selectExpr("*", "posexplode(lists) AS (place, list_no)")
        block_counts = probes.groupBy("list_no").agg(
            *aliased_columns(n_blocks=f"ceil(count(*) / {QUERIES_PER_BLOCK})")
        )
        tile_counts = materialize(block_counts.join(F.broadcast(self.lists), "list_no"))
        query_blocks = probes.join(F.broadcast(tile_counts), "list_no").selectExpr(
            "list_no",
            "explode(sequence(0L, n_pages - 1)) AS page_no",
            "pmod(xxhash64(query_id), n_blocks) AS block_no",
            "query_id",
            "embedding",
            "to_beat",
            "place + skip AS place",
        )
        pages = self.pages.join(F.broadcast(tile_counts), "list_no").selectExpr(
            *self.pages.columns, "explode(sequence(0L, n_blocks - 1)) AS block_no"
        )
        tile_keys = ["list_no", "page_no", "block_no"]
        cogrouped = query_blocks.groupBy(*tile_keys).cogroup(pages.groupBy(*tile_keys))
        return cogrouped.applyInArrow(
            scan_page, "query_id long, vec_id long, score double, place int"
        )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true (query, neighbour) pairs in ``results``, or 1 if there are none."""
    retrieved = results.select("query_id", "vec_id", F.lit(1.0).alias("is_found"))
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    return joined.selectExpr("nvl(avg(nvl(is_found, 0D)), 1D)").first()[0]


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    max_trial_queries: int = 200,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index ``df`` and find each query's ``k`` nearest neighbours at a target ``recall``.

    Up to ``max_trial_queries`` queries are also run by brute force against all rows. This ground
    truth is used to tune the number of probes and to compute ``trial_recall``, which is added to the
    columns of :meth:`VectorIndex.search`. Less clustered vectors require more probes.

    Null, zero and non-finite vectors and rows with null ids are excluded, and duplicate rows count
    once. Empty input produces empty output. Other columns are ignored.
    """
    index = VectorIndex.build(df, settings)
    trial_queries = sample_by_hash(
        select_valid_vectors(queries), F.xxhash64("vec_id"), max_trial_queries
    )
    ground_truth = materialize_with_cleanup(
        lambda: index.exact_search(trial_queries, k)
    )
    results = materialize_with_cleanup(
        lambda: index.search(queries, k, index.probes_for(ground_truth, recall))
    )
    return results.withColumn(
        "trial_recall", F.lit(measure_recall(results, ground_truth))
    )
