"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

Each row is assigned to the index partition (``part``) that the `Router` ranks highest for it. A
query probes its top-ranked partitions, and their rows are reranked by exact cosine similarity. The
number of probes is calibrated by a brute-force search on a sample of the queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm import batches
from plumbline.llm.batches import Batches
from plumbline.llm.partition_router import Router
from plumbline.runtime.scratch import materialize

_VECTORS_SCHEMA = "vec_id long, vector array<double>, part long"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double, part long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MIN_SAMPLES_PER_PART = 16
_MAX_MATRIX_CELLS = 1 << 20
_PAIR_BATCH_SIZE = 1 << 13
# Upper bound on the rounding difference between matrix-product and pairwise cosine similarities.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    The router is trained on at most ``sample_rows`` rows, with ``graph_neighbours`` edges each.
    Enough partitions are probed to reach ``recall`` on at most ``calibration_queries`` queries.
    Both samples are selected by a hash of the id. Each task compares about ``block_rows`` rows with
    at most about as many queries, regardless of partition skew.
    """

    sample_rows: int = 16_384
    graph_neighbours: int = 30
    recall: float = 0.97
    calibration_queries: int = 512
    block_rows: int = 8192


@dataclass(frozen=True)
class Calibration:
    """The number of ``probes`` per query, and the ``recall`` measured with that number."""

    probes: int
    recall: float


class PartitionIndex:
    """A nearest neighbour index over a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows and queries are dropped if their id is null, or if their vector is null, empty or zero, has
    a null or non-finite component, or differs in length from the most common one among the rows.
    For duplicate ids, the first vector in sort order is kept. Other columns are ignored.
    """

    def __init__(
        self, vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        self._settings = settings
        self._spark = vectors_df.sparkSession
        valid_df = _filter_valid_vectors(vectors_df)
        lengths_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        self._dimensions, num_rows = lengths_df.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if not num_rows:
            return
        valid_df = materialize(
            _deduplicate_by_id(valid_df, self._dimensions), "vectors"
        )
        sample = _to_unit_vectors(_sample_vectors(valid_df, settings.sample_rows))
        target_parts = min(2 * math.sqrt(num_rows), len(sample) / _MIN_SAMPLES_PER_PART)
        depth = int(math.log2(max(target_parts, 1)))
        self._router = router = Router(sample, depth, settings.graph_neighbours)

        def assign_parts(batch_iter: Batches) -> Batches:
            for batch in filter(len, batch_iter):
                yield batch.append_column(
                    "part", pa.array(router.likeliest(_to_unit_vectors(batch)))
                )

        self._rows = materialize(
            batches.map_partitions(valid_df, assign_parts, _VECTORS_SCHEMA), "index"
        )
        self._part_sizes = self._count_by_part(self._rows)

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the cosine similarity in double precision, and ties go to the smaller id. The
        query's own id is excluded. A query gets fewer than ``k`` rows only if the index has fewer.
        """
        if not self._dimensions:
            return self._spark.createDataFrame([], _RESULT_SCHEMA)
        valid_df = materialize(
            _deduplicate_by_id(_filter_valid_vectors(queries_df), self._dimensions),
            "queries",
        )
        routed_df = materialize(
            self._route(valid_df, k, self._calibrate(valid_df, k).probes), "routes"
        )
        row_blocks = self._blocks(self._part_sizes)
        query_blocks = self._blocks(self._count_by_part(routed_df))

        def rerank(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            return _find_nearest_neighbours(tile_queries, tile_rows, k)

        tile_keys = ["part", "query_block", "row_block"]
        tiled_rows_df = _assign_tiles(
            self._rows, row_block=row_blocks, query_block=query_blocks
        )
        matches_df = (
            _assign_tiles(routed_df, query_block=query_blocks, row_block=row_blocks)
            .groupBy(tile_keys)
            .cogroup(tiled_rows_df.groupBy(tile_keys))
            .applyInArrow(rerank, _MATCHES_SCHEMA)
        )
        return _select_top_k(matches_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(self, queries_df: DataFrame, k: int) -> Calibration:
        """Return the probe count `search` would use for these queries, and its measured recall."""
        return self._calibrate(
            _deduplicate_by_id(_filter_valid_vectors(queries_df), self._dimensions), k
        )

    def _calibrate(self, queries_df: DataFrame, k: int) -> Calibration:
        """Choose the probe count that meets the target recall on a brute-forced query sample."""
        sample = _sample_vectors(
            queries_df, self._settings.calibration_queries
        ).sort_by("vec_id")
        if not len(sample):
            return Calibration(1, 1.0)

        def search_exact(batch_iter: Batches) -> Batches:
            for batch in batch_iter:
                yield from _find_nearest_neighbours(sample, batch, k).to_batches()

        ground_truth = _select_top_k(
            batches.map_partitions(self._rows, search_exact, _MATCHES_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        part_ranks = (
            np.argsort(self._router.ranked(_to_unit_vectors(sample)), axis=1) + 1
        )
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        required_probes = part_ranks[query_idx, ground_truth["part"].to_numpy()]
        num_probes = int(
            np.quantile(required_probes, self._settings.recall, method="inverted_cdf")
        )
        return Calibration(num_probes, float(np.mean(required_probes <= num_probes)))

    def _route(self, queries_df: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Emit a row per query and probed partition, adding probes to cover over ``k`` rows."""
        router = self._router
        part_sizes = self._part_sizes
        chunk_size = max(_MAX_MATRIX_CELLS // (router.parts * router.dimensions), 1)

        def route_queries(batch_iter: Batches) -> Batches:
            for batch in batch_iter:
                for chunk in (
                    batch.slice(start, chunk_size)
                    for start in range(0, len(batch), chunk_size)
                ):
                    ranked_parts = router.ranked(_to_unit_vectors(chunk))
                    rows_scanned = (
                        np.cumsum(part_sizes[ranked_parts], axis=1)
                        - part_sizes[ranked_parts]
                    )
                    query_idx, probe_idx = np.nonzero(
                        (np.arange(router.parts) < num_probes) | (rows_scanned <= k)
                    )
                    yield chunk.take(query_idx).append_column(
                        "part", pa.array(ranked_parts[query_idx, probe_idx])
                    )

        return batches.map_partitions(queries_df, route_queries, _VECTORS_SCHEMA)

    def _count_by_part(self, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy("part").count().collect())
        return np.array([counts.get(part, 0) for part in range(self._router.parts)])

    def _blocks(self, part_sizes: np.ndarray) -> Column:
        """Return a column with the number of blocks that each row's partition is split into."""
        block_counts = np.maximum(-(-part_sizes // self._settings.block_rows), 1)
        return F.expr(f"array({', '.join(map(str, block_counts))})[part]").cast("long")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(vector, lambda component: component != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_by_id(df: DataFrame, dimensions: int) -> DataFrame:
    filtered_df = df.filter(F.size("vector") == dimensions)
    return filtered_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_vectors(df: DataFrame, max_rows: int) -> pa.Table:
    return df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_rows).toArrow()


def _assign_tiles(df: DataFrame, **block_counts: Column) -> DataFrame:
    """Hash each vector to a block on the first axis, and replicate it across the second axis."""
    (hashed_col, hashed_count), (replicated_col, replicated_count) = (
        block_counts.items()
    )
    return df.withColumn(
        hashed_col, F.pmod(F.xxhash64("vec_id"), hashed_count)
    ).withColumn(replicated_col, F.explode(F.sequence(F.lit(0), replicated_count - 1)))


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, each scaled by a power of two so no square overflows."""
    flat_values = pa.table(rows)["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat_values.reshape(len(rows), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors, norms = _to_scaled_matrix(rows)
    return vectors / norms[:, None]


def _find_nearest_neighbours(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among ``rows``.

    Candidates are selected with a matrix product. Its rounding depends on a row's position in the
    matrix, so candidates are rescored pairwise to give identical vectors identical scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        (query_vectors, query_norms), (row_vectors, row_norms) = _to_scaled_matrix(
            queries
        ), _to_scaled_matrix(rows)
        chunk_size = max(_MAX_MATRIX_CELLS // len(rows), 1)
        kth = -min(k, len(rows))
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            approx_scores = (
                query_vectors[chunk]
                @ row_vectors.T
                / (query_norms[chunk, None] * row_norms)
            )
            approx_scores[query_ids[chunk, None] == row_ids] = -np.inf
            threshold = (
                np.partition(approx_scores, kth, axis=1)[:, kth, None]
                - _ROUNDING_TOLERANCE
            )
            query_idx, row_idx = np.nonzero(approx_scores > threshold)
            query_idx += start
            scores = _dot_products(query_vectors, query_idx, row_vectors, row_idx) / (
                query_norms[query_idx] * row_norms[row_idx]
            )
            _, ranks = batches.enumerate_groups(np.bincount(query_idx))
            top_k = np.lexsort([row_ids[row_idx], -scores, query_idx])[ranks < k]
            matches.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches, strict=True))
    columns = [
        query_ids[query_idx],
        row_ids[row_idx],
        scores,
        rows["part"].to_numpy()[row_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "part"])


def _dot_products(
    query_vectors: np.ndarray,
    query_idx: np.ndarray,
    row_vectors: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    products = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        products[chunk] = (
            query_vectors[query_idx[chunk]] * row_vectors[row_idx[chunk]]
        ).sum(axis=1)
    return products
