"""Tests for learned partitioning and approximate nearest neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np

from plumbline.llm.neighbours import IndexSettings, PartitionIndex
from plumbline.llm.partition_router import partition_graph, build_knn_graph
from tests.llm import plain
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))
    return centres[rng.integers(40, size=count)] + rng.normal(size=(count, 24)) * 0.7


def test_partitions_are_balanced_with_low_edge_cut():
    vectors = make_clustered_vectors(2003)
    graph = build_knn_graph(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 10
    )
    partition_ids = partition_graph(graph, 4, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.7


def test_few_probes_achieve_high_recall_beyond_calibration_sample(table):
    vectors = dict(enumerate(make_clustered_vectors(6000).tolist()))
    vectors_df = table(vectors.items(), SCHEMA)
    settings = IndexSettings(sample_rows=2048, calibration_queries=100, block_rows=64)
    index = PartitionIndex(vectors_df, settings)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    actual = collect_rows(index.search(queries_df, 5))
    assert plain.recall(actual, plain.nearest(vectors, range(0, 6000, 10), 5)) >= 0.93
    calibration = index.calibrate(queries_df, 5)
    assert calibration.probes <= 16 and calibration.recall >= settings.recall


def test_breaks_ties_by_id_for_heavily_duplicated_vector(table):
    vectors = {
        n: vector if n % 3 else [0.1] * 24
        for n, vector in enumerate(make_clustered_vectors(900).tolist())
    }
    vectors_df = table(vectors.items(), SCHEMA)
    index = PartitionIndex(vectors_df, IndexSettings(block_rows=32))
    neighbours_df = index.search(vectors_df.filter("vec_id % 3 = 0"), 3)
    assert_rows_equal(neighbours_df, plain.nearest(vectors, range(0, 900, 3), 3))


def test_ignores_invalid_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [0.0, 2.0**1000]),
        (3, [-(2.0**-1000), 0.0]),
    ]
    rows += [(None, [3.0, 4.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = table(
        [(*row, "x", 1) for row in rows], f"{SCHEMA}, vector string, part int"
    )
    assert_rows_equal(
        PartitionIndex(vectors_df).search(vectors_df, 5),
        [
            *((1, 1, 2, 0.8), (1, 2, 3, -0.6)),
            *((2, 1, 1, 0.8), (2, 2, 3, 0.0)),
            *((3, 1, 2, 0.0), (3, 2, 1, -0.6)),
        ],
    )


def test_returns_no_rows_for_empty_index_empty_queries_or_self_match(table):
    empty_df = table([], SCHEMA)
    single_row_df = table([(1, [1.0])], SCHEMA)
    assert PartitionIndex(empty_df).search(single_row_df, 5).collect() == []
    index = PartitionIndex(single_row_df)
    assert (
        index.search(empty_df, 5).collect()
        == index.search(single_row_df, 5).collect()
        == []
    )
