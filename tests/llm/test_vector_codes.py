"""Tests for cover trees and vector codes against a brute-force nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plumbline.llm.cover_tree import CoverTree
from plumbline.llm.vector_codes import compress
from tests.llm import plain
from tests.support.compare import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"
RNG = np.random.default_rng(0)
CENTRES = RNG.integers(-1000, 1000, (20, 8))
VECTOR_DATASETS = {
    "clusters": CENTRES[np.arange(5000) % 20] + RNG.integers(-9, 9, (5000, 8)),
    "no structure": RNG.integers(-300, 300, (2000, 48)),
    "a grid full of ties": RNG.integers(-2, 3, (2000, 3)),
    "one point repeated": np.ones((500, 4), np.int64),
    "ever wider gaps": np.repeat(
        np.int64(1.35 ** np.arange(65))[::-1, None], 3, axis=0
    ),
    "too large for doubles": RNG.integers(-2, 3, (500, 4)) + 2**28,
}


@pytest.mark.parametrize("leaf_points", [1, 64])
@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_nearest_entries_and_totals_match_brute_force(cloud, leaf_points):
    points = VECTOR_DATASETS[cloud]
    codebook = np.concatenate([points[:15] + 1, points[:15] - 1, points[:5] + 1])
    tree = CoverTree.from_bytes(CoverTree.over(points, leaf_points).to_bytes())
    distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
    entries, errors = tree.nearest(codebook)
    assert (entries == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    totals = [
        [*points[entries == n].sum(axis=0), (entries == n).sum()] for n in range(35)
    ]
    assert (tree.totals(tree.assign(codebook), len(codebook)) == totals).all()


def test_node_radius_equals_max_distance_from_centre():
    tree = CoverTree.over(VECTOR_DATASETS["clusters"], leaf_points=4)
    for (start, end, *_), centre, radius in zip(
        tree.nodes, tree.centres, tree.radii, strict=True
    ):
        assert np.linalg.norm(tree.points[start:end] - centre, axis=1).max() == radius


def test_clusters_are_assigned_as_whole_subtrees():
    assignment = CoverTree.over(VECTOR_DATASETS["clusters"]).assign(CENTRES)
    assert len(assignment.entries) < 50


def test_codes_are_independent_of_row_order_and_partitioning(table):
    vectors = (
        np.concatenate(
            [VECTOR_DATASETS["clusters"][:600], CENTRES[:1].repeat(300, axis=0)]
        )
        / 999
    )
    codebooks, codes, errors = plain.train_product_quantizer(
        vectors, parts=2, entries=32, rounds=3
    )
    df = table(reversed(list(enumerate(vectors.tolist()))), SCHEMA).repartition(5)
    compression = compress(df, parts=2, entries=32, rounds=3)
    assert (compression.codebooks == codebooks).all()
    assert_rows_equal(
        compression.codes, zip(range(900), map(bytes, codes), errors, strict=True)
    )
    decoded = compression.decode(compression.codes).orderBy("vec_id").collect()
    assert np.abs(np.array([row.embedding for row in decoded]) - vectors).max() < 0.02


def test_handles_invalid_vectors_and_column_name_collisions(table):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
        [1.0] * 4,
    ]
    rows = [(None, [3.0, 3.0]), (5, [2.0, -1e-9]), (5, [1.0, 0.0]), (5, [1.0, 0.0])]
    rows = table([*rows, *enumerate(invalid_vectors)], SCHEMA)
    colliding_df = rows.selectExpr(
        "*", "7 as Code", "8 as key", "string(null) as trees"
    )
    compression = compress(colliding_df, parts=2)
    assert compression.codebooks[..., 0].tolist() == [
        [1024, 1024, 2048, 3072],
        [0, 0, -1, 3072],
    ]
    codes = [(None, b"\3\3"), (5, b"\2\2"), (5, b"\0\0"), (5, b"\0\0")]
    assert_rows_equal(
        compression.codes, [(key, 8, None, code, 0) for key, code in codes]
    )
    assert (
        compression.decode(table([(1, None)], "id long, code binary")).first().embedding
        is None
    )


def test_large_components_are_exact_within_int64_range(table):
    df = table(
        [(1, [0.0]), (2, [1e12]), (3, [1e12 + 1]), (4, [2e6]), (5, [4e11])], SCHEMA
    )
    codes = compress(df, parts=1, entries=2, rounds=0).codes.filter("vec_id > 2")
    assert_rows_equal(
        codes, [(3, b"\1", 1024**2), (4, b"\0", 2_048_000_000**2), (5, b"\0", None)]
    )
    with pytest.raises(ValueError, match="too large for a scale of 1024"):
        compress(table([(1, [0.0, 0.0, -1e30, 0.0])], SCHEMA))


def test_empty_input_returns_empty_result(table):
    compression = compress(table([], SCHEMA))
    assert compression.codebooks.size == 0 and compression.codes.collect() == []
