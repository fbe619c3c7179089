"""Tests for generic joins and graph traversals against brute force on deep and edge-case inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plumbline.operators import graphs, joins, nearest
from tests.support.brute_force import find_closest_term
from tests.support.compare import assert_rows_equal


def compute_shortest_distances(
    start: int, edges: list[tuple[int, int]]
) -> dict[int, int]:
    distances, frontier = {start: 0}, {start}
    while frontier := {
        dst for src, dst in edges if src in frontier and dst not in distances
    }:
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_join_with_copies_matches_plain_left_join(spark):
    rng = random.Random(0)
    left, right = (
        spark.createDataFrame(
            [(rng.choice(keys), rng.choice("ab")) for _ in range(40)],
            f"key int, {column} string",
        )
        for column, keys in (("ours", [1, 2, 3, None]), ("theirs", [2, 3, 4, None]))
    )
    joined = joins.join_with_copies(
        joins.sum_copies(left), joins.sum_copies(right), ["key"]
    )
    assert_rows_equal(
        joins.repeat_rows(joined), left.join(right, "key", "left").collect()
    )


def test_repeat_rows_preserves_counts_across_block_boundaries(spark):
    counts = [
        (name, copies)
        for name, copies in enumerate((1, 65_535, 65_536, 65_537, 200_000))
    ]
    repeated = joins.repeat_rows(
        spark.createDataFrame(counts, "name int, copies bigint")
    )
    assert_rows_equal(joins.sum_copies(repeated), counts)


def test_repeat_rows_distributes_copies_of_one_row_across_partitions(spark):
    repeated = joins.repeat_rows(
        spark.createDataFrame([(1, 10**6)], "name int, copies bigint")
    )
    partition_sizes = [
        count for _, count in repeated.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10**6 and max(partition_sizes) < 200_000


def test_finds_nearest_point_across_ranges(spark):
    rng = random.Random(0)

    def generate_positions(count: int, num_groups: int) -> list[tuple[int, int]]:
        steps = (1, 2**15, 2**16, 10**16)
        return [
            (rng.randrange(num_groups), rng.randint(-9, 9) * rng.choice(steps))
            for _ in range(count)
        ]

    def find_nearest(group: int, position: int) -> int | None:
        candidates = (point for point_group, point in points if point_group == group)
        return min(
            candidates, key=lambda point: (abs(point - position), point), default=None
        )

    probes = generate_positions(600, num_groups=6)
    points = generate_positions(40, num_groups=5)
    dfs = (
        spark.createDataFrame(rows, "key int, at bigint") for rows in (probes, points)
    )
    actual = nearest.with_nearest_point(*dfs, ["key"], "at")
    assert_rows_equal(actual, [(*probe, find_nearest(*probe)) for probe in probes])


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_find_closest_terms_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    alphabet = "aAя ё😀"

    def add_typos(term: str) -> str:
        for _ in range(rng.randint(1, limit + 1)):
            index = rng.randint(0, len(term))
            term = (
                term[:index]
                + rng.choice(["", *alphabet])
                + term[index + rng.randint(0, 1) :]
            )
        return term

    lengths = [0, 1, 2, 3, 150, *(rng.randint(4, 16) for _ in range(60))]
    terms = sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})
    words = {add_typos(term) for term in terms for _ in range(12)}
    actual = nearest.find_closest_terms(
        spark.createDataFrame([(word,) for word in words], "word string"),
        spark.createDataFrame([(term,) for term in terms], "term string"),
        limit,
    )
    expected = [(word, *find_closest_term(word, set(terms), limit)) for word in words]
    assert_rows_equal(actual, [row for row in expected if row[1] is not None])


def test_finds_roots_from_any_depth(spark):
    chains = [(1, node, node - 1) for node in range(1, 301)] + [
        (2, 5, 4),
        (2, 6, 4),
        (2, 9, 8),
    ]
    parents = spark.createDataFrame(chains, "key int, node int, parent int")
    expected = [(1, node, 0, node) for node in range(1, 301)] + [
        (*row, 1) for row in chains[300:]
    ]
    assert_rows_equal(graphs.find_roots(parents, ["key"]), expected)


def test_find_ancestors_handles_cycles_and_multiple_parents(spark):
    edges = [(node, node + 1) for node in range(20)]
    edges += [(20, 18), (3, 30), (30, 10), (40, 40), (0, 1)]
    expected = {
        (node, ancestor)
        for node, parent in edges
        for ancestor in compute_shortest_distances(parent, edges)
    }
    assert_rows_equal(
        graphs.find_ancestors(spark.createDataFrame(edges, "node int, parent int")),
        expected,
    )


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-60, 60), 120)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (199, leaf) for leaf in range(100, 199)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [
        (400, 400)
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    components = {
        node: min(compute_shortest_distances(node, undirected_edges))
        for node in {a for a, _ in undirected_edges}
    }
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert_rows_equal(
        actual,
        [(node, min_id) for node, min_id in components.items() if node != min_id],
    )


def test_find_nearest_goals_counts_hops_and_breaks_ties_by_smallest_id(spark):
    rng, goals = random.Random(0), (0, 1, 2)
    edges_by_graph = {
        "ladder": [
            (node, node + step) for node in range(3, 22) for step in (-1, -2, 1)
        ],
        "random": [(rng.randrange(3, 50), rng.randrange(50)) for _ in range(90)],
        "chain": [(node, node - 1) for node in range(3, 300)] + [(200, 50)],
        "small": [(3, 2), (3, 1), (4, 3), (5, 6), (6, 5)],
    }
    expected = []
    for name, edges in edges_by_graph.items():
        for node in {node for node, _ in edges}:
            distances = compute_shortest_distances(node, edges)
            reachable_goals = [
                (distances[goal], goal) for goal in goals if goal in distances
            ]
            expected += [(name, node, *min(reachable_goals))] if reachable_goals else []
    rows = [
        (name, src, dst, dst in goals)
        for name, edges in edges_by_graph.items()
        for src, dst in edges
    ]
    edges_df = spark.createDataFrame(
        rows, "key string, node bigint, target bigint, is_goal boolean"
    )
    assert_rows_equal(graphs.find_nearest_goals(edges_df, ["key"]), expected)
