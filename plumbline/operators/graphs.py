"""Traverse graphs of any depth. Each iteration is durably materialized to truncate lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import skew_safe_join, union_by_name
from plumbline.runtime.scratch import materialize


def find_roots(parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` in a forest, given one ``parent`` per node.

    Uses pointer jumping, so a chain of n nodes takes about log2(n) iterations.
    """
    paths = parents.select(
        *keys, "node", F.col("parent").alias("root"), F.lit(1).alias("depth")
    )
    paths = materialize(paths, "walk")
    while True:
        next_hops = paths.selectExpr(
            *keys, "node as root", "root as next_root", "depth as further"
        )
        paths = paths.join(next_hops, [*keys, "root"], "left").selectExpr(
            *keys,
            "node",
            "coalesce(next_root, root) as root",
            "depth + coalesce(further, 0) as depth",
            "further is not null as moved",
        )
        paths = materialize(paths, "walk")
        if paths.filter("moved").isEmpty():
            return paths.drop("moved")


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of (``node``, ``parent``) as distinct (``node``, ``ancestor``).

    Cycles are supported. Each iteration doubles the path length covered.
    """
    paths = materialize(
        parents.selectExpr("node", "parent as ancestor").distinct(), "paths"
    )
    while True:
        next_hops = paths.selectExpr("node as ancestor", "ancestor as further")
        extended_paths = paths.join(next_hops, "ancestor").selectExpr(
            "node", "further as ancestor"
        )
        paths = (
            union_by_name([paths.withColumn("known", F.lit(True)), extended_paths])
            .groupBy("node", "ancestor")
            .agg(F.bool_or("known").alias("known"))
        )
        paths = materialize(paths, "paths")
        if paths.filter(F.col("known").isNull()).isEmpty():
            return paths.drop("known")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with their component's minimum id, given undirected (``node``, ``other``) edges.

    The result has a ``component`` for every node except each component's minimum. Uses the
    alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014), which never adds edges
    and converges quickly even on long chains. Neighbours are only aggregated, never collected.
    """
    stars = materialize(_canonicalize_edges(edges), "stars")
    while not _is_star_forest(stars):
        symmetric_edges = stars.unionByName(
            stars.selectExpr("other as node", "node as other")
        )
        large_star = _with_min_neighbour(symmetric_edges).filter("other > node")
        large_star = materialize(
            large_star.selectExpr("other as node", "lowest as other"), "stars"
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(other = lowest, node, other) as node", "lowest as other"
        )
        stars = materialize(small_star.distinct(), "stars")
    return stars.selectExpr("node", "other as component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != other")
        .selectExpr("greatest(node, other) as node", "least(node, other) as other")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("lowest")
    )
    return skew_safe_join(edges, min_neighbours, ["node"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) as (node, is_higher)"
    )
    is_violation = F.bool_or("is_higher") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def find_nearest_goals(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each ``node``'s nearest ``goal`` and distance in ``hops``, breaking ties by lowest goal.

    ``edges`` point from a non-goal ``node`` to a ``target``, flagged ``is_goal`` if it is a goal,
    and never cross groups of ``keys``. Nodes with no reachable goal are omitted.

    Each iteration relaxes every edge using its target's best route, until no route improves. Edges
    also shortcut targets with out-degree 1, so a chain of n nodes takes about log2(n) iterations.
    """
    direct_route = "if(is_goal, named_struct('hops', 1, 'goal', target), null) as route"
    edges = edges.selectExpr(*keys, "node", "target", "1 as length", direct_route)
    candidate = "if(best is null, null, named_struct('hops', best.hops + length, 'goal', best.goal))"
    while True:
        has_single_edge = F.count("*") == 1
        next_hops = edges.groupBy(*keys, "node").agg(
            F.min("route").alias("best"),
            F.when(has_single_edge, F.min("target")).alias("beyond"),
            F.when(has_single_edge, F.min("length")).otherwise(0).alias("further"),
        )
        next_hops = next_hops.withColumnRenamed("node", "target")
        # In a cycle with no exit the length keeps doubling and may overflow, but it is never used.
        edges = skew_safe_join(edges, next_hops, [*keys, "target"]).selectExpr(
            *keys,
            "node",
            "coalesce(beyond, target) as target",
            "try_add(length, coalesce(further, 0)) as length",
            f"least(route, {candidate}) as route",
            f"not (route <=> least(route, {candidate})) as improved",
        )
        edges = materialize(edges, "routes")
        if edges.filter("improved").isEmpty():
            node_routes = edges.filter(F.col("route").isNotNull()).groupBy(
                *keys, "node"
            )
            return node_routes.agg(F.min("route").alias("best")).select(
                *keys, "node", "best.*"
            )
