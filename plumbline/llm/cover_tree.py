"""A cover tree for assigning a block of integer points to their nearest codebook entries.

Based on Lang and Schubert, "Accelerating k-means clustering with cover trees" (SISAP 2023).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plumbline.llm.batches import counts_to_bounds

# Child radii shrink by this factor, unless covering the parent would take too many children.
_RADIUS_SHRINK_FACTOR = 1.3
_MAX_CHILDREN = 16
# Cap the depth, since roughly equidistant points never split into smaller balls.
_MAX_DEPTH = 24
_LEAF_SIZE = 64
# Widen each bound to absorb square root rounding error, so that ties are never pruned.
_TOLERANCE_FACTOR = 1 + 1e-9
_EXACT_INTEGER_LIMIT = 2**53


class Assignment(NamedTuple):
    """Maps the tree's points in ``bounds[i]:bounds[i + 1]`` to codebook entry ``entries[i]``."""

    bounds: np.ndarray
    entries: np.ndarray


class CoverTree(NamedTuple):
    """An array-backed cover tree in which each node spans a contiguous range of ``points``.

    ``order`` holds each point's original index. A row of ``nodes`` holds the start and end of the
    node's point range, then those of its child rows. Node n is the ball of radius ``radii[n]``
    around ``centres[n]``, which is one of its points.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf_points: int = _LEAF_SIZE) -> CoverTree:
        """Build a tree from one or more points. Each node shares its centre with its first child."""
        order = np.arange(len(points))
        balls = [(0, len(points), 0, _squared_distances(points, points[0]).max(), 0)]
        nodes = []
        while len(nodes) < len(balls):
            start, end, centre, sq_radius, depth = balls[len(nodes)]
            first_child = len(balls)
            members = order[start:end].copy()
            if len(members) > leaf_points and sq_radius > 0 and depth < _MAX_DEPTH:
                new_centres, labels, sq_dists = _build_greedy_cover(
                    points[members], points[centre], sq_radius
                )
                sort_idx = np.argsort(labels, kind="stable")
                order[start:end], bounds = members[sort_idx], start + counts_to_bounds(
                    np.bincount(labels)
                )
                sq_radii = np.maximum.reduceat(sq_dists[sort_idx], bounds[:-1] - start)
                for n, child_centre in enumerate([centre, *members[new_centres]]):
                    balls.append(
                        (bounds[n], bounds[n + 1], child_centre, sq_radii[n], depth + 1)
                    )
            nodes.append((start, end, first_child, len(balls)))
        _, _, centres, sq_radii, _ = map(np.array, zip(*balls, strict=True))
        return cls(
            points[order], order, np.array(nodes), points[centres], np.sqrt(sq_radii)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialize a tree written by `to_bytes`."""
        *int_arrays, radii = np.load(io.BytesIO(data)).values()
        return cls(*(array.astype(np.int64) for array in int_arrays), radii)

    def to_bytes(self) -> bytes:
        """Serialize the tree for a binary column, downcasting integers to the smallest dtype that fits."""
        buffer = io.BytesIO()
        downcast = (
            array.astype(np.min_scalar_type(-np.abs(array).max() - 1))
            for array in self[:-1]
        )
        np.savez(buffer, *downcast, self.radii)
        return buffer.getvalue()

    def assign(self, codebook: np.ndarray) -> Assignment:
        """Assign points to their nearest entry, a subtree at a time. Ties go to the lowest index."""
        ranges = sorted(
            self._descend(codebook), key=lambda point_range: point_range[0][0]
        )
        starts, entries = map(np.concatenate, zip(*ranges, strict=True))
        return Assignment(np.append(starts, len(self.points)), entries)

    def _descend(self, codebook: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree, yielding the start offsets of point ranges and their nearest entries.

        An entry is pruned if it is more than one diameter farther from a node's centre than the
        centre's nearest entry, since it cannot be nearest to any point in that node.
        """
        dtype = self._exact_type(codebook)
        points, centres, entries = (
            a.astype(dtype) for a in (self.points, self.centres, codebook)
        )
        sq_norms = _squared_norms(entries)

        def compute_sq_dists(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            return (
                _squared_norms(vectors)[:, None]
                + sq_norms[candidates]
                - 2 * (vectors @ entries[candidates].T)
            )

        stack = [(0, 1, np.sort(np.unique(codebook, axis=0, return_index=True)[1]))]
        while stack:
            first, last, candidates = stack.pop()
            sq_dists = compute_sq_dists(centres[first:last], candidates)
            radii = self.radii[first:last]
            upper_bounds = (
                np.sqrt(sq_dists.min(axis=1).astype(float)) + 2 * radii
            ) * _TOLERANCE_FACTOR
            is_candidate = sq_dists <= upper_bounds[:, None] ** 2
            nearest = candidates[sq_dists.argmin(axis=1)]
            is_resolved = (is_candidate.sum(axis=1) == 1) | (radii == 0)
            for n, (start, end, *children) in enumerate(
                self.nodes[first:last].tolist()
            ):
                node_candidates = candidates[is_candidate[n]]
                if is_resolved[n]:
                    yield np.array([start]), nearest[n : n + 1]
                elif children[0] < children[1]:
                    stack.append((*children, node_candidates))
                else:
                    leaf_sq_dists = compute_sq_dists(points[start:end], node_candidates)
                    yield np.arange(start, end), node_candidates[
                        leaf_sq_dists.argmin(axis=1)
                    ]

    def totals(self, assignment: Assignment, codebook_size: int) -> np.ndarray:
        """Return one row per codebook entry: the sum of its assigned points, then their count."""
        prefix_sums = np.zeros(
            (len(self.points) + 1, self.points.shape[1] + 1), np.int64
        )
        np.cumsum(self.points, axis=0, out=prefix_sums[1:, :-1])
        prefix_sums[:, -1] = np.arange(len(prefix_sums))
        totals = np.zeros((codebook_size, prefix_sums.shape[1]), np.int64)
        np.add.at(
            totals, assignment.entries, np.diff(prefix_sums[assignment.bounds], axis=0)
        )
        return totals

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance to it, in the original order."""
        bounds, entries = self.assign(codebook)
        entries = np.repeat(entries, np.diff(bounds))
        inverse_order = np.argsort(self.order)
        dtype = self._exact_type(codebook)
        sq_dists = _squared_norms((self.points - codebook[entries]).astype(dtype))
        return (
            entries[inverse_order],
            sq_dists.astype(np.int64 if dtype is float else dtype)[inverse_order],
        )

    def _exact_type(self, codebook: np.ndarray) -> type:
        """Return ``float`` if it holds all squared distances exactly, else ``object`` (Python ints)."""
        max_abs = max(int(np.abs(values).max()) for values in (self.points, codebook))
        return (
            float
            if 4 * max_abs**2 * codebook.shape[1] < _EXACT_INTEGER_LIMIT
            else object
        )


def _build_greedy_cover(
    points: np.ndarray, centre: np.ndarray, sq_radius: float
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Add centres farthest-first until smaller balls cover all points or the child limit is hit.

    Returns the indices of the new centres, each point's nearest centre, and its squared distance
    to that centre.
    """
    new_centres = []
    labels = np.zeros(len(points), np.int64)
    sq_dists = _squared_distances(points, centre)
    while (
        len(new_centres) + 1 < _MAX_CHILDREN
        and sq_dists.max() > sq_radius / _RADIUS_SHRINK_FACTOR**2
    ):
        new_centres.append(sq_dists.argmax())
        new_sq_dists = _squared_distances(points, points[new_centres[-1]])
        labels[new_sq_dists < sq_dists] = len(new_centres)
        sq_dists = np.minimum(sq_dists, new_sq_dists)
    return new_centres, labels, sq_dists


def _squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return _squared_norms((points - centre).astype(float))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
