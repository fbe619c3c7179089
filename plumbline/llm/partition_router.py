"""Learn a partitioning of the vector space from a sample of unit vectors.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (ICLR 2020): split the sample's k-NN graph into balanced partitions with a small edge cut,
then train a small classifier to extend the partitions to the whole space.
"""

from __future__ import annotations

import numpy as np

from plumbline.llm.batches import enumerate_groups

_GRAPH_BATCH_SIZE = 256
_DIFFUSION_STEPS = 40
_REFINEMENT_STEPS = 30
_HIDDEN_UNITS = 256
_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.003


def build_knn_graph(unit_vectors: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Build a k-NN graph whose row i lists the indices of the vectors nearest to i, including i."""
    degree = min(num_neighbours + 1, len(unit_vectors))
    batches = (
        unit_vectors[start : start + _GRAPH_BATCH_SIZE]
        for start in range(0, len(unit_vectors), _GRAPH_BATCH_SIZE)
    )
    return np.vstack(
        [
            np.argpartition(batch @ unit_vectors.T, -degree)[:, -degree:].copy()
            for batch in batches
        ]
    )


def partition_graph(
    graph: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to one of ``2 ** depth`` partitions, whose sizes differ by at most one.

    Each partition is bisected at the median of values diffused along its edges, which approximates
    the spectral cut. Nodes are then swapped towards the side that holds most of their neighbours.
    """
    num_nodes, degree = graph.shape
    node_ids = np.repeat(np.arange(num_nodes), degree)
    source = np.concatenate([node_ids, graph.ravel()])
    target = np.concatenate([graph.ravel(), node_ids])
    part_ids = np.zeros(num_nodes, np.int64)
    for _ in range(depth):
        is_internal = part_ids[source] == part_ids[target]
        source = source[is_internal]
        target = target[is_internal]
        degrees = np.maximum(np.bincount(source, minlength=num_nodes), 1)
        part_sizes = np.bincount(part_ids)
        values = rng.normal(size=num_nodes)
        for _ in range(_DIFFUSION_STEPS):
            values += 2 * np.bincount(source, values[target], num_nodes) / degrees
            values -= np.bincount(part_ids, values)[part_ids] / part_sizes[part_ids]
        side = _split_at_median(part_ids, values)
        for _ in range(_REFINEMENT_STEPS):
            neighbour_mean = np.bincount(source, side[target], num_nodes) / degrees
            side = _split_at_median(
                part_ids, neighbour_mean + side * rng.uniform(0, 0.2, num_nodes)
            )
        part_ids = 2 * part_ids + side
    return part_ids


def _split_at_median(part_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    part_sizes = np.bincount(part_ids)
    group_ids, ranks = enumerate_groups(part_sizes)
    side = np.zeros(len(part_ids), np.int64)
    side[np.lexsort([values, part_ids])] = ranks >= part_sizes[group_ids] // 2
    return side


class Router:
    """A network with one hidden layer that predicts which partitions hold a vector's neighbours."""

    def __init__(self, sample: np.ndarray, depth: int, num_neighbours: int) -> None:
        rng = np.random.default_rng(0)
        sample = sample.astype(np.float32)
        self.parts = 1 << depth
        self.dimensions = sample.shape[1]
        graph = build_knn_graph(sample, num_neighbours)
        shapes = [
            (self.dimensions, _HIDDEN_UNITS),
            (_HIDDEN_UNITS,),
            (_HIDDEN_UNITS, self.parts),
            (self.parts,),
        ]
        self._weights = [np.zeros(shape, np.float32) for shape in shapes]
        self._weights[0] += rng.normal(size=shapes[0])
        self._train(sample, partition_graph(graph, depth, rng)[graph], rng)

    def likeliest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._layers(unit_vectors)[1].argmax(axis=1)

    def ranked(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self._layers(unit_vectors)[1], axis=1, kind="stable")

    def _layers(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._weights
        hidden = np.maximum(
            unit_vectors.astype(np.float32) @ hidden_weights + hidden_bias, 0
        )
        return hidden, hidden @ output_weights + output_bias

    def _train(
        self, sample: np.ndarray, neighbour_parts: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Use Adam to minimise cross-entropy against the partitions of each vector's neighbours."""
        first_moments = [np.zeros_like(weight) for weight in self._weights]
        second_moments = [np.zeros_like(weight) for weight in self._weights]
        for step in range(1, _TRAINING_STEPS + 1):
            batch_idx = rng.integers(len(sample), size=_BATCH_SIZE)
            learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            grads = self._slopes(sample[batch_idx], neighbour_parts[batch_idx])
            param_states = zip(
                self._weights, first_moments, second_moments, grads, strict=True
            )
            for weight, first_moment, second_moment, grad in param_states:
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _slopes(
        self, unit_vectors: np.ndarray, neighbour_parts: np.ndarray
    ) -> list[np.ndarray]:
        hidden, logits = self._layers(unit_vectors)
        logits_grad = np.exp(logits - logits.max(axis=1, keepdims=True))
        logits_grad /= logits_grad.sum(axis=1, keepdims=True)
        np.subtract.at(
            logits_grad,
            (np.arange(len(unit_vectors))[:, None], neighbour_parts),
            1 / neighbour_parts.shape[1],
        )
        hidden_grad = logits_grad @ self._weights[2].T * (hidden > 0)
        return [
            unit_vectors.T @ hidden_grad,
            hidden_grad.sum(0),
            hidden.T @ logits_grad,
            logits_grad.sum(0),
        ]
