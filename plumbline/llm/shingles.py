"""Word shingling, MinHash signatures, and pairwise set comparison within a small tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from plumbline.llm.batches import counts_to_bounds, enumerate_groups
from plumbline.llm.words import Words, ngram_hashes, mix64

NUM_PERMUTATIONS = 128
_MULTIPLIERS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 1 << 22


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and each text's offsets.

    A text with fewer than ``size`` words has one shingle of all its words, or none without words.
    """
    words = Words.of(texts)
    text_idx, position = enumerate_groups(words.counts)
    padded_bounds = counts_to_bounds(np.maximum(words.counts, size))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[padded_bounds[text_idx] + position] = words.hashes()
    counts = np.where(words.counts > 0, np.diff(padded_bounds) - size + 1, 0)
    text_idx, position = enumerate_groups(counts)
    return ngram_hashes(padded, size)[
        padded_bounds[text_idx] + position
    ], counts_to_bounds(counts)


def minhash_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute `NUM_PERMUTATIONS` MinHash values for each non-empty set.

    Two sets agree on each value with probability equal to their Jaccard similarity.
    """
    values = shingles.astype(np.uint32) | 1
    minima = [
        np.minimum.reduceat(values * multiplier, bounds[:-1])
        for multiplier in _MULTIPLIERS
    ]
    return mix64(np.column_stack(minima).astype(np.uint64)).astype(np.int32)


def pairwise_match_counts(sketches: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of `NUM_PERMUTATIONS`-byte sketches."""
    step = max(_MATRIX_CELLS // sketches.size, 1)
    masks = (
        sketches[i : i + step, None] == sketches for i in range(0, len(sketches), step)
    )
    counts = [
        np.bitwise_count(mask.view(np.uint64)).sum(axis=2, dtype=np.uint8)
        for mask in masks
    ]
    return np.concatenate(counts)


def pairwise_intersection_sizes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the intersection size of every pair of sets ``values[bounds[i]:bounds[i + 1]]``."""
    num_sets = len(bounds) - 1
    set_idx = np.repeat(np.arange(num_sets), np.diff(bounds))
    _, col_idx, counts = np.unique(
        values[bounds[0] : bounds[-1]], return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    is_shared = is_repeated[col_idx]
    sizes = np.diag(
        np.bincount(set_idx[~is_shared], minlength=num_sets).astype(np.int32)
    )
    set_idx = set_idx[is_shared]
    col_idx = (np.cumsum(is_repeated) - 1)[col_idx[is_shared]]
    num_cols = np.count_nonzero(is_repeated)
    step = max(_MATRIX_CELLS // num_sets, 1)
    for start in range(0, num_cols, step):
        in_chunk = (col_idx >= start) & (col_idx < start + step)
        membership = np.zeros((num_sets, min(step, num_cols - start)), np.float32)
        membership[set_idx[in_chunk], col_idx[in_chunk] - start] = 1
        sizes += (membership @ membership.T).astype(np.int32)
    return sizes


def pairwise_jaccard(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity of every pair of sets, or 0 where either is empty."""
    intersections = pairwise_intersection_sizes(shingles, bounds)
    sizes = np.diagonal(intersections)
    return intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
