"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores ``rank * width + i`` for the pair starting at symbol i, and each internal node stores
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. Each
merge updates three leaves, at the cost of one leaf-to-root traversal each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from plumbline.llm.batches import counts_to_bounds, enumerate_groups

_TOMBSTONE = -1
_FOREST_WIDTHS = (2, 4, 8, 16, 32, 64, 128)
_FOREST_LEAVES = 1 << 16


class MergeTable:
    """A vocabulary's merge rules as (left id, right id, merged id), in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(merges)

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece ``symbols[bounds[i]:bounds[i + 1]]``; return token ids and their bounds.

        Short pieces are merged in vectorised batches and long ones individually. Both code paths
        produce the same result.
        """
        symbols = symbols.astype(np.int64)
        lengths = np.diff(bounds)
        for width in _FOREST_WIDTHS:
            pieces = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            batch_size = _FOREST_LEAVES // width
            for batch_start in range(0, len(pieces), batch_size):
                batch = pieces[batch_start : batch_start + batch_size]
                tree_idx, offsets = enumerate_groups(lengths[batch])
                symbol_idx = bounds[batch][tree_idx] + offsets
                leaf_idx = tree_idx * width + offsets
                leaves = np.full(len(batch) * width + 1, _TOMBSTONE)
                leaves[leaf_idx] = symbols[symbol_idx]
                self._merge_forest(leaves, width)
                symbols[symbol_idx] = leaves[leaf_idx]
        long_pieces = np.flatnonzero(lengths > _FOREST_WIDTHS[-1])
        if len(long_pieces):
            ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for start, end in zip(
                bounds[long_pieces], bounds[long_pieces + 1], strict=True
            ):
                symbols[start:end] = self._merge_piece(
                    symbols[start:end].tolist(), ranks
                )
        live_mask = symbols != _TOMBSTONE
        return symbols[live_mask], counts_to_bounds(live_mask)[bounds]

    def _merge_piece(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one piece. A merged id replaces the left symbol; the right becomes `_TOMBSTONE`."""
        width = len(symbols)
        symbols = [*symbols, _TOMBSTONE]
        prev_idx = list(range(-1, width))
        next_idx = list(range(1, width + 2))

        def compute_key(idx: int) -> int:
            return (
                ranks.get(symbols[idx] << 32 | symbols[next_idx[idx]], self._no_rank)
                * width
                + idx
            )

        tree = [0] * width + [compute_key(idx) for idx in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (best := divmod(tree[1], width))[0] < self._no_rank:
            rank, left = best
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed_idx in (right, left, max(prev_idx[left], 0)):
                node = width + changed_idx
                min_key = compute_key(changed_idx)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node // 2, min(min_key, tree[node ^ 1])
        return symbols[:-1]

    def _merge_forest(self, symbols: np.ndarray, width: int) -> None:
        """Merge a batch of pieces in place, one merge per tree of ``width`` leaves in each pass.

        ``levels[0]`` holds all leaves and ``levels[-1]`` all roots. The last symbol is a
        `_TOMBSTONE` sentinel that terminates every piece.
        """
        size = len(symbols) - 1
        positions = np.arange(size)
        shift = size.bit_length()
        next_idx = np.where((positions + 1) % width, positions + 1, size)
        prev_idx = np.append(np.where(positions % width, positions - 1, positions), 0)

        def compute_keys(idx: np.ndarray) -> np.ndarray:
            rank = self._pairs.get_indexer(symbols[idx] << 32 | symbols[next_idx[idx]])
            return np.where(rank < 0, self._no_rank, rank) << shift | idx

        levels = [compute_keys(positions)]
        while len(levels[-1]) * width > size:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(best := roots[roots < self._no_rank << shift]):
            left = best & ((1 << shift) - 1)
            right = next_idx[left]
            symbols[left], symbols[right] = self._merged[best >> shift], _TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            nodes = np.concatenate([left, prev_idx[left]])
            levels[0][nodes], levels[0][right] = (
                compute_keys(nodes),
                self._no_rank << shift,
            )
            nodes = np.concatenate([nodes, right])
            for child_level, parent_level in zip(levels, levels[1:], strict=False):
                min_keys = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_keys
