"""A compressed FM-index over one shard of integer symbols, used to compute matching statistics.

The search follows Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact
matches on compressed full-text indexes" (SPIRE 2010). The wavelet tree is stored level by level,
as in Claude and Navarro, "The wavelet matrix" (SPIRE 2012).
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0
_LANE_SYMBOLS = 128
_MAX_JUMP = np.iinfo(np.uint16).max


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position, least significant first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[RankBitVector, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(
                (RankBitVector(is_set), len(is_set) - np.count_nonzero(is_set))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        for bit, (bit_vector, num_zeros) in enumerate(self._levels):
            ranks = bit_vector.rank(positions)
            positions = np.where(
                symbols >> bit & 1, num_zeros + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """An index for finding repeats of up to ``depth`` symbols in `SEPARATOR`-terminated passages.

    Neither the text nor its suffix array is retained. The index stores only the Burrows-Wheeler
    transform as a wavelet tree, the longest common prefix (LCP) array, and one text position for
    each repeated n-gram of length ``depth``.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth = depth
        suffix_array = _build_suffix_array(text, depth)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = _build_lcp_array(text, suffix_array, depth)
        self._back = _distance_to_previous_smaller(self._common)
        self._ahead = _distance_to_previous_smaller(self._common[::-1])[::-1]

        is_ngram_start = self._common[:-1] < depth
        is_repeat_start = is_ngram_start & (self._common[1:] == depth)
        first_positions = np.minimum.reduceat(
            suffix_array, np.flatnonzero(is_ngram_start)
        )
        self._repeats = RankBitVector(is_repeat_start)
        self._first_of_repeat = first_positions[is_repeat_start[is_ngram_start]].astype(
            np.int32
        )

    def matching_statistics(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match indexed passages, streamed with their separators, against the rest of the index.

        Returns two arrays with one entry per position. The first holds the length, capped at
        ``depth``, of the longest match that starts there and also occurs elsewhere. The second
        holds the match's first position in the indexed text if its length is ``depth``, else -1.

        The stream is split into lanes for a vectorized backward search. Each lane's search starts
        ``depth - 1`` symbols past its end, the furthest that any of its matches can extend.
        """
        lengths = np.zeros(len(stream), np.int32)
        first_pos = np.full(len(stream), -1, np.int32)
        start = np.arange(0, len(stream), _LANE_SYMBOLS)
        pos = np.minimum(start + _LANE_SYMBOLS + self.depth - 1, len(stream)) - 1
        length = np.zeros_like(start)
        ranges = self._widen(np.zeros((2, len(start)), np.int64), length)
        while len(pos):
            symbol = stream[pos]
            extended = self._transform.sorted_rank(symbol, ranges)
            found = (extended[1] - extended[0] > 1) & (symbol != SEPARATOR)
            consumed = found | (length == 0) | (symbol == SEPARATOR)
            # If a match can't be extended, fall back to its parent LCP interval and retry.
            fallback = np.where(consumed, 0, self._common[ranges].max(axis=0))
            ranges = np.where(found, extended, ranges)
            length = np.where(found, length + 1, fallback)

            in_lane = found & (pos < start + _LANE_SYMBOLS)
            is_full = in_lane & (length == self.depth)
            lengths[pos[in_lane]] = length[in_lane]
            first_pos[pos[is_full]] = self._first_of_repeat[
                self._repeats.rank(ranges[0, is_full])
            ]

            pos = pos - consumed
            active = pos >= start
            start = start[active]
            pos = pos[active]
            length = np.minimum(length[active], self.depth - 1)
            ranges = self._widen(ranges.compress(active, axis=1), length)
        return lengths, first_pos

    def _widen(self, ranges: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Expand suffix array ranges to all suffixes that share their first ``length`` symbols."""
        low, high = ranges
        low[length == 0], high[length == 0] = 0, len(self._common) - 1
        min_lcp = np.maximum(length, 1)
        while (can_expand := self._common[low] >= min_lcp).any():
            low[can_expand] -= self._back[low[can_expand]]
        while (can_expand := self._common[high] >= min_lcp).any():
            high[can_expand] += self._ahead[high[can_expand]]
        return ranges


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` symbols, by prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        prefix_length *= 2
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=0) > 0)


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP of suffixes r - 1 and r at index r, capped at ``depth``. Both ends are 0."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(text))
    previous = suffix_array[:-1]
    current = suffix_array[1:]
    for offset in range(depth):
        symbols = text[offset:]
        symbol = symbols[previous]
        matches = (symbol == symbols[current]) & (symbol != SEPARATOR)
        lcp[rows[~matches]] = offset
        rows = rows[matches]
        previous = previous[matches]
        current = current[matches]
    lcp[rows] = depth
    return lcp


def _distance_to_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the distance to the previous smaller value. Gaps over `_MAX_JUMP` take extra jumps."""
    indices = np.arange(len(values), dtype=np.int32)
    distances = np.zeros(len(values), np.uint16)
    for value in range(1, int(values.max()) + 1):
        positions = np.flatnonzero(values == value)
        previous_smaller = np.maximum.accumulate(indices * (values < value))
        distances[positions] = np.minimum(
            positions - previous_smaller[positions], _MAX_JUMP
        )
    return distances
