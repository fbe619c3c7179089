"""Vectorized word splitting and hashing with NumPy, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plumbline.llm.batches import counts_to_bounds, to_byte_buffer, enumerate_groups

_SPACE_BYTES = b" \t\n\x0b\x0c\r"
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Byte length of a UTF-8 character, indexed by the high nibble of its lead byte.
_UTF8_CHAR_LENGTHS = np.array([1] * 12 + [2, 2, 3, 4], np.uint8)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Word i is ``data[starts[i]:ends[i]]``. Text t has the words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = _SPACE_BYTES) -> Words:
        """Split each text on the ASCII ``separators``. A null text has no words."""
        data, byte_bounds = to_byte_buffer(texts)
        table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def bytes_in_first(self, num_chars: int) -> np.ndarray:
        """Return the UTF-8 byte length of ``num_chars`` code points from each word's start."""
        ends = self.starts.copy()
        for _ in range(num_chars):
            ends += _UTF8_CHAR_LENGTHS[self.data.take(ends, mode="clip") >> 4]
        return ends - self.starts

    def hashes(self, max_bytes: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = uint64_windows[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.astype(np.uint64) * _GOLDEN

        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        group_idx, block_idx = enumerate_groups(extra_block_counts)
        word_idx = long_words[group_idx]
        offset = 8 * (block_idx + 1)
        blocks = uint64_windows[self.starts[word_idx] + offset]
        blocks &= _PREFIX_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        blocks = mix64(blocks + offset.astype(np.uint64) * _GOLDEN)
        hashes[long_words] += np.add.reduceat(
            blocks, counts_to_bounds(extra_block_counts)[:-1]
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of ``size`` consecutive word hashes, indexed by start position."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, size):
        ngrams *= _GOLDEN
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)
