"""Word features for language tagging: affixes, character n-grams and lexicon membership."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.batches import (
    binary_array,
    counts_to_bounds,
    to_byte_buffer,
    enumerate_groups,
)
from plumbline.llm.words import Words, ngram_hashes, mix64

_GRAM_SIZES = (1, 2, 3)
_INSIDE, _PREFIX, _SUFFIX = range(3)


@dataclass(frozen=True)
class NormalizedWords:
    """Words that contain a letter, lowercased and reduced to letters and combining marks.

    Text t has the words ``bounds[t]:bounds[t + 1]``. Word i is at index ``places[i]`` in ``words``
    and normalizes to ``distinct[slots[i]]``, so features are computed once per distinct form.
    """

    words: Words
    places: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedWords:
        """Split texts on whitespace and normalize the words. A null text has no words."""
        words = Words.of(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_idx = np.zeros(len(encoded.dictionary), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        sizes = (words.ends - words.starts)[unique_idx]
        word_idx, offset = enumerate_groups(sizes)
        raw_words = binary_array(
            words.data[words.starts[unique_idx][word_idx] + offset],
            counts_to_bounds(sizes),
        )
        raw_words = raw_words.view(pa.string())
        has_letter = pc.match_substring_regex(raw_words, r"\pL").to_numpy(
            zero_copy_only=False
        )
        letters = pc.replace_substring_regex(
            raw_words.filter(has_letter), r"[^\pL\pM]+", ""
        )
        positions = np.flatnonzero(has_letter[codes])
        codes = (np.cumsum(has_letter) - 1)[codes[positions]]
        bounds = np.searchsorted(positions, words.bounds)
        return cls(words, positions, bounds, codes, pc.utf8_lower(letters))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in ``distinct``."""
        return Words.of(self.distinct).hashes().view(np.int64)

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans from words ``first`` to ``last`` as code point offsets in their text."""
        words = self.words
        text_idx = np.searchsorted(self.bounds, first, side="right") - 1
        continuations = np.flatnonzero(words.data >> 6 == 0b10)
        first = self.places[first]
        last = self.places[last]
        byte_offsets = (
            words.byte_bounds[text_idx],
            words.starts[first],
            words.ends[last],
        )
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos) for pos in byte_offsets
        )
        return start - text_start, end - text_start


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse CSR matrix: word w has the features ``columns[bounds[w]:bounds[w + 1]]``.

    Values are implicit and L2-normalize each row, so long words don't dominate.
    """

    bounds: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(
        cls, words: NormalizedWords, lexicons: Sequence[np.ndarray], num_buckets: int
    ) -> SparseFeatures:
        """Extract features for each distinct normalized word.

        Affixes, n-grams and the word itself are hashed into ``num_buckets`` columns. Each lexicon
        adds one indicator column for membership.
        """
        data, _ = to_byte_buffer(words.distinct)
        utf32 = data.tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32, "<u4").astype(np.uint64)
        lengths = pc.utf8_length(words.distinct).to_numpy()
        hashes = words.hashes()
        word_idx, offset = enumerate_groups(lengths)
        remaining = lengths[word_idx] - offset
        coords = [(np.arange(len(lengths)), hashes % num_buckets)]
        for size in _GRAM_SIZES:
            ngrams = ngram_hashes(code_points, size)
            fits = remaining >= size
            masks = {
                _INSIDE: fits,
                _PREFIX: fits & (offset == 0),
                _SUFFIX: remaining == size,
            }
            for kind, mask in masks.items():
                idx = np.flatnonzero(mask)
                coords.append(
                    (
                        word_idx[idx],
                        mix64(ngrams[idx] + kind).view(np.int64) % num_buckets,
                    )
                )
        for lexicon_idx, lexicon in enumerate(lexicons):
            matches = np.flatnonzero(pc.is_in(hashes, pa.array(lexicon)))
            coords.append((matches, np.full(len(matches), num_buckets + lexicon_idx)))
        rows, columns = map(np.concatenate, zip(*coords, strict=True))
        return cls(
            counts_to_bounds(np.bincount(rows)),
            columns[np.argsort(rows, kind="stable")],
        )

    def take(self, indices: np.ndarray) -> SparseFeatures:
        """Select the rows at the given word indices."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        row, offset = enumerate_groups(counts)
        return SparseFeatures(
            counts_to_bounds(counts), self.columns[self.bounds[indices][row] + offset]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Score each word for each label, given one row of feature ``weights`` per label."""
        sums = [np.add.reduceat(row[self.columns], self.bounds[:-1]) for row in weights]
        return np.column_stack(sums) / np.sqrt(np.diff(self.bounds))[:, None]

    def gradient(self, score_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active columns and their weight gradients, given the word score gradients."""
        counts = np.diff(self.bounds)
        columns, inverse = np.unique(self.columns, return_inverse=True)
        scaled = score_grads.T / np.sqrt(counts)
        return columns, np.array(
            [np.bincount(inverse, np.repeat(grad, counts)) for grad in scaled]
        )
