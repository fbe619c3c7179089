"""Full-vocabulary interpolated Kneser-Ney bigram models for two classes, built as Spark tables.

A bigram backs off to its second word, using the continuation count (distinct preceding words). A
word backs off to its stem, using the number of distinct forms, and a stem to a uniform
distribution.

Each n-gram's count is split between the classes. Its ``share``, the fraction assigned to class 1,
is inherited from its backoff n-gram and adjusted only for occurrences in one class that far exceed
it. A rare bigram is therefore as discriminative as its word, and a rare word as its stem. This
keeps sampling noise and the topic and language mix of the training data from separating the models.

In backoff form, a log probability is a sum of terms that each depend on a single n-gram. The fitted
models are a table of these terms, which can be looked up independently and in any order.

This module contains what tasks need to use the models; `kneser_ney_fit` fits them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

CLASSES = (0, 1)
TERM_COLUMNS = [f"term_{c}" for c in CLASSES]
PAIR_KEY_SQL = "(shiftleft(context, 1) | shiftrightunsigned(context, 63)) ^ word"


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities.

    ``discount`` is subtracted from word and stem counts, and ``pair_discount`` from bigram counts.
    The discounted mass goes to the lower-order model. With a discount of 1, a singleton bigram
    needs no term of its own, but still contributes to its word's count and its context's backoff
    weight. Occurrences are attributed to one class alone once they exceed ``excess_ratio`` times
    the count expected from the other class, plus ``excess_uses``. ``unseen_choices`` is the assumed
    vocabulary size for unseen stems and for unseen forms of a stem.
    """

    pair_discount: float = 1.0
    discount: float = 0.75
    excess_ratio: float = 8.0
    excess_uses: float = 1.5
    unseen_choices: int = 1 << 16

    def __post_init__(self) -> None:
        if not (0 < self.discount <= 1 and 0 < self.pair_discount <= 1):
            raise ValueError("A discount must be above 0 and at most 1")


@dataclass(frozen=True)
class ClassModels:
    """Fitted language models for both classes.

    A word's log probability in each class is ``base`` plus the `TERM_COLUMNS` values of three keys:
    the word, its stem and its bigram (see `pair_keys`). Keys missing from the stored ``terms``
    table contribute 0. A word's term includes its backoff weight as the context of the next word,
    so the sum over a text is exact if its final symbol equals its initial context. The ``uses``
    column holds the n-gram's frequency in the training data.
    """

    terms: DataFrame
    base: np.ndarray


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute bigram keys from the 64-bit hashes of each context and word."""
    unsigned = contexts.view(np.uint64)
    return (unsigned << 1 | unsigned >> 63).view(np.int64) ^ words
