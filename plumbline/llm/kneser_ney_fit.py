"""Fit the `kneser_ney` models from bigram counts using joins and aggregations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.kneser_ney import (
    CLASSES,
    PAIR_KEY_SQL,
    TERM_COLUMNS,
    ClassModels,
    Smoothing,
)
from plumbline.operators.joins import union_by_name
from plumbline.runtime.scratch import discarding_shuffles, materialize, scratch_scope

# Bigrams take more space than their source texts, so shuffle them in this many sequential chunks.
_PARTS = 4


def fit(
    bigrams: DataFrame, path: str, smoothing: Smoothing = Smoothing()
) -> ClassModels:
    """Fit both class models from bigram counts keyed by ``context``, ``word`` and ``stem``.

    ``uses_0`` and ``uses_1`` hold each row's per-class counts. If either class has no occurrences,
    the two models are identical. If both have none, every word is equally likely.

    The terms are written to ``path``, which must not exist. Intermediate tables are cleaned up.
    """
    spark = bigrams.sparkSession
    with discarding_shuffles(spark), scratch_scope(spark):
        terms, base = _compute_terms_and_base(bigrams, smoothing)
        terms.write.parquet(path)
    return ClassModels(spark.read.schema(terms.schema).parquet(path), base)


def _compute_terms_and_base(
    bigrams: DataFrame, smoothing: Smoothing
) -> tuple[DataFrame, np.ndarray]:
    class_sums = _sum_uses_by_class()
    form_count = F.count("*").alias("count")
    chunks = (bigrams.filter(F.pmod("word", F.lit(_PARTS)) == i) for i in range(_PARTS))
    counts = union_by_name(
        materialize(_counts(df, smoothing), "pair-counts") for df in chunks
    )
    words = counts.filter("context is null").drop("context")
    class_sizes = [size or 0 for size in words.agg(*class_sums).first()]
    backoff = _BackoffStep(
        smoothing, class_sizes[1] / sum(class_sizes) if all(class_sizes) else None
    )

    uniform_prob = 1 / smoothing.unseen_choices
    stems = (
        words.groupBy("stem")
        .agg(*class_sums, form_count)
        .withColumn("share", F.lit(backoff.prior))
    )
    stems = stems.withColumns({f"lower_{c}": F.lit(uniform_prob) for c in CLASSES})
    stems, stem_backoff = backoff.interpolated(
        _with_empty_context(stems), smoothing.discount
    )
    words = _with_empty_context(
        _join_backoff_probabilities(stems, words, "stem", uniform_prob)
    )
    words, word_backoff = backoff.interpolated(words, smoothing.discount)
    retained = counts.dropna(subset=["context", "word"]).drop("stem")
    retained = _join_backoff_probabilities(
        words, retained.withColumn("count", F.col("uses_0") + F.col("uses_1")), "word"
    )
    contexts = counts.filter("word is null")
    bigrams, bigram_backoff = backoff.interpolated(
        retained, smoothing.pair_discount, seen=contexts
    )

    term_sums = [F.sum(term).alias(term) for term in TERM_COLUMNS]
    weights = bigram_backoff.withColumns({f"uses_{c}": F.lit(0) for c in CLASSES})
    unigrams = union_by_name(
        [
            _select_nonzero_terms(stems, "stem"),
            _select_nonzero_terms(words, "word"),
            _select_nonzero_terms(weights, "context"),
        ]
    )
    unigrams = unigrams.groupBy("key").agg(*term_sums, F.sum("uses").alias("uses"))
    # Each bigram has only one term, so the largest part of the table needs no shuffle by key.
    terms = union_by_name([_select_nonzero_terms(bigrams, PAIR_KEY_SQL), unigrams])
    base_terms = [
        term or 0
        for term in union_by_name([stem_backoff, word_backoff]).agg(*term_sums).first()
    ]
    return terms, np.array(base_terms) + 2 * math.log(uniform_prob)


def _select_nonzero_terms(ngrams: DataFrame, key: str) -> DataFrame:
    terms = ngrams.selectExpr(f"{key} as key", *TERM_COLUMNS, "uses_0 + uses_1 as uses")
    return terms.filter(F.col(TERM_COLUMNS[0]) != 0)


def _sum_uses_by_class() -> list[Column]:
    return [F.sum(f"uses_{c}").alias(f"uses_{c}") for c in CLASSES]


def _counts(bigrams: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Aggregate class frequencies and the distinct bigram ``count`` per word, context and bigram.

    A bigram whose count is fully discounted contributes only to its word and context totals, so
    its own row is pruned.
    """
    counts = bigrams.groupBy("context", "word", "stem").agg(*_sum_uses_by_class())
    grouping_sets = (
        "stack(3, null, word, stem, context, null, null, context, word, null)"
    )
    exceeds_discount = F.col("uses_0") + F.col("uses_1") > smoothing.pair_discount
    return (
        counts.selectExpr(
            f"{grouping_sets} as (context, word, stem)", "uses_0", "uses_1"
        )
        .filter(F.col("context").isNull() | F.col("word").isNull() | exceeds_discount)
        .groupBy("context", "word", "stem")
        .agg(*_sum_uses_by_class(), F.count("*").alias("count"))
    )


def _with_empty_context(ngrams: DataFrame) -> DataFrame:
    return ngrams.withColumn("context", F.lit(0))


def _join_backoff_probabilities(
    lower_order: DataFrame, ngrams: DataFrame, key: str, factor: float = 1
) -> DataFrame:
    """Join each n-gram to the ``share`` and probabilities of its lower-order n-gram."""
    probabilities = (
        (F.col(f"chance_{c}") * factor).alias(f"lower_{c}") for c in CLASSES
    )
    return ngrams.join(lower_order.select(key, "share", *probabilities), key)


class _BackoffStep:
    """One interpolation step. ``prior`` is the class 1 prior, or None if either class is empty."""

    def __init__(self, smoothing: Smoothing, prior: float | None) -> None:
        self._smoothing = smoothing
        self._can_differ = prior is not None
        self.prior = prior or 0.5

    def interpolated(
        self, ngrams: DataFrame, discount: float, seen: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the n-grams with probabilities and terms, and each context's log backoff weights.

        If any n-grams were pruned, ``seen`` must give each context's n-gram ``count`` before
        pruning.
        """
        share = F.col("share")
        lifts = ((1 - share) / (1 - self.prior), share / self.prior)
        discounted_counts = {
            f"kept_{c}": (F.col("count") - discount) * lifts[c] for c in CLASSES
        }
        allocated = ngrams.withColumn(
            "share", self._share() if self._can_differ else share
        )
        allocated = materialize(allocated.withColumns(discounted_counts), "level")
        seen = allocated.withColumn("count", F.lit(1)) if seen is None else seen
        backoff_mass = seen.select(
            "context", (F.col("count") * discount).alias("freed")
        )
        totals = (F.zeroifnull(F.sum(f"kept_{c}")) + F.sum("freed") for c in CLASSES)
        contexts = (
            union_by_name(
                [allocated.select("context", *discounted_counts), backoff_mass]
            )
            .groupBy("context")
            .agg(F.sum("freed"), *totals)
            .toDF("context", "freed", "total_0", "total_1")
        )
        contexts = materialize(contexts, "contexts")
        smoothed = allocated.join(contexts, "context").selectExpr(
            "*",
            *(
                f"(kept_{c} + freed * lower_{c}) / total_{c} as chance_{c}"
                for c in CLASSES
            ),
            *(f"log1p(kept_{c} / (freed * lower_{c})) as term_{c}" for c in CLASSES),
        )
        backoff_weights = (f"ln(freed / total_{c}) as term_{c}" for c in CLASSES)
        return smoothed, contexts.selectExpr("context", *backoff_weights)

    def _share(self) -> Column:
        counts = [F.col(f"uses_{c}") for c in CLASSES]
        shares = [1 - F.col("share"), F.col("share")]

        def count_excess(label: int) -> Column:
            expected = (counts[1 - label] + 1) * shares[label] / shares[1 - label]
            threshold = (
                self._smoothing.excess_ratio * expected + self._smoothing.excess_uses
            )
            return F.greatest(counts[label] - threshold, F.lit(0))

        return shares[1] + (
            count_excess(1) * shares[0] - count_excess(0) * shares[1]
        ) / sum(counts)
