"""Score toxicity by comparing a text's likelihood under a toxic and a non-toxic language model.

Both are `kneser_ney` models of every unigram and bigram in the labelled texts. A logistic
calibration curve converts the difference of their per-word log-likelihoods to a probability.

The models are stored as a table. If it is small enough, it is broadcast and scoring needs no
shuffle. Otherwise the most frequent terms are broadcast, and keys that may match the remaining
terms are looked up with a join. The result is the same either way.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm import batches, kneser_ney, kneser_ney_fit
from plumbline.llm.batches import Batches
from plumbline.llm.columns import carried, text_or_empty
from plumbline.llm.kneser_ney import CLASSES, TERM_COLUMNS, ClassModels, Smoothing
from plumbline.llm.words import Words
from plumbline.operators.joins import prefilter_by_keys, skew_safe_join
from plumbline.runtime.scratch import (
    discarding_shuffles,
    materialize,
    scratch_path,
    scratch_scope,
)
from plumbline.runtime.session import apply_default_settings

# Each broadcast term takes 24 bytes.
MAX_BROADCAST_TERMS = 3_000_000
# The Bloom filter has one 8-byte word per non-broadcast term, up to this limit.
_MAX_BITMAP_WORDS = 1 << 21
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in (0, 6, 12)
)
LIKELIHOOD_COLUMNS = ["ordinary_log_likelihood", "toxic_log_likelihood"]
_SEPARATORS = bytes(range(0x21)) + string.punctuation.encode()
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_STEM_LETTERS = 4
# The hash of the boundary token before a text's first word and after its last.
_BOUNDARY = 1
# Log-likelihood ratios are log-scaled beyond this many nats per word from the baseline ratio.
_RATIO_SCALE = 0.005
_SKETCH_ACCURACY = 100_000
_CONVERGENCE_TOLERANCE = 1e-7
# Keep batches small: every worker holds the models plus several off-heap copies of its batch.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


@dataclass(frozen=True)
class TrainingSettings:
    """Training options. Every labelled document is used, without sampling or truncation."""

    smoothing: Smoothing = Smoothing()


class _HashedTokens:
    """Hashed words, lowercased and without punctuation, with a boundary token after each text."""

    def __init__(self, texts: pa.Array) -> None:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
        )
        words = Words.of(normalized, _SEPARATORS)
        hashes = (words.hashes(), words.hashes(words.bytes_in_first(_STEM_LETTERS)))
        ends = words.bounds[1:]
        self.words, stems = (
            np.insert(arr.view(np.int64), ends, _BOUNDARY) for arr in hashes
        )
        self.stems, self.contexts = ~stems, np.roll(self.words, 1)
        self.pairs = kneser_ney.pair_keys(self.contexts, self.words)
        self.counts = words.counts + 1
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def distinct(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index and the count of each distinct (key, text) pair, sorted by key."""
        order = np.argsort(keys, kind="stable")
        is_first = np.ones(len(keys), bool)
        is_first[1:] = (np.diff(keys[order]) != 0) | (np.diff(self.text[order]) != 0)
        return order[is_first], np.diff(np.flatnonzero(is_first), append=len(keys))


class _BroadcastSplit(NamedTuple):
    """The common terms to broadcast and the rare terms to join."""

    common: DataFrame
    rare: DataFrame
    rare_count: int


@dataclass(frozen=True)
class LanguageModels:
    """The non-toxic and toxic language models."""

    models: ClassModels

    def log_likelihoods(self, documents: DataFrame) -> DataFrame:
        """Add `LIKELIHOOD_COLUMNS`, averaged over all words of ``text`` plus its end token."""
        rows = documents.select(carried(documents, "text", *LIKELIHOOD_COLUMNS), "text")
        scored_df = self._looked_up(rows)
        if self._split.rare_count:
            scored_df = skew_safe_join(
                scored_df, self._joined(rows), ["digest"]
            ).withColumns(
                {
                    name: F.col(name) + F.zeroifnull(TERM_COLUMNS[c])
                    for c, name in enumerate(LIKELIHOOD_COLUMNS)
                }
            )
        return scored_df.select("carried.*", "text", *LIKELIHOOD_COLUMNS)

    @cached_property
    def _split(self) -> _BroadcastSplit:
        """Split terms into common and rare by frequency, breaking ties on the key's low bits."""
        terms = self.models.terms
        rank = F.expr("least(uses, 255) * 64 + (key & 63)")
        bucket_sizes = dict(terms.groupBy(rank).count().collect())
        common_count, cutoff = 0, -1
        for bucket in sorted(bucket_sizes, reverse=True):
            if common_count + bucket_sizes[bucket] > MAX_BROADCAST_TERMS:
                cutoff = bucket
                break
            common_count += bucket_sizes[bucket]
        rare_count = sum(bucket_sizes.values()) - common_count
        return _BroadcastSplit(
            terms.where(rank > cutoff), terms.where(rank <= cutoff), rare_count
        )

    @cached_property
    def _common(self) -> Broadcast:
        terms = self._split.common.select("key", *TERM_COLUMNS).orderBy("key")
        # Append a sentinel row of zeros for missing keys.
        table = [
            np.concatenate([*column.chunks, [0]]) for column in terms.toArrow().columns
        ]
        return terms.sparkSession.sparkContext.broadcast(table)

    @cached_property
    def _rare_bitmap(self) -> Broadcast:
        terms = self._split.rare
        size = min(self._split.rare_count, _MAX_BITMAP_WORDS)
        bitmap_df = terms.groupBy(F.expr(f"pmod(key >> 18, {size})")).agg(
            F.expr(f"bit_or({_BLOOM_MASK_SQL})")
        )
        indices, masks = (column.to_numpy() for column in bitmap_df.toArrow().columns)
        bitmap = np.zeros(size, np.int64)
        bitmap[indices] = masks
        return terms.sparkSession.sparkContext.broadcast(bitmap)

    def _looked_up(self, rows: DataFrame) -> DataFrame:
        """Compute `LIKELIHOOD_COLUMNS` from broadcast terms only and add each text's ``digest``."""
        table, base = self._common, self.models.base
        likelihood_ddl = ", ".join(f"{name} double" for name in LIKELIHOOD_COLUMNS)
        schema = batches.schema_with_carried_column(
            rows, f"text string, {likelihood_ddl}"
        )

        def score_batch(batch: pa.RecordBatch) -> Batches:
            tokens, (keys, *class_terms) = _HashedTokens(batch["text"]), table.value
            indices = [
                _find_indices(hashes, keys)
                for hashes in (tokens.stems, tokens.words, tokens.pairs)
            ]
            starts = batches.counts_to_bounds(tokens.counts)[:-1]
            sums = [
                np.add.reduceat(sum(terms[idx] for idx in indices), starts)
                for terms in class_terms
            ]
            means = base[:, None] + np.array(sums) / tokens.counts
            yield pa.record_batch([*batch.columns, *means], schema.names)

        return batches.map_texts(rows, score_batch, schema).select("*", _digest())

    def _joined(self, rows: DataFrame) -> DataFrame:
        """Return the rare terms' per-word `TERM_COLUMNS`, by ``digest``, for texts that have any.

        Only keys that pass the rare terms' Bloom filter are shuffled. Duplicate texts count once.
        """
        bitmap = self._rare_bitmap

        def extract_candidate_keys(batch: pa.RecordBatch) -> Batches:
            tokens = _HashedTokens(batch["text"])
            bloom_filter = bitmap.value
            keys = np.column_stack([tokens.stems, tokens.words, tokens.pairs]).ravel()
            masks = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
            indices = np.flatnonzero(
                bloom_filter[(keys >> 18) % len(bloom_filter)] & masks == masks
            )
            bounds = indices.searchsorted(3 * batches.counts_to_bounds(tokens.counts))
            candidate_keys = pa.ListArray.from_arrays(
                bounds.astype(np.int32), keys[indices]
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "n": tokens.counts, "keys": candidate_keys}
            )

        schema = "digest binary, n long, keys array<long>"
        texts = batches.map_texts(
            rows.select(_digest(), "text"), extract_candidate_keys, schema
        )
        keys = (
            texts.where("size(keys) > 0")
            .distinct()
            .withColumn("key", F.explode("keys"))
        )
        means = ((F.sum(term) / F.max("n")).alias(term) for term in TERM_COLUMNS)
        return keys.join(self._split.rare, "key").groupBy("digest").agg(*means)


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and calibration fitted by `train`.

    ``usual`` is the baseline: the median log-likelihood ratio of the non-toxic examples. ``curve``
    holds the slope and intercept of the calibration curve.
    """

    language_models: LanguageModels
    usual: float
    curve: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add both models' per-word log-likelihood and a ``score`` from 0 to 1 to every row.

        Only ``text`` is used, without truncation, so identical texts get identical scores. Null
        text is scored like text without words, by the probability of an immediate end token. Empty
        input returns an empty result.
        """
        slope, intercept = self.curve.tolist()
        log_odds = slope * _evidence(_log_likelihood_ratio(), self.usual) + intercept
        scored_df = self.language_models.log_likelihoods(documents)
        return scored_df.withColumn("score", (1 + F.tanh(log_odds / 2)) / 2)


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Labels with a null id or any other value are ignored. A document with conflicting labels is
    toxic. Duplicate texts with the same label count once, as does a bigram repeated within a text.
    Without examples of both classes the models are identical, and every text scores close to the
    smoothed fraction of toxic labels.
    """
    spark = apply_default_settings(
        apply_default_settings(documents.sparkSession), _SMALL_BATCH_SETTINGS
    )
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(*CLASSES)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    doc_labels = materialize(doc_labels, "labels")
    schema = "context long, word long, stem long, uses_0 long, uses_1 long"
    terms_path = scratch_path(spark, "terms")
    with discarding_shuffles(spark), scratch_scope(spark):
        examples = materialize(_training_examples(documents, doc_labels), "examples")
        bigram_counts = batches.map_texts(examples, _count_bigrams, schema)
        models = LanguageModels(
            kneser_ney_fit.fit(bigram_counts, terms_path, settings.smoothing)
        )
        ratios = models.log_likelihoods(examples).select(
            _log_likelihood_ratio().alias("ratio"), "toxic"
        )
        ratios = materialize(ratios, "ratios")
        baseline = _exact_median(ratios.where("toxic = 0"), "ratio")
        return ToxicityModel(
            models,
            baseline,
            _fit_calibration_curve(ratios, _evidence(F.col("ratio"), baseline)),
        )


def _find_indices(wanted: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index in ``keys`` of each ``wanted`` value, or -1 if it is missing.

    ``keys`` must be in ascending order, apart from its trailing sentinel.
    """
    codes, uniques = pd.factorize(wanted)
    indices = keys[:-1].searchsorted(uniques)
    return np.where(keys[indices] == uniques, indices, -1)[codes]


def _log_likelihood_ratio() -> Column:
    return F.col(LIKELIHOOD_COLUMNS[1]) - F.col(LIKELIHOOD_COLUMNS[0])


def _evidence(ratio: Column, baseline: float) -> Column:
    return F.asinh((ratio - baseline) / _RATIO_SCALE)


def _digest() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("digest")


def _training_examples(documents: DataFrame, doc_labels: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    # Cast to the documents' id type, since equal ids of different types hash differently.
    ids = doc_labels.select(
        F.col("doc_id").try_cast(texts.schema["doc_id"].dataType).alias("doc_id")
    )
    labelled_df = prefilter_by_keys(texts, ids, ["doc_id"]).join(doc_labels, "doc_id")
    return labelled_df.select("text", "toxic").distinct()


def _count_bigrams(rows: pa.RecordBatch) -> Batches:
    """Compute each bigram's document frequency per class within the batch."""
    tokens = _HashedTokens(rows["text"])
    indices, _ = tokens.distinct(tokens.pairs)
    bounds = batches.group_bounds(tokens.pairs[indices])
    toxic_counts = np.add.reduceat(
        rows["toxic"].to_numpy()[tokens.text[indices]], bounds[:-1], dtype=np.int64
    )
    key_columns = (
        hashes[indices[bounds[:-1]]]
        for hashes in (tokens.contexts, tokens.words, tokens.stems)
    )
    columns = [*key_columns, np.diff(bounds) - toxic_counts, toxic_counts]
    yield pa.record_batch(columns, ["context", "word", "stem", "uses_0", "uses_1"])


def _exact_median(rows: DataFrame, name: str) -> float:
    """Return a column's exact median, or 0 if empty. A quantile sketch only narrows the search."""
    value = F.col(name)
    quantiles = [0.5 - 4 / _SKETCH_ACCURACY, 0.5 + 4 / _SKETCH_ACCURACY]
    sketch = F.percentile_approx(name, quantiles, _SKETCH_ACCURACY)
    count, bounds = rows.agg(F.count("*"), sketch).first()
    if not count:
        return 0.0
    low, high = bounds
    num_below, next_value = rows.agg(
        F.count_if(value < low), F.min(F.when(value > high, value))
    ).first()
    value_counts = (
        rows.where(value.between(low, high if next_value is None else next_value))
        .groupBy(name)
        .count()
    )
    values, counts = zip(*sorted(value_counts.collect()), strict=True)
    median_idx = (num_below + np.cumsum(counts)).searchsorted(
        [(count - 1) // 2, count // 2], "right"
    )
    return float(np.array(values)[median_idx].mean())


def _fit_calibration_curve(examples: DataFrame, evidence: Column) -> np.ndarray:
    """Fit the slope and intercept by damped Newton steps. A prior regularizes small samples."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    prior = np.array(
        [1.0, np.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))]
    )
    rows = examples.select(evidence.alias("x"), "toxic")
    coefs = prior
    residual = "(chance - toxic)"
    weight = "chance * (1 - chance)"
    sum_exprs = (
        f"{residual} * x",
        residual,
        f"{weight} * x * x",
        f"{weight} * x",
        weight,
    )
    for _ in range(100):
        probability = (
            1 + F.tanh((F.col("x") * float(coefs[0]) + float(coefs[1])) / 2)
        ) / 2
        totals = rows.withColumn("chance", probability).agg(
            *(F.sum(F.expr(expr)) for expr in sum_exprs)
        )
        *gradient, sum_wxx, sum_wx, sum_w = (total or 0 for total in totals.first())
        hessian = np.array([[sum_wxx, sum_wx], [sum_wx, sum_w]]) + np.eye(2)
        step = np.linalg.solve(hessian, coefs - prior + gradient)
        coefs = coefs - step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return coefs
