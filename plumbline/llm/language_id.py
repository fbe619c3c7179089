"""Word-level language identification with a linear-chain conditional random field (CRF).

Based on King and Abney, "Labeling the languages of words in mixed-language documents using weakly
supervised methods" (NAACL 2013). Only document-level labels are available, so training splits
documents into passages and concatenates passages across languages. From these code-switched
sequences the CRF learns the `word_features` weights and the language transition weights.

Each shard of passages runs gradient descent independently, and Spark averages the shards' updates
after every round. Text is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm import batches
from plumbline.llm.batches import Batches
from plumbline.llm.chain_crf import forward_backward
from plumbline.llm.columns import carried
from plumbline.llm.word_features import SparseFeatures, NormalizedWords
from plumbline.llm.words import Words, mix64
from plumbline.operators.joins import skew_safe_join
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import run_concurrently, apply_default_settings

UNDETERMINED = "und"
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"
_MEAN_PASSAGE_WORDS = 12
_PASSAGES_PER_CHAIN = 3
_CHAINS_PER_STEP = 48
_PASSAGES_PER_SHARD = 16_000
_LEARNING_RATE = 0.3
# Divided by the number of languages to get the bytes of text per inference slice.
_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """CRF training settings. Up to ``max_documents`` full texts per language are sampled by hash.

    A language's lexicon holds the words that occur more than once and make up at least
    ``lexicon_share`` of its sample, so it has at most ``1 / lexicon_share`` entries. Together with
    ``buckets`` weights per language, this bounds the size of the model sent to tasks.
    """

    max_documents: int = 1000
    lexicon_share: float = 1e-4
    buckets: int = 1 << 17
    rounds: int = 3


@dataclass(frozen=True)
class LanguageTagger:
    """The model fitted by `train`. Each array has one row or value per entry in ``languages``."""

    languages: Sequence[str]
    lexicons: Sequence[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray
    starts: np.ndarray

    def label(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its ``score`` and single-language ``spans``.

        ``lang_pred`` is the language with the highest expected share of words, with ties broken by
        language order, and ``score`` is that share. Each span holds the ``start`` and ``end`` code
        point offsets of consecutive words whose most likely language is ``lang``.

        Only ``text`` is read, without truncation, so identical texts get identical results. A text
        that is null or has no letters is `UNDETERMINED`, with a score of 0 and no spans, as is
        every text if the model has no languages. Empty input returns an empty DataFrame.
        """
        result_columns = ["lang_pred", "score", "spans"]
        input_df = documents.select(carried(documents, "text", *result_columns), "text")
        schema = batches.schema_with_carried_column(
            input_df, f"text string, {_RESULT_SCHEMA}"
        )

        def label_batch(batch: pa.RecordBatch) -> Batches:
            yield pa.record_batch(
                [*batch.columns, *self._results(batch["text"])], schema.names
            )

        slice_bytes = _SLICE_BYTES // max(len(self.languages), 4)
        labelled_df = batches.map_texts(input_df, label_batch, schema, slice_bytes)
        return labelled_df.select("carried.*", "text", *result_columns)

    def features(self, words: NormalizedWords) -> SparseFeatures:
        """Build sparse features for the distinct normalised words."""
        return SparseFeatures.of(
            words, self.lexicons, self.weights.shape[1] - len(self.lexicons)
        )

    def _results(self, texts: pa.Array) -> list[pa.Array]:
        words = NormalizedWords.of(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        lengths, marginals = np.diff(words.bounds), np.zeros((0, 1))
        if lengths.any():
            emissions = self.features(words).times(self.weights)[words.slots]
            marginals, _ = forward_backward(
                emissions, lengths, self.transitions, self.starts
            )
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        word_labels = marginals.argmax(axis=1)
        expected_counts = np.array(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T]
        )
        lang_names = pa.array([*self.languages, UNDETERMINED])
        text_labels = np.where(
            lengths > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        scores = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1)

        span_bounds = batches.group_bounds(text_idx * len(lang_names) + word_labels)
        first = span_bounds[:-1]
        last = span_bounds[1:] - 1
        fields = [
            *words.character_spans(first, last),
            lang_names.take(word_labels[first]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        offsets = np.searchsorted(first, words.bounds).astype(np.int32)
        return [
            lang_names.take(text_labels),
            pa.array(scores),
            pa.ListArray.from_arrays(offsets, spans),
        ]


def train(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageTagger:
    """Train a language tagger on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored. Texts are deduplicated within each
    language. A language's start probability is its share of the deduplicated documents.
    """
    spark = apply_default_settings(documents.sparkSession)
    lang = F.col("lang").cast("string").alias("lang")
    labelled_df = documents.select(
        lang, "text", F.xxhash64("text").alias("draw")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashes_df = materialize(labelled_df.select("lang", "draw").distinct(), "draws")
    doc_counts = dict(sorted(hashes_df.groupBy("lang").count().collect()))
    sample_df = _sample_per_language(
        labelled_df, hashes_df, doc_counts, settings.max_documents
    )
    passages_df = materialize(_split_into_passages(sample_df), "passages")
    languages = list(doc_counts)
    n_langs = len(doc_counts)
    lexicons, n_passages = run_concurrently(
        spark,
        lambda: _build_lexicons(passages_df, languages, settings.lexicon_share),
        passages_df.count,
    )
    weights = np.zeros((n_langs, settings.buckets + n_langs), np.float32)
    tagger = LanguageTagger(
        languages, lexicons, weights, np.zeros((n_langs, n_langs)), np.zeros(n_langs)
    )
    if not n_passages:
        return tagger
    for round_idx in range(settings.rounds):
        n_shards = -(-n_passages // _PASSAGES_PER_SHARD)
        tagger = _run_training_round(
            tagger, passages_df, n_shards, _LEARNING_RATE / (round_idx + 1)
        )
    return replace(
        tagger,
        starts=np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
    )


def _sample_per_language(
    labelled_df: DataFrame, hashes_df: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` texts with the lowest hashes (``draw``) in each language.

    Hashes are uniformly distributed, so candidates are first narrowed to the few below a threshold
    derived from the language's document count.
    """

    def within_threshold(thresholds: dict[str, int]) -> Column:
        languages = F.lit(list(thresholds)).cast("array<string>")
        max_hashes = F.lit(list(thresholds.values())).cast("array<long>")
        return F.col("draw") <= F.map_from_arrays(languages, max_hashes)[F.col("lang")]

    n_candidates = 2 * limit + 100
    thresholds = {
        lang: min(2**64 * n_candidates // count, 2**64 - 1) - 2**63
        for lang, count in doc_counts.items()
    }
    cutoff_hash = F.array_max(F.slice(F.sort_array(F.collect_list("draw")), 1, limit))
    cutoffs = dict(
        hashes_df.filter(within_threshold(thresholds))
        .groupBy("lang")
        .agg(cutoff_hash)
        .collect()
    )
    return labelled_df.filter(within_threshold(cutoffs)).distinct()


def _split_into_passages(sample_df: DataFrame) -> DataFrame:
    """Split texts at random word boundaries, giving each passage a random sort key, ``draw``."""

    def split_batch(batch: pa.RecordBatch) -> Batches:
        words = Words.of(batch["text"])
        text_idx, word_idx = batches.enumerate_groups(words.counts)
        hashes = mix64((batch["draw"].to_numpy()[text_idx] + word_idx).view(np.uint64))
        starts = np.flatnonzero(
            (word_idx == 0) | (mix64(hashes) % _MEAN_PASSAGE_WORDS == 0)
        )
        passages = batches.binary_array(
            words.data, np.append(words.starts[starts], len(words.data))
        )
        lang = batch["lang"].take(text_idx[starts])
        sort_keys = hashes[starts].view(np.int64)
        yield pa.record_batch(
            {"lang": lang, "text": passages.view(pa.string()), "draw": sort_keys}
        )

    return batches.map_texts(
        sample_df, split_batch, "lang string, text string, draw long"
    )


def _build_lexicons(
    passages_df: DataFrame, languages: Sequence[str], min_share: float
) -> list[np.ndarray]:
    """Return the sorted hashes of each language's frequent words."""

    def hash_words(batch: pa.RecordBatch) -> Batches:
        words = NormalizedWords.of(batch["text"])
        row_idx = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        word_hashes = words.hashes()[words.slots]
        yield pa.record_batch(
            {"lang": batch["lang"].take(row_idx), "word": word_hashes}
        )

    words_df = batches.map_texts(passages_df, hash_words, "lang string, word long")
    counts_df = materialize(words_df.groupBy("lang", "word").count(), "words")
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    min_count = F.greatest(F.col("total") * min_share, F.lit(2))
    frequent_df = skew_safe_join(counts_df, totals_df, ["lang"]).filter(
        F.col("count") >= min_count
    )
    words_by_lang = dict(
        frequent_df.groupBy("lang").agg(F.collect_list("word")).collect()
    )
    return [
        np.array(sorted(words_by_lang.get(language, [])), np.int64)
        for language in languages
    ]


def _run_training_round(
    tagger: LanguageTagger, passages_df: DataFrame, n_shards: int, learning_rate: float
) -> LanguageTagger:
    """Train for one epoch on each shard, starting from ``tagger``, and average the parameters."""

    def compute_deltas(shard: pa.Table) -> pa.Table:
        shuffled = shard.sort_by([("draw", "ascending"), ("lang", "ascending")])
        fitted = _fit_adagrad(tagger, shuffled, learning_rate)
        delta = np.append(
            fitted.weights - tagger.weights, fitted.transitions - tagger.transitions
        )
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    deltas_df = (
        passages_df.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(compute_deltas, "cell long, change double")
    )
    param_idx, delta_sums = (
        deltas_df.groupBy("cell").agg(F.sum("change")).toArrow().columns
    )
    mean_delta = np.zeros(tagger.weights.size + tagger.transitions.size, np.float32)
    mean_delta[param_idx.to_numpy()] = delta_sums.to_numpy() / n_shards
    weight_delta, transition_delta = np.split(mean_delta, [tagger.weights.size])
    return replace(
        tagger,
        weights=tagger.weights + weight_delta.reshape(tagger.weights.shape),
        transitions=tagger.transitions
        + transition_delta.reshape(tagger.transitions.shape),
    )


def _fit_adagrad(
    tagger: LanguageTagger, passages: pa.Table, learning_rate: float
) -> LanguageTagger:
    """Optimise the conditional likelihood of chains of consecutive passages with AdaGrad."""
    words = NormalizedWords.of(passages["text"].combine_chunks())
    features = tagger.features(words)
    lang_ids = {lang: i for i, lang in enumerate(tagger.languages)}
    passage_labels = [lang_ids[language] for language in passages["lang"].to_pylist()]
    labels = np.repeat(passage_labels, np.diff(words.bounds))
    chain_bounds = np.unique(
        np.append(words.bounds[::_PASSAGES_PER_CHAIN], len(labels))
    )
    weights = tagger.weights.copy()
    transitions = tagger.transitions.copy()
    weight_accum = np.full_like(weights, 1e-3)
    transition_accum = np.ones_like(transitions)
    for start in range(0, len(chain_bounds) - 1, _CHAINS_PER_STEP):
        bounds = chain_bounds[start : start + _CHAINS_PER_STEP + 1]
        word_slice = slice(bounds[0], bounds[-1])
        lengths = np.diff(bounds)
        batch_features = features.take(words.slots[word_slice])
        targets = labels[word_slice]
        emission_grad, transition_grad = forward_backward(
            batch_features.times(weights), lengths, transitions, tagger.starts
        )
        emission_grad[np.arange(len(targets)), targets] -= 1
        successor_idx = np.flatnonzero(batches.enumerate_groups(lengths)[1])
        np.subtract.at(
            transition_grad, (targets[successor_idx - 1], targets[successor_idx]), 1
        )
        columns, weight_grad = batch_features.gradient(emission_grad)
        weight_accum[:, columns] += weight_grad**2
        weights[:, columns] -= (
            learning_rate * weight_grad / np.sqrt(weight_accum[:, columns])
        )
        transition_accum += transition_grad**2
        transitions -= learning_rate * transition_grad / np.sqrt(transition_accum)
    return replace(tagger, weights=weights, transitions=transitions)
