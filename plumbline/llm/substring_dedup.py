"""Remove duplicate substrings using a compressed FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content:

1. Each window gets an *anchor* (a minimizer): its word n-gram with the smallest hash. Equal windows
   have equal anchors, so only windows whose anchor repeats are *candidates* (``suspects``).
2. All candidates of an anchor share a routing key (``route``), derived from a block of text that
   contains the anchor. Adjacent anchors usually share it, so candidates are shuffled as long
   passages. The windows of a hot anchor are routed individually to spread them over all shards.
3. Each shard indexes its distinct passages, queries the index with them, and reports the
   intervals whose matching statistics reach the window length at an earlier position.

Hashes are only used for partitioning. Duplicates are detected by comparing the actual words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm import batches
from plumbline.llm.batches import Batches
from plumbline.llm.columns import carried, id_nulls_last, single_spaced
from plumbline.llm.fm_index import SEPARATOR, FMIndex
from plumbline.llm.words import Words, ngram_hashes
from plumbline.operators.joins import skew_safe_join
from plumbline.runtime.scratch import discarding_shuffles, materialize
from plumbline.runtime.session import apply_default_settings

_DOCUMENT_KEY = ["rank", "variant"]
_RUN_SCHEMA = "rank long, variant long, start long, windows long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
_ROUTE_WORDS = 1024
_PASSAGES_PER_BATCH = 20_000


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    max_anchor_uses: int = 256,
    shard_words: int = 400_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id`` or
    an earlier start in the same text, based on the original input. Each row is returned with the
    remaining ``text``, its original ``n_words``, ``n_removed``, and the ``removed`` spans as word
    offsets, end exclusive. Whitespace following a removed word is removed too.

    Null text stays null and, like empty text, has no words. Texts are never truncated. A null
    ``doc_id`` sorts last. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Empty input returns no rows.

    The other parameters only affect performance. An anchor occurring more than ``max_anchor_uses``
    times is treated as a hot key, and a shard holds about ``shard_words`` words.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    apply_default_settings(documents.sparkSession)
    keyed_df = documents.select(
        id_nulls_last().alias("rank"),
        F.xxhash64("text").alias("variant"),
        "text",
        carried(documents, "text", "n_words", "n_removed", "removed"),
    )
    with discarding_shuffles(documents.sparkSession):
        candidates = materialize(
            _find_candidate_runs(keyed_df, window, max_anchor_uses), "suspects"
        )
    # Both joins take every column of `keyed_df`, so that they reuse one shuffle of the texts.
    passages = _deduplicate_passages(keyed_df.join(candidates, _DOCUMENT_KEY), window)
    search_results = _search_shards(
        passages, window, _shard_count(candidates, shard_words)
    )
    joined_df = keyed_df.join(candidates, _DOCUMENT_KEY, "left").join(
        search_results, _DOCUMENT_KEY, "left"
    )
    schema = batches.schema_with_carried_column(keyed_df, _RESULT_SCHEMA)
    cleaned_df = batches.map_texts(
        joined_df, partial(_remove_duplicate_spans, window=window), schema
    )
    return cleaned_df.select("carried.*", *schema.names[1:])


def _find_candidate_runs(
    keyed_df: DataFrame, window: int, max_anchor_uses: int
) -> DataFrame:
    """Find each document's runs of possibly duplicate windows. A null route marks a hot anchor."""
    runs = batches.map_texts(
        keyed_df.drop("carried"),
        partial(_anchor_runs, window=window),
        f"{_RUN_SCHEMA}, anchor long",
    )
    block_hash = F.hash("rank", "variant", F.floor(F.col("start") / _ROUTE_WORDS))
    routes = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("uses"), F.min(block_hash).alias("route"))
        .filter("uses > 1")
        .select(
            "anchor",
            F.when(F.col("uses") <= max_anchor_uses, F.col("route")).alias("route"),
        )
    )
    words_sent = F.col("windows") * F.when(F.col("route").isNull(), window).otherwise(1)
    return (
        skew_safe_join(runs, routes, ["anchor"], "inner")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "windows", "route"))).alias(
                "suspects"
            ),
            F.sum(words_sent).alias("words_sent"),
        )
    )


def _anchor_runs(rows: pa.RecordBatch, window: int) -> Batches:
    """Emit one row per run of consecutive windows that share the same anchor occurrence."""
    words = Words.of(rows["text"])
    anchor_words = max(2 * window // 5, 1)
    ngrams = ngram_hashes(words.hashes(), anchor_words)
    text_idx, start = batches.enumerate_groups(np.maximum(words.counts - window + 1, 0))
    anchor_idx = _sliding_argmin(ngrams, window - anchor_words + 1)[
        words.bounds[text_idx] + start
    ]
    bounds = batches.group_bounds(anchor_idx)
    run_starts = bounds[:-1]
    runs = _runs(rows, text_idx[run_starts], start[run_starts], np.diff(bounds))
    yield pa.record_batch(
        {**runs, "anchor": ngrams[anchor_idx[run_starts]].view(np.int64)}
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _runs(
    rows: pa.RecordBatch | pa.Table,
    row_idx: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
) -> dict:
    """Build the columns of `_RUN_SCHEMA`."""
    return {
        **{key: rows[key].take(row_idx) for key in _DOCUMENT_KEY},
        "start": start,
        "windows": windows,
    }


def _deduplicate_passages(candidate_docs: DataFrame, window: int) -> DataFrame:
    """Keep the first occurrence of each passage per route. Later ones are duplicates in full."""
    passages = batches.map_texts(
        candidate_docs,
        partial(_extract_passages, window=window),
        f"{_RUN_SCHEMA}, route int, passage string",
    )
    route = F.coalesce("route", F.hash(single_spaced(F.col("passage"))))
    return (
        passages.groupBy(route.alias("route"), "passage")
        .agg(F.min(F.struct(*_DOCUMENT_KEY, "start", "windows")).alias("first"))
        .select("route", "passage", "first.*")
    )


def _extract_passages(rows: pa.RecordBatch, window: int) -> Batches:
    """Extract the text of each maximal run of candidate windows that share a route."""
    words = Words.of(rows["text"])
    row_idx, candidates = batches.unnest(rows["suspects"])
    run_idx, position = batches.enumerate_groups(candidates.field("windows").to_numpy())
    row_idx = row_idx[run_idx]
    start = candidates.field("start").to_numpy()[run_idx] + position
    word_idx = words.bounds[row_idx] + start
    route = candidates.field("route").take(run_idx)
    same_route = (
        pc.equal(route[1:], route[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    )
    run_starts = np.flatnonzero(
        np.concatenate([[True], ~same_route | (np.diff(word_idx) != 1)])
    )
    lengths = np.diff(run_starts, append=len(word_idx))
    data = words.data.tobytes()
    for offset in range(0, len(run_starts), _PASSAGES_PER_BATCH):
        first, windows = (
            arr[offset : offset + _PASSAGES_PER_BATCH] for arr in (run_starts, lengths)
        )
        begins, ends = (
            words.starts[word_idx[first]],
            words.ends[word_idx[first] + windows + window - 2],
        )
        passages = [data[begin:end] for begin, end in zip(begins, ends, strict=True)]
        yield pa.record_batch(
            {
                **_runs(rows, row_idx[first], start[first], windows),
                "route": route.take(first),
                "passage": pa.array(passages, pa.binary()).view(pa.string()),
            }
        )


def _shard_count(candidates: DataFrame, shard_words: int) -> int:
    words_sent = candidates.agg(F.sum("words_sent")).first()[0] or 0
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(words_sent // shard_words + 1, num_partitions)


def _search_shards(passages: DataFrame, window: int, num_shards: int) -> DataFrame:
    """Return each document's ``searched`` window runs and those that ``matched`` earlier text."""

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    run = F.struct("start", "windows")
    return (
        passages.withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(search, f"{_RUN_SCHEMA}, is_match boolean")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_list(F.when(~F.col("is_match"), run)).alias("searched"),
            F.collect_list(F.when(F.col("is_match"), run)).alias("matched"),
        )
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find a shard's duplicate windows, sorting passages so index order matches corpus order."""
    shard = shard.sort_by([(key, "ascending") for key in (*_DOCUMENT_KEY, "start")])
    passage_idx, words = batches.unnest(
        pc.ascii_split_whitespace(shard["passage"].combine_chunks())
    )
    token_ids = np.full(len(words) + len(shard), SEPARATOR, np.int32)
    token_ids[np.arange(len(words)) + passage_idx] = (
        words.dictionary_encode().indices.to_numpy() + 1
    )

    match_lengths, first_positions = FMIndex(token_ids, window).matching_statistics(
        token_ids
    )
    is_duplicate = (match_lengths >= window) & (
        first_positions < np.arange(len(token_ids))
    )
    begins, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T

    start = shard["start"].to_numpy()
    windows = shard["windows"].to_numpy()
    passage_bounds = batches.counts_to_bounds(windows + window)
    row_idx = np.searchsorted(passage_bounds, begins, "right") - 1
    runs = _runs(
        shard,
        np.concatenate([np.arange(len(shard)), row_idx]),
        np.concatenate([start, start[row_idx] + begins - passage_bounds[row_idx]]),
        np.concatenate([windows, ends - begins]),
    )
    return pa.table(
        {**runs, "is_match": np.repeat([False, True], [len(shard), len(row_idx)])}
    )


def _remove_duplicate_spans(rows: pa.RecordBatch, window: int) -> Batches:
    words = Words.of(rows["text"])
    is_candidate, is_searched, is_matched = (
        _window_start_mask(words, rows[name])
        for name in ("suspects", "searched", "matched")
    )
    # Candidates that no shard searched belong to later occurrences of a deduplicated passage.
    duplicates = np.flatnonzero(is_matched | (is_candidate & ~is_searched))
    row_idx = np.searchsorted(words.bounds, duplicates, "right") - 1
    bounds = batches.group_bounds(
        np.cumsum(np.diff(duplicates, prepend=0) > window) + row_idx
    )
    row_idx = row_idx[bounds[:-1]]
    start = duplicates[bounds[:-1]]
    end = duplicates[bounds[1:] - 1] + window
    span_bounds = np.searchsorted(row_idx, np.arange(len(rows) + 1))
    spans = pa.StructArray.from_arrays(
        [start - words.bounds[row_idx], end - words.bounds[row_idx]], ["start", "end"]
    )

    next_word_start = np.append(words.starts, len(words.data))[end]
    removed_ranges = np.column_stack(
        [
            words.starts[start],
            np.minimum(next_word_start, words.byte_bounds[row_idx + 1]),
        ]
    )
    segment_lengths = np.diff(removed_ranges.ravel(), prepend=0, append=len(words.data))
    output_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    output_bounds = (
        words.byte_bounds - batches.counts_to_bounds(segment_lengths[1::2])[span_bounds]
    )
    text = batches.binary_array(output_bytes, output_bounds).view(pa.string())
    yield pa.record_batch(
        {
            "carried": rows["carried"],
            "text": pc.if_else(rows["text"].is_valid(), text, None),
            "n_words": words.counts,
            "n_removed": np.diff(batches.counts_to_bounds(end - start)[span_bounds]),
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
        }
    )


def _window_start_mask(words: Words, runs: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that start a window in one of their text's runs."""
    row_idx, flat_runs = batches.unnest(runs)
    run_idx, position = batches.enumerate_groups(flat_runs.field("windows").to_numpy())
    mask = np.zeros(len(words.starts), bool)
    mask[
        (words.bounds[row_idx] + flat_runs.field("start").to_numpy())[run_idx]
        + position
    ] = True
    return mask
