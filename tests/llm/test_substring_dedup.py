"""Tests for the FM-index and substring deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from plumbline.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from plumbline.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import plain
from tests.support.compare import assert_rows_equal


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(0).integers(37, size=192)
    query_symbols, positions = np.meshgrid(np.arange(37), np.arange(193))
    expected = [
        [
            (symbols < symbol).sum() + (symbols[:end] == symbol).sum()
            for symbol in range(37)
        ]
        for end in range(193)
    ]
    assert (
        WaveletTree(symbols).sorted_rank(query_symbols, positions).tolist() == expected
    )


@pytest.mark.parametrize(
    ("alphabet", "depth"), [(1, 4), (2, 1), (2, 7), (3, 20), (40, 2)]
)
def test_matching_statistics_return_longest_repeats(alphabet, depth):
    rng = random.Random(depth)
    text = rng.choices(range(alphabet + 1), [alphabet, *[50] * alphabet], k=700)
    text += [*text[100:400], SEPARATOR]
    ngram_positions = defaultdict(list)
    for start in range(len(text)):
        for end in range(
            start + 1, min(start + depth, text.index(SEPARATOR, start)) + 1
        ):
            ngram_positions[tuple(text[start:end])].append(start)
    lengths = [0] * len(text)
    first_positions = [-1] * len(text)
    for ngram, starts in ngram_positions.items():
        for start in starts if len(starts) > 1 else ():
            lengths[start] = max(lengths[start], len(ngram))
            first_positions[start] = (
                starts[0] if len(ngram) == depth else first_positions[start]
            )

    symbols = np.array(text, np.int32)
    actual = FMIndex(symbols, depth).matching_statistics(symbols)
    assert [array.tolist() for array in actual] == [lengths, first_positions]


@pytest.mark.parametrize(("window", "max_anchor_uses"), [(20, 256), (6, 3), (1, 256)])
def test_dedup_matches_reference_on_small_vocabulary(table, window, max_anchor_uses):
    rng = random.Random(window)
    source_words = rng.choices(["a", "b", "A", "я é", "a,"], k=3000)

    def make_text() -> str:
        starts = (rng.randrange(len(source_words)) for _ in range(rng.randrange(5)))
        words = [
            word
            for start in starts
            for word in source_words[start:][: rng.randrange(70)]
        ]
        return "".join(rng.choice([" ", " ", "\n", " \t\x0b"]) + word for word in words)

    documents = [(doc_id, make_text()) for doc_id in rng.sample(range(-200, 200), 150)]
    documents += [(300 + n, documents[0][1]) for n in range(5)] + [(400, "x y " * 3000)]
    deduped_rows = remove_duplicate_substrings(
        table(documents), window, max_anchor_uses, shard_words=2000
    ).collect()
    retained_words = {row.doc_id: plain.split_words(row.text) for row in deduped_rows}
    assert retained_words == plain.get_retained_words(documents, window)
    assert all(
        r.n_removed == r.n_words - len(plain.split_words(r.text)) for r in deduped_rows
    )


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (2, "keep\na b c\nthis  too", "x", "y"),
        (1, "a b c", None, None),
        (1, "a b c", "again", None),
        (None, " a b c ", "last", None),
        (3, None, None, None),
        (4, "", None, None),
    ]
    schema = "doc_id long, text string, rank string, N_Words string"
    deduped_df = remove_duplicate_substrings(table(rows, schema), window=3)
    assert deduped_df.columns == [
        "doc_id",
        "rank",
        "text",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_rows_equal(
        deduped_df.withColumn("removed", deduped_df["removed"].cast("string")),
        [
            (2, "x", "keep\nthis  too", 6, 3, "[{1, 4}]"),
            (1, None, "a b c", 3, 0, "[]"),
            (1, "again", "a b c", 3, 0, "[]"),
            (None, "last", " ", 3, 3, "[{0, 3}]"),
            (3, None, None, 0, 0, "[]"),
            (4, None, "", 0, 0, "[]"),
        ],
    )


def test_removes_substring_duplicated_from_end_of_long_text(table):
    long_text = plain.generate_text(1, 300_000)
    suffix = " ".join(plain.split_words(long_text)[-25:])
    deduped_df = remove_duplicate_substrings(
        table([(1, long_text), (2, f"new {suffix}"), (3, "x" * 10**6)])
    )
    expected = [(1, 300_000, 0), (2, 26, 25), (3, 1, 0)]
    assert_rows_equal(deduped_df.select("doc_id", "n_words", "n_removed"), expected)


def test_handles_empty_input(table):
    assert remove_duplicate_substrings(table([])).collect() == []
