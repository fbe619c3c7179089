"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from plumbline.llm import chosen_paths, cliques, shingles
from plumbline.llm.jaccard_join import JaccardJoin, JoinSettings
from tests.llm import plain
from tests.support.compare import assert_rows_equal


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_near_duplicate_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return distinct documents, including near-duplicates, and exact duplicates of some of them."""
    rng = random.Random(0)
    boilerplate = plain.generate_text(0, 40)
    source_words = plain.generate_text(1, 400).split()
    texts = [
        edited(plain.generate_text(2, 120), rng.randint(1, 2), rng) for _ in range(70)
    ]
    texts += [f"{boilerplate} {plain.generate_text(100 + n, 50)}" for n in range(100)]
    texts += [edited(text, 1, rng) for text in texts[-20:]]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 200, 8)]
    documents = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    duplicates = [(1000 + n, texts[n % 3 * 70]) for n in range(12)]
    return documents, duplicates


def test_classes_and_pairs_match_brute_force_with_small_blocks(table):
    documents, duplicates = make_near_duplicate_corpus()
    join = JaccardJoin(table(documents + duplicates), JoinSettings(block_sets=16))
    assert_rows_equal(
        join.classes().drop("text"), plain.classes(documents + duplicates)
    )
    assert_rows_equal(
        join.pairs(), [(*pair, score) for pair, score in plain.links(documents).items()]
    )


def test_clique_optimisation_preserves_classes_and_link_counts(table):
    documents, duplicates = make_near_duplicate_corpus()
    join = JaccardJoin(
        table(documents + duplicates), JoinSettings(block_shingles=3000, crowd_sets=4)
    )
    assert_rows_equal(
        join.classes().drop("text"), plain.classes(documents + duplicates)
    )


def test_clique_members_are_similar_and_delta_encoding_is_lossless(table):
    rng = random.Random(1)
    texts = [
        edited(plain.generate_text(4, 150), 1 if n % 4 else 4, rng) for n in range(80)
    ]
    rows = [(n, 1, 0, text) for n, text in enumerate(texts)]
    rows += [(100 + n, 1, 1, plain.generate_text(100 + n, 30)) for n in range(30)]
    sets_df = table(rows, "set_id long, copies long, crowd long, text string")
    centres_df = cliques.compute_centres(sets_df, 5)
    assignments = (
        cliques.assign_cliques(sets_df, centres_df, 5, 0.8).orderBy("set_id").collect()
    )
    member_ids = [row.set_id for row in assignments if row.clique is not None]
    assert set(member_ids) >= {n for n in range(80) if n % 4}
    assert (
        set(combinations(member_ids, 2)) <= plain.links(list(enumerate(texts))).keys()
    )
    centre = centres_df.filter("crowd = 0").first().centre
    for row, text in zip(assignments, texts, strict=False):
        assert row.text is None and 5 * len(row.held + row.extra) < len(text)
        expected_hashes, _ = shingles.shingle_hashes(pa.array([text]), 5)
        assert sorted(
            cliques.decode_shingle_delta(centre, row.held, row.extra)
        ) == sorted(expected_hashes)


def test_counts_all_links_in_large_near_duplicate_group(table):
    size, text = 30_000, plain.generate_text(5, 60)
    documents = [(n, f"{text} page{n}") for n in range(size)]
    documents += [
        (size, documents[0][1]),
        (size + 1, f"{text} {plain.generate_text(6, 9)}"),
    ]
    classes_df = JaccardJoin(table(documents)).classes()
    assert_rows_equal(
        classes_df.groupBy("class_id", "n_links").count(), [(0, size + 1, size + 2)]
    )


def test_handles_edge_case_rows_ties_and_column_name_collisions(table):
    long_text = plain.generate_text(3, 200_000)
    rows = [
        (1, "a b c d e f g h i", "four fifths of it is in 2"),
        (2, "a b c d e f g h", None),
        (3, "two  words", None),
        (None, "two\nwords", "no id"),
        (4, "repeated row", None),
        (4, "repeated row", None),
        (5, None, None),
        (6, None, None),
        (7, "", None),
        (8, " ", None),
        (9, long_text, None),
        (10, f"{long_text} more", None),
        (11, long_text[: len(long_text) // 2], None),
    ]
    schema = "doc_id long, text string, rank string, n_links int"
    documents_df = table([(*row, 0) for row in rows], schema)
    join = JaccardJoin(documents_df)
    linked_rows = [(1, 1), (2, 1), (3, 3), (None, 3), (4, 4), (4, 4), (9, 9), (10, 9)]
    singleton_ids = [5, 6, 7, 8, 11]
    assert join.classes().columns == ["doc_id", "text", "rank", "class_id", "n_links"]
    assert_rows_equal(
        join.classes().drop("text", "rank"),
        [(*row, 1) for row in linked_rows] + [(n, n, 0) for n in singleton_ids],
    )
    expected_representatives = {
        (*row, 0) for row in rows if row[0] in (1, 3, 4, 9, *singleton_ids)
    }
    assert_rows_equal(join.representatives(), expected_representatives)


def test_handles_empty_input(table):
    assert JaccardJoin(table([])).classes().collect() == []


def test_higher_recall_requires_more_runs():
    runs = [
        chosen_paths.compute_required_runs(0.8, recall)
        for recall in (0.5, 0.9, 0.99, 0.999)
    ]
    assert runs == sorted(set(runs))
    assert chosen_paths.compute_required_runs(1.0, 0.999) == 1
    with pytest.raises(ValueError, match="Out of range"):
        JoinSettings(recall=1.0)
