"""Tests for word statistics against a Python reference and boilerplate removal on hand-computed cases."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import compress

from pyspark.sql import functions as F

from plumbline.llm.line_quality import STATISTIC_COLUMNS, QualityRules, assess_quality
from tests.llm import plain
from tests.support.compare import assert_rows_equal

SCHEMA = "doc_id long, source string, text string"


def test_statistics_match_reference_without_python_udfs(table):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "😀#",
        "<|",
        " ",
        " ",
        "\n",
        "\t\r",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n ",
        "a b",
        "a a a a",
        plain.generate_text(0, 100_000),
        "x y z\n" * 50_000,
    ]
    quality_df = assess_quality(
        table([(n, None, text) for n, text in enumerate(texts)], SCHEMA)
    )
    expected = [
        (n, *plain.compute_text_statistics(text)) for n, text in enumerate(texts)
    ]
    assert_rows_equal(quality_df.select("doc_id", *STATISTIC_COLUMNS), expected)
    assert not re.search(
        "Python|Arrow", quality_df._jdf.queryExecution().executedPlan().toString()
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(table, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(-1).cast("long"))
    texts = ["a b c d e f", "a b c x a b c", "ab c d a bc d"]
    quality_df = assess_quality(
        table([(n, None, text) for n, text in enumerate(texts)], SCHEMA)
    )
    assert_rows_equal(
        quality_df.select("doc_id", "n_repeat_words"), [(0, 0), (1, 6), (2, 0)]
    )


def test_lines_count_once_per_distinct_text_and_host(table):
    rules = QualityRules(min_words=1, lowest_line_limit=2, min_share_left=0.5)
    cases = [
        (1, "a", "Page 1\nfirst story\n\nPAGE  22", "first story\n", False),
        (2, "a", "second story\n page 3 ", "second story", True),
        (3, "a", "page 4\nhalved", "halved", True),
        (4, "a", "page 5", "", False),
        (5, "b", "page 6\nanother host", None, True),
        (6, "a", "at the limit\nat the limit\none two three four five six", None, True),
        (7, "a", "at the limit\ntwo", None, True),
        *((8, "a", "a text that is copied", None, True) for _ in range(4)),
        *((None, None, f"menu\nstory {name}", f"story {name}", True) for name in "xyz"),
        (9, "a", None, None, False),
        (10, "a", "", None, False),
    ]
    quality_df = assess_quality(
        table([case[:3] for case in cases], SCHEMA), rules=rules
    )
    expected = [
        (n, text if cleaned is None else cleaned, is_kept)
        for n, _, text, cleaned, is_kept in cases
    ]
    assert_rows_equal(quality_df.select("doc_id", "text", "kept"), expected)


def test_boilerplate_removal_matches_brute_force_line_counts_per_host(table):
    rng = random.Random(1)
    rules = QualityRules(min_words=1, max_line_share=0.1)
    templates, documents = [
        f"{plain.generate_text(n, 12)} page {{}}" for n in range(30)
    ], []
    for n in range(400):
        sampled = rng.choices(templates, range(30), k=rng.randint(0, 4))
        lines = [line.format(n) for line in dict.fromkeys(sampled)] + [
            plain.generate_text(100 + n, 6)
        ]
        documents.append(
            (n, rng.choice(["big", "big", "big", "small", None]), "\n".join(lines))
        )
    documents += documents[:40]

    def normalise_lines(text: str) -> list[str]:
        return re.sub("[0-9]+", "0", text).split("\n")

    docs_per_host = Counter(host for _, host, _ in set(documents))
    line_counts = Counter(
        (host, line)
        for _, host, text in set(documents)
        for line in normalise_lines(text)
    )
    expected = []
    for n, host, text in documents:
        keep_mask = [
            line_counts[host, line] <= max(0.1 * docs_per_host[host], 10)
            for line in normalise_lines(text)
        ]
        retained_text = "".join(compress(normalise_lines(text), keep_mask))
        full_text = "".join(normalise_lines(text))
        cleaned = "\n".join(compress(text.split("\n"), keep_mask))
        expected.append((n, cleaned, len(retained_text) / len(full_text) >= 0.3))
    assert 40 < sum(not is_kept for *_, is_kept in expected) < 400
    quality_df = assess_quality(table(documents, SCHEMA), rules=rules)
    assert_rows_equal(quality_df.select("doc_id", "text", "kept"), expected)


def test_base_rules_at_thresholds_with_column_name_collisions(table):
    repeated = "x y z " * 10
    texts = [plain.generate_text(n, n) for n in (49, 50)] + [
        repeated + plain.generate_text(n, n) for n in (29, 30)
    ]
    rows = [(n, "a", text, "mine", "old") for n, text in enumerate(texts)]
    quality_df = assess_quality(table(rows, f"{SCHEMA}, host string, Kept string"))
    assert_rows_equal(
        quality_df.select("doc_id", "host", "base_failed", "kept"),
        [(n, "mine", n % 2 == 0, n % 2 == 1) for n in range(4)],
    )


def test_handles_empty_input(table):
    assert assess_quality(table([], SCHEMA)).collect() == []
