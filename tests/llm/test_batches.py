"""The helpers that run inside tasks."""

from __future__ import annotations

import subprocess
import sys
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle

from plumbline.llm import batches, kneser_ney, shingles
from plumbline.llm.words import Words
from tests.llm import plain


def test_task_code_loads_where_the_library_is_not_installed(tmp_path):
    program = "import pickle, sys; sys.modules['plumbline'] = None; pickle.load(sys.stdin.buffer)"
    shipped = cloudpickle.dumps([batches, kneser_ney, shingles])
    subprocess.run(
        [sys.executable, "-c", program], input=shipped, cwd=tmp_path, check=True
    )


def test_words_hash_alike_exactly_when_they_are_equal():
    texts = [
        "skipped",
        "a a\0 ab",
        "ba\ta",
        None,
        "",
        " ",
        "x" * 8,
        "x" * 9,
        "é " + "x" * 9,
    ]
    texts += [
        "12345678abcdefghABCDEFGH 12345678ABCDEFGHabcdefgh",
        plain.generate_text(0, 2000),
    ]
    words = Words.of(pa.array(texts)[1:])
    spelt = [word for text in texts[1:] for word in plain.split_words(text)]
    assert words.counts.tolist() == [len(plain.split_words(text)) for text in texts[1:]]
    pairs = set(zip(spelt, words.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(spelt)) == len(set(words.hashes()))


def test_no_group_is_split_between_batches():
    keys = [[1, 1], [], [1], [1, 2, 3], [3], [4]]
    recut = batches.rebatch_by_group(
        (pa.record_batch({"key": some}) for some in keys), "key"
    )
    groups = [
        rows["key"][a:b].to_pylist()
        for rows, bounds in recut
        for a, b in pairwise(bounds)
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3], [4]]
