"""Test segment-tree merging against a naive search, and tokenization against `tokenizers`."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plumbline.llm import bpe
from plumbline.llm.batches import counts_to_bounds
from plumbline.llm.merge_tree import MergeTable
from plumbline.llm.queries import tokenizer_file
from plumbline.llm.vocabulary import Vocabulary
from tests.llm import plain
from tests.support.compare import assert_rows_equal

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_merges_leftmost_lowest_rank_pair_first():
    merges = [
        (0, 0, 3),
        (1, 2, 4),
        (3, 0, 5),
        (3, 3, 6),
        (0, 1, 7),
        (4, 4, 8),
        (2, 5, 9),
    ]
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}

    def merge_naively(ids: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(ids)) if pair in ranks
        ]:
            rank, i = min(candidates)
            ids = [*ids[:i], merges[rank][2], *ids[i + 2 :]]
        return ids

    rng = random.Random(0)
    sequences = [rng.choices([0, 0, 1, 2], k=length) for length in range(200)]
    sequences += [[0] * length for length in range(140)]
    bounds = counts_to_bounds(list(map(len, sequences)))
    ids, bounds = MergeTable(merges).apply(np.concatenate(sequences), bounds)
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(merge_naively, sequences)
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_encode_matches_reference_tokenizer_on_edge_cases(name):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "the",
        "É",
        "é",
    ]
    parts += ["ΟΣ", "İ", "'s", "'LL", "12", "²", "漢字", "😀", "<", "?!"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    characters = map(
        chr, [*range(0x600), *range(0x600, 0xD800, 37), *range(0x10000, 0x32000, 97)]
    )
    texts += [f"a{char} 1{char}{char}! {char} b {char}" for char in characters]
    texts += [
        "",
        "ab" * 20_000,
        " " * 5000,
        plain.generate_text(0, 3000).replace(" ", ""),
    ]
    reference = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        packed(encoding.ids)
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = Vocabulary(tokenizer_file(name)).encode(pa.array(texts)).to_pylist()
    assert [
        text for text, a, b in zip(texts, encoded, expected, strict=True) if a != b
    ] == []


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(table):
    rng = random.Random(0)
    reference = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    sequences = [
        rng.choices([*range(300), 50_256, 60_000], k=length % 9)
        for length in range(500)
    ]
    df = table(
        [*enumerate(map(packed, sequences)), (None, None)], "doc_id long, ids binary"
    )
    expected = [
        (n, reference.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(sequences)
    ]
    assert_rows_equal(
        bpe.decode(df, tokenizer_file(BYTE_LEVEL)), [*expected, (None, "")]
    )


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (None, None),
        (1, ""),
        (2, "same"),
        (2, "same"),
        (3, plain.generate_text(0, 200_000)),
    ]
    schema = "doc_id long, text string, carried string, IDS int"
    tokenizer_path = tokenizer_file(BYTE_LEVEL)
    encoded_df = bpe.encode(
        table([(*row, "mine", 7) for row in rows], schema), tokenizer_path
    )
    assert encoded_df.columns == ["doc_id", "carried", "ids", "n_tokens"]
    decoded_df = bpe.decode(encoded_df, tokenizer_path).drop("n_tokens")
    assert_rows_equal(
        decoded_df, [(doc_id, "mine", text or "") for doc_id, text in rows]
    )


def test_round_trip_handles_empty_input_and_null_text(table):
    tokenizer_path = tokenizer_file(BYTE_LEVEL)
    assert bpe.round_trip(table([]), tokenizer_path).collect() == []
    assert_rows_equal(
        bpe.round_trip(table([(1, None)]), tokenizer_path), [(1, b"", 0, "")]
    )
