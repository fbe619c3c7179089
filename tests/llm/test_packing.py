"""Tests for sum-of-squares bin packing and for round-tripping documents through packed sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from plumbline.llm import packing
from plumbline.llm.queries import tokenizer_file
from tests.llm import plain

END, PAD = 2, 0


def test_every_placement_minimises_the_sum_of_squares():
    capacity = 20
    rng = random.Random(0)
    fill_levels = {}

    def compute_cost(sequence_id: int, length: int) -> int:
        new_levels = fill_levels | {
            sequence_id: fill_levels.get(sequence_id, 0) + length
        }
        return sum(
            n * n
            for level, n in Counter(new_levels.values()).items()
            if level < capacity
        )

    packer = packing.SumOfSquaresPacker(capacity)
    for length in rng.choices(range(1, capacity + 1), k=400):
        candidates = [
            -1,
            *(s for s, level in fill_levels.items() if level + length <= capacity),
        ]
        best = min(
            (compute_cost(s, length), -fill_levels.get(s, 0)) for s in candidates
        )
        sequence_id, offset = packer.place(length)
        assert (
            compute_cost(sequence_id, length),
            -offset,
        ) == best and offset == fill_levels.get(sequence_id, 0)
        fill_levels[sequence_id] = offset + length


def test_edge_case_documents_round_trip_through_packed_sequences(table):
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    capacity = 64
    documents = [(n, plain.generate_text(n, n % 17)) for n in range(150)]
    documents += [(200, None), (None, "no id"), (201, "twice"), (201, "twice")]
    documents += [
        (202, "a " * 63),
        (203, "a " * 64),
        (204, plain.generate_text(0, 20_000)),
    ]
    schema = "doc_id long, text string, lane string, start int"
    df = table([(*row, "mine", 9) for row in documents], schema)
    packed_df = packing.place(
        packing.tokenize_and_chunk(df, tokenizer_path, END, capacity),
        capacity,
        lane_pieces=500,
    )

    ids_by_sequence = {}
    for sequence in packing.assemble_sequences(packed_df, PAD, capacity).collect():
        ids = ids_by_sequence[sequence.sequence_id] = np.frombuffer(
            sequence.ids, "<u4"
        ).tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else capacity
        )
        assert set(ids[sequence.n_tokens :]) <= {PAD}
    unpacked = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.start):
        ids = ids_by_sequence[chunk.sequence_id][chunk.offset :][: chunk.length]
        unpacked[chunk.doc_id, chunk.lane] += ids
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = defaultdict(list)
    for doc_id, text in documents:
        expected[doc_id, "mine"] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END,
        ]
    assert unpacked == expected


def test_handles_empty_input(table):
    chunks_df = packing.tokenize_and_chunk(
        table([]), tokenizer_file("word_bpe_49k.json"), END
    )
    assert packing.place(chunks_df).collect() == []
