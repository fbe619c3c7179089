"""Tests for the corpus pipeline stages, in sequence and in isolation, on documents with known defects."""

from __future__ import annotations

import pytest

import corpus_pipeline
from plumbline.runtime.scratch import materialize
from tests.llm import plain
from tests.support.compare import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG, TWICE, ONE, OTHER = (
    plain.generate_text(n, size) for n, size in enumerate((40_000, 60, 60, 60))
)
BLANK_DOCS = [(1, None), (2, "")]
NON_BLANK_DOCS = [(3, LONG), (4, TWICE), (5, ONE), (5, OTHER)]
EDGE_CASE_DOCS = [*BLANK_DOCS, *NON_BLANK_DOCS, (4, TWICE), (None, TWICE)]


def test_each_stage_processes_previous_stage_output(spark, table):
    clean_texts = {n: plain.generate_text(n, 120) for n in range(20)}
    shared_passage = plain.generate_text(50, 55)
    unique_text = plain.generate_text(51, 100)
    texts = {
        n: f"Sign up for our newsletter\n{text}" for n, text in clean_texts.items()
    } | {
        20: None,
        21: "too short",
        22: "spam and eggs " * 40,
        23: clean_texts[0],
        24: f"{clean_texts[1]} postscript",
        25: f"{plain.generate_text(52, 100)} {shared_passage}",
        26: f"{shared_passage} {unique_text}",
        # Dummy password, used only for this test.
        27: f"{plain.generate_text(53, 60)} password=MadeUpMadeUp",
    }
    rows = [(n, text, None, "site", None, "extra") for n, text in texts.items()]
    documents_df = table([*rows, rows[2]], f"{SCHEMA}, kept string")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, ""), name)
        stage_outputs.append(documents_df)

    assert all(df.dtypes == table([], SCHEMA).dtypes for df in stage_outputs[:-1])
    rows_by_stage = [
        sorted((row.doc_id, row.text) for row in df.collect())
        for df in stage_outputs[:-1]
    ]
    expected = clean_texts | {n: texts[n] for n in range(23, 28)}
    assert rows_by_stage[0] == sorted([*expected.items(), (2, clean_texts[2])])
    del expected[23], expected[24]
    assert rows_by_stage[1] == list(expected.items())
    expected[26] = unique_text
    assert rows_by_stage[2] == list(expected.items())
    expected[27] = f"{plain.generate_text(53, 60)} [REDACTED]"
    assert rows_by_stage[3] == list(expected.items())
    assert stage_outputs[3].filter("n_chars != length(text)").isEmpty()
    assert sorted(chunk.doc_id for chunk in stage_outputs[4].collect()) == list(
        expected
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", EDGE_CASE_DOCS[2:]),
        ("jaccard_join", BLANK_DOCS + NON_BLANK_DOCS),
        ("substring_dedup", [*EDGE_CASE_DOCS[:-1], (None, "")]),
        ("secret_scans", EDGE_CASE_DOCS),
    ],
)
def test_single_stage_handles_edge_case_rows(spark, table, name, expected):
    documents_df = table([(*row, None, None, None) for row in EDGE_CASE_DOCS], SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, "")
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_packing_stage_handles_edge_case_rows(spark, table):
    documents_df = table([(*row, None, None, None) for row in EDGE_CASE_DOCS], SCHEMA)
    chunks = corpus_pipeline.pack_sequences(spark, documents_df, "").collect()
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert sorted(str(chunk.doc_id) for chunk in first_chunks) == sorted(
        str(row[0]) for row in EDGE_CASE_DOCS
    )
    assert [chunk.doc_tokens for chunk in first_chunks if chunk.doc_id in (1, 2)] == [
        1,
        1,
    ]
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )
    assert all(chunk.offset + chunk.length <= 4096 for chunk in chunks)


def test_handles_empty_input(spark, table, tmp_path):
    table([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
