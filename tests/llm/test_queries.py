"""Tests for the named queries on the sample corpus against reference implementations."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from plumbline.llm import queries
from tests.llm import plain
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def documents(sample_folder) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{sample_folder}/documents.parquet", columns=["doc_id", "text"])
    )


def get_reference_token_ids(
    tokenizer_name: str, documents: list[tuple]
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text for _, text in documents], add_special_tokens=False
    )
    return {
        doc_id: encoding.ids
        for (doc_id, _), encoding in zip(documents, encodings, strict=True)
    }


def test_jaccard_join(spark, sample_folder, documents):
    expected = plain.classes(documents)
    assert sum(doc_id != class_id for doc_id, class_id, _ in expected) > 50
    assert_rows_equal(queries.jaccard_join(spark, sample_folder), expected)


def test_nearest_neighbours(spark, sample_folder):
    embeddings = pq.read_table(
        f"{sample_folder}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = dict(collect_rows(embeddings))
    expected = plain.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = collect_rows(queries.nearest_neighbours(spark, sample_folder))
    assert len(actual) == len(expected)
    assert plain.recall(actual, expected) >= 0.95


def test_page_texts(spark, sample_folder):
    expected = []
    for page_id, url, page in collect_rows(
        pq.read_table(f"{sample_folder}/pages.parquet")
    ):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_folder), expected)


def test_toxicity_scores(spark, sample_folder, documents):
    labels = pq.read_table(
        f"{sample_folder}/labels.parquet", columns=["doc_id", "toxic"]
    )
    label_by_doc = dict(collect_rows(labels))
    scores = queries.toxicity_scores(spark, sample_folder).collect()
    assert len(scores) == len(documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    confusion_matrix = Counter(
        (label_by_doc.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 1
    ), confusion_matrix


def test_quality_rules(spark, sample_folder, documents):
    expected = []
    for doc_id, text in documents:
        counts = plain.compute_text_statistics(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    result_df = queries.quality_rules(spark, sample_folder)
    assert_rows_equal(result_df.select(result_df.columns[:8]), expected)


def test_repeated_passages(spark, sample_folder, documents):
    retained_words = plain.get_retained_words(documents, 20)
    expected = []
    for doc_id, text in documents:
        word_count = len(plain.split_words(text))
        digest = plain.sha256(" ".join(retained_words[doc_id]))
        expected.append(
            (doc_id, word_count, word_count - len(retained_words[doc_id]), digest)
        )
    assert_rows_equal(queries.repeated_passages(spark, sample_folder), expected)


def test_secret_findings(spark, sample_folder, documents):
    expected = []
    for doc_id, text in documents:
        findings = plain.find_base_secrets(text)
        counts = [
            sum(span[0] == kind for span in findings)
            for kind in ("assign", "access", "hex")
        ]
        spans = ",".join(":".join(map(str, span)) for span in findings)
        expected.append((doc_id, *counts, plain.sha256(spans), spans))
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_findings(spark, sample_folder), expected)


def test_bpe_round_trip(spark, sample_folder, documents):
    ids_by_doc = get_reference_token_ids("byte_bpe_50k.json", documents)
    expected = [
        (
            n,
            len(ids_by_doc[n]),
            plain.sha256(np.array(ids_by_doc[n], "<u4").tobytes()),
            plain.sha256(text),
        )
        for n, text in documents
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_folder), expected)


def test_packed_pieces(spark, sample_folder, documents):
    ids_by_doc = get_reference_token_ids("word_bpe_49k.json", documents)
    ids_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in ids_by_doc.items()
    }
    chunks = queries.packed_pieces(spark, sample_folder).collect()
    doc_offsets = defaultdict(int)
    fill_levels = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start :][: chunk.length].tobytes()
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == fill_levels[chunk.sequence_id]
        fill_levels[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(fill_levels.values()) <= 4096
    assert sum(fill_levels.values()) / (4096 * len(fill_levels)) > 0.98


def test_document_languages(spark, sample_folder):
    columns = ["doc_id", "lang"]
    lang_by_doc = dict(
        collect_rows(
            pq.read_table(f"{sample_folder}/documents.parquet", columns=columns)
        )
    )
    predictions = queries.document_languages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(lang_by_doc)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_compressed_vectors(spark, sample_folder):
    embeddings = (
        pq.read_table(f"{sample_folder}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pydict()
    )
    codebooks, codes, errors = plain.train_product_quantizer(
        np.array(embeddings["embedding"]), 4, 256, 4
    )
    labels = np.array(embeddings["label"])
    digest = plain.sha256(",".join(map(str, codebooks.flat)))
    expected = [
        (
            vec_id,
            bytes(codes[n]).hex(),
            errors[n],
            errors[labels == labels[n]].sum(),
            digest,
        )
        for n, vec_id in enumerate(embeddings["vec_id"])
    ]
    assert_rows_equal(queries.compressed_vectors(spark, sample_folder), expected)


def test_manifest_proofs(spark, sample_folder):
    documents = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    leaves = [
        (row["lang"], row["doc_id"], plain.hash_document(row)) for row in documents
    ]
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            plain.sha256("".join(map("".join, proof))),
            root,
            True,
        )
        for _, doc_id, leaf, subroot, root, proof in plain.manifest(leaves)
    ]
    assert_rows_equal(queries.manifest_proofs(spark, sample_folder), expected)
