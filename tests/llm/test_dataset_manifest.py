"""Test manifests against an in-memory Merkle tree, at sizes around every block boundary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plumbline.llm import hash_tree
from plumbline.llm.dataset_manifest import (
    DatasetManifest,
    compute_root_from_proof,
    row_digest,
)
from tests.llm import plain
from tests.support.compare import assert_rows_equal

SCHEMA = "doc_id long, lang string, text string"
EDITS_SCHEMA = "leaf string, new_leaf string"


def assert_versions(
    table, rows: list[tuple], edits: list[tuple], **tree_options: int
) -> None:
    leaves = [
        (lang, doc_id, plain.hash_row(doc_id, text)) for doc_id, lang, text in rows
    ]
    expected = [
        (
            doc_id,
            lang,
            leaf,
            subroot,
            root,
            str(proof),
            str(plain.compute_merkle_path(new_leaf, proof)),
        )
        for lang, doc_id, leaf, subroot, root, proof in plain.manifest(
            leaves, tree_options["fanout"]
        )
        for new_leaf in {new for old, new in edits if old == leaf and new} or [leaf]
    ]
    colliding_df = table(rows, SCHEMA).selectExpr(
        "*", "1 as tree", "2 as position", "3 as digest"
    )
    manifest = DatasetManifest(
        colliding_df.repartition(3), row_digest("doc_id", "text"), **tree_options
    )
    actual = [
        (*row[:2], *row[3:6], str(list(map(tuple, row.proof))), str(row.copied))
        for row in manifest.versions(table(edits, EDITS_SCHEMA)).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert manifest.root == expected[0][4]
    assert_rows_equal(manifest.subroots, {(row[1], row[3]) for row in expected})


def test_leaf_update_copies_one_path_and_shares_other_nodes():
    def collect_node_ids(root: hash_tree.Node) -> set[int]:
        return {id(root)}.union(*map(collect_node_ids, root.children))

    digests = [plain.sha256(str(number)) for number in range(100)]
    original = hash_tree.build_block_tree(digests, span=100, fanout=8)
    updated = original.with_leaf((1, 2, 3), "edited")
    assert len(collect_node_ids(updated) - collect_node_ids(original)) == 4
    assert original.digest == plain.build_merkle_tree(digests, 8)[0]
    digests[1 * 64 + 2 * 8 + 3] = "edited"
    assert updated.digest == plain.build_merkle_tree(digests, 8)[0]


@pytest.mark.parametrize(
    ("fanout", "block_height", "sizes"),
    [(2, 2, [1, 2, 3, 4, 5, 16, 17, 33]), (8, 3, [1, 8, 9, 64, 65, 512, 513, 1100, 2])],
)
def test_matches_reference_across_group_sizes(
    spark, table, fanout, block_height, sizes
):
    rows = [
        (7 * n - 50, f"g{size}", f"text {n}") for size in sizes for n in range(size)
    ]
    edits = [(plain.hash_row(n, text), plain.sha256(text)) for n, _, text in rows[::3]]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_versions(table, rows, edits, fanout=fanout, block_height=block_height)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_handles_edge_case_rows_and_edits(table):
    langs = [None, "", "Z", "a", "é", "￿", "😀"]
    texts = [None, "", "-", "1:é", "long " * 400_000, "twice", "twice"]
    rows = [(n, lang, text) for lang in langs[1:] for n, text in ((2, "b"), (10, "a"))]
    rows += [(doc_id, None, text) for doc_id in (None, 1) for text in texts]
    dup_leaf = plain.hash_row(1, "twice")
    empty_leaf = plain.hash_row(1, "")
    edits = [
        (dup_leaf, "a"),
        (dup_leaf, "a"),
        (dup_leaf, "b"),
        (empty_leaf, None),
        (None, "c"),
        ("gone", "d"),
    ]
    assert_versions(table, rows, edits, fanout=3, block_height=1)


def test_single_row_digest_is_the_root(table):
    assert_versions(table, [(1, "en", "only")], [], fanout=8, block_height=3)


def test_proof_verifies_only_its_own_row(table):
    df = table([(n, "ab"[n % 2], str(n)) for n in range(30)], SCHEMA)
    proofs_df = DatasetManifest(df, row_digest("text")).versions()
    root_checks = [
        compute_root_from_proof(leaf, F.col("proof")) == F.col("root")
        for leaf in (F.col("leaf"), F.lit("x"))
    ]
    expected = [(n, n // 2, True, False) for n in range(30)]
    assert_rows_equal(proofs_df.select("doc_id", "position", *root_checks), expected)


def test_empty_input_produces_empty_manifest(table):
    manifest = DatasetManifest(table([], SCHEMA), row_digest("text"))
    assert manifest.root is None
    assert manifest.subroots.collect() == manifest.versions().collect() == []
