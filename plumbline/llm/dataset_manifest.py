"""A Merkle manifest of a dataset, with a root hash, per-row inclusion proofs and per-edit versions.

Each row is a leaf. Each group of rows has its own tree, and the group roots are the leaves of a
top-level tree. Trees are stored in tiers of aligned blocks. Each block is a complete subtree that
fits in one table row, so no task has to hold an entire group in memory.

The tree is a persistent data structure with path copying: editing a leaf creates a version that
copies only the leaf's ancestors and shares all other nodes with the original. Within the leaf's
block, this uses the block's own nodes. Propagating versions further up would shuffle them all to
the root. Instead, the siblings of each block's ancestors are propagated down to the block, and its
versions are completed locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.llm import batches, hash_tree
from plumbline.operators.joins import null_safe_join, skew_safe_join
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import apply_default_settings

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if null."""

    def encode_field(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        byte_length = F.octet_length(text).cast("string")
        return F.coalesce(F.concat(byte_length, F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


class DatasetManifest:
    """A materialized Merkle tree over ``df``, where ``leaf_digest`` is usually a `row_digest`.

    Leaves are sorted by ``key`` within each ``group``, and groups by value, ascending with nulls
    first. Ties on the key are broken by digest, and each duplicate row gets its own leaf. Every
    ``fanout`` nodes share a parent, up to a single root. A block spans ``block_height`` levels.
    Texts of any length are hashed in full, and no other columns are read. For empty input, `root`
    is None and all results are empty.
    """

    def __init__(
        self,
        df: DataFrame,
        leaf_digest: Column,
        key: str = "doc_id",
        group: str = "lang",
        fanout: int = 8,
        block_height: int = 3,
    ) -> None:
        if fanout < 2 or block_height < 1:
            raise ValueError("A block must have room for at least two leaves")
        apply_default_settings(df.sparkSession)
        self._key = key
        self._group = group
        self._fanout = fanout
        leaves = df.select(group, key, leaf_digest).toDF("tree", "key", "digest")
        self._groups = _MerkleForest(leaves, fanout, block_height)
        subroots = self._groups.roots.selectExpr("0 as tree", "tree as key", "digest")
        self._top = _MerkleForest(subroots, fanout, block_height)

    @property
    def root(self) -> str | None:
        """The root digest, which changes if any row changes."""
        row = self._top.roots.first()
        return row and row.digest

    @property
    def subroots(self) -> DataFrame:
        """Each group's ``subroot`` digest, which changes if any row in the group changes."""
        return self._groups.roots.select("tree", "digest").toDF(self._group, "subroot")

    def versions(self, edits: DataFrame | None = None) -> DataFrame:
        """Return each leaf with its proof and the tree version produced by editing only that leaf.

        ``edits`` maps a ``leaf`` digest to a ``new_leaf``. Each leaf gets one row per distinct edit,
        or a no-op version if it has none. Edits that match no leaf are ignored.

        ``position``, ``leaf``, ``subroot``, ``root`` and ``proof`` describe the original tree; the
        proof lists the ``left`` and ``right`` siblings at each level. ``copied`` lists a version's
        nodes from its leaf up to its ``version_root``. All other nodes are shared with the original.
        """
        leaves = self._groups.leaves
        if edits is None:
            leaves = leaves.withColumn("new_leaf", F.col("digest"))
        else:
            distinct_edits = (
                edits.selectExpr("leaf as digest", "new_leaf").dropna().distinct()
            )
            leaves = skew_safe_join(leaves, distinct_edits, ["digest"])
        entry_cols = [F.coalesce("new_leaf", "digest").alias("new_leaf"), "key"]
        blocks = self._groups.blocks_with_proofs(
            leaves, entry_cols, self._subroot_proofs()
        )
        result_ddl = f"root string, proof {_PROOF_SCHEMA}, copied array<string>"
        versions = _map_block_entries(
            blocks, partial(_generate_versions, fanout=self._fanout), result_ddl
        )
        return versions.select(
            F.col("key").alias(self._key),
            F.col("tree").alias(self._group),
            "position",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            "proof",
            "copied",
            F.element_at("copied", -1).alias("version_root"),
        )

    def _subroot_proofs(self) -> DataFrame:
        top = self._top
        root_proofs = top.roots.selectExpr(
            "tree", "digest as subroot", f"cast(array() as {_PROOF_SCHEMA}) proof"
        )
        blocks = top.blocks_with_proofs(top.leaves, ["key"], root_proofs)
        return top.handed_down(blocks).selectExpr(
            "key as tree", "digest as subroot", "proof"
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from ``leaf`` and its ``proof``, so a row can be verified on its own."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return F.sha2(F.concat(siblings["left"], node, siblings["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


class _MerkleForest:
    """One Merkle tree per ``tree`` value, built from its rows' ``digest`` values in ``key`` order.

    Each tier holds the block roots of the tier below. A tree that reaches its root early has a
    single node in each remaining tier.
    """

    def __init__(self, leaves: DataFrame, fanout: int, block_height: int) -> None:
        self._fanout = fanout
        self._block_size = fanout**block_height
        self._tiers = [_with_leaf_positions(leaves)]
        max_width = self.leaves.agg(F.max("width")).first()[0] or 0
        while len(self._tiers) == 1 or max_width > 1:
            self._tiers.append(materialize(self._block_roots(self._tiers[-1]), "tier"))
            max_width = -(-max_width // self._block_size)

    @property
    def leaves(self) -> DataFrame:
        return self._tiers[0]

    @property
    def roots(self) -> DataFrame:
        return self._tiers[-1]

    def blocks_with_proofs(
        self,
        leaves: DataFrame,
        entry_cols: Sequence[Column | str],
        root_proofs: DataFrame,
    ) -> DataFrame:
        """Return each leaf block with the ``proof`` of its root, given the proof of each tree root."""

        def attach_proofs(blocks: DataFrame, proofs: DataFrame) -> DataFrame:
            block_proofs = proofs.selectExpr(
                "tree", "position as block", "subroot", "proof"
            )
            return null_safe_join(blocks, block_proofs, ["tree", "block"], "inner")

        proofs = root_proofs.withColumn("position", F.lit(0).cast("long"))
        for tier in reversed(self._tiers[1:-1]):
            proofs = self.handed_down(attach_proofs(self._blocks(tier), proofs))
        return attach_proofs(self._blocks(leaves, *entry_cols), proofs)

    def handed_down(self, blocks: DataFrame) -> DataFrame:
        """Extend each block's ``proof`` into a proof for each of its entries."""
        return _map_block_entries(
            blocks,
            partial(_generate_proofs, fanout=self._fanout),
            f"proof {_PROOF_SCHEMA}",
        )

    def _blocks(self, nodes: DataFrame, *extra_cols: Column | str) -> DataFrame:
        block = F.expr(f"position div {self._block_size} as block")
        return nodes.groupBy("tree", block).agg(
            F.max("width").alias("width"),
            F.least(F.max("width"), F.lit(self._block_size)).alias("span"),
            F.sort_array(
                F.collect_list(F.struct("position", "digest", *extra_cols))
            ).alias("entries"),
        )

    def _block_roots(self, nodes: DataFrame) -> DataFrame:
        width_expr = f"(width - 1) div {self._block_size} + 1 as width"
        columns = ("tree", "block as position", width_expr, "span", "entries")
        blocks = self._blocks(nodes).selectExpr(*columns)
        schema = StructType(blocks.schema.fields[:3]).add("digest", "string")
        fanout = self._fanout

        def compute_roots(partition: batches.Batches) -> batches.Batches:
            for block in _iter_single_row_batches(partition):
                digest = _build_tree_from_block(block.to_pylist()[0], fanout).digest
                yield pa.record_batch([*block.columns[:3], [digest]], schema.names)

        return batches.map_partitions(blocks, compute_roots, schema)


def _with_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``position`` in its tree and the tree's ``width``, using a distributed sort.

    Only the sizes of a tree's sorted runs, one per partition, are summed in a single task.
    """
    row_id = F.monotonically_increasing_id()
    sort_cols = ["tree", "key", "digest", "serial"]
    hashed = materialize(leaves.withColumn("serial", row_id), "leaves")
    sorted_leaves = hashed.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    numbered = sorted_leaves.withColumns(
        {"run": F.spark_partition_id(), "serial": row_id}
    )
    runs = materialize(numbered, "runs")
    tree_window = Window.partitionBy("tree")
    run_offsets = (
        runs.groupBy("tree", "run")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select(
            "tree",
            "run",
            (F.sum("size").over(tree_window.orderBy("run")) - 1 - F.col("last")).alias(
                "shift"
            ),
            F.sum("size").over(tree_window).alias("width"),
        )
    )
    joined = null_safe_join(
        runs, materialize(run_offsets, "shifts"), ["tree", "run"], "inner"
    )
    return joined.selectExpr(
        "tree", "serial + shift as position", "width", "digest", "key"
    )


def _map_block_entries(
    blocks: DataFrame, func: Callable[[dict], Iterable[tuple]], result_ddl: str
) -> DataFrame:
    """Explode blocks to one row per entry, adding the ``result_ddl`` columns computed by ``func``."""
    entry_schema = blocks.schema["entries"].dataType.elementType
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType(
        [blocks.schema["tree"], blocks.schema["subroot"], *entry_schema, *result_schema]
    )
    arrow_types = to_arrow_schema(result_schema).types

    def explode_entries(partition: batches.Batches) -> batches.Batches:
        for block in _iter_single_row_batches(partition):
            entries = block["entries"].flatten()
            block_cols = (
                pa.repeat(block[name][0], len(entries)) for name in ("tree", "subroot")
            )
            results = map(
                pa.array, zip(*func(block.to_pylist()[0]), strict=True), arrow_types
            )
            yield pa.record_batch(
                [*block_cols, *entries.flatten(), *results], schema.names
            )

    return batches.map_partitions(blocks, explode_entries, schema)


def _iter_single_row_batches(partition: batches.Batches) -> batches.Batches:
    return (batch.slice(i, 1) for batch in partition for i in range(len(batch)))


def _build_tree_from_block(block: dict, fanout: int) -> hash_tree.Node:
    digests = {entry["position"]: entry["digest"] for entry in block["entries"]}
    return hash_tree.build_block_tree(digests.values(), block["span"], fanout)


def _get_proof_siblings(block: dict) -> tuple[hash_tree.Siblings, ...]:
    return tuple((level["left"], level["right"]) for level in block["proof"])


def _generate_proofs(block: dict, fanout: int) -> Iterable[tuple]:
    return (
        (proof,)
        for _, proof in _build_tree_from_block(block, fanout).proofs(
            _get_proof_siblings(block)
        )
    )


def _generate_versions(block: dict, fanout: int) -> Iterable[tuple]:
    subtree = _build_tree_from_block(block, fanout)
    block_proof = _get_proof_siblings(block)
    original, block_path = hash_tree.build_partial_tree(subtree, block_proof)
    proofs = list(subtree.proofs(block_proof))
    for entry in block["entries"]:
        path, proof = proofs[entry["position"] % block["span"]]
        version = original.with_leaf(block_path + path, entry["new_leaf"])
        yield original.digest, proof, version.along(block_path + path)
