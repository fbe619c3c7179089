"""Audit web archive replicas with Merkle trees and locate corrupt records.

Each replica of an archive has its own tree. The leaves are record hashes, each of their parents
covers a fixed range of byte offsets, and each higher node covers several such ranges. Fixed ranges
keep the trees of all replicas aligned even when records are corrupt or missing. An audit compares
the roots and descends only into nodes that differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm import warc
from plumbline.llm.columns import let
from plumbline.operators.joins import prefilter_by_keys
from plumbline.runtime.scratch import discarding_shuffles, materialize
from plumbline.runtime.session import apply_default_settings

_REPLICA_KEY = ["archive", "replica"]


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized trees for all replicas, with ``levels`` ordered from smallest ranges to roots.

    Each row references its ``parent`` node in the level above.
    """

    records: DataFrame
    levels: Sequence[DataFrame]

    @classmethod
    def of(
        cls,
        extents: DataFrame,
        range_bytes: int = 1 << 15,
        fanout: int = 32,
        height: int = 3,
    ) -> MerkleTrees:
        """Build trees from archive extents, such as those returned by `warc_files.read_replicas`.

        ``height`` is the number of range levels below the root, and should leave the root with at
        most about ``fanout`` children. The defaults suit archives of up to a few gigabytes. A record
        belongs to the range containing its start offset. Duplicate rows count once, other columns
        are ignored, and nulls are handled as described in `warc.hashed_records`.
        """
        apply_default_settings(extents.sparkSession)
        records = warc.hashed_records(extents).withColumnRenamed("offset", "node")
        levels = [materialize(_with_parent(records, range_bytes), "records")]
        for depth in range(height, -1, -1):
            children = F.sort_array(F.collect_set(F.struct("node", "digest")))
            encoded_children = F.transform(
                children, lambda c: F.concat_ws(":", c["node"], c["digest"])
            )
            nodes = (
                levels[-1]
                .groupBy(*_REPLICA_KEY, F.col("parent").alias("node"))
                .agg(F.sha2(F.array_join(encoded_children, ","), 256).alias("digest"))
            )
            nodes = _with_parent(nodes, fanout if depth > 1 else None)
            with discarding_shuffles(extents.sparkSession):
                levels.append(materialize(nodes, "nodes"))
        return cls(levels[0], levels[1:])

    @property
    def roots(self) -> DataFrame:
        """The ``root`` digest of each archive replica, which changes if any of its bytes change."""
        return self.levels[-1].select(*_REPLICA_KEY, F.col("digest").alias("root"))

    def differing_ranges(self) -> DataFrame:
        """Find the smallest ranges (``node``) where an archive's replicas (``holders``) differ."""
        replicas = F.sort_array(F.collect_list("replica")).alias("holders")
        has_mismatch = (F.min("digest") != F.max("digest")).alias("differs")
        suspect_nodes = (
            self.levels[-1]
            .groupBy("archive", "node")
            .agg(replicas, has_mismatch)
            .filter("differs")
        )
        for level in reversed(self.levels[:-1]):
            suspect_nodes = (
                _filter_suspect_children(suspect_nodes, level)
                .groupBy("archive", "node", "holders")
                .agg(has_mismatch, F.count("*").alias("present"))
                .filter(F.col("differs") | (F.col("present") < F.size("holders")))
            )
        return suspect_nodes.select("archive", "node", "holders")

    def damage(self) -> DataFrame:
        """Return each record offset where a replica differs from the majority for its archive.

        ``problem`` classifies the record as ``altered``, ``missing`` or ``unexpected``. If no
        version has a strict majority, every replica is marked ``disputed``. ``length``,
        ``record_id`` and ``target_uri`` come from the majority record, falling back to the
        replica's own. Inserting or deleting bytes shifts the offsets of all later records.
        """
        version = F.struct("replica", "digest", "length", "record_id", "target_uri")
        versions = F.col("versions")
        num_replicas = F.size("holders")

        def has_majority(candidate: Column) -> Column:
            return (
                2
                * F.size(
                    F.filter(versions, lambda v: v["digest"] == candidate["digest"])
                )
                > num_replicas
            )

        def classify_problem(replica_versions: Column) -> Column:
            majority_version = F.col("agreed")
            is_absent = F.size(replica_versions) == 0
            is_absent_in_majority = (
                2 * F.size(F.array_distinct(versions["replica"])) < num_replicas
            )
            return (
                F.when(is_absent_in_majority, F.when(~is_absent, "unexpected"))
                .when(majority_version.isNull(), "disputed")
                .when(is_absent, "missing")
                .when(
                    F.exists(
                        replica_versions,
                        lambda v: v["digest"] != majority_version["digest"],
                    ),
                    "altered",
                )
            )

        local_versions = F.filter(versions, lambda v: v["replica"] == F.col("replica"))
        reported_version = F.coalesce("agreed", F.get(local_versions, 0))
        return (
            _filter_suspect_children(
                self.differing_ranges(), self.records.filter("length > 0")
            )
            .groupBy("archive", F.col("node").alias("offset"), "holders")
            .agg(F.sort_array(F.collect_set(version)).alias("versions"))
            .withColumn("agreed", F.get(F.filter(versions, has_majority), 0))
            .withColumn("replica", F.explode("holders"))
            .select(
                *_REPLICA_KEY,
                "offset",
                let(local_versions, classify_problem).alias("problem"),
                *(
                    reported_version[name].alias(name)
                    for name in ("length", "record_id", "target_uri")
                ),
            )
            .filter(F.col("problem").isNotNull())
        )

    def audit(self, replicas: Sequence[str]) -> DataFrame:
        """Report the ``root``, ``status`` and `damage` of every archive in each of ``replicas``.

        The status is ``lost`` if the replica lacks the archive, ``unverified`` if no other replica
        has it, ``suspect`` if it has damaged records, and ``intact`` otherwise. Each archive replica
        gets one row per damaged record, or a single row with a null ``problem``. Empty input
        produces empty output.
        """
        all_replicas = F.array_union(
            F.lit(list(replicas)).cast("array<string>"), "holders"
        )
        expected = (
            self.roots.groupBy("archive")
            .agg(F.collect_list("replica").alias("holders"))
            .withColumn("replica", F.explode(all_replicas))
        )
        status = (
            F.when(F.col("root").isNull(), "lost")
            .when(F.size("holders") == 1, "unverified")
            .when(F.col("problem").isNotNull(), "suspect")
            .otherwise("intact")
        )
        damage = self.damage()
        return (
            expected.join(self.roots, _REPLICA_KEY, "left")
            .join(damage, _REPLICA_KEY, "left")
            .select(
                *_REPLICA_KEY,
                "root",
                status.alias("status"),
                *damage.columns[len(_REPLICA_KEY) :],
            )
        )


def _with_parent(nodes: DataFrame, parent_span: int | None) -> DataFrame:
    """Assign one ``parent`` per ``parent_span`` consecutive node ids, or the root if it is None."""
    return nodes.withColumn(
        "parent", F.expr(f"node div {parent_span}" if parent_span else "0L")
    )


def _filter_suspect_children(suspect_nodes: DataFrame, level: DataFrame) -> DataFrame:
    """Return the children of ``suspect_nodes`` in ``level``, prefiltering to minimize the shuffle."""
    parents = materialize(
        suspect_nodes.selectExpr("archive", "node as parent", "holders"), "suspects"
    )
    return prefilter_by_keys(level, parents, ["archive", "parent"]).join(
        parents, ["archive", "parent"]
    )
