"""Compress vectors to a few bytes by product quantisation, with codebooks from Lloyd's algorithm.

Each task builds a cover tree per subspace for each batch of vectors. The trees are materialized.
Each iteration traverses them with the current codebooks and sums the subvectors assigned to each
centroid. Only those sums are shuffled, and only the codebooks are collected. All arithmetic is on
integers, so the result doesn't depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from plumbline.llm import batches
from plumbline.llm.batches import Batches
from plumbline.llm.columns import carried
from plumbline.llm.cover_tree import CoverTree
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import run_concurrently

_MAX_CODEBOOK_SIZE = 256
_KEY_GROUPS = 4096


@dataclass(frozen=True)
class CompressionResult:
    """The result of `compress`.

    ``codebooks`` is indexed by subspace, centroid and component. ``codes`` has the passthrough
    columns, a ``code`` of one byte per subvector, and the squared quantisation ``error``.
    """

    codebooks: np.ndarray
    codes: DataFrame
    scale: int

    def decode(self, codes: DataFrame, vector: str = "embedding") -> DataFrame:
        """Replace each row's ``code`` with its reconstructed vector. Null codes decode to null."""
        rows = codes.select(carried(codes, "code", vector), "code")
        centroids = (self.codebooks + 0.5) / self.scale
        parts = np.arange(len(self.codebooks))

        def decode_partition(partition: Batches) -> Batches:
            for batch in partition:
                batch_codes = batch["code"].to_pylist()
                vectors = [
                    centroids[parts, list(code)].ravel() if code else None
                    for code in batch_codes
                ]
                decoded = pa.array(vectors, pa.list_(pa.float64()))
                yield pa.record_batch({"carried": batch["carried"], "vector": decoded})

        schema = batches.schema_with_carried_column(rows, "vector array<double>")
        decoded_df = batches.map_partitions(rows, decode_partition, schema)
        return decoded_df.select("carried.*", F.col("vector").alias(vector))


def compress(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = _MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
) -> CompressionResult:
    """Split vectors into ``parts`` equal subvectors, train codebooks on all rows, and encode them.

    A component x is converted to ``floor(scale * x)``. The codebooks are seeded with the
    ``entries`` vectors with the smallest keys, or all vectors if there are fewer; null keys sort
    last, and equal keys are ordered by vector. Each round moves every centroid to the floored mean
    of its nearest subvectors. Ties go to the lower index, and unused centroids are left unchanged.

    A vector is dropped if it is null, has a null or non-finite component, or doesn't have the most
    common length divisible by ``parts``. Duplicate rows are each counted and encoded. Empty input
    returns empty codebooks and no codes. An ``error`` that overflows 64 bits is null. Raises
    `ValueError` if components are so large that their sum over all rows could overflow.
    """
    if not 0 < entries <= _MAX_CODEBOOK_SIZE:
        raise ValueError(f"One byte can name 1 to {_MAX_CODEBOOK_SIZE} entries")
    rows = vectors.select(
        carried(vectors, vector, "code", "error"),
        F.col(key).alias("key"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    valid_df, length, is_seed_candidate = _select_valid_vectors(
        rows, parts, scale, entries
    )
    sorted_df = valid_df.filter(is_seed_candidate).orderBy(
        F.asc_nulls_last("key"), "vector"
    )
    seeds_df = sorted_df.limit(entries).select("vector")
    seeds, trees = run_concurrently(
        rows.sparkSession,
        seeds_df.collect,
        lambda: materialize(_build_trees(valid_df, parts, scale), "trees"),
    )
    components = np.array([seed.vector for seed in seeds]).reshape(len(seeds), length)
    codebooks = _to_integer_subvectors(components, parts, scale)
    for _ in range(rounds):
        codebooks = _update_codebooks(codebooks, trees)
    return CompressionResult(codebooks, _encode_vectors(trees, codebooks), scale)


def _select_valid_vectors(
    rows: DataFrame, parts: int, scale: int, entries: int
) -> tuple[DataFrame, int, Column]:
    """Return the valid rows, their vector length, and a prefilter for the first ``entries`` rows.

    Keys are hashed into buckets. Each bucket's minimum key comes from a different row, so the k-th
    smallest minimum is an upper bound on the k smallest keys, and few other rows fall within it.
    """
    size = F.size("vector")
    bucket = F.pmod(F.hash("key"), F.lit(_KEY_GROUPS))
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_finite = (max_abs < math.inf) & (F.size(F.array_compact("vector")) == size)
    finite_df = rows.filter(is_finite & (size % parts == 0))
    length_stats = (
        finite_df.groupBy(size.alias("length"), bucket)
        .agg(
            F.count("*").alias("n"),
            F.max(max_abs).alias("largest"),
            F.min("key").alias("key"),
        )
        .groupBy("length")
        .agg(
            F.sum("n").alias("n"),
            F.max("largest"),
            F.get(F.sort_array(F.collect_list("key")), entries - 1),
        )
    )
    length, n, max_component, key_bound = length_stats.orderBy(
        F.desc("n"), "length"
    ).first() or (0, 0, 0, None)
    if (max_component * scale + 1) * (n + 1) >= 2**63:
        raise ValueError(
            f"A component of {max_component} is too large for a scale of {scale}"
        )
    is_seed_candidate = F.lit(True) if key_bound is None else F.col("key") <= key_bound
    return finite_df.filter(size == length), length, is_seed_candidate


def _to_integer_subvectors(
    components: np.ndarray, parts: int, scale: int
) -> np.ndarray:
    """Scale and split vectors into an integer array indexed by subspace, vector and component."""
    return np.array(
        np.split(np.floor(components * scale).astype(np.int64), parts, axis=1)
    )


def _build_trees(rows: DataFrame, parts: int, scale: int) -> DataFrame:
    """Return one row per batch of vectors: its ``carried`` columns and per-subspace ``trees``."""

    def build_partition_trees(partition: Batches) -> Batches:
        for batch in filter(len, partition):
            components = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            trees = map(
                CoverTree.over, _to_integer_subvectors(components, parts, scale)
            )
            carried_rows = pa.ListArray.from_arrays([0, len(batch)], batch["carried"])
            yield pa.record_batch(
                {"carried": carried_rows, "trees": [[t.to_bytes() for t in trees]]}
            )

    carried_type = ArrayType(rows.schema["carried"].dataType)
    schema = (
        StructType()
        .add("carried", carried_type)
        .add(*StructType.fromDDL("trees array<binary>"))
    )
    return batches.map_partitions(rows.drop("key"), build_partition_trees, schema)


def _update_codebooks(codebooks: np.ndarray, trees: DataFrame) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated codebooks."""
    parts, entries, subvector_dim = codebooks.shape

    def sum_partition(partition: Batches) -> Batches:
        totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
        for block in (block for batch in partition for block in batch["trees"]):
            for part, tree in enumerate(map(CoverTree.from_bytes, block.as_py())):
                totals[part] += tree.totals(tree.assign(codebooks[part]), entries)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    partial_sums = batches.map_partitions(
        trees.select("trees"), sum_partition, "cell long, total long"
    )
    cells, sums = partial_sums.groupBy("cell").agg(F.sum("total")).toArrow().columns
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    totals.flat[cells.to_numpy()] = sums.to_numpy()
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)


def _encode_vectors(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_partition(partition: Batches) -> Batches:
        for batch in partition:
            for carried_rows, block in zip(*batch.columns, strict=True):
                block_trees = map(CoverTree.from_bytes, block.as_py())
                centroid_ids, errors = zip(
                    *map(CoverTree.nearest, block_trees, codebooks), strict=True
                )
                codes = np.column_stack(centroid_ids).astype(np.uint8)
                code = batches.binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * len(centroid_ids)
                )
                error = [
                    total if total < 2**63 else None for total in sum(errors).tolist()
                ]
                yield pa.record_batch(
                    [carried_rows.values, code, pa.array(error, "int64")], schema.names
                )

    rows = trees.select(F.explode("carried").alias("carried"))
    schema = batches.schema_with_carried_column(rows, "code binary, error long")
    return batches.map_partitions(trees, encode_partition, schema).select(
        "carried.*", "code", "error"
    )
