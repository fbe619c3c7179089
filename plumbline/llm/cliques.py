"""Find cliques of near-duplicate texts in oversized buckets without pairwise comparison.

Jaccard distance is a metric, so by the triangle inequality all sets within half the maximum
distance of a *centre* are within that distance of each other and form a clique. The centre of an
oversized bucket (``crowd``) is the set of shingles found in the majority of a small sample of its
members. The choice of centre only affects how many members skip pairwise comparison, never whether
two texts match. The remaining members are replicated to many tiles, so they are delta-encoded
against the centre to reduce shuffle size.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.llm import batches, shingles
from plumbline.llm.batches import Batches
from plumbline.operators.joins import skew_safe_join
from plumbline.runtime.scratch import materialize

_CENTRE_SAMPLE_SIZE = 7
# Sets within rounding error of the clique radius fall back to pairwise comparison.
_ROUNDING_TOLERANCE = 1e-9


def compute_centres(bucket_members: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each bucket's ``centre`` from materialized ``set_id``, ``crowd`` and ``text`` rows."""
    sample_slot = F.pmod(F.xxhash64("set_id"), F.lit(_CENTRE_SAMPLE_SIZE))
    sampled_ids = bucket_members.groupBy("crowd", sample_slot).agg(
        F.min("set_id").alias("set_id")
    )
    grouped_samples = bucket_members.join(sampled_ids, "set_id", "left_semi").groupBy(
        "crowd"
    )
    centres = batches.map_partitions(
        grouped_samples.agg(F.collect_list("text").alias("texts")),
        partial(_compute_majority_centres, shingle_words=shingle_words),
        "crowd long, centre binary",
    )
    return materialize(centres, "centres")


def assign_cliques(
    sets: DataFrame, centres: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Assign a ``clique`` to sets near their centre. All pairs in a clique meet ``threshold``.

    A set's ``text`` is replaced with its delta from the centre when that is smaller: ``held`` is a
    bitmask of the centre's shingles present in the set, and ``extra`` contains its other shingles.
    """
    compare = partial(
        _compare_to_centres,
        shingle_words=shingle_words,
        least=(1 + threshold) / 2 + _ROUNDING_TOLERANCE,
    )
    result_schema = StructType.fromDDL(
        "text string, held binary, extra binary, clique long"
    )
    joined = sets.join(centres, "crowd", "left")
    schema = StructType([*joined.drop("text", "centre").schema, *result_schema])
    return batches.map_texts(joined, compare, schema)


def decode_shingle_delta(centre: bytes, bitmask: bytes, extra: bytes) -> np.ndarray:
    """Reconstruct a set's shingles from the delta encoded by `assign_cliques`."""
    centre_shingles = np.frombuffer(centre, np.uint64)
    is_present = np.unpackbits(
        np.frombuffer(bitmask, np.uint8), count=len(centre_shingles)
    ).view(bool)
    return np.concatenate(
        [centre_shingles[is_present], np.frombuffer(extra, np.uint64)]
    )


def links(cliques: DataFrame) -> DataFrame:
    """Return each ``node``'s edge to its clique's lowest id and linked document count (``links``)."""
    clique_stats = cliques.groupBy("clique").agg(
        F.min("set_id").alias("other"), F.sum("copies").alias("documents")
    )
    return skew_safe_join(cliques, clique_stats, ["clique"], "inner").selectExpr(
        "set_id as node", "other", "documents - copies as links"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, bounds = shingles.shingle_hashes(texts, shingle_words)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(bounds))
    return [
        text_hashes[batches.group_bounds(text_hashes)[:-1]]
        for text_hashes in sorted_hashes
    ]


def _compute_majority_centres(ballots: Batches, shingle_words: int) -> Batches:
    for batch in ballots:
        centres = []
        for texts in batch["texts"]:
            hashes = np.concatenate(_shingle_sets(texts.values, shingle_words))
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            centres.append(unique_hashes[2 * counts > len(texts)].tobytes())
        yield pa.record_batch(
            {"crowd": batch["crowd"], "centre": pa.array(centres, pa.binary())}
        )


def _compare_to_centres(
    rows: pa.RecordBatch, shingle_words: int, least: float
) -> Batches:
    in_clique = np.zeros(len(rows), bool)
    bitmasks = [None] * len(rows)
    extra = [None] * len(rows)
    text_bytes = pc.binary_length(rows["text"]).to_numpy()
    text_indices = list(range(len(rows)))
    for i, hashes in enumerate(_shingle_sets(rows["text"], shingle_words)):
        if not rows["centre"][i].is_valid:
            continue
        centre = np.frombuffer(rows["centre"][i].as_py(), np.uint64)
        positions = centre.searchsorted(hashes)
        is_present = np.zeros(len(centre), bool)
        is_shared = centre.searchsorted(hashes, "right") > positions
        is_present[positions[is_shared]] = True
        in_clique[i] = is_shared.sum() >= least * (
            len(hashes) + len(centre) - is_shared.sum()
        )
        delta = np.packbits(is_present).tobytes(), hashes[~is_shared].tobytes()
        if sum(map(len, delta)) < text_bytes[i]:
            (bitmasks[i], extra[i]), text_indices[i] = delta, None
    bitmasks = pa.array(bitmasks, pa.binary())
    extra = pa.array(extra, pa.binary())
    text = rows["text"].take(pa.array(text_indices, pa.int64()))
    clique = pc.if_else(in_clique, rows["crowd"], None)
    passthrough = rows.drop_columns(["text", "centre"])
    names = [*passthrough.column_names, "text", "held", "extra", "clique"]
    yield pa.record_batch([*passthrough.columns, text, bitmasks, extra, clique], names)
