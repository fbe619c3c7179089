"""Jaccard similarity self-join over word shingles, using the chosen-path method.

Identical texts are deduplicated into one shingle set. `chosen_paths` assigns the sets to buckets,
and all pairs within a bucket are compared: first on compact sketches, then on the full shingle sets
of the remaining candidates. A pair is compared only in the first bucket that both sets share, so
links can be counted locally without materializing every pair in a large near-duplicate cluster. In
large buckets, pairs within `cliques` are counted without being compared. Buckets too large for one
task are split into blocks, and each pair of blocks that still needs comparing forms a tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm import batches, chosen_paths, cliques, shingles
from plumbline.llm.batches import Batches
from plumbline.llm.columns import WORD_PATTERN, carried, id_nulls_last
from plumbline.llm.shingles import NUM_PERMUTATIONS
from plumbline.operators.graphs import connected_components
from plumbline.operators.joins import prefilter_by_keys, skew_safe_join, union_by_name
from plumbline.runtime.scratch import discarding_shuffles, materialize
from plumbline.runtime.session import apply_default_settings

# Prune a pair only if its sketch similarity is this many standard deviations below the threshold.
_SKETCH_MARGIN = 5
# Sentinel ``side`` value for rows that are excluded from all comparisons.
_NO_SIDE = 2
_LINKS_SCHEMA = "node long, other long, links long"


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Two texts are linked when the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``threshold``. Every link is verified, and each is found with probability at least
    ``recall``. A task compares at most two blocks, each of about ``block_sets`` sets or
    ``block_shingles`` shingles. Clique detection runs on buckets of more than ``crowd_sets`` sets.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    block_sets: int = 1024
    block_shingles: int = 500_000
    crowd_sets: int = 256

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"Out of range: {self}")


class JaccardJoin:
    """A similarity self-join of ``documents``. Intermediate tables are reused across results.

    Texts of any length are split on ASCII whitespace and compared in full, without normalization.
    A text shorter than a shingle counts as one shingle. Null, empty and blank texts match no other
    document. Every row counts as a document, so repeated rows are exact duplicates. A null
    ``doc_id`` is never preferred over a non-null one. The threshold is inclusive. Empty input
    produces empty output.
    """

    def __init__(
        self, documents: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> None:
        apply_default_settings(documents.sparkSession)
        self._documents = documents
        self._settings = settings

    def classes(self) -> DataFrame:
        """Return every row with ``n_links`` (its exact and near-duplicate count) and ``class_id``.

        ``class_id`` is the smallest ``doc_id`` in the row's connected component.
        """
        rows = self._documents.select(
            _text_id(), carried(self._documents, "class_id", "n_links")
        )
        return rows.join(self._classified, "text_id").select(
            "carried.*", "class_id", "n_links"
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest ``doc_id`` in each class."""
        sort_key = id_nulls_last().alias("rank")
        return (
            self._documents.select(_text_id(), sort_key, carried(self._documents))
            .groupBy("text_id")
            .agg(F.min_by("carried", "rank").alias("carried"))
            .join(self._classified.filter("leads"), "text_id", "left_semi")
            .select("carried.*")
        )

    def pairs(self) -> DataFrame:
        """Return linked pairs of distinct texts with their smallest ids and ``jaccard`` similarity.

        Unlike the other results, this grows quadratically with near-duplicate cluster size.
        """
        candidates = self._with_texts(self._candidates(self._bucketed))
        return self._verify(
            candidates, _list_pairs, "doc_id long, other_id long, jaccard double"
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """One row per distinct text, materialized to keep the generated ``set_id`` stable."""
        sketches = batches.map_texts(
            self._documents.select(_text_id(), F.col("doc_id").cast("long"), "text"),
            partial(_compute_sketches, shingle_words=self._settings.shingle_words),
            "text_id binary, doc_id long, size long, tokens array<int>, sketch binary, bits long",
        )
        distinct = sketches.groupBy("text_id").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("size", "tokens", "sketch", "bits")
            ),
        )
        return materialize(
            distinct.withColumn("set_id", F.monotonically_increasing_id()), "sets"
        )

    @cached_property
    def _bucketed(self) -> DataFrame:
        """Sets that share a bucket, each with its leaf buckets (``leaves``), largest first."""
        settings = self._settings
        sets = self._sets.filter("size > 0")
        num_runs = chosen_paths.compute_required_runs(
            settings.threshold, settings.recall
        )
        leaves = chosen_paths.split_into_leaf_buckets(
            sets, settings.threshold, num_runs, settings.block_sets
        )
        largest_first = F.sort_array(
            F.collect_set(F.struct("members", "bucket")), asc=False
        )
        by_set = leaves.groupBy("set_id").agg(largest_first.alias("leaves"))
        return materialize(
            by_set.join(sets.select("set_id", "size", "sketch"), "set_id"), "leaves"
        )

    def _candidates(self, sets: DataFrame, group_col: str | None = None) -> DataFrame:
        """Return each set's assignments (``seats``) to the tiles where it passes the sketch filter.

        Sets with the same value in ``group_col`` are not compared with each other.
        """
        group = F.col(group_col) if group_col else F.lit(None).cast("long")
        candidates = _map_tiles(
            _assign_tiles(sets.withColumn("clique", group), self._settings),
            partial(_filter_by_sketch, threshold=self._settings.threshold),
            "tile long, side int, earlier array<long>, set_id long",
        )
        assignments = F.collect_list(F.struct("tile", "side", "earlier")).alias("seats")
        return candidates.groupBy("set_id").agg(assignments)

    def _with_texts(self, sets: DataFrame) -> DataFrame:
        """Add ``first_id``, ``copies`` and ``text``, prefiltering texts to reduce the shuffle."""
        enriched = sets.join(
            self._sets.select("set_id", "text_id", "first_id", "copies"), "set_id"
        )
        enriched = materialize(enriched, "candidates")
        texts = prefilter_by_keys(
            self._documents.select(_text_id(), "text"), enriched, ["text_id"]
        )
        return (
            texts.dropDuplicates(["text_id"]).join(enriched, "text_id").drop("text_id")
        )

    def _verify(
        self,
        candidates: DataFrame,
        verify_fn: Callable[..., Batches],
        schema: str,
        centres: DataFrame | None = None,
    ) -> DataFrame:
        """Verify candidates by tile, adding one copy of each centre needed for delta decoding."""
        rows = candidates.select("*", F.inline("seats")).drop("seats", "clique")
        if centres is not None:
            keys = rows.filter("text is null").select("tile", "crowd").distinct()
            defaults = (
                f"{_NO_SIDE} as side",
                "array() as earlier",
                "0 as set_id",
                "0 as copies",
            )
            rows = union_by_name(
                [rows, keys.join(centres, "crowd").selectExpr("*", *defaults)]
            )
        return _map_tiles(rows, partial(verify_fn, settings=self._settings), schema)

    def _links(self) -> DataFrame:
        """Return `_LINKS_SCHEMA` rows: partial link counts per set and edges connecting each class.

        Texts are fetched once, for sets that belong to a coarse cluster or have a candidate match
        outside one.
        """
        settings, sets = self._settings, self._bucketed
        large_bucket_sets = sets.filter(
            F.col("leaves")[0]["members"] > settings.crowd_sets
        )
        if large_bucket_sets.isEmpty():
            return self._verify(
                self._with_texts(self._candidates(sets)), _count_links, _LINKS_SCHEMA
            )
        clusters = materialize(_assign_coarse_clusters(large_bucket_sets), "crowds")
        candidate_ids = self._candidates(
            sets.join(clusters, "set_id", "left"), "crowd"
        ).select("set_id")
        texts = materialize(
            self._with_texts(clusters.join(candidate_ids, "set_id", "full")), "texts"
        )
        centres = cliques.compute_centres(
            texts.filter("crowd is not null"), settings.shingle_words
        )
        encoded = cliques.assign_cliques(
            texts, centres, settings.shingle_words, settings.threshold
        )
        encoded = materialize(encoded, "differences")
        sets = sets.join(encoded.select("set_id", "clique"), "set_id")
        assignments = self._candidates(materialize(sets, "suspects"), "clique")
        candidates = materialize(encoded.join(assignments, "set_id"), "seats")
        verified_links = self._verify(candidates, _count_links, _LINKS_SCHEMA, centres)
        return verified_links.unionByName(
            cliques.links(encoded.filter("clique is not null"))
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """The class, link count and representative flag (``leads``) of each distinct text."""
        with discarding_shuffles(self._documents.sparkSession):
            edges = materialize(self._links(), "links")
        linked_sets = (
            edges.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(connected_components(edges), "node", "left")
            .select(F.col("node").alias("set_id"), "links", "component")
        )
        sets = self._sets.join(linked_sets, "set_id", "left").select(
            "text_id",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.struct(id_nulls_last("first_id"), "text_id", "first_id").alias("claim"),
        )
        sets = materialize(sets, "components")
        representatives = sets.groupBy("component").agg(F.min("claim").alias("leader"))
        return skew_safe_join(sets, representatives, ["component"], "inner").select(
            "text_id",
            "n_links",
            F.col("leader.first_id").alias("class_id"),
            (F.col("leader.text_id") == F.col("text_id")).alias("leads"),
        )


def _text_id() -> Column:
    """Return the text's digest. Texts without words are keyed by id so they aren't duplicates."""
    digest = F.when(F.col("text").rlike(WORD_PATTERN), F.md5("text"))
    return F.unhex(digest.otherwise(F.hex(id_nulls_last()))).alias("text_id")


def _compute_sketches(rows: pa.RecordBatch, shingle_words: int) -> Batches:
    hashes, bounds = shingles.shingle_hashes(rows["text"], shingle_words)
    sizes = np.diff(bounds)
    signatures = np.zeros((len(rows), NUM_PERMUTATIONS), np.int32)
    signatures[sizes > 0] = shingles.minhash_signatures(hashes, np.unique(bounds))
    signature_bounds = np.arange(len(rows) + 1) * NUM_PERMUTATIONS
    yield pa.record_batch(
        {
            "text_id": rows["text_id"],
            "doc_id": rows["doc_id"],
            "size": sizes,
            "tokens": pa.ListArray.from_arrays(signature_bounds, signatures.ravel()),
            "sketch": batches.binary_array(
                signatures.astype(np.uint8).ravel(), signature_bounds
            ),
            "bits": np.packbits(signatures[:, :64] & 1).view(np.int64),
        }
    )


def _assign_coarse_clusters(sets: DataFrame) -> DataFrame:
    """Assign each set a cluster (``crowd``) keyed by the largest bucket overlapping its largest.

    No single bucket contains a whole near-duplicate group, but the group's large buckets overlap.
    """
    largest_leaf = F.col("leaves")[0]
    bucket_clusters = (
        sets.select(
            largest_leaf.alias("first"), F.explode("leaves.bucket").alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.xxhash64(F.max("first")).alias("crowd"))
    )
    largest_buckets = sets.select("set_id", largest_leaf["bucket"].alias("bucket"))
    return skew_safe_join(largest_buckets, bucket_clusters, ["bucket"], "inner").drop(
        "bucket"
    )


def _assign_tiles(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per set and tile, with the set's ``earlier`` groups and its tile ``side``.

    The earlier groups are the set's clique and its larger buckets, which handle their own pairs.
    Blocks of a bucket's dominant group (``settler``) therefore only need comparing with blocks
    outside that group. ``side`` is -1 or 1 in a tile of two blocks, and 0 in a single-block tile.
    """
    earlier = F.array_prepend(
        F.slice("leaves.bucket", 1, F.col("place")), F.col("clique")
    )
    members = sets.select("*", F.posexplode("leaves.bucket").alias("place", "bucket"))
    members = members.select(
        "set_id", "size", "sketch", "bucket", F.array_compact(earlier).alias("earlier")
    )
    layouts = _compute_block_layouts(members, settings)
    in_dominant_group = F.array_contains(_dominant_group_candidates(), F.col("settler"))
    set_hash = F.xxhash64("set_id")
    open_blocks = F.col("open_blocks")
    block = F.when(in_dominant_group, open_blocks + F.pmod(set_hash, "settled_blocks"))
    block = block.otherwise(F.pmod(set_hash, open_blocks))
    other = F.col("other")
    num_tiles = open_blocks + F.when(in_dominant_group, 0).otherwise(
        F.col("settled_blocks")
    )
    return (
        skew_safe_join(members, layouts.filter(open_blocks > 0), ["bucket"], "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)).alias(
                "tile"
            ),
            F.signum(block - other).cast("int").alias("side"),
            "earlier",
            "set_id",
            "sketch",
        )
    )


def _compute_block_layouts(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each bucket's block counts and its most common earlier group (``settler``)."""

    def count_blocks(n_sets: Column, n_shingles: Column) -> Column:
        required = F.greatest(
            n_sets / settings.block_sets, n_shingles / settings.block_shingles
        )
        return F.least(F.ceil(required), n_sets)

    # Count the bucket itself as an extra group to get its totals.
    groups = F.array_append(_dominant_group_candidates(), F.col("bucket"))
    dominant = F.max(
        F.when(F.col("group") != F.col("bucket"), F.struct("sets", "weight", "group"))
    )
    n_sets, n_shingles = (
        F.coalesce(dominant[name], F.lit(0)) for name in ("sets", "weight")
    )
    return (
        members.withColumn("group", F.explode(groups))
        .groupBy("bucket", "group")
        .agg(F.count("*").alias("sets"), F.sum("size").alias("weight"))
        .groupBy("bucket")
        .agg(
            dominant["group"].alias("settler"),
            count_blocks(n_sets, n_shingles).alias("settled_blocks"),
            count_blocks(F.max("sets") - n_sets, F.max("weight") - n_shingles).alias(
                "open_blocks"
            ),
        )
    )


def _dominant_group_candidates() -> Column:
    """Return a set's first two ``earlier`` groups, which include its clique and largest bucket."""
    return F.slice("earlier", 1, 2)


def _map_tiles(
    seats: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream sorted tiles through ``func``. Most hold only two sets, too few for a call each."""
    return batches.map_partitions(
        seats.repartition("tile").sortWithinPartitions("tile"), func, schema
    )


def _iter_candidate_pairs(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each tile's row range and a mask of the pairs that are compared only in that tile."""
    sides = rows["side"].to_numpy()
    earlier = rows["earlier"].flatten().to_numpy()
    earlier_bounds = batches.counts_to_bounds(
        pc.list_value_length(rows["earlier"]).to_numpy()
    )
    for start, end in pairwise(bounds):
        pair_mask = sides[start:end, None] == -sides[start:end]
        np.fill_diagonal(pair_mask, False)
        if earlier_bounds[end] > earlier_bounds[start]:
            pair_mask &= (
                shingles.pairwise_intersection_sizes(
                    earlier, earlier_bounds[start : end + 1]
                )
                == 0
            )
        if pair_mask.any():
            yield start, end, pair_mask


def _filter_by_sketch(seats: Batches, threshold: float) -> Batches:
    min_matches = NUM_PERMUTATIONS * threshold - _SKETCH_MARGIN * math.sqrt(
        NUM_PERMUTATIONS * threshold * (1 - threshold)
    )
    for rows, bounds in batches.rebatch_by_group(seats, "tile"):
        sketches = batches.to_byte_buffer(rows["sketch"])[0].reshape(
            -1, NUM_PERMUTATIONS
        )
        is_candidate = np.zeros(len(rows), bool)
        for start, end, pair_mask in _iter_candidate_pairs(rows, bounds):
            is_similar = (
                shingles.pairwise_match_counts(sketches[start:end]) >= min_matches
            )
            is_candidate[start:end] = (pair_mask & is_similar).any(axis=1)
        yield rows.drop_columns("sketch").filter(is_candidate)


def _compute_tile_links(
    rows: pa.RecordBatch, bounds: np.ndarray, settings: JoinSettings
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each tile's row range and similarity matrix, with unlinked pairs set to 0."""
    for start, end, pair_mask in _iter_candidate_pairs(rows, bounds):
        similarity = shingles.pairwise_jaccard(
            *_decode_tile_shingles(rows[start:end], settings.shingle_words)
        )
        similarity[~pair_mask | (similarity < settings.threshold)] = 0
        yield start, end, similarity


def _decode_tile_shingles(
    tile: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and row bounds from texts or deltas. Centre rows have no shingles."""
    hashes, bounds = shingles.shingle_hashes(tile["text"], shingle_words)
    if not tile["text"].null_count:
        return hashes, bounds
    rows = tile.select(["crowd", "centre", "held", "extra"]).to_pylist()
    centres = {row["crowd"]: row["centre"] for row in rows if row["centre"] is not None}
    sets = np.split(hashes, bounds[1:-1])
    for i, row in enumerate(rows):
        if row["held"] is not None:
            sets[i] = cliques.decode_shingle_delta(
                centres[row["crowd"]], row["held"], row["extra"]
            )
    return np.concatenate(sets), batches.counts_to_bounds(list(map(len, sets)))


def _count_links(seats: Batches, settings: JoinSettings) -> Batches:
    """Yield the linked document count per set and tile, with one edge to preserve connectivity."""
    for rows, bounds in batches.rebatch_by_group(seats, "tile"):
        ids = rows["set_id"].to_numpy()
        doc_counts = rows["copies"].to_numpy()
        links = np.zeros(len(rows), np.int64)
        min_ids = ids.copy()
        for start, end, similarity in _compute_tile_links(rows, bounds, settings):
            adjacency = similarity > 0
            links[start:end] = adjacency @ doc_counts[start:end]
            min_ids[start:end] = _min_component_ids(adjacency, ids[start:end])
        yield pa.record_batch({"node": ids, "other": min_ids, "links": links}).filter(
            links > 0
        )


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's connected component of an adjacency matrix."""
    min_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root_id = ids[unvisited].min()
        frontier = ids == root_id
        while frontier.any():
            min_ids[frontier], unvisited[frontier] = root_id, False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return min_ids


def _list_pairs(seats: Batches, settings: JoinSettings) -> Batches:
    for rows, bounds in batches.rebatch_by_group(seats, "tile"):
        ids = rows["first_id"]
        ranks = pc.rank(ids).to_numpy()
        for start, end, similarity in _compute_tile_links(rows, bounds, settings):
            left, right = np.nonzero(
                (similarity > 0) & (ranks[start:end, None] < ranks[start:end])
            )
            yield pa.record_batch(
                {
                    "doc_id": ids.take(start + left),
                    "other_id": ids.take(start + right),
                    "jaccard": similarity[left, right],
                }
            )
