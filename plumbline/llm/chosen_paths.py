"""Generate candidate buckets for a similarity join by recursively splitting on sampled tokens.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each
set is represented by its MinHash tokens. A bucket samples a few token positions and, for each one,
assigns its sets to child buckets by their token at that position. At each step, two sets collide
with probability equal to their Jaccard similarity. With slightly more than 1 / threshold samples
per bucket, similar sets keep a common path at any depth, while dissimilar sets are separated.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.shingles import NUM_PERMUTATIONS
from plumbline.operators.joins import skew_safe_join
from plumbline.runtime.scratch import materialize

# Expected number of child buckets shared by two sets exactly at the similarity threshold.
_EXPECTED_SHARED_CHILDREN = 1.2
# Stop splitting a bucket if its children would retain at least this fraction of its pairs.
_MAX_RETAINED_PAIR_RATIO = 0.75
_MAX_DEPTH = 16


def compute_required_runs(threshold: float, recall: float) -> int:
    """Return the number of runs needed to find a pair at ``threshold`` with probability ``recall``.

    Assumes the worst case, where the pair must collide down to the maximum depth, and averages
    over the number of MinHash tokens the two sets may share.
    """
    shared_counts = np.arange(NUM_PERMUTATIONS + 1)
    pmf = np.array(
        [
            math.comb(NUM_PERMUTATIONS, k)
            * threshold**k
            * (1 - threshold) ** (NUM_PERMUTATIONS - k)
            for k in shared_counts
        ]
    )
    num_samples, extra_prob = divmod(_EXPECTED_SHARED_CHILDREN / threshold, 1)
    collision_prob = np.ones(NUM_PERMUTATIONS + 1)
    for _ in range(_MAX_DEPTH):
        miss_prob = 1 - shared_counts / NUM_PERMUTATIONS * collision_prob
        collision_prob = 1 - miss_prob**num_samples * (
            1 - extra_prob + extra_prob * miss_prob
        )
    if pmf[0] >= 1 - recall:
        raise ValueError(
            f"A recall of {recall} is out of reach at a threshold of {threshold}"
        )
    return next(
        num_runs
        for num_runs in count(1)
        if pmf @ (1 - collision_prob) ** num_runs <= 1 - recall
    )


def split_into_leaf_buckets(
    sets: DataFrame, threshold: float, num_runs: int, bucket_limit: int
) -> DataFrame:
    """Split ``sets`` until each bucket is small or its members are too similar to benefit.

    ``sets`` has ``set_id``, ``tokens`` and ``bits``, a sketch with one bit from each of 64 tokens.
    Returns one row per set and leaf bucket of two or more sets, with the leaf size in ``members``.
    The ``bucket`` id is a hash of its members, so identical leaves from different runs share an id.
    All runs are processed together, one level per pass. Large leaves are never truncated.
    """
    expected_samples = _EXPECTED_SHARED_CHILDREN / threshold
    roots = F.sequence(F.lit(1).cast("long"), F.lit(num_runs))
    frontier = sets.select("set_id", "bits", "tokens", roots.alias("paths"))
    leaves = []
    for depth in count(1):
        assignments = materialize(
            _expand_frontier(frontier, expected_samples), "buckets"
        )
        to_split = (
            assignments.filter(
                (F.col("members") > bucket_limit) & F.lit(depth < _MAX_DEPTH)
            )
            .groupBy("path")
            .agg(_mean_similarity().alias("similarity"))
            .filter(F.col("similarity") * expected_samples < _MAX_RETAINED_PAIR_RATIO)
        )
        to_split = materialize(to_split, "crowded-buckets")
        if to_split.isEmpty():
            leaves.append(assignments)
            break
        leaves.append(assignments.join(to_split, "path", "left_anti"))
        paths = assignments.join(to_split, "path", "left_semi").groupBy("set_id")
        paths = paths.agg(F.collect_list("path").alias("paths"))
        frontier = materialize(frontier.drop("paths").join(paths, "set_id"), "frontier")
    return reduce(DataFrame.unionByName, leaves).select("set_id", "bucket", "members")


def _expand_frontier(frontier: DataFrame, expected_samples: float) -> DataFrame:
    """Extend every path by one level. The path hash seeds all random choices for its bucket."""
    uniform = F.pmod(F.xxhash64("parent"), F.lit(1 << 20)) / (1 << 20)
    draws = F.sequence(F.lit(1), F.floor(uniform + expected_samples).cast("int"))
    token = F.col("tokens")[
        F.pmod(F.xxhash64("parent", "draw"), F.lit(NUM_PERMUTATIONS))
    ]
    nodes = (
        frontier.withColumn("parent", F.explode("paths"))
        .withColumn("draw", F.explode(draws))
        .select("set_id", "bits", F.xxhash64("parent", "draw", token).alias("path"))
    )
    buckets = nodes.groupBy("path").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("bucket")
    )
    return skew_safe_join(nodes, buckets.filter("members > 1"), ["path"], "inner")


def _mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from the bias of each sketch bit."""
    bit_means = F.array(
        *(F.avg(F.bit_get("bits", F.lit(bit_idx))) for bit_idx in range(64))
    )
    return (
        F.aggregate(bit_means, F.lit(0.0), lambda acc, mean: acc + (2 * mean - 1) ** 2)
        / 64
    )
