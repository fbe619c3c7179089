"""Clustering of projects by error profile, so that support can be targeted at each cluster."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.runtime.scratch import materialize

RATES = {
    "coordinates_rate": "errors_coordinates",
    "levels_rate": "errors_levels",
    "views_rate": "errors_navisworks",
    "links_rate": "errors_ws_links",
    "parameters_rate": "errors_checking_parameters",
}
_PROFILES_PER_TASK = 100_000
_SEEDS = range(20)
_CONVERGENCE_PARAMS = {"initSteps": 5, "maxIter": 200, "tol": 1e-9}


def error_rates(scores: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each scored project's errors per file, by audit."""
    file_counts = files.groupBy("project_id").agg(F.count("*").alias("files"))
    return (
        scores.groupBy("project_id")
        .agg(*(F.sum(metric).alias(metric) for metric in RATES.values()))
        .join(file_counts, "project_id")
        .select(
            "project_id",
            *(
                (F.col(metric) / F.col("files")).alias(rate)
                for rate, metric in RATES.items()
            ),
        )
    )


def cluster_by_quality(rates: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means ``group_id``, numbered in ascending order of errors per file.

    The distinct profiles are repartitioned and sorted by value before the seeded fit, so the
    clusters don't depend on the order or the partitioning of the input.
    """
    rates = materialize(rates, "error-rates")
    profiles = rates.groupBy(*RATES).agg(F.count("*").alias("projects"))
    profile_count = profiles.count()
    if profile_count < 2:
        return rates.withColumn("group_id", F.lit(0))
    num_partitions = math.ceil(profile_count / _PROFILES_PER_TASK)
    sorted_profiles = profiles.repartition(num_partitions, *RATES).sortWithinPartitions(
        *RATES
    )
    model = _fit_kmeans(
        _with_feature_vectors(sorted_profiles), min(num_clusters, profile_count)
    )
    centroids = model.clusterCenters()
    ranked_clusters = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    group_ids = F.lit(
        [ranked_clusters.index(cluster) for cluster in range(len(centroids))]
    )
    return model.transform(_with_feature_vectors(rates)).select(
        *rates.columns, F.get(group_ids, F.col("prediction")).alias("group_id")
    )


def _with_feature_vectors(rates: DataFrame) -> DataFrame:
    return rates.withColumn("features", array_to_vector(F.array(*RATES)))


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed if any cluster is empty."""
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="projects", **_CONVERGENCE_PARAMS
        )
        model = kmeans.fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"No seed divided the projects into {num_clusters} groups")
