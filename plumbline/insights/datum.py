"""Datum coverage per project, and the other models' alignment with and links to the datum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.audits.coordinates import AXES
from plumbline.functions.counts import as_bigint
from plumbline.keys import FILE_KEY, PROJECT_KEY, SNAPSHOT_FILE_KEY
from plumbline.operators.files import is_datum
from plumbline.operators.graphs import find_nearest_goals
from plumbline.operators.joins import skew_safe_join, union_by_name
from plumbline.operators.nearest import with_nearest_point
from plumbline.rules import Rules
from plumbline.runtime.scratch import materialize

_LEVEL_COLUMNS = [*FILE_KEY, "element_id", "level_name", "elevation_mm"]


def coordinate_consensus(points: DataFrame, rules: Rules) -> DataFrame:
    """Return the complete position shared by the most files per project; ties go to the smallest."""
    positions = points.dropna(subset=AXES).select(*FILE_KEY, *AXES).distinct()
    located_counts = positions.groupBy(*PROJECT_KEY).agg(
        F.count_distinct("file_id").alias("located_files")
    )
    position_counts = positions.groupBy(*PROJECT_KEY, *AXES).agg(
        F.count("*").alias("agreeing_files"),
        F.bool_or(is_datum(rules)).alias("datum_agrees"),
    )
    sort_key = F.struct(
        -F.col("agreeing_files"), *AXES, "agreeing_files", "datum_agrees"
    )
    return (
        position_counts.groupBy(*PROJECT_KEY)
        .agg(F.min(sort_key).alias("best"))
        .join(located_counts, PROJECT_KEY)
        .select(
            *PROJECT_KEY,
            *(f"best.{axis}" for axis in AXES),
            "best.agreeing_files",
            "located_files",
            "best.datum_agrees",
        )
    )


def compute_datum_coverage(
    projects: DataFrame,
    files: DataFrame,
    points: DataFrame,
    levels: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Count the datum files, base points and level names available per project in one snapshot."""
    per_file = (
        union_by_name([files.select(*FILE_KEY), points.select(*FILE_KEY, "point_rows")])
        .groupBy(*FILE_KEY)
        .agg(F.sum("point_rows").alias("points"))
        .select(
            "project_id",
            F.lit(1).alias("file_count"),
            is_datum(rules).cast("int").alias("datum_files"),
            F.when(is_datum(rules), F.col("points")).alias("datum_rows"),
            F.col("points").isNull().cast("int").alias("files_without_base_point"),
        )
    )
    per_level_name = (
        levels.filter(is_datum(rules) & F.col("level_name").isNotNull())
        .select("project_id", "level_name", F.lit(1).alias("datum_level_names"))
        .distinct()
    )
    count_columns = [
        "file_count",
        "datum_files",
        "datum_rows",
        "datum_level_names",
        "files_without_base_point",
    ]
    return (
        union_by_name([projects.select("project_id"), per_file, per_level_name])
        .groupBy("project_id")
        .agg(
            *(
                as_bigint(F.zeroifnull(F.sum(name))).alias(name)
                for name in count_columns
            )
        )
        .withColumn("coordinates_checked", F.col("datum_rows") == 1)
    )


def find_level_drift(levels: DataFrame, rules: Rules) -> DataFrame:
    """Find levels matching a datum level by name but not elevation, with the nearest such elevation."""
    valid_levels = levels.dropna(subset=["level_name", "elevation_mm"])
    join_key = [*PROJECT_KEY, "level_name"]
    datum_levels = (
        valid_levels.filter(is_datum(rules))
        .select(*join_key, "elevation_mm")
        .distinct()
    )
    unmatched = skew_safe_join(
        valid_levels.filter(~is_datum(rules)),
        datum_levels,
        datum_levels.columns,
        "anti",
    )
    drift_candidates = materialize(
        unmatched.select(*_LEVEL_COLUMNS).distinct(), "moved-levels"
    )
    return (
        with_nearest_point(drift_candidates, datum_levels, join_key, "elevation_mm")
        .filter(F.col("nearest").isNotNull())
        .selectExpr(
            *_LEVEL_COLUMNS,
            "nearest as datum_elevation_mm",
            "elevation_mm - nearest as drift_mm",
        )
    )


def find_nearest_datum_level(checked_levels: DataFrame, rules: Rules) -> DataFrame:
    """Find the datum level nearest in elevation to each non-datum level with an unknown name."""
    levels = checked_levels.filter(F.col("elevation_mm").isNotNull())
    unknown = (
        levels.filter(F.col("flagged") & ~is_datum(rules))
        .select(*_LEVEL_COLUMNS)
        .distinct()
    )
    candidates = levels.filter(is_datum(rules) & F.col("level_name").isNotNull())
    elevations = candidates.groupBy(*PROJECT_KEY, "elevation_mm").agg(
        F.min("level_name").alias("suggested_name")
    )
    unknown = materialize(unknown, "unknown-levels")
    elevations = materialize(elevations, "datum-heights")
    return (
        with_nearest_point(unknown, elevations, PROJECT_KEY, "elevation_mm")
        .join(
            elevations.withColumnRenamed("elevation_mm", "nearest"),
            [*PROJECT_KEY, "nearest"],
            "left",
        )
        .selectExpr(
            *_LEVEL_COLUMNS, "suggested_name", "elevation_mm - nearest as gap_mm"
        )
    )


def link_targets(links: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each file's distinct links to the latest other file of that name, with a match count.

    Files are aggregated by name first to avoid join fan-out when many files share a name.
    """
    join_key = [*PROJECT_KEY, "link_name"]
    candidates = files.withColumnRenamed("file_name", "link_name")
    latest_files = candidates.groupBy(*join_key).agg(F.max("file_id").alias("newest"))
    name_stats = (
        skew_safe_join(candidates, latest_files, join_key, "inner")
        .groupBy(*join_key)
        .agg(
            F.count("*").alias("namesakes"),
            F.max("file_id").alias("newest"),
            F.max(F.when(F.col("file_id") < F.col("newest"), F.col("file_id"))).alias(
                "runner_up"
            ),
        )
    )
    file_links = (
        links.filter(F.col("type_name").isNotNull())
        .selectExpr(*SNAPSHOT_FILE_KEY, "type_name as link_name")
        .distinct()
        .join(files, SNAPSHOT_FILE_KEY)
    )
    return skew_safe_join(file_links, name_stats, join_key).selectExpr(
        *FILE_KEY,
        "link_name",
        "coalesce(namesakes, 0) - int(file_name <=> link_name) as match_count",
        "if(newest = file_id, runner_up, newest) as target_file_id",
    )


def compute_hops_to_datum(
    targets: DataFrame, files: DataFrame, rules: Rules
) -> DataFrame:
    """Return each file's nearest datum file in the link graph and its hop count; null if unreachable."""
    datum_flags = files.select(
        "snapshot", F.col("file_id").alias("target"), is_datum(rules).alias("is_goal")
    )
    edges = (
        targets.filter(~is_datum(rules))
        .selectExpr(*PROJECT_KEY, "file_id as node", "target_file_id as target")
        .join(datum_flags, ["snapshot", "target"])
    )
    shortest_paths = find_nearest_goals(materialize(edges, "links"), PROJECT_KEY)
    return files.join(
        shortest_paths.withColumnRenamed("node", "file_id"),
        [*PROJECT_KEY, "file_id"],
        "left",
    ).select(
        *FILE_KEY,
        F.when(is_datum(rules), 0).otherwise(F.col("hops")).alias("hops"),
        F.when(is_datum(rules), F.col("file_id"))
        .otherwise(F.col("goal"))
        .alias("datum_file_id"),
    )
