"""Family catalogue reports: consistency checks, usage in the models and upgrade plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.keys import NAMED_VERSION_KEY, VERSION_KEY
from plumbline.operators.elements import count_per_file
from plumbline.operators.graphs import connected_components
from plumbline.operators.joins import skew_safe_join, union_by_name
from plumbline.rules import Rules
from plumbline.runtime.scratch import materialize


def find_version_conflicts(catalog: DataFrame, rules: Rules) -> DataFrame:
    """Find versions with conflicting names, numbers or statuses. Null counts as a value."""
    count_columns = {
        "name_count": "family_name",
        "number_count": "version_number",
        "status_count": "status",
    }
    is_approved = F.col("status").eqNullSafe(rules.approved_status)
    return (
        catalog.groupBy(*VERSION_KEY)
        .agg(
            F.count("*").alias("catalog_rows"),
            *(
                F.count_distinct(F.struct(column)).alias(name)
                for name, column in count_columns.items()
            ),
            (F.bool_or(is_approved) & ~F.bool_and(is_approved)).alias(
                "approval_disputed"
            ),
        )
        .filter(F.greatest(*count_columns) > 1)
    )


def reconcile_with_exports(catalog: DataFrame, exports: DataFrame) -> DataFrame:
    """Compare each version's records between the database and the workbook exports."""
    record_columns = [*NAMED_VERSION_KEY, "version_number", "status"]
    in_database = F.col("in_database")
    in_workbook = F.col("in_workbook")
    outcome = (
        F.when(~F.bool_or(in_workbook), "database_only")
        .when(~F.bool_or(in_database), "workbook_only")
        .when(F.bool_and(in_database & in_workbook), "same")
        .otherwise("different")
    )
    tagged_sources = [
        df.select(*record_columns, F.lit(is_database).alias("in_database"))
        for df, is_database in ((catalog, True), (exports, False))
    ]
    return (
        union_by_name(tagged_sources)
        .dropna(subset=VERSION_KEY)
        .groupBy(*record_columns)
        .agg(
            F.bool_or(in_database).alias("in_database"),
            F.bool_or(~in_database).alias("in_workbook"),
        )
        .groupBy(*VERSION_KEY)
        .agg(outcome.alias("outcome"))
    )


def compute_version_adoption(
    catalog: DataFrame, versioned_elements: DataFrame, rules: Rules
) -> DataFrame:
    """Compute each version's project, file and element counts and its share of family usage."""
    count_columns = ("project_count", "file_count", "element_count")
    project_usage = (
        count_per_file(
            versioned_elements.dropna(subset=VERSION_KEY), [*VERSION_KEY, "project_id"]
        )
        .groupBy(*VERSION_KEY, "project_id")
        .agg(
            F.lit(1).alias("project_count"),
            F.count("*").alias("file_count"),
            F.sum("element_count").alias("element_count"),
        )
    )
    catalog_versions = catalog.dropna(subset=VERSION_KEY).select(
        *VERSION_KEY,
        F.col("status").eqNullSafe(rules.approved_status).alias("approved"),
    )
    versions = (
        union_by_name([catalog_versions, project_usage])
        .groupBy(*VERSION_KEY)
        .agg(
            F.bool_or("approved").alias("approved"),
            *(F.sum(c).alias(c) for c in count_columns),
        )
        .filter(F.col("approved").isNotNull())
        .fillna(0, list(count_columns))
    )
    versions = materialize(versions, "version-use")
    family_totals = versions.groupBy("family_id").agg(
        F.sum("element_count").alias("family_elements")
    )
    return skew_safe_join(versions, family_totals, ["family_id"]).select(
        *VERSION_KEY,
        "approved",
        *count_columns,
        F.try_divide("element_count", "family_elements").alias("family_share"),
    )


def build_upgrade_plan(
    catalog: DataFrame, described_elements: DataFrame, rules: Rules
) -> DataFrame:
    """List each file's outdated, archived or forbidden versions and their approved replacements."""
    retired_statuses = (
        rules.outdated_status,
        rules.archived_status,
        rules.forbidden_status,
    )
    retired = catalog.filter(F.col("status").isin(*retired_statuses)).select(
        *NAMED_VERSION_KEY
    )
    latest = F.col("best")
    second_latest = F.col("runner_up")
    target = F.when(latest["id"] != F.col("family_version_id"), latest).otherwise(
        second_latest
    )
    replacements = skew_safe_join(
        retired.distinct(), _get_latest_two_approved(catalog, rules), ["family_id"]
    ).select(
        *NAMED_VERSION_KEY,
        target["id"].alias("target_version_id"),
        target["number"].alias("target_version_number"),
    )
    replacements = materialize(replacements, "replacements")
    affected = described_elements.join(replacements, NAMED_VERSION_KEY)
    return count_per_file(affected, ["project_id", *replacements.columns]).select(
        "project_id",
        "file_id",
        *NAMED_VERSION_KEY,
        "element_count",
        "target_version_id",
        "target_version_number",
    )


def _get_latest_two_approved(catalog: DataFrame, rules: Rules) -> DataFrame:
    """Return each family's two latest approved versions; the latest may also be marked retired."""
    version = F.struct(
        F.col("version_number").alias("number"), F.col("family_version_id").alias("id")
    )
    approved = catalog.filter(F.col("status") == rules.approved_status).dropna(
        subset=VERSION_KEY
    )
    latest_versions = approved.groupBy("family_id").agg(F.max(version).alias("best"))
    is_not_latest = F.col("family_version_id") != F.col("best.id")
    return (
        skew_safe_join(approved, latest_versions, ["family_id"], "inner")
        .groupBy("family_id")
        .agg(
            F.max(version).alias("best"),
            F.max(F.when(is_not_latest, version)).alias("runner_up"),
        )
    )


def find_family_lineages(
    catalog: DataFrame, described_elements: DataFrame
) -> DataFrame:
    """Find connected components of family ids that share a name in the catalogue or any model.

    Each id gets an edge only to the smallest id with the same name, avoiding all-pairs edges.
    """
    pairs = union_by_name(
        df.select("family_id", "family_name") for df in (catalog, described_elements)
    )
    pairs = pairs.filter(
        F.col("family_id").isNotNull() & (F.col("family_name") != "")
    ).distinct()
    pairs = materialize(pairs, "family-names")
    min_ids = pairs.groupBy("family_name").agg(F.min("family_id").alias("other"))
    edges = skew_safe_join(pairs, min_ids, ["family_name"], "inner").selectExpr(
        "family_id as node", "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "family_id")
    members = (
        pairs.groupBy("family_id")
        .agg(F.count("*").alias("name_count"))
        .join(components, "family_id", "left")
        .withColumn("lineage_id", F.coalesce("component", "family_id"))
    )
    lineage_sizes = components.groupBy(F.col("component").alias("lineage_id")).agg(
        (F.count("*") + 1).alias("lineage_size")
    )
    return (
        skew_safe_join(members, lineage_sizes, ["lineage_id"])
        .fillna(1, "lineage_size")
        .select("family_id", "lineage_id", "lineage_size", "name_count")
    )
