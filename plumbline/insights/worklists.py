"""Assignment of findings to their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import union_by_name

# Maps each section to the assignment sheet column that names its lead.
LEAD_COLUMNS = {
    "АР": "lead_ar",
    "КР": "lead_kr",
    "ОВ": "lead_ov",
    "ВК": "lead_vk",
    "ЭОМ": "lead_eom",
    "СС": "lead_ss",
}
_SECTION_KEY = ["project_id", "section"]


def get_section_owners(
    files: DataFrame, projects: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each project section's owners with their ``role``.

    Owners are the section's leads, falling back to the project's responsible people. Assignments
    are keyed by project name, so projects with the same name share their assignments.
    """
    sections = files.select(*_SECTION_KEY).distinct().join(projects, "project_id")
    section_columns = [
        F.col(column).alias(section) for section, column in LEAD_COLUMNS.items()
    ]
    leads = (
        assignments.unpivot("project_name", section_columns, "section", "person")
        .dropna()
        .distinct()
    )
    fallback_owners = assignments.selectExpr("project_name", "responsible as person")
    fallback_owners = fallback_owners.dropna().distinct()
    owners_by_role = {
        "lead": sections.join(leads, ["project_name", "section"]),
        "responsible": sections.join(
            leads, ["project_name", "section"], "left_anti"
        ).join(fallback_owners, "project_name"),
    }
    return union_by_name(
        owners.select(*_SECTION_KEY, "person", F.lit(role).alias("role"))
        for role, owners in owners_by_role.items()
    )


def route(findings: DataFrame, section_owners: DataFrame) -> DataFrame:
    """Return one row per finding and owner. Unowned findings are ``unassigned`` with a null person."""
    return findings.join(section_owners, _SECTION_KEY, "left").fillna(
        "unassigned", "role"
    )


def compute_workloads(routed_findings: DataFrame) -> DataFrame:
    """Count routed findings and affected files per person and project section."""
    return routed_findings.groupBy("person", *_SECTION_KEY, "role").agg(
        F.count("*").alias("finding_count"),
        F.count_distinct("file_id").alias("file_count"),
    )
