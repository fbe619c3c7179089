"""Assess the impact of a family catalog change on the current models before it is released."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits import families
from plumbline.keys import FILE_KEY, SECTION_KEY
from plumbline.operators.files import section_totals
from plumbline.operators.joins import COPIES, union_by_name
from plumbline.plans.audit import Audit
from plumbline.runtime.scratch import materialize
from plumbline.runtime.session import run_concurrently
from plumbline.sinks.bucketed import BucketedTable

_FAMILY_KEY = [*SECTION_KEY, "family_key"]
_SIDES = ("before", "after")


def assess_catalog_change(
    audit: Audit, before: DataFrame, after: DataFrame, table: BucketedTable
) -> DataFrame:
    """Compare each section's family score under the ``before`` and ``after`` catalogs.

    Overwrites ``table`` with one row per file and family whose statuses change within a section,
    including those statuses and the ``effect``: ``gained`` if the family becomes correct, ``lost``
    if it stops being correct, otherwise ``none``. Returns both scores per section, with counts of
    changed, gained and lost families and of affected files. Rejected projects are included.

    The models are scanned and aggregated once. Only each section's distinct families are evaluated
    twice, and only the changed ones are joined back to their files.
    """
    file_families = audit.file_families
    comparison = materialize(
        _compare_family_statuses(audit, file_families, before, after), "judged-families"
    )
    changed = comparison.filter("statuses_before != statuses_after")
    family_usage = file_families.filter("is_scorable").select(
        *FILE_KEY, families.family_key().alias("family_key")
    )
    affected = materialize(
        family_usage.join(changed, _FAMILY_KEY).distinct(), "affected-files"
    )
    status_columns = (
        F.array_join(f"statuses_{side}", ", ").alias(f"statuses_{side}")
        for side in _SIDES
    )
    table.replace(
        affected.join(audit.files, FILE_KEY).select(
            "project_id",
            "section",
            "family_key",
            *status_columns,
            "effect",
            "file_id",
            "file_name",
        )
    )
    family_counts = comparison.selectExpr(
        *SECTION_KEY,
        *(
            f"int({metric}_{side}) as {metric}_{side}"
            for side in _SIDES
            for metric in ("correct", "scored")
        ),
        "int(statuses_before != statuses_after) as changed_keys",
        "int(effect = 'gained') as gained_keys",
        "int(effect = 'lost') as lost_keys",
    )
    file_counts = (
        affected.select(*FILE_KEY)
        .distinct()
        .selectExpr(*SECTION_KEY, "1 as affected_files")
    )
    return section_totals(audit.files, family_counts, file_counts).select(
        "project_id",
        "section",
        families.correct_family_ratio("correct_before", "scored_before").alias(
            "score_before"
        ),
        families.correct_family_ratio("correct_after", "scored_after").alias(
            "score_after"
        ),
        "changed_keys",
        "gained_keys",
        "lost_keys",
        "affected_files",
    )


def _compare_family_statuses(
    audit: Audit, file_families: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each section's scorable families with their statuses under both catalogs."""
    deduplicated = (
        file_families.drop("file_id", COPIES).distinct().withColumn(COPIES, F.lit(1))
    )
    section_families = materialize(deduplicated, "section-families")

    def compute_statuses(side: str, catalog: DataFrame) -> DataFrame:
        catalog = materialize(catalog, "catalog")
        name_lookup = families.name_standings(
            catalog, audit.inputs.system_families, audit.rules
        )
        name_lookup = materialize(name_lookup, "name-standings")
        statuses = families.with_status(
            section_families, catalog, name_lookup, audit.rules
        )
        return statuses.filter("is_scorable").select(
            *_FAMILY_KEY, "status", F.lit(side).alias("side")
        )

    def build_aggregations(side: str) -> list[Column]:
        matches_side = F.col("side") == side
        score_class = families.counts_as()
        return [
            F.sort_array(F.collect_set(F.when(matches_side, F.col("status")))).alias(
                f"statuses_{side}"
            ),
            F.bool_or(matches_side & (score_class == "correct")).alias(
                f"correct_{side}"
            ),
            F.bool_or(matches_side & (score_class != "ignored")).alias(
                f"scored_{side}"
            ),
        ]

    statuses_per_side = run_concurrently(
        audit.spark,
        partial(compute_statuses, "before", before),
        partial(compute_statuses, "after", after),
    )
    was_correct = F.col("correct_before")
    is_correct = F.col("correct_after")
    return (
        union_by_name(statuses_per_side)
        .groupBy(*_FAMILY_KEY)
        .agg(*build_aggregations("before"), *build_aggregations("after"))
        .withColumn(
            "effect",
            F.when(was_correct == is_correct, "none")
            .when(is_correct, "gained")
            .otherwise("lost"),
        )
    )
