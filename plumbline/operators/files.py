"""Select the projects and files to audit, and assign each file to a design section."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.counts import as_bigint
from plumbline.functions.text import contains_any
from plumbline.keys import SECTION_KEY
from plumbline.operators.joins import BloomFilter, union_by_name
from plumbline.rules import Rules
from plumbline.sources.inputs import Inputs
from plumbline.sources.selection import FileSelection


def is_active(rules: Rules) -> Column:
    """Return whether a project's status differs from the inactive status; null if it has none."""
    return F.col("status") != rules.inactive_status


def active_projects(projects: DataFrame, rules: Rules) -> DataFrame:
    """Return the projects whose status is neither null nor inactive."""
    return projects.filter(is_active(rules))


def filter_by_active_projects(
    df: DataFrame, projects: DataFrame, rules: Rules
) -> DataFrame:
    """Keep the rows whose ``project_id`` belongs to an active project."""
    return df.join(active_projects(projects, rules), "project_id", "left_semi")


def parse_section(file_name: Column, rules: Rules) -> Column:
    """Return the section of the first token, in rule order, that follows a separator in the name.

    Token position and trailing text are ignored: ``X_КР_АР`` is АР, ``X_КРОВЛЯ`` is КР.
    """
    candidates = (
        F.when(
            contains_any(file_name, (sep + token for sep in rules.token_separators)),
            section,
        )
        for token, section in rules.section_tokens
    )
    return F.coalesce(*candidates, F.lit(rules.other_section))


def is_datum(rules: Rules) -> Column:
    """Return whether a row is from a datum file, the setting-out model that others must match."""
    return F.col("section") == rules.datum_section


def audited_files(
    projects: DataFrame, model_files: DataFrame, rules: Rules
) -> DataFrame:
    """Return the files of active projects, with a ``section`` column added."""
    return filter_by_active_projects(model_files, projects, rules).withColumn(
        "section", parse_section(F.col("file_name"), rules)
    )


def push_down_file_filter(files: DataFrame, inputs: Inputs) -> Inputs:
    """Push a best-effort `FileSelection` down to the source so it skips other files' content."""
    selection = FileSelection.of(files)
    if selection.shift:
        file_ids = files.select(F.col("file_id").cast("bigint"))
        selection = replace(selection, wanted=BloomFilter(file_ids, ["file_id"]))
    return inputs.only(selection)


def sum_per_section(*counts: DataFrame) -> DataFrame:
    """Sum every count column, returning one row per project section present in any input.

    Each input holds the section key and count columns, at any grain. A union needs only one
    pre-aggregated shuffle, whereas joins would need one per metric.
    """
    df = union_by_name(counts)
    metrics = [name for name in df.columns if name not in SECTION_KEY]
    return df.groupBy(*SECTION_KEY).agg(
        *(F.expr(f"coalesce(sum({c}), 0) as {c}") for c in metrics)
    )


def section_totals(files: DataFrame, *counts: DataFrame) -> DataFrame:
    """Like `sum_per_section`, but zero-fill the sections that have files and no counts.

    Sums are cast to bigint and are null on overflow.
    """
    sums = sum_per_section(files.select(*SECTION_KEY), *counts)
    return sums.withColumns(
        {c: as_bigint(F.col(c)) for c in sums.columns if c not in SECTION_KEY}
    )
