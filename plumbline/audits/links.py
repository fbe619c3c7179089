"""Check that every linked model is placed on an accepted workset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.audits.findings import to_findings
from plumbline.functions.text import contains_any
from plumbline.keys import (
    ELEMENT_KEY,
    FILE_KEY,
    PROJECT_KEY,
    PROJECT_PARAMETER_KEY,
    SECTION_KEY,
    SNAPSHOT_ELEMENT_KEY,
    TYPE_KEY,
)
from plumbline.operators import elements
from plumbline.operators.evidence import Subject
from plumbline.operators.joins import BloomFilter, hint_shuffle_join
from plumbline.rules import Rules
from plumbline.sources.inputs import Inputs


def subject(rules: Rules) -> Subject:
    """Return the audit subject for the workset attribute."""
    return Subject((rules.workset_attribute,))


def get_link_categories(inputs: Inputs) -> DataFrame:
    """Return the categories whose elements are links."""
    return inputs.categories.filter(
        F.col("category_name") == inputs.rules.link_category
    )


def get_link_elements(inputs: Inputs) -> DataFrame:
    """Return the link elements across all files."""
    typed_df = elements.filter_typed(inputs.element_instances)
    return typed_df.join(get_link_categories(inputs), "category_id", "left_semi")


def get_model_links(inputs: Inputs) -> DataFrame:
    """Return the distinct links across all files. ``type_name`` is the linked file's name."""
    link_elements_df = get_link_elements(inputs).select(*TYPE_KEY, "element_id")
    candidate_types_df = BloomFilter(link_elements_df, TYPE_KEY).passing(
        inputs.element_types
    )
    joined_df = link_elements_df.distinct().join(
        hint_shuffle_join(candidate_types_df), TYPE_KEY, "left"
    )
    return joined_df.select(*ELEMENT_KEY, "type_name").distinct()


def findings(
    links_df: DataFrame,
    filtered_values_df: DataFrame,
    parameter_names_df: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return distinct link and ``workset`` pairs, flagging non-null worksets that aren't accepted.

    Every element has a workset but few are links, so ``filtered_values_df`` is joined to the links
    first to shrink it before the parameter name lookup.
    """
    is_workset = F.col("parameter_name") == rules.workset_attribute
    worksets_df = (
        filtered_values_df.join(
            hint_shuffle_join(links_df.select(*PROJECT_KEY, *ELEMENT_KEY).distinct()),
            ELEMENT_KEY,
        )
        .join(
            hint_shuffle_join(parameter_names_df.filter(is_workset)),
            PROJECT_PARAMETER_KEY,
            "left_semi",
        )
        .select(*SNAPSHOT_ELEMENT_KEY, F.col("value").alias("workset"))
    )
    is_accepted = contains_any(F.col("workset"), rules.accepted_workset_tokens)
    return (
        links_df.join(hint_shuffle_join(worksets_df), SNAPSHOT_ELEMENT_KEY, "left")
        .select(*FILE_KEY, "element_id", "type_name", "workset")
        .distinct()
        .withColumn("flagged", F.col("workset").isNotNull() & ~is_accepted)
    )


def counts(checked_links_df: DataFrame) -> list[DataFrame]:
    """Return counts of files with links and of files with at least one flagged link."""
    return [
        checked_links_df.groupBy(*FILE_KEY)
        .agg(F.bool_or("flagged").cast("int").alias("errors_ws_links"))
        .select(*SECTION_KEY, F.lit(1).alias("files_with_links"), "errors_ws_links")
    ]


def problems(checked_links_df: DataFrame) -> DataFrame:
    """Return findings for flagged links, with the workset as the subject."""
    return to_findings("link", checked_links_df.filter("flagged"), "workset")
