"""Model content insights: copied and misspelt families, scope, unused types and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.audits.families import scored_keys, with_suffix_copies
from plumbline.functions.text import without_last_character
from plumbline.keys import ELEMENT_KEY, PROJECT_KEY, SECTION_KEY, TYPE_KEY
from plumbline.operators import graphs
from plumbline.operators.elements import join_audited_files
from plumbline.operators.files import section_totals
from plumbline.operators.joins import skew_safe_join, union_by_name
from plumbline.operators.nearest import find_closest_terms
from plumbline.runtime.scratch import materialize
from plumbline.sources.inputs import Inputs

MAX_TYPO_DISTANCE = 2


def flag_suffix_copies(named_elements: DataFrame) -> DataFrame:
    """Return each project's family names with ``element_count`` and an ``is_suffix_copy`` flag."""
    family_counts = (
        named_elements.filter(F.col("family_name").isNotNull())
        .groupBy(*PROJECT_KEY, "family_name")
        .agg(F.count_distinct(*ELEMENT_KEY).alias("element_count"))
    )
    return with_suffix_copies(materialize(family_counts, "family-names"))


def suffix_copy_roots(named_rows: DataFrame) -> DataFrame:
    """Resolve each suffix copy to the original family (``root_name``) at the root of its chain."""
    names = materialize(
        named_rows.select(*PROJECT_KEY, "family_name").distinct(), "family-names"
    )
    parent_edges = (
        with_suffix_copies(names)
        .filter("is_suffix_copy")
        .select(
            *PROJECT_KEY,
            F.col("family_name").alias("node"),
            without_last_character(F.col("family_name")).alias("parent"),
        )
    )
    return graphs.find_roots(parent_edges, PROJECT_KEY).withColumnsRenamed(
        {"node": "family_name", "root": "root_name"}
    )


def suggest_family_names(named_rows: DataFrame, known_names: DataFrame) -> DataFrame:
    """Suggest the closest catalogue name for each scored family name not found in any standard."""
    unknown_names = (
        named_rows.filter(F.col("is_scorable") & (F.col("family_name") != ""))
        .groupBy("family_name")
        .agg(F.count_distinct("project_id").alias("project_count"))
        .join(known_names, "family_name", "left_anti")
    )
    unknown_names = materialize(unknown_names, "unknown-names")
    closest_matches = find_closest_terms(
        unknown_names.selectExpr("family_name as word"),
        known_names.filter("catalogued").selectExpr("family_name as term"),
        MAX_TYPO_DISTANCE,
    )
    suggestions = closest_matches.withColumnsRenamed(
        {"word": "family_name", "term": "suggested_name"}
    )
    return unknown_names.join(suggestions, "family_name", "left")


def compute_fix_priorities(
    statuses: DataFrame, rejected_projects: DataFrame
) -> DataFrame:
    """Compute affected project and section counts and the ``score_gain`` per incorrect family.

    The gain is the total increase in the sections' correct-family ratios if the family were approved.
    It is summed in integer millionths so that the result is independent of summation order.
    ``rejected_projects`` are excluded because they have no score.
    """
    keys = materialize(
        scored_keys(statuses).join(rejected_projects, PROJECT_KEY, "left_anti"),
        "scored-keys",
    )
    gain_per_family = keys.groupBy(*SECTION_KEY).agg(
        F.expr("1000000 div count(*) as millionths")
    )
    return (
        skew_safe_join(
            keys.filter("not is_correct"), gain_per_family, SECTION_KEY, "inner"
        )
        .groupBy("family_key")
        .agg(
            F.count_distinct("project_id").alias("project_count"),
            F.count("*").alias("section_count"),
            (F.sum("millionths") / 1e6).alias("score_gain"),
        )
    )


def compute_scope_coverage(
    files: DataFrame, named_rows: DataFrame, scope_lists: DataFrame
) -> DataFrame:
    """Count used, unused and out-of-scope families for each section that has a scope list."""
    listed_families = scope_lists.select(
        "section", "family_name", F.lit(1).alias("listed")
    ).distinct()
    listed_families = materialize(listed_families, "scope")
    used_families = (
        named_rows.filter("is_scorable")
        .select(*SECTION_KEY, "family_name")
        .distinct()
        .join(listed_families, ["section", "family_name"], "left")
        .selectExpr(
            *SECTION_KEY,
            "listed as listed_used",
            "int(listed is null) as unlisted_used",
        )
    )
    scope_sizes = listed_families.groupBy("section").agg(F.count("*").alias("listed"))
    return skew_safe_join(
        section_totals(files, used_families), scope_sizes, ["section"], "inner"
    ).selectExpr(
        *SECTION_KEY,
        "listed_used",
        "listed - listed_used as listed_unused",
        "unlisted_used",
    )


def unused_types(inputs: Inputs, files: DataFrame) -> DataFrame:
    """Return types that are loaded into a file but have no instances, with their value row counts."""
    type_references = [
        inputs.element_types.select(
            *TYPE_KEY, "family_name", F.lit(True).alias("loaded")
        ),
        inputs.type_values.select(*TYPE_KEY, F.lit(True).alias("is_value")),
    ]
    placed_types = inputs.element_instances.select(*TYPE_KEY).distinct()
    unused = (
        skew_safe_join(
            union_by_name(type_references), placed_types, TYPE_KEY, "left_anti"
        )
        .groupBy(*TYPE_KEY)
        .agg(
            F.bool_or("loaded").alias("loaded"),
            F.min("family_name").alias("family_name"),
            F.count("is_value").alias("value_rows"),
        )
        .filter("loaded")
    )
    return join_audited_files(unused, files).select(
        "project_id", *TYPE_KEY, "family_name", "value_rows"
    )


def category_tree_counts(
    categories: DataFrame, audited_elements: DataFrame
) -> DataFrame:
    """Count the descendants, direct elements and subtree elements of each category.

    An element in several categories counts once per subtree. Elements are therefore pre-aggregated
    by category set, whose size is bounded by the category table, and only the sets join the tree.
    """
    ids = categories.select("category_id").distinct()
    parent_edges = categories.selectExpr(
        "category_id as node", "parent_id as parent"
    ).dropna()
    ancestors = graphs.find_ancestors(parent_edges).filter("node != ancestor")
    subtrees = union_by_name(
        [ancestors, ids.selectExpr("category_id as node", "category_id as ancestor")]
    )
    category_set_counts = (
        audited_elements.join(categories, "category_id", "left_semi")
        .groupBy(*ELEMENT_KEY)
        .agg(F.sort_array(F.collect_set("category_id")).alias("category_ids"))
        .groupBy("category_ids")
        .agg(F.count("*").alias("elements"))
    )
    ancestor_set_counts = (
        category_set_counts.withColumn("node", F.explode("category_ids"))
        .join(subtrees, "node")
        .groupBy("ancestor", "category_ids", "elements")
        .agg(F.bool_or(F.col("node") == F.col("ancestor")).alias("is_own"))
    )
    totals = (
        union_by_name([ancestors, ancestor_set_counts])
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("node").alias("descendant_count"),
            F.sum(F.when(F.col("is_own"), F.col("elements"))).alias("own_elements"),
            F.sum("elements").alias("total_elements"),
        )
    )
    return ids.join(totals, "category_id", "left").fillna(0)
