"""Compute the share of approved component families in each section."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits.findings import to_findings
from plumbline.functions.numbers import round_to_hundredths
from plumbline.functions.text import without_last_character
from plumbline.keys import (
    ELEMENT_KEY,
    NAMED_VERSION_KEY,
    PROJECT_KEY,
    SECTION_KEY,
    VERSION_KEY,
)
from plumbline.operators import elements, values
from plumbline.operators.joins import (
    COPIES,
    BloomFilter,
    copies_if,
    join_with_copies,
    null_safe_join,
    skew_safe_join,
    hint_shuffle_join,
    union_by_name,
)
from plumbline.rules import Rules
from plumbline.runtime.scratch import materialize

CORRECT_STATUSES = ("approved", "system")
IGNORED_STATUSES = ("excluded", "in_place")
FLAG_COUNTS = ["flags", "set_flags"]
# Boolean lookup columns that determine the status when an exact catalog match doesn't.
LOOKUP_COLUMNS = [
    "released",
    "built_in",
    "in_place",
    "is_suffix_copy",
    "known_ids",
    "catalogued",
]


def is_in_place_flag(rules: Rules) -> Column:
    """Return whether a value row holds its element's modelled-in-place flag."""
    return F.col("parameter_id") == rules.in_place_parameter_id


def with_flag_counts(
    elements_df: DataFrame, filtered_values_df: DataFrame, rules: Rules
) -> DataFrame:
    """Add counts of each element's own and inherited in-place flags: ``flags`` and ``set_flags``.

    Counts are per element, not per type, since an element listed under two types inherits from
    both. A single unset flag is equivalent to no flag and counts as zero, so most elements skip
    the join.
    """
    is_set = F.col("value") == values.FLAG_SET
    flag_counts_df = (
        filtered_values_df.filter(is_in_place_flag(rules))
        .groupBy(*ELEMENT_KEY)
        .agg(F.sum(COPIES).alias("flags"), F.sum(copies_if(is_set)).alias("set_flags"))
    )
    relevant_flags_df = materialize(
        flag_counts_df.filter("flags > 1 or set_flags > 0"), "flags"
    )
    elements_df = BloomFilter(relevant_flags_df, ELEMENT_KEY).marked(
        elements_df, "suspect"
    )
    candidates_df = skew_safe_join(
        elements_df.filter("suspect"), hint_shuffle_join(relevant_flags_df), ELEMENT_KEY
    )
    return (
        union_by_name([candidates_df, elements_df.filter("not suspect")])
        .drop("suspect")
        .fillna(0, FLAG_COUNTS)
    )


def _weight_by_flag_counts(df: DataFrame) -> DataFrame:
    """Split rows by flag value (``in_place``) and weight by flag count. No flag means unset."""
    stack_args = "true, set_flags, false, greatest(flags, 1) - set_flags"
    return (
        df.selectExpr("*", f"stack(2, {stack_args}) as (in_place, times)")
        .filter("times > 0")
        .withColumn(COPIES, F.col(COPIES) * F.col("times"))
    )


def name_standings(
    catalog_df: DataFrame, system_families_df: DataFrame, rules: Rules
) -> DataFrame:
    """Build a lookup of catalog and system family flags by family name, ignoring ids.

    A name is ``released`` if it appears in the catalog with any status other than draft.
    """
    catalog_names_df = catalog_df.select(
        "family_name",
        F.lit(True).alias("catalogued"),
        (~F.col("status").eqNullSafe(rules.draft_status)).alias("released"),
    )
    built_in_df = system_families_df.select(
        "family_name", F.lit(True).alias("built_in")
    )
    return (
        union_by_name([catalog_names_df, built_in_df])
        .filter(F.col("family_name").isNotNull())
        .groupBy("family_name")
        .agg(
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("catalogued", "released", "built_in")
            )
        )
    )


def with_suffix_copies(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add ``is_suffix_copy``, true if the name is another name in the project plus one character.

    Loading a family into a model that already has it appends a digit. The original may be in any of
    the project's files and categories. It is looked up in ``reference_df`` (``df`` by default).
    """
    reference_df = df if reference_df is None else reference_df
    originals_df = reference_df.select(
        *PROJECT_KEY, F.col("family_name").alias("original")
    ).distinct()
    joined_df = skew_safe_join(
        df.withColumn("original", without_last_character(F.col("family_name"))),
        hint_shuffle_join(originals_df.withColumn("is_suffix_copy", F.lit(True))),
        [*PROJECT_KEY, "original"],
    )
    return joined_df.drop("original").fillna(False, "is_suffix_copy")


def _with_draft_suffix_copies(df: DataFrame, name_lookup_df: DataFrame) -> DataFrame:
    """Join the name lookup and add ``is_suffix_copy`` for names with only draft catalog records."""
    is_draft = F.col("released").eqNullSafe(False)
    base_names_df = name_lookup_df.filter(is_draft).select(
        without_last_character(F.col("family_name")).alias("family_name")
    )
    enriched_df = df.join(name_lookup_df, "family_name", "left")
    drafts_df = with_suffix_copies(
        enriched_df.filter(is_draft), df.join(base_names_df, "family_name", "left_semi")
    )
    return union_by_name([drafts_df, enriched_df.filter(~is_draft)])


def with_status(
    elements_df: DataFrame,
    catalog_df: DataFrame,
    name_lookup_df: DataFrame,
    rules: Rules,
    scoring_only: bool = False,
) -> DataFrame:
    """Return the elements that have a family name, with ``status`` and ``family_key`` added.

    A version with several catalog statuses yields one row per status. Id joins are null-safe.
    The input must include the `FLAG_COUNTS` columns and cover whole projects.

    With ``scoring_only``, only the `counts_as` category is guaranteed to be exact. A family missing
    from the catalog is incorrect whether or not it is a suffix copy, so only drafts are shuffled
    for that check.
    """
    records_df = catalog_df.select(
        *NAMED_VERSION_KEY, "version_number", "status"
    ).distinct()
    status_lookup_df = records_df.selectExpr(
        *NAMED_VERSION_KEY, "status as catalog_status", f"1 as {COPIES}"
    )
    known_ids_df = (
        catalog_df.filter(F.col("family_name").isNotNull())
        .select(*VERSION_KEY, F.lit(True).alias("known_ids"))
        .distinct()
    )
    named_df = elements_df.filter(F.col("family_name").isNotNull())
    named_df = (
        _with_draft_suffix_copies(named_df, name_lookup_df)
        if scoring_only
        else with_suffix_copies(named_df)
    )
    joined_df = join_with_copies(
        named_df, status_lookup_df, NAMED_VERSION_KEY, nulls_equal=True
    )
    enriched_df = null_safe_join(joined_df, known_ids_df, VERSION_KEY)
    if not scoring_only:
        enriched_df = enriched_df.join(name_lookup_df, "family_name", "left")
    return _weight_by_flag_counts(enriched_df).withColumns(
        {"family_key": family_key(), "status": _derive_status(rules)}
    )


def family_key() -> Column:
    """Build a family's composite key from its name and two catalog ids, treating nulls as empty."""
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in NAMED_VERSION_KEY
    )
    return F.concat_ws("_", *parts)


def _derive_status(rules: Rules) -> Column:
    catalog_status = F.col("catalog_status")
    return (
        F.when(catalog_status == rules.approved_status, "approved")
        .when(catalog_status == rules.outdated_status, "outdated")
        .when(catalog_status == rules.archived_status, "archived")
        .when(catalog_status == rules.forbidden_status, "forbidden")
        .when(F.col("released"), "unregistered")
        .when(F.col("built_in"), "system")
        .when(F.col("in_place"), "in_place")
        .when(F.col("is_suffix_copy"), "suffix_copy")
        .when(F.col("known_ids"), "renamed")
        .when(F.col("catalogued"), "excluded")
        .otherwise("unknown")
    )


def counts_as() -> Column:
    """Map ``status`` to its scoring category: correct, ignored or incorrect."""
    status = F.col("status")
    return (
        F.when(status.isin(*CORRECT_STATUSES), "correct")
        .when(status.isin(*IGNORED_STATUSES), "ignored")
        .otherwise("incorrect")
    )


def get_scorable_families(statuses_df: DataFrame) -> DataFrame:
    """Return each section's scorable families with their file and element counts."""
    group_key = [*SECTION_KEY, "family_key", "status"]
    return (
        elements.count_per_file(statuses_df.filter("is_scorable"), group_key)
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("element_count").alias("element_count"),
        )
        .withColumn("counts_as", counts_as())
    )


def scored_keys(statuses_df: DataFrame) -> DataFrame:
    """Return distinct scored families per section. ``is_correct`` is true if any status is correct."""
    return (
        statuses_df.filter(F.col("is_scorable") & (counts_as() != "ignored"))
        .groupBy(*SECTION_KEY, "family_key")
        .agg(F.bool_or(counts_as() == "correct").alias("is_correct"))
    )


def counts(statuses_df: DataFrame) -> list[DataFrame]:
    """Return the scored and correct family counts."""
    keys_df = scored_keys(statuses_df)
    return [
        keys_df.selectExpr(
            *SECTION_KEY, "int(is_correct) as correct_keys", "1 as scored_keys"
        )
    ]


def correct_family_ratio(
    correct_col: str = "correct_keys", scored_col: str = "scored_keys"
) -> Column:
    """Compute a section's ``correct_family`` from its summed `counts`, or 0 if nothing was scored."""
    return round_to_hundredths(
        F.coalesce(F.try_divide(correct_col, scored_col), F.lit(0.0))
    )


def filter_violations(statuses_df: DataFrame) -> DataFrame:
    """Return the scorable rows whose status counts as incorrect."""
    return statuses_df.filter(F.col("is_scorable") & (counts_as() == "incorrect"))


def problems(statuses_df: DataFrame) -> DataFrame:
    """Return findings for elements that lower the score, with the family key as the subject."""
    return to_findings("family", filter_violations(statuses_df), "family_key")
