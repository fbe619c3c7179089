"""Check that level names match the datum file, and that elevations are unique and match the names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits.findings import to_findings
from plumbline.functions.counts import as_bigint, product
from plumbline.functions.numbers import parse_decimal, round_to_integer
from plumbline.functions.text import all_of, starts_with_any
from plumbline.keys import (
    ELEMENT_KEY,
    FILE_KEY,
    PROJECT_KEY,
    SECTION_KEY,
    SNAPSHOT_ELEMENT_KEY,
    SNAPSHOT_FILE_KEY,
)
from plumbline.operators.evidence import Subject, marked, with_attributes
from plumbline.operators.files import is_datum
from plumbline.operators.joins import (
    COPIES,
    copies_if,
    skew_safe_join,
    hint_shuffle_join,
    union_by_name,
)
from plumbline.rules import Rules

_MM_PER_FOOT = 304.8
_MM_PER_METRE = 1000
_MAX_LENGTH_EXCLUSIVE = 1e15


def subject(rules: Rules) -> Subject:
    """Return the audit subject for levels, with their name and elevation attributes."""
    attributes = (rules.level_name_attribute, rules.level_elevation_attribute)
    return Subject(attributes, marker=rules.level_marker)


def _parse_millimetres(length: Column, mm_per_unit: float) -> Column:
    """Parse a length with a decimal point or comma into whole millimetres, or null if invalid."""
    parsed_length = parse_decimal(
        F.replace(length, F.lit(","), F.lit(".")), below=_MAX_LENGTH_EXCLUSIVE
    )
    return round_to_integer(parsed_length * mm_per_unit)


def _elevation_columns() -> dict[str, Column]:
    elevation = _parse_millimetres(F.col("value"), _MM_PER_FOOT)
    return {
        "elevation_mm": elevation,
        "malformed": F.col("value").isNotNull() & elevation.isNull(),
    }


def get_model_levels(evidence_df: DataFrame, rules: Rules) -> DataFrame:
    """Return each level's name and ``elevation_mm``, marking non-numeric elevations ``malformed``."""
    columns_by_attribute = {
        rules.level_name_attribute: {"level_name": F.col("value")},
        rules.level_elevation_attribute: _elevation_columns(),
    }
    levels_df = with_attributes(
        marked(evidence_df, rules.level_marker), evidence_df, columns_by_attribute
    )
    return levels_df.fillna(False, "malformed").select(
        *FILE_KEY, "element_id", "level_name", "elevation_mm", "malformed", COPIES
    )


def get_unpaired_levels(evidence_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the names (``is_name``) and elevations of `get_model_levels` without cross joining them.

    ``copies`` is the number of levels a row contributes to. For a name, ``pairings`` is the number
    of levels it forms with each of its element's elevation values, and ``raised`` counts the
    non-null, nonzero values. An elevation row represents ``values`` source values, and the same
    elevation written in different ways yields several rows. Unless the element is ``uneven``, all
    its non-null, nonzero elevations equal ``lowest_mm``.
    """
    is_marker = F.col("value") == rules.level_marker
    is_name = F.col("parameter_name") == rules.level_name_attribute
    is_elevation = F.col("parameter_name") == rules.level_elevation_attribute
    parsed_df = evidence_df.filter(is_marker | is_name | is_elevation).withColumns(
        _elevation_columns()
    )
    count_conditions = {
        "markers": is_marker,
        "names": is_name,
        "elevations": is_elevation,
        "raised": is_elevation & (F.col("elevation_mm") != 0),
    }
    group_key = [*ELEMENT_KEY, *SECTION_KEY]
    nonzero_mm = F.when(count_conditions["raised"], F.col("elevation_mm"))
    elements_df = (
        parsed_df.groupBy(*group_key)
        .agg(
            *(
                F.sum(copies_if(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(nonzero_mm).alias("lowest_mm"),
            (F.min(nonzero_mm) < F.max(nonzero_mm)).eqNullSafe(True).alias("uneven"),
        )
        .filter("markers > 0")
        .withColumn("is_name", F.explode(F.lit([True, False])))
    )
    right_columns = [
        *(f"{name} as of_{name}" for name in group_key),
        f"{COPIES} as values",
    ]
    names_df = parsed_df.filter(is_name).selectExpr(
        *right_columns, "false as is_height", "value as level_name"
    )
    elevations_df = parsed_df.filter(is_elevation).selectExpr(
        *right_columns, "true as is_height", *_elevation_columns()
    )
    # Match the row type with an inequality to keep it out of the join key, which avoids
    # reshuffling the aggregated elements.
    join_condition = all_of(
        F.expr(f"{name} = of_{name}") for name in group_key
    ) & F.expr("is_name != is_height")
    marker_count = F.col("markers")
    value_count = F.coalesce("values", F.lit(1))
    fanout = F.expr("greatest(if(is_name, elevations, names), 1)")
    return (
        elements_df.join(
            hint_shuffle_join(union_by_name([names_df, elevations_df])),
            join_condition,
            "left",
        )
        .filter("is_name or is_height")
        .select(
            *FILE_KEY,
            "element_id",
            "is_name",
            "level_name",
            "raised",
            "lowest_mm",
            "uneven",
            *_elevation_columns(),
            "values",
            F.when(F.col("is_name"), product(marker_count, value_count)).alias(
                "pairings"
            ),
            product(marker_count, value_count, fanout).alias(COPIES),
        )
    )


def flag_unknown_names(levels_df: DataFrame, rules: Rules) -> DataFrame:
    """Flag levels whose name is null or not found in any of the project's datum files."""
    return _flag_unmatched_levels(levels_df, levels_df.filter(is_datum(rules)))


def _flag_unmatched_levels(
    levels_df: DataFrame, datum_levels_df: DataFrame
) -> DataFrame:
    join_key = [*PROJECT_KEY, "level_name"]
    known_names_df = datum_levels_df.select(*join_key).distinct()
    return skew_safe_join(
        levels_df, known_names_df.withColumn("flagged", F.lit(False)), join_key
    ).fillna(True, "flagged")


def has_height_in_name(rules: Rules) -> Column:
    """Return whether a level passed the name check and its name starts with a height prefix.

    Such names have the form ``<code>_+3.300_...``; see ``Rules.level_height_prefixes``.
    """
    return ~F.col("flagged") & _has_height_prefix(rules)


def _has_height_prefix(rules: Rules) -> Column:
    return starts_with_any(F.col("level_name"), rules.level_height_prefixes)


def _parse_name_height_mm() -> Column:
    height_token = F.substring_index(F.substring_index("level_name", "_", 2), "_", -1)
    return _parse_millimetres(height_token, _MM_PER_METRE)


def with_height_verdicts(checked_levels_df: DataFrame, rules: Rules) -> DataFrame:
    """Add the height parsed from the level name (``named_mm``), if any, and its ``verdict``.

    ``missing_point`` means that the name gives millimetres where metres are expected. Levels with
    a zero or null elevation pass the comparison.
    """
    expected_mm = F.col("named_mm")
    actual_mm = F.col("elevation_mm")
    verdict = (
        F.when(expected_mm.isNull(), "unreadable")
        .when(actual_mm == 0, None)
        .when(
            expected_mm == F.try_multiply(actual_mm, F.lit(_MM_PER_METRE)),
            "missing_point",
        )
        .when(actual_mm > expected_mm, "above_name")
        .when(actual_mm < expected_mm, "below_name")
    )
    has_height = has_height_in_name(rules)
    return checked_levels_df.withColumn(
        "named_mm", F.when(has_height, _parse_name_height_mm())
    ).withColumn("verdict", F.when(has_height, verdict))


def duplicate_groups(
    levels_df: DataFrame, files_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return elevations shared by multiple levels in a non-datum file, each with a ``message``."""
    message = F.format_string(
        rules.duplicate_level_message,
        F.coalesce("file_name", F.lit("")),
        "elevation_mm",
    )
    return (
        levels_df.filter(~is_datum(rules) & F.col("elevation_mm").isNotNull())
        .groupBy(*SNAPSHOT_FILE_KEY, "elevation_mm")
        .agg(F.sum(COPIES).alias("level_count"))
        .filter(F.col("level_count") > 1)
        .join(files_df, SNAPSHOT_FILE_KEY)
        .withColumn("level_count", as_bigint(F.col("level_count")))
        .select(*FILE_KEY, "elevation_mm", "level_count", message.alias("message"))
    )


def find_duplicate_levels(
    levels_df: DataFrame, duplicate_groups_df: DataFrame
) -> DataFrame:
    """Return the levels that belong to one of the `duplicate_groups`."""
    return levels_df.join(duplicate_groups_df, [*FILE_KEY, "elevation_mm"])


def validate_level_names(
    names_df: DataFrame, elevations_df: DataFrame, rules: Rules
) -> DataFrame:
    """Validate the level names from `get_unpaired_levels`.

    Applies the same checks as `flag_unknown_names` and `with_height_verdicts`. ``flagged`` and
    ``unreadable`` apply to all of a name's levels. ``wrong_rows`` counts those whose elevation is
    non-null, nonzero and different from the height in the name. Only ``uneven`` elements need a
    join to the elevations to compute it.
    """
    expected_mm = F.col("named_mm")
    join_key = [*SNAPSHOT_ELEMENT_KEY, "named_mm"]
    match_counts_df = (
        elevations_df.filter("uneven and elevation_mm != 0")
        .withColumnRenamed("elevation_mm", "named_mm")
        .groupBy(*join_key)
        .agg(F.sum("values").alias("agreeing"))
    )
    parsed_df = names_df.withColumn(
        "named_mm", F.when(_has_height_prefix(rules), _parse_name_height_mm())
    )
    uniform_match_count = F.when(expected_mm == F.col("lowest_mm"), F.col("raised"))
    uniform_df = parsed_df.filter("not uneven").withColumn(
        "agreeing", uniform_match_count
    )
    compared_df = union_by_name(
        [
            uniform_df,
            skew_safe_join(
                parsed_df.filter("uneven"), hint_shuffle_join(match_counts_df), join_key
            ),
        ]
    )
    mismatch_count = F.when(expected_mm.isNull(), 0).otherwise(
        F.expr("raised - coalesce(agreeing, 0)")
    )
    return (
        _flag_unmatched_levels(compared_df, names_df.filter(is_datum(rules)))
        .withColumn("unreadable", has_height_in_name(rules) & expected_mm.isNull())
        .withColumn("named_mm", F.when(~F.col("flagged"), expected_mm))
        .withColumn("wrong_rows", product(as_bigint(F.col("pairings")), mismatch_count))
    )


def counts(
    validated_names_df: DataFrame, duplicate_groups_df: DataFrame
) -> list[DataFrame]:
    """Return counts of unknown names, mismatched elevations and duplicate elevations.

    ``validated_names_df`` comes from `validate_level_names`. Duplicate groups are deduplicated by
    message, so two exports with the same file name count once.
    """
    unknown_count = copies_if(F.col("flagged"))
    mismatch_count = F.col("wrong_rows")
    return [
        validated_names_df.select(
            *SECTION_KEY,
            unknown_count.alias("unknown_names"),
            mismatch_count.alias("wrong_elevations"),
            (unknown_count + mismatch_count).alias("errors_levels"),
        ),
        duplicate_groups_df.select(*SECTION_KEY, "message")
        .distinct()
        .select(
            *SECTION_KEY,
            F.lit(1).alias("duplicate_groups"),
            F.lit(1).alias("errors_levels"),
        ),
    ]


def problems(validated_names_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return findings for unknown, duplicate and misnamed levels, with the name as the subject."""
    duplicate_keys_df = (
        duplicates_df.select(*SNAPSHOT_ELEMENT_KEY)
        .distinct()
        .withColumn("shared", F.lit(True))
    )
    conditions = {
        "level_name": "flagged",
        "level_duplicate": "shared",
        "level_elevation": "unreadable or wrong_rows > 0",
    }
    problem_expr = F.explode(
        F.array(
            *(
                F.when(F.expr(condition), problem)
                for problem, condition in conditions.items()
            )
        )
    )
    joined_df = skew_safe_join(
        validated_names_df, hint_shuffle_join(duplicate_keys_df), SNAPSHOT_ELEMENT_KEY
    )
    return to_findings(problem_expr, joined_df, "level_name").dropna(subset="problem")
