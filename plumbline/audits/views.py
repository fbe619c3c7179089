"""Check that every file has exactly one export view and that the view is not cropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.audits.findings import to_findings
from plumbline.functions.counts import as_bigint, product
from plumbline.functions.text import any_of, contains_ignore_case
from plumbline.keys import FILE_KEY, SECTION_KEY
from plumbline.operators.evidence import Subject, with_attributes
from plumbline.operators.joins import COPIES, copies_if, skew_safe_join, union_by_name
from plumbline.operators.values import FLAG_SET
from plumbline.rules import Rules

VERDICTS = ("missing", "cropped", "duplicate")


def subject(rules: Rules) -> Subject:
    """Return the audit subject: the view name and crop flag attributes."""
    return Subject((rules.view_name_attribute, rules.view_crop_attribute))


def has_keyword(rules: Rules, *text_columns: str) -> Column:
    """Return whether any given column (default: ``value``) contains the export view keyword."""
    columns = map(F.col, text_columns or ["value"])
    return any_of(
        contains_ignore_case(column, rules.export_view_keyword) for column in columns
    )


def export_views(evidence: DataFrame, rules: Rules) -> DataFrame:
    """Return each export view's ``view_name``, with one row per ``crop_flag``."""
    is_view_name = F.col("parameter_name") == rules.view_name_attribute
    views = evidence.filter(is_view_name & has_keyword(rules)).select(
        *FILE_KEY, "element_id", F.col("value").alias("view_name"), COPIES
    )
    attribute_columns = {rules.view_crop_attribute: {"crop_flag": F.col("value")}}
    return with_attributes(views, evidence, attribute_columns)


def value_counts(rules: Rules) -> dict[str, Column]:
    """Return the additive, parameter-independent counts that the audit needs from ``value``."""
    return {
        COPIES: F.col(COPIES),
        "with_keyword": copies_if(has_keyword(rules)),
        "switched_on": copies_if(F.col("value") == FLAG_SET),
    }


def count_export_views(named_counts: DataFrame, rules: Rules) -> DataFrame:
    """Count the `export_views` rows per export view and flag whether any is ``cropped``."""

    def sum_for_attribute(count_column: str, attribute: str) -> Column:
        return F.sum(
            F.when(F.col("parameter_name") == attribute, F.col(count_column)).otherwise(
                0
            )
        )

    name_count = sum_for_attribute("with_keyword", rules.view_name_attribute)
    flag_count = sum_for_attribute(COPIES, rules.view_crop_attribute)
    return (
        named_counts.filter(F.col("parameter_name").isin(*subject(rules).attributes))
        .groupBy(*FILE_KEY, "element_id")
        .agg(
            product(name_count, F.greatest(flag_count, F.lit(1))).alias(COPIES),
            (sum_for_attribute("switched_on", rules.view_crop_attribute) > 0).alias(
                "cropped"
            ),
        )
        .filter(F.col(COPIES) > 0)
    )


def compute_file_verdicts(view_counts: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per file with its ``view_rows`` count and ``verdict`` (null if it passes)."""
    view_rows = F.coalesce(F.sum(COPIES), F.lit(0))
    verdict = (
        F.when(view_rows > 1, "duplicate")
        .when(view_rows == 0, "missing")
        .when(F.bool_or("cropped"), "cropped")
    )
    return (
        union_by_name([files.select(*FILE_KEY), view_counts])
        .groupBy(*FILE_KEY)
        .agg(as_bigint(view_rows).alias("view_rows"), verdict.alias("verdict"))
    )


def findings(views: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join export views to their file's verdict, adding a placeholder row for files with none."""
    files_without_view = verdicts.filter(F.col("view_rows") == 0).withColumn(
        COPIES, F.lit(1)
    )
    return union_by_name(
        [skew_safe_join(views, verdicts, FILE_KEY, "inner"), files_without_view]
    )


def counts(verdicts: DataFrame) -> list[DataFrame]:
    """Count files that fail the export view check, by verdict."""
    return [
        verdicts.filter(F.col("verdict").isNotNull()).select(
            *SECTION_KEY,
            *(
                (F.col("verdict") == v).cast("int").alias(f"{v}_view_files")
                for v in VERDICTS
            ),
            F.lit(1).alias("errors_navisworks"),
        )
    ]


def problems(checked_views: DataFrame) -> DataFrame:
    """Return findings for missing, cropped and duplicate export views, by verdict."""
    return to_findings(
        "view", checked_views.filter(F.col("verdict").isNotNull()), "verdict"
    )
