"""Readers for manually maintained tables stored in folders of Excel workbooks.

`read_workbooks` parses the files in parallel into one array of cells per sheet row. Header lookup,
type casting, deduplication and error reporting are DataFrame transformations on those rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import schemas
from plumbline.functions.numbers import parse_integer
from plumbline.sources import xlsx

# Pickle the parser by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ERROR_OUTCOMES = ("missing_sheet", "missing_header", "unreadable")
_VOLUME_SUFFIX_PATTERN = r"\.part\d+(?=\.xlsx\z)"
_SHEET_KEY = ["workbook", "sheet_no"]
_HEADER_ROW_NO = 1


@dataclass(frozen=True)
class WorkbookLayout:
    """A table's folder, column headers and sheet names (the first sheet by default)."""

    folder: str
    headers: Mapping[str, str]
    sheets: tuple[str, ...] = ()

    def holds_table(self) -> Column:
        """Return a predicate matching workbook rows on the table's sheets."""
        on_sheet = (
            F.col("sheet_name").isin(*self.sheets)
            if self.sheets
            else F.col("sheet_no") == 1
        )
        return (F.col("folder") == self.folder) & on_sheet


# Sheet names and column headers exactly as they appear in the source workbooks.
SYSTEM_FAMILIES = WorkbookLayout(
    "system",
    {
        "type_name": "Типоразмер семейства",
        "family_name": "Семейство",
        "section": "Раздел",
    },
)
CATALOG = WorkbookLayout(
    "catalog",
    {
        "family_id": "Id семейства",
        "family_version_id": "Id версии",
        "family_name": "Имя семейства",
        "version_number": "Номер версии",
        "status": "Статус",
        "functional_type": "Функциональный Тип",
        "functional_subtype": "Функциональный Подтип",
    },
)
ASSIGNMENTS = WorkbookLayout(
    "assignments",
    {
        "project_name": "Название объекта",
        "short_name": "Краткое наименование",
        "phase": "Этап",
        "building": "Дом",
        "stage": "Стадия",
        "status": "Статус",
        "brand_version": "Версия бренд-листа",
        "housing_class": "Класс жилья",
        "region": "Регион",
        "requirements_version": "Версия EIR",
        "software_version": "Версия Revit",
        "responsible": "Ответственный",
        "lead_ar": "АР",
        "lead_kr": "КР",
        "lead_ov": "ОВ",
        "lead_vk": "ВК",
        "lead_eom": "ЭОМ",
        "lead_ss": "СС",
        "project_code": "Код проекта ПМ",
    },
    sheets=("Сводная таблица",),
)
SCOPE = WorkbookLayout(
    "scope",
    {"design_element": "Проектный элемент", "family_name": "Семейство"},
    sheets=tuple(
        f"{code}_Семейства" for code in ("АР", "ВК", "КР", "ИТП", "ОВ", "СС", "ЭОМ")
    ),
)
LAYOUTS = (SYSTEM_FAMILIES, CATALOG, ASSIGNMENTS, SCOPE)

# Placeholders for a missing family in the scope lists: two dashes and two forms of no-break space.
_NO_FAMILY_PLACEHOLDERS = ("–", "-", "/xa0", "\N{NO-BREAK SPACE}")


def read_workbooks(
    spark: SparkSession, path: str, layout: WorkbookLayout, skip_damaged: bool = False
) -> DataFrame:
    """Read an .xlsx file, or a folder of them, into a ``workbook_rows`` table.

    Cells are returned as raw text. Excel lock files (``~$*``) are skipped. A corrupt workbook raises
    an error; with ``skip_damaged``, it yields no data and is reported by `build_sheet_report`.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "[!~]*.xlsx")
        .load(path)
    )
    parsed_df = files_df.select(
        F.substring_index("path", "/", -1).alias("workbook"), "content"
    ).mapInArrow(
        partial(xlsx.unpack, skip_damaged=skip_damaged),
        "workbook string, sheet_no int, sheet_name string, row_no int, cells array<string>",
    )
    return schemas.conform_to_schema(
        parsed_df.withColumn("folder", F.lit(layout.folder)), "workbook_rows"
    )


def _is_data_row() -> Column:
    return (F.col("row_no") > _HEADER_ROW_NO) & (F.concat_ws("", "cells") != "")


def extract_sheet_table(workbook_rows: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Extract a layout's non-empty data rows as ``sheet_name`` plus one string column per header.

    Column order is resolved per sheet, using the leftmost of any duplicate headers. Empty cells are
    null. A sheet with a missing header yields no rows and is reported by `build_sheet_report`.
    """
    table_df = workbook_rows.filter(layout.holds_table())
    positions = F.array(
        *(F.array_position("cells", header) for header in layout.headers.values())
    )
    positions_df = (
        table_df.filter(F.col("row_no") == _HEADER_ROW_NO)
        .select(*_SHEET_KEY, positions.cast("array<int>").alias("positions"))
        .filter(F.array_min("positions") > 0)
    )
    data_df = table_df.filter(_is_data_row())
    return data_df.join(positions_df, _SHEET_KEY).select(
        "sheet_name",
        *(
            F.nullif(
                F.try_element_at("cells", F.col("positions")[index]), F.lit("")
            ).alias(name)
            for index, name in enumerate(layout.headers)
        ),
    )


def build_sheet_report(workbook_rows: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Report the ``outcome`` and ``data_rows`` count of every actual or expected sheet.

    The ``outcome`` is ``read``, ``ignored`` or one of `ERROR_OUTCOMES`. A large workbook may be split
    into files like ``list.part2.xlsx`` with the same sheets, which are reported under ``list.xlsx``.
    """
    required_headers = F.lit(list(layout.headers.values()))
    headers = F.max(F.when(F.col("row_no") == _HEADER_ROW_NO, F.col("cells")))
    missing_headers = F.array_join(
        F.coalesce(F.array_except(required_headers, headers), required_headers), ", "
    )
    outcome = (
        F.when(F.col("sheet_no") == xlsx.UNREADABLE_SHEET_NO, "unreadable")
        .when(~layout.holds_table(), "ignored")
        .when(missing_headers != "", "missing_header")
        .otherwise("read")
    )
    sheets_df = (
        workbook_rows.filter(F.col("folder") == layout.folder)
        .groupBy("folder", *_SHEET_KEY, "sheet_name")
        .agg(
            outcome.alias("outcome"),
            F.when(outcome == "missing_header", missing_headers).alias(
                "missing_headers"
            ),
            F.count_if(_is_data_row()).alias("data_rows"),
        )
        .withColumn(
            "workbook", F.regexp_replace("workbook", _VOLUME_SUFFIX_PATTERN, "")
        )
        .groupBy("folder", *_SHEET_KEY, "sheet_name", "outcome", "missing_headers")
        .agg(F.sum("data_rows").alias("data_rows"))
        .drop("sheet_no")
    )
    if not layout.sheets:
        return sheets_df
    present_sheets = F.collect_set(
        F.when(F.col("outcome") != "ignored", F.col("sheet_name"))
    )
    missing_sheets_df = (
        sheets_df.filter(F.col("outcome") != "unreadable")
        .groupBy("folder", "workbook")
        .agg(F.array_except(F.lit(list(layout.sheets)), present_sheets).alias("absent"))
        .selectExpr(
            "folder", "workbook", "explode(absent)", "'missing_sheet'", "null", "0"
        )
    )
    return sheets_df.union(missing_sheets_df)


def system_families(workbook_rows: DataFrame) -> DataFrame:
    """Return the distinct built-in families with their type and section."""
    return (
        extract_sheet_table(workbook_rows, SYSTEM_FAMILIES)
        .drop("sheet_name")
        .distinct()
    )


def workbook_catalog(workbook_rows: DataFrame) -> DataFrame:
    """Return the distinct rows of the catalogue workbook exports. Invalid integers become null."""
    integer_columns = {
        name: parse_integer(F.col(name), data_type)
        for name, data_type in schemas.COLUMNS["family_catalog"].items()
        if data_type != "string"
    }
    return (
        extract_sheet_table(workbook_rows, CATALOG)
        .drop("sheet_name")
        .withColumns(integer_columns)
        .distinct()
    )


def project_assignments(workbook_rows: DataFrame) -> DataFrame:
    """Return the distinct project descriptions and assignees as string columns."""
    return extract_sheet_table(workbook_rows, ASSIGNMENTS).drop("sheet_name").distinct()


def section_family_lists(workbook_rows: DataFrame) -> DataFrame:
    """Return the families each section should model, dropping placeholders but not duplicates."""
    return (
        extract_sheet_table(workbook_rows, SCOPE)
        .filter(~F.col("family_name").isin(*_NO_FAMILY_PLACEHOLDERS))
        .select(
            "design_element",
            "family_name",
            F.substring_index("sheet_name", "_", 1).alias("section"),
        )
    )
