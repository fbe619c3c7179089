"""Test the table, registry and workbook readers, as well as staging and integrity checks."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException

from plumbline import FolderSource, Inputs, SchemaError, schemas
from plumbline.plans import extract, integrity
from plumbline.plans.standards import import_workbooks
from plumbline.sinks.published import PublishedTable
from plumbline.sources import registry, workbooks
from tests.support.compare import (
    assert_rows_equal,
    assert_table_equal,
    run_reference_sql,
    collect_rows,
)
from tests.support.files import make_text_row, write_workbook

KIND, FAMILY, SECTION = workbooks.SYSTEM_FAMILIES.headers.values()
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def test_schema_error_lists_all_mismatches(spark):
    df = spark.sql("SELECT 1.5D AS project_id, 'x' AS project_name")
    expected_errors = "project_id is double, expected bigint; column status is missing"
    with pytest.raises(SchemaError, match=f"Table projects: column {expected_errors}"):
        schemas.conform_to_schema(df, "projects")


def test_conform_to_schema_normalizes_case_order_and_type_width(spark):
    df = spark.sql(
        "SELECT 'on' AS STATUS, 0 AS extra, 7 AS Project_Id, 'x' AS project_name"
    )
    conformed_df = schemas.conform_to_schema(df, "projects")
    assert conformed_df.dtypes == list(schemas.COLUMNS["projects"].items())
    assert_rows_equal(conformed_df, [(7, "x", "on")])


@pytest.mark.parametrize("file_format", ["orc", "csv"])
def test_tables_round_trip_through_other_file_formats(
    spark, unruly_folder, tmp_path, file_format
):
    source = FolderSource(spark, str(tmp_path), file_format)
    for table in ("model_files", "instance_values"):
        original_df = FolderSource(spark, unruly_folder).read(table)
        original_df.write.format(file_format).options(**LOSSLESS_CSV_OPTIONS).save(
            source.path(table)
        )
        assert_rows_equal(source.read(table), collect_rows(original_df))


@pytest.mark.parametrize("way", ["read", "stream"])
def test_csv_with_missing_column_raises_on_open(spark, tmp_path, way):
    (tmp_path / "projects.csv").write_text("status,project_id\nactive,1\n")
    with pytest.raises(SchemaError, match="project_name is missing"):
        getattr(FolderSource(spark, str(tmp_path), "csv"), way)("projects")


@pytest.mark.parametrize(
    ("name", "reader", "table"),
    [
        ("parameter_registry", registry.registered_parameters, "registry_lines"),
        ("system_families", workbooks.system_families, "workbook_rows"),
        ("workbook_catalog", workbooks.workbook_catalog, "workbook_rows"),
        ("project_assignments", workbooks.project_assignments, "workbook_rows"),
        ("section_family_lists", workbooks.section_family_lists, "workbook_rows"),
    ],
)
def test_standards_read_from_tables_match_reference(
    spark, sample_folder, unruly_folder, name, reader, table
):
    for folder in (sample_folder, unruly_folder):
        assert_table_equal(
            reader(FolderSource(spark, folder).read(table)),
            run_reference_sql(name, folder),
        )


@pytest.mark.parametrize("ending", ["\r\n", "\n"])
def test_registry_file_is_parsed_line_by_line(spark, tmp_path, ending):
    lines = [
        "\ufeff# A comment",
        "*PARAM\tGUID\tNAME",
        "GROUP\t1\tSizes",
        "",
        ' \u00a0PARAM\tg-1\t"Марка\tTEXT\t\t',
        "PARAM\tg-1\t Код 😀 \tTEXT",
        "PARAM\t\tNo guid",
        "PARAM\tg-2\t",
        "param\tg-3\tLower case",
        # In UTF-16LE, the bytes at the boundary of these two characters match a line feed.
        "PARAM\tg-4\tਅЀ",
    ]
    path = tmp_path / "registry.txt"
    path.write_bytes(ending.join(lines).encode("utf-16-le"))
    assert_rows_equal(
        registry.read_registry(spark, str(path)),
        [
            ("g-1", '"Марка'),
            ("g-1", " Код 😀 "),
            ("", "No guid"),
            ("g-2", None),
            ("g-4", "ਅЀ"),
        ],
    )


def test_registry_file_can_be_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "333")
    entries = [(f"g-{i}", f"Имя {i}") for i in range(100)]
    path = tmp_path / "registry.txt"
    path.write_bytes(
        "".join(f"PARAM\t{guid}\t{name}\r\n" for guid, name in entries).encode(
            "utf-16-le"
        )
    )
    assert_rows_equal(registry.read_registry(session, str(path)), entries)


def test_cells_are_decoded_regardless_of_storage_type(spark, tmp_path):
    shared_strings = (
        "<si><t>Стена</t><rPh><t>phonetic guide</t></rPh></si>"
        '<si><r><t xml:space="preserve">rich </t></r><r><t>text_x000D__x005F_x0041_</t></r></si>'
    )
    cells = (
        '<c r="B3" t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c><c r="D3" s="1"/>'
        '<c r="E3" t="str"><f>A1</f><v>result</v></c><c r="AA3"><v>42</v></c>'
    )
    sheets = {"Лист": f'<row r="3">{cells}</row>', "Empty": ""}
    write_workbook(tmp_path / "a b.xlsx", sheets, shared_strings)
    (tmp_path / "~$a b.xlsx").write_text("lock file of an open workbook")
    (tmp_path / "notes.txt").write_text("not a workbook")
    expected_cells = [
        None,
        "Стена",
        "rich text\r_x0041_",
        None,
        "result",
        *[None] * 21,
        "42",
    ]
    assert sorted(
        collect_rows(workbooks.read_workbooks(spark, str(tmp_path), workbooks.SCOPE))
    ) == [
        ("a b.xlsx", "scope", 1, "Лист", 3, expected_cells),
        ("a b.xlsx", "scope", 2, "Empty", 1, []),
    ]


def test_corrupt_workbook_error_includes_file_name(spark, tmp_path):
    (tmp_path / "torn.xlsx").write_text("made up for the test: no archive at all")
    with pytest.raises(PythonException, match="torn.xlsx is not a readable"):
        workbooks.read_workbooks(spark, str(tmp_path), workbooks.SCOPE).collect()


def test_import_reports_corrupt_workbook_and_reads_valid_ones(spark, tmp_path):
    valid_sheet = make_text_row(1, KIND, FAMILY, SECTION) + make_text_row(
        2, "Basic", "Wall", "АР"
    )
    write_workbook(tmp_path / "sound.xlsx", {"List": valid_sheet})
    # Synthetic test data: a sheet whose XML is truncated after a valid row.
    write_workbook(
        tmp_path / "torn.xlsx", {"List": valid_sheet.replace("Wall", "Roof") + "<row"}
    )
    report_path = str(tmp_path.with_name(f"{tmp_path.name}-report"))
    df = import_workbooks(spark, str(tmp_path), workbooks.SYSTEM_FAMILIES, report_path)
    assert_rows_equal(workbooks.system_families(df), [("Basic", "Wall", "АР")])
    report_df = PublishedTable(spark, report_path).read()
    assert_rows_equal(
        report_df.select("workbook", "outcome"), [("torn.xlsx", "unreadable")]
    )


def test_columns_are_found_by_header_and_missing_headers_reported(spark, tmp_path):
    standard_sheet = make_text_row(1, KIND, FAMILY, SECTION) + make_text_row(
        2, "Basic", "Wall", "АР"
    )
    reordered_sheet = (
        make_text_row(1, "Note", SECTION, FAMILY, FAMILY, KIND)
        + make_text_row(2, "", "АР", "Wall", "ignored", "Basic")
        + make_text_row(4, "", "", "Roof ")
        + make_text_row(5, "", "")
    )
    write_workbook(
        tmp_path / "a.xlsx",
        {"List": standard_sheet, "Drafts": standard_sheet.replace("Wall", "Draft")},
    )
    write_workbook(tmp_path / "b.xlsx", {"List": reordered_sheet})
    write_workbook(
        tmp_path / "c.xlsx",
        {"Old": make_text_row(1, KIND, FAMILY) + make_text_row(2, "x", "y")},
    )
    report_path = str(tmp_path.with_name(f"{tmp_path.name}-report"))
    df = import_workbooks(spark, str(tmp_path), workbooks.SYSTEM_FAMILIES, report_path)
    assert_rows_equal(
        workbooks.system_families(df), [("Basic", "Wall", "АР"), (None, "Roof ", None)]
    )
    assert_rows_equal(
        PublishedTable(spark, report_path).read(),
        [("system", "c.xlsx", "Old", "missing_header", SECTION, 1)],
    )


def test_missing_sheet_is_reported(spark, tmp_path):
    write_workbook(tmp_path / "people.xlsx", {"Памятка": ""})
    df = workbooks.read_workbooks(spark, str(tmp_path), workbooks.ASSIGNMENTS)
    assert_rows_equal(
        workbooks.build_sheet_report(df, workbooks.ASSIGNMENTS).select(
            "sheet_name", "outcome"
        ),
        [("Памятка", "ignored"), ("Сводная таблица", "missing_sheet")],
    )


def test_second_extract_overwrites_first(spark, traced_folder, tmp_path):
    inputs = Inputs.from_folder(spark, traced_folder)
    extract.extract(inputs, str(tmp_path))
    extract.extract(
        inputs.replace(projects=inputs.projects.filter("project_id = 4")), str(tmp_path)
    )
    staged = Inputs(extract.StagingArea(spark, str(tmp_path)))
    assert_rows_equal(staged.model_files.select("file_id"), [(40,)])
    assert_rows_equal(staged.type_values, [])


def test_failing_rows_are_stored_by_check(spark, traced_folder, tmp_path):
    inputs = Inputs.from_folder(spark, traced_folder)
    orphan_rows = [(77, 1, -1, None, None), (77, 1, 5, 1, None)]
    orphan_df = spark.createDataFrame(
        orphan_rows, schemas.get_schema_ddl("element_instances")
    )
    invalid_inputs = inputs.replace(
        element_instances=inputs.element_instances.union(orphan_df)
    )
    integrity.check_source(invalid_inputs, str(tmp_path))
    expected = {
        "element_file": orphan_rows,
        "element_key": orphan_rows,
        "element_category": orphan_rows[:1],
        "element_type": orphan_rows[1:],
        "type_key": [],
    }
    for check, rows in expected.items():
        assert_rows_equal(integrity.read_failures(spark, str(tmp_path), check), rows)
