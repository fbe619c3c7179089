"""Tests for the impact of catalogue changes on the manually verified baseline portfolio."""

from __future__ import annotations

from plumbline.queries.standards import catalog_change_impact
from plumbline.sinks.bucketed import BucketedTable
from plumbline.sources.workbooks import CATALOG
from tests.support.compare import assert_rows_equal
from tests.support.files import make_text_row, write_workbook
from tests.support.portfolios import (
    APPROVED,
    FORBIDDEN,
    BASELINE_SCORES,
    make_baseline_portfolio,
)

UNCHANGED_SCORES = [(*row[:2], row[-1], row[-1], 0, 0, 0, 0) for row in BASELINE_SCORES]


def test_identical_catalogs_produce_no_changes(spark, traced_folder, tmp_path):
    catalog_path = f"{traced_folder}/family_catalog.parquet"
    assert_rows_equal(
        catalog_change_impact(
            spark, traced_folder, catalog_path, catalog_path, str(tmp_path)
        ),
        UNCHANGED_SCORES,
    )
    assert_rows_equal(BucketedTable(spark, str(tmp_path), "project_id").read(), [])


def test_draft_workbook_impact_is_reported_per_file_and_reverses_when_swapped(
    spark, traced_folder, tmp_path
):
    p = make_baseline_portfolio()
    p.change("family_catalog", {"status": APPROVED}, family_name="Fan")
    p.change("family_catalog", {"status": FORBIDDEN}, family_name="Pump")
    versions = p.tables["family_catalog"]
    cells = [[str(row.get(name) or "") for name in CATALOG.headers] for row in versions]
    rows = (
        make_text_row(n, *row)
        for n, row in enumerate([CATALOG.headers.values(), *cells], start=1)
    )
    write_workbook(tmp_path / "draft.xlsx", {"Catalogue": "".join(rows)})
    released_path = f"{traced_folder}/family_catalog.parquet"
    draft_path = str(tmp_path)
    unaffected_rows = [row for row in UNCHANGED_SCORES if row[1] != "АР"]
    output_path = f"{tmp_path}-changes"

    impact_df = catalog_change_impact(
        spark, traced_folder, released_path, draft_path, output_path
    )
    assert_rows_equal(impact_df, [*unaffected_rows, (1, "АР", 0.2, 0.3, 2, 1, 0, 1)])
    assert_rows_equal(
        BucketedTable(spark, output_path, "project_id").read_one(1),
        [
            (1, "АР", "Fan_3_1", "forbidden", "approved", "gained", 11, "A_АР.rvt"),
            (1, "АР", "Pump_2_1", "archived", "forbidden", "none", 11, "A_АР.rvt"),
        ],
    )
    swapped_df = catalog_change_impact(spark, traced_folder, before=draft_path)
    assert_rows_equal(swapped_df, [*unaffected_rows, (1, "АР", 0.3, 0.2, 2, 0, 1, 1)])
