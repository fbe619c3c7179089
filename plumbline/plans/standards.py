"""Import manually maintained workbooks and report validation errors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline import schemas
from plumbline.runtime import storage
from plumbline.runtime.scratch import materialize
from plumbline.sinks.published import PublishedTable
from plumbline.sources.workbooks import (
    CATALOG,
    ERROR_OUTCOMES,
    WorkbookLayout,
    read_workbooks,
    build_sheet_report,
    workbook_catalog,
)

log = logging.getLogger(__name__)


def import_workbooks(
    spark: SparkSession, folder: str, layout: WorkbookLayout, errors_location: str
) -> DataFrame:
    """Parse a folder of workbooks once, report validation errors, and return the rows.

    Missing sheets, missing headers and corrupt workbooks are written to ``errors_location`` and
    do not fail the import. Pass the rows to the layout's function in `sources.workbooks`.
    """
    workbook_rows = materialize(
        read_workbooks(spark, folder, layout, skip_damaged=True), "workbook-rows"
    )
    error_table = PublishedTable(spark, errors_location)
    error_table.replace(
        build_sheet_report(workbook_rows, layout).filter(
            F.col("outcome").isin(*ERROR_OUTCOMES)
        )
    )
    if any(error_table.manifest().parts.values()):
        log.warning("Workbooks in %s have problems; see %s", folder, errors_location)
    return workbook_rows


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a family catalog from a workbook, a folder of workbooks or a Parquet table."""
    if any(name.endswith(".xlsx") for name in storage.list_names(spark, path)):
        return workbook_catalog(read_workbooks(spark, path, CATALOG))
    return schemas.conform_to_schema(spark.read.parquet(path), "family_catalog")
