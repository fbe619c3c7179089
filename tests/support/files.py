"""Helpers for writing test workbooks in XLSX format."""

from __future__ import annotations

import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def make_text_row(row_number: int, *cells: str) -> str:
    """Build the XML for a worksheet row of inline string cells."""
    cells_xml = "".join(
        f'<c t="inlineStr"><is><t>{escape(cell)}</t></is></c>' for cell in cells
    )
    return f'<row r="{row_number}">{cells_xml}</row>'


def write_workbook(
    path: Path, sheets: dict[str, str], shared_strings: str = ""
) -> None:
    """Write a workbook from row XML, numbering sheets in reverse to simulate reordered tabs."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1), strict=True))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for name, n in sheet_ids.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Target="{"/xl/" if n % 2 else ""}worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    with zipfile.ZipFile(path, "w") as archive:
        workbook_xml = f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>"
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>"
            )
        for name, rows_xml in sheets.items():
            worksheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/sheet{sheet_ids[name]}.xml", worksheet_xml)
