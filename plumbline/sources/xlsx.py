"""Parser for .xlsx cell text, the only workbook ingestion step Spark doesn't support natively."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, ParseError

import pyarrow as pa

UNREADABLE_SHEET_NO = 0
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ParseError,
    LookupError,
    ValueError,
)
_ROWS_PER_BATCH = 10_000
_ROW_SCHEMA = pa.schema(
    [
        ("workbook", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")

Cells = list[str | None]


def unpack(
    files: Iterator[pa.RecordBatch], skip_damaged: bool
) -> Iterator[pa.RecordBatch]:
    """Parse (workbook, content) batches into batches of sheet rows, never emitting partial workbooks.

    A skipped workbook yields one sentinel row with sheet number `UNREADABLE_SHEET_NO` for reporting.
    """
    for batch in files:
        for name, content in zip(
            batch["workbook"].to_pylist(), batch["content"], strict=True
        ):
            try:
                yield from _to_record_batches(
                    _iter_workbook_rows(name, content.as_py())
                )
            except _CORRUPT_FILE_ERRORS as error:
                if not skip_damaged:
                    raise ValueError(
                        f"{name} is not a readable .xlsx workbook: {error}"
                    ) from error
                yield from _to_record_batches([(name, UNREADABLE_SHEET_NO, "", 1, [])])


def _to_record_batches(rows: Iterable[tuple]) -> list[pa.RecordBatch]:
    column_chunks = (
        list(zip(*chunk, strict=True)) for chunk in batched(rows, _ROWS_PER_BATCH)
    )
    return [pa.record_batch(chunk, schema=_ROW_SCHEMA) for chunk in column_chunks]


def _iter_workbook_rows(
    workbook: str, content: bytes
) -> Iterator[tuple[str, int, str, int, Cells]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared_strings = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared_strings = [
                _extract_text(item)
                for item in _elements(archive, "xl/sharedStrings.xml", "si")
            ]
        for sheet_no, (sheet_name, member) in enumerate(_iter_sheets(archive), start=1):
            for row_no, cells in _iter_sheet_rows(archive, member, shared_strings):
                yield workbook, sheet_no, sheet_name, row_no, cells


def _iter_sheets(archive: zipfile.ZipFile) -> Iterator[tuple[str, str]]:
    """Yield each sheet's name and archive member path in tab order."""
    members = {
        relationship.get("Id"): posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        )[1:]
        for relationship in _elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        )
    }
    for sheet in _elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        yield attributes["name"], members[attributes["id"]]


def _iter_sheet_rows(
    archive: zipfile.ZipFile, member: str, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    """Yield a sheet's stored rows. An empty sheet yields one empty row so it can be reported."""
    row_no = 0
    for row in _elements(archive, member, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells: Cells = []
        for cell in row.findall(_qualify_tag(row, "c")):
            cells += [None] * (_parse_column_number(cell.get("r", "")) - 1 - len(cells))
            cells.append(_get_cell_text(cell, shared_strings) or None)
        yield row_no, cells
    if row_no == 0:
        yield 1, []


def _elements(archive: zipfile.ZipFile, member: str, tag: str) -> Iterator[Element]:
    """Stream elements matching ``tag`` from an XML archive member, clearing each after use."""
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _qualify_tag(element: Element, name: str) -> str:
    """Qualify a tag name with the element's namespace, which varies between OOXML editions."""
    return element.tag[: element.tag.rfind("}") + 1] + name


def _get_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell))
    raw_value = cell.findtext(_qualify_tag(cell, "v"))
    return (
        shared_strings[int(raw_value)] if raw_value and cell_type == "s" else raw_value
    )


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, skipping phonetic guides and decoding ``_x000D_``-style escapes."""
    text_tag = _qualify_tag(item, "t")
    runs = item.findall(_qualify_tag(item, "r"))
    text = "".join([run.findtext(text_tag, "") for run in (item, *runs)])
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
