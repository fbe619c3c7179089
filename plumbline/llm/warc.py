"""Split WARC content, uncompressed or gzipped per record, into records and hash them."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.llm import batches

# Lookahead, in bytes, that is enough to detect whether a record starts at a given offset.
PROBE_BYTES = 1 << 17
_SIGNATURE = b"WARC/"
_HEADER = re.compile(rb"WARC/[^\r\n]++\r\n(?:(?:[ \t]|[^\r\n:]++:)[^\r\n]*+\r\n)*+\r\n")
_RECORD_START = re.compile(rb"WARC/\d\.\d+\r\n|\x1f\x8b\x08")
_FIELD = re.compile(
    rb"\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)
_BLANK_LINE = b"\r\n\r\n"
_MAX_LENGTH_DIGITS = 18
_INFLATE_CHUNK_BYTES = 1 << 13
EXTENT_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "position": pa.int64(),
        "content": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)

HeaderFields = dict[bytes, bytes]


def find_first_record_offset(content: bytes) -> int | None:
    """Return the offset of the first record in an arbitrary slice of a file, or None."""
    for marker in _RECORD_START.finditer(content):
        prefix = marker[0]
        remaining = memoryview(content)[marker.start() :]
        with suppress(zlib.error):
            prefix = zlib.decompressobj(wbits=31).decompress(remaining, len(_SIGNATURE))
        if prefix.startswith(_SIGNATURE):
            return marker.start()
    return None


def hashed_records(extents: DataFrame) -> DataFrame:
    """Return one row per WARC record, with its ``offset``, ``length`` and SHA-256 ``digest``.

    Bytes are hashed as stored, and each belongs to exactly one row: unparseable ranges become rows
    with a null ``record_id``. Null or empty content yields one zero-length row. A null position
    defaults to 0, and a null replica or archive name to an empty string. Empty input yields no rows.
    """

    def hash_partition(partition: batches.Batches) -> batches.Batches:
        for extent in (row for batch in partition for row in batch.to_pylist()):
            archive_key = (extent["replica"] or "", extent["archive"] or "")
            records = _hash_records(extent["content"] or b"", extent["position"] or 0)
            rows = [(*archive_key, *record) for record in records]
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_RECORD_SCHEMA)

    return batches.map_partitions(
        extents.select(EXTENT_SCHEMA.names),
        hash_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _hash_records(content: bytes, base_offset: int) -> Iterator[tuple]:
    for start, end, fields in _iter_segments(content):
        digest = hashlib.sha256(memoryview(content)[start:end]).hexdigest()
        header_values = (
            fields.get(name) for name in (b"warc-record-id", b"warc-target-uri")
        )
        header_values = (
            value and value.decode(errors="replace") for value in header_values
        )
        yield base_offset + start, end - start, digest, *header_values


def _iter_segments(content: bytes) -> Iterator[tuple[int, int, HeaderFields]]:
    """Yield records and the corrupt ranges between them, resuming at the next valid record."""
    consumed = search_from = 0
    while marker := _RECORD_START.search(content, search_from):
        start = marker.start()
        parse = (
            _parse_plain_record
            if marker[0].startswith(_SIGNATURE)
            else _parse_gzipped_record
        )
        if (record := parse(content, start)) is None:
            search_from = start + 1
            continue
        if start > consumed:
            yield consumed, start, {}
        yield start, *record
        consumed = search_from = record[0]
    if consumed < len(content) or not content:
        yield consumed, len(content), {}


def _parse_header(content: bytes, start: int) -> tuple[int, HeaderFields]:
    header = _HEADER.match(content, start)
    end = header.end() if header else start
    fields = _FIELD.findall(content, start, end)
    return end, {name.lower(): value.strip() for name, value in fields}


def _parse_plain_record(content: bytes, start: int) -> tuple[int, HeaderFields] | None:
    block_start, fields = _parse_header(content, start)
    length = fields.get(b"content-length", b"")
    if not length.isdigit() or len(length) > _MAX_LENGTH_DIGITS:
        return None
    end = block_start + int(length)
    return (
        (end + len(_BLANK_LINE), fields)
        if content.startswith(_BLANK_LINE, end)
        else None
    )


def _parse_gzipped_record(
    content: bytes, start: int
) -> tuple[int, HeaderFields] | None:
    """Decompress a gzip member in chunks to find its end, buffering only the WARC header."""
    decompressor = zlib.decompressobj(wbits=31)
    header = b""
    position = start
    while not decompressor.eof and position < len(content):
        chunk = content[position : position + _INFLATE_CHUNK_BYTES]
        position += len(chunk)
        try:
            inflated = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if _BLANK_LINE not in header and _SIGNATURE.startswith(
            header[: len(_SIGNATURE)]
        ):
            header += inflated
    if not decompressor.eof or not header.startswith(_SIGNATURE):
        return None
    return position - len(decompressor.unused_data), _parse_header(header, 0)[1]
