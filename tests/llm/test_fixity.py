"""Test fixity audits on small archives. All content and corruption is synthetic."""

from __future__ import annotations

import gzip
import hashlib
from itertools import accumulate, groupby

import pytest

from plumbline.llm import queries, warc
from plumbline.llm.fixity import MerkleTrees
from plumbline.llm.warc_files import read_replicas
from tests.llm import plain
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "replica string, archive string, content binary, position long"


def record(number: int, block: bytes | None = None) -> bytes:
    block = plain.generate_text(number, 30).encode() if block is None else block
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:{number}>\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def compute_reference_root(records: list[bytes]) -> str:
    offsets = accumulate(map(len, records), initial=0)
    nodes = list(zip(offsets, map(plain.sha256, records), strict=False))
    for span in (1 << 15, 32, 32, 1 << 62):
        groups = groupby(nodes, lambda node, span=span: node[0] // span)
        nodes = [
            (parent, plain.sha256(",".join(f"{n}:{d}" for n, d in children)))
            for parent, children in groups
        ]
    return nodes[0][1]


def test_every_byte_belongs_to_exactly_one_leaf(table):
    nested_record = record(1, record(2))
    large_record = record(5, bytes(5_000_000))
    segments = [
        b"junk",
        nested_record,
        record(3)[:-9],
        gzip.compress(large_record),
        record(6, b""),
    ]
    segments.append(b"\x1f\x8b\x08")
    record_ids = [None, "<urn:1>", None, "<urn:5>", "<urn:6>", None]
    offsets = accumulate(map(len, segments), initial=0)
    leaves_df = warc.hashed_records(table([("a", "x", b"".join(segments), 0)], SCHEMA))
    assert_rows_equal(
        leaves_df.select("offset", "digest", "record_id"),
        zip(
            offsets,
            (hashlib.sha256(segment).hexdigest() for segment in segments),
            record_ids,
            strict=False,
        ),
    )


@pytest.mark.parametrize(
    ("name", "store"), [("x.warc", bytes), ("x.warc.gz", gzip.compress)]
)
def test_locates_corruption_by_traversing_only_differing_subtrees(
    spark, tmp_path, name, store
):
    records = [store(record(number)) for number in range(200)]
    offsets = list(accumulate(map(len, records), initial=0))
    intact = b"".join(records)
    contents = {
        "a": intact + store(record(200)),
        "b": flip_bit(flip_bit(intact, offsets[50] + 100), offsets[120]),
        "c": intact[: offsets[199]],
    }
    for replica, content in contents.items():
        (tmp_path / replica).mkdir()
        (tmp_path / replica / name).write_bytes(content)
    folders = {replica: str(tmp_path / replica) for replica in contents}
    replicas_df = read_replicas(spark, folders, extent_bytes=offsets[50] + 60)
    trees = MerkleTrees.of(replicas_df, range_bytes=1024, fanout=4)
    expected = [
        ("a", 200, "unexpected"),
        ("b", 50, "altered"),
        ("b", 120, "altered"),
        ("c", 199, "missing"),
    ]
    assert_rows_equal(
        trees.damage().select("replica", "offset", "record_id", "problem"),
        [
            (replica, offsets[n], f"<urn:{n}>", problem)
            for replica, n, problem in expected
        ],
    )
    expected_ranges = {(offsets[number] // 1024,) for _, number, _ in expected}
    assert_rows_equal(trees.differing_ranges().select("node"), expected_ranges)


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_splits_large_file_into_extents_on_record_boundaries(spark, tmp_path, store):
    long_header_record = record(7).replace(
        b"content-", b"Note: %s\r\ncontent-" % bytes(70_000)
    )
    oversized_record = record(8, plain.generate_text(8, 9000).encode())
    records = [*map(record, range(7)), long_header_record, oversized_record]
    records = list(map(store, [*records, *map(record, range(9, 100))]))
    (tmp_path / "100% é.warc").write_bytes(b"".join(records))
    extents_df = read_replicas(spark, {"a": str(tmp_path)}, extent_bytes=10_000)
    extents = sorted(collect_rows(extents_df))
    assert len(extents) > 2 and {extent[:2] for extent in extents} == {
        ("a", "100% é.warc")
    }
    assert b"".join(extent[3] for extent in extents) == b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    assert_rows_equal(
        warc.hashed_records(extents_df).select("offset", "length", "record_id"),
        [
            (offsets[n], len(record_bytes), f"<urn:{n}>")
            for n, record_bytes in enumerate(records)
        ],
    )


def test_audits_nested_hidden_and_empty_archives(spark, tmp_path):
    intact = [record(number) for number in range(150)]
    altered = [*intact[:120], flip_bit(intact[120], 100), *intact[121:]]
    replica_c_cases = {
        "seg1/deep/x.warc": (altered, [("altered", "<urn:120>")]),
        "seg [2] 5%/x.warc": (intact, []),
        ".old/x.warc": (intact, []),
        "_x.warc": (altered, [("altered", "<urn:120>")]),
        "emptied.warc": ([b""], [("missing", f"<urn:{n}>") for n in range(150)]),
    }
    (tmp_path / "d").mkdir()
    (tmp_path / "notes.txt").write_text("not a replica")
    expected = [(name, "d", None, "lost", None, None) for name in replica_c_cases]
    for name, case in replica_c_cases.items():
        for replica, (records, problems) in {
            "a": (intact, []),
            "b": (intact, []),
            "c": case,
        }.items():
            (tmp_path / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / name).write_bytes(b"".join(records))
            verdicts = [("suspect", *problem) for problem in problems] or [
                ("intact", None, None)
            ]
            expected += [
                (name, replica, compute_reference_root(records), *verdict)
                for verdict in verdicts
            ]
    audit_df = queries.fixity_audit(spark, str(tmp_path))
    assert_rows_equal(audit_df.drop("offset", "length", "target_uri"), expected)


def test_handles_ties_lost_replicas_and_edge_case_rows(table):
    first_record, second_record = record(1), record(2)
    rows = [
        *[("a", "same", first_record)] * 2,
        ("b", "same", first_record),
        ("a", "tie", first_record),
        ("b", "tie", second_record),
        ("a", None, first_record),
        ("a", "emptied", first_record),
        (None, "emptied", first_record),
        ("b", "emptied", None),
    ]
    replicas_df = table(
        [(*row, None, 1, "x") for row in rows], f"{SCHEMA}, node int, digest string"
    )
    audit_df = MerkleTrees.of(replicas_df).audit(["a", "b"])
    assert_rows_equal(
        audit_df.select("archive", "replica", "status", "problem"),
        [
            *(("same", replica, "intact", None) for replica in "ab"),
            *(("tie", replica, "suspect", "disputed") for replica in "ab"),
            ("", "a", "unverified", None),
            ("", "b", "lost", None),
            *(("emptied", replica, "intact", None) for replica in ("a", "")),
            ("emptied", "b", "suspect", "missing"),
        ],
    )


def test_no_archives_returns_empty_result(spark, table, tmp_path):
    assert (
        read_replicas(spark, {"a": str(tmp_path), "b": f"{tmp_path}/gone"}).collect()
        == []
    )
    assert MerkleTrees.of(table([], SCHEMA)).audit(["a"]).collect() == []
