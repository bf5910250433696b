"""WARC round-trip tests. All URLs, records and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from meterloom.llm import queries
from meterloom.llm.tables import SCHEMAS
from meterloom.llm.warc_reader import assemble_captures, read_records
from meterloom.llm.warc_writer import write_archives
from tests.llm.support import with_conflicting_columns
from tests.support import make_arrow_table, make_dataframe, land, collect_rows


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


EMBEDDED_WARC_RECORDS = "é\r\n\r\n" + record("response", "inner").decode() * 2
PAGES = [
    (5, "http://a.example/x?y#z", "<p>same"),
    (2, "http://a.example/a b\r\nWARC-Type: request", "<p>same"),
    (3, None, None),
    (4, "", ""),
    (6, "http://b.example", EMBEDDED_WARC_RECORDS),
    (7, "http://b.example/long", "x" * (1 << 24)),
]


def test_archive_report_matches_input_pages(spark, tmp_path):
    def make_expected_row(page_id: int, html: str | None) -> tuple:
        payload = (html or "").encode()
        original_id = {5: 2, 4: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    rows = [*PAGES, PAGES[0], (None, "http://a.example/", "no id")]
    data_dir = land(tmp_path, pages=make_arrow_table(SCHEMAS["pages"], rows))
    report = queries.archived_pages(spark, data_dir)
    assert collect_rows(report) == sorted(
        make_expected_row(page_id, html) for page_id, _, html in PAGES
    )


def test_writes_one_gzip_member_per_record_and_payloads_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    pages = with_conflicting_columns(make_dataframe(spark, SCHEMAS["pages"], PAGES))
    write_archives(pages, str(archive_dir), min_revisit_bytes=1, pages_per_file=2)
    members = []
    for remaining in (path.read_bytes() for path in archive_dir.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    members = list(filter(None, members))
    assert len(members) == 3 * len(PAGES)
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )

    captures = assemble_captures(read_records(spark, str(archive_dir)))
    stored = collect_rows(
        captures, "metadata[0].head", "response.type", "string(response.payload)"
    )
    assert stored == sorted(
        (
            f"page-id: {page_id}\r\n",
            *(("revisit", "") if page_id == 5 else ("response", html or "")),
        )
        for page_id, _, html in PAGES
    )
    assert ("GET /x?y HTTP/1.1\r\nHost: a.example",) in collect_rows(
        captures, "requests[0].head"
    )
    responses = captures.select("response.*").filter("type = 'response'")
    assert responses.filter("declared_digest != 'sha1:' || payload_digest").isEmpty()


def test_assembles_captures_across_files_and_link_directions(spark, tmp_path):
    first_records = [
        record("warcinfo", "info"),
        record("response", "r1", block=b"\xff\x00\r\n"),
        record("response", "r2", "q2"),
        record("request", "lost", "missing"),
    ]
    second_records = [
        record("request", "q1", "r1"),
        record("request", "q2"),
        record("metadata", "m1", "r1", "q1"),
        record("metadata", "m2", "q2"),
        record("metadata", "m3", "r2"),
        record("resource", "r3"),
        first_records[1],
    ]
    (tmp_path / "first.warc.gz").write_bytes(gzip.compress(b"".join(first_records)))
    (tmp_path / "second.warc").write_bytes(b"".join(second_records))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    columns = (
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
    )
    assert collect_rows(captures, *columns) == [
        ("<lost>", None, ["<lost>"], []),
        ("<r1>", b"\xff\x00\r\n", ["<q1>"], ["<m1>"]),
        ("<r2>", b"", ["<q2>"], ["<m2>", "<m3>"]),
        ("<r3>", b"", [], []),
    ]


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("response", "r1", block=b"0123456789")[:-9]
    )
    with pytest.raises(
        PythonException, match="cut.warc does not end with a whole record"
    ):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_captures(spark, tmp_path):
    data_dir = land(tmp_path, pages=make_arrow_table(SCHEMAS["pages"], []))
    assert queries.archived_pages(spark, data_dir).isEmpty()
