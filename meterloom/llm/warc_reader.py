"""Read WARC archives and assemble their records into one nested row per capture."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    when,
)

from meterloom.llm.batches import MAX_BATCH_BYTES, Columns, map_batches, iter_rows
from meterloom.llm.tables import stage_dataframe

RECORD_SCHEMA = """file string, record_id string, type string, date string, target_uri string,
    concurrent_to array<string>, refers_to string, declared_digest string, head string,
    payload_bytes bigint, payload_digest string, payload binary"""

CAPTURED_TYPES = ("response", "revisit", "resource")

_BLANK_LINE = b"\r\n\r\n"
_RECORD_BOUNDARY = _BLANK_LINE + b"WARC/"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


def read_records(
    spark: SparkSession, directory: str, payloads: bool = True
) -> DataFrame:
    """Read all ``.warc.gz`` and ``.warc`` files in a directory as ``RECORD_SCHEMA`` rows.

    ``head`` holds a block's HTTP headers or WARC fields, and ``payload`` the remaining raw bytes.
    Size and digest are computed from those bytes even when ``payloads=False`` omits them.
    Compressed files are streamed; an uncompressed file must fit in a single task's memory.
    A corrupt file fails the job.
    """
    file_path = col("_metadata.file_path")
    gzip_df = spark.read.text(
        directory, lineSep=_RECORD_BOUNDARY.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = spark.read.load(directory, "binaryFile", pathGlobFilter="*.warc")
    chunks = gzip_df.select(file_path, col("value").cast("binary"))
    chunks = chunks.union(uncompressed_df.select(file_path, "content"))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, batch_bytes = [], 0
        for path, fields, block in _split_records(
            row for batch in batches for row in iter_rows(batch)
        ):
            rows.append(_build_record_row(path, fields, block, payloads))
            batch_bytes += len(block) + 1000
            if batch_bytes > MAX_BATCH_BYTES:
                yield zip(*rows, strict=True)
                rows, batch_bytes = [], 0
        if rows:
            yield zip(*rows, strict=True)

    return map_batches(chunks, parse_batches, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records by ``capture_id`` into a ``response`` and ``requests`` and ``metadata`` arrays.

    Crawlers differ in which record carries ``WARC-Concurrent-To``, so links are bidirectional, and
    metadata may also be linked through the request. An orphaned request or metadata record yields
    a row with a null response. Records are deduplicated by id; those with a null id or of another
    type, such as ``warcinfo``, are dropped.
    """
    records = records.filter(col("type").isin("request", "metadata", *CAPTURED_TYPES))
    records = stage_dataframe(
        records.dropna(subset="record_id").dropDuplicates(["record_id"]), "records"
    )
    directed_links = records.select(
        "record_id", explode("concurrent_to").alias("other_id")
    )
    links = directed_links.union(directed_links.select("other_id", "record_id"))

    def assign_capture_ids(record_type: str, assigned: DataFrame) -> DataFrame:
        """Map records of a type to the capture ids of the ``assigned`` records they link to."""
        linked = links.join(assigned.toDF("other_id", "capture_id"), "other_id")
        joined = records.filter(col("type") == record_type).join(
            linked, "record_id", "left"
        )
        return joined.select(
            "record_id", coalesce(linked.capture_id, "record_id")
        ).distinct()

    record_struct = struct(*records.columns).alias("record")
    responses = records.filter(col("type").isin(*CAPTURED_TYPES))
    response_ids = responses.select("record_id", col("record_id").alias("capture_id"))
    request_ids = assign_capture_ids("request", response_ids)
    related_ids = request_ids.union(
        assign_capture_ids("metadata", response_ids.union(request_ids))
    )

    def collect_records(record_type: str) -> Column:
        return sort_array(
            collect_list(when(col("record.type") == record_type, col("record")))
        )

    related_records = (
        records.select("record_id", record_struct)
        .join(related_ids.toDF("record_id", "capture_id"), "record_id")
        .groupBy("capture_id")
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    captures = responses.select(
        col("record_id").alias("capture_id"), record_struct.alias("response")
    )
    return captures.join(related_records, "capture_id", "full").withColumns(
        {name: coalesce(name, array()) for name in ("requests", "metadata")}
    )


def _split_records(
    chunks: Iterator[tuple[str, bytes]],
) -> Iterator[tuple[str, dict, bytes]]:
    """Yield the file path, header fields and content block of each record.

    Files are split into chunks on the record delimiter. A payload can contain the same bytes, so
    only ``Content-Length`` determines where a record ends.
    """
    current_path, buffer = None, bytearray()
    for path, chunk in chunks:
        if path == current_path:
            buffer += _RECORD_BOUNDARY
        elif buffer.strip():
            break
        current_path = path
        buffer += chunk
        while (header_end := buffer.find(_BLANK_LINE, buffer.find(b"WARC/"))) >= 0:
            fields = _parse_header_fields(buffer[:header_end], current_path)
            start = header_end + len(_BLANK_LINE)
            end = start + int(fields["content-length"][0])
            if end > len(buffer):
                break
            yield current_path, fields, bytes(buffer[start:end])
            del buffer[:end]
    if buffer.strip():
        raise ValueError(f"{current_path} does not end with a whole record")


def _parse_header_fields(header: bytearray, path: str) -> dict[str, list[str]]:
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace").lstrip()
    ).split("\r\n")
    fields: dict[str, list[str]] = {}
    for line in lines:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip(" \t"))
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", [""])[0].isdecimal()
    ):
        raise ValueError(f"{path} has a damaged record header: {version[:80]!r}")
    return fields


def _build_record_row(
    path: str, fields: dict[str, list[str]], block: bytes, include_payload: bool
) -> tuple:
    get_field = {name: values[0] for name, values in fields.items()}.get
    content_type = get_field("content-type", "").lower()
    head = b""
    payload = block
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(_BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    return (
        path,
        *map(
            get_field, ("warc-record-id", "warc-type", "warc-date", "warc-target-uri")
        ),
        fields.get("warc-concurrent-to", []),
        get_field("warc-refers-to"),
        get_field("warc-payload-digest"),
        head.decode(errors="replace"),
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        payload if include_payload else None,
    )
