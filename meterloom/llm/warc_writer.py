"""Write WARC 1.1 archives with a request, a response or revisit, and a metadata record per page."""

from __future__ import annotations

import gzip
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    translate,
    unhex,
    when,
)

from meterloom.folder import HadoopDirectory
from meterloom.llm.batches import map_rows
from meterloom.llm.tables import (
    SHUFFLE_CLEANUP_SETTINGS,
    deduplicate_by_id,
    stage_dataframe,
)
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.session import scoped_settings

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 20_000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory, with one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored and the others become revisit records. Request and metadata records link to the response
    through ``WARC-Concurrent-To``, and the metadata holds the ``page-id``. Null HTML is written as
    empty, and a missing URL is replaced by a URN. Null and duplicate ids are handled by
    :func:`deduplicate_by_id`; other columns are ignored.
    """
    spark = pages.sparkSession
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = deduplicate_by_id(pages, "page_id", "url", "html").fillna({"html": ""})
    digests = pages.filter(octet_length("html") >= min_revisit_bytes).select(
        "page_id", unhex(sha2("html", 256)).alias("digest")
    )
    originals = prepare_for_skew_join(
        digests.groupBy("digest").agg(F.min("page_id").alias("original_id"))
    )
    revisits = (
        digests.join(originals, "digest")
        .filter("page_id != original_id")
        .drop("digest")
    )

    captures = pages.join(stage_dataframe(revisits, "revisits"), "page_id", "left")
    gzip_members = map_rows(
        captures.select(_records(output_dir, warc_date)), _compress, "members binary"
    )
    with scoped_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        writer = gzip_members.select(col("members").cast("string")).write
        writer.option("maxRecordsPerFile", pages_per_file).text(
            output_dir, "none", lineSep="\0"
        )
    HadoopDirectory(spark, output_dir).change_suffix(".txt", ".warc.gz")


def base32_sha1(value: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    digest = sha1(value)
    chunks = (
        lpad(conv(digest.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return translate(concat(*chunks), _SPARK_DIGITS, _BASE32_DIGITS)


def _records(crawl_id: str, warc_date: str) -> list[Column]:
    """Build the request, response or revisit, and metadata record columns for a page."""

    def build_record_id(record_type: str, id_column: str = "page_id") -> Column:
        hex_digest = md5(
            _concat_parts(f"{crawl_id} {warc_date} {record_type} ", col(id_column))
        )
        uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return regexp_replace(
            hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", uuid_template
        )

    def build_record(
        record_type: str | Column, fields: Mapping[str, str | Column], block: Column
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Date": warc_date,
            "WARC-Target-URI": uri,
            **fields,
            "Content-Length": octet_length(block),
        }
        header = concat_ws(
            CRLF, *(_concat_parts(f"{name}: ", value) for name, value in fields.items())
        )
        return _concat_parts(f"WARC/1.1{CRLF}", header, CRLF * 2, block, CRLF * 2).cast(
            "binary"
        )

    html = col("html")
    is_revisit = col("original_id").isNotNull()
    uri = coalesce(nullif("url", lit("")), _concat_parts("urn:page:", col("page_id")))
    for char in "\t\n\r ":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    host, path = (
        regexp_extract(uri, "^[^/]*//([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    http_prefix = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "

    request_fields = {
        "WARC-Record-ID": build_record_id("request"),
        "WARC-Concurrent-To": build_record_id("response"),
        "Content-Type": "application/http; msgtype=request",
    }
    response_fields = {
        "WARC-Record-ID": build_record_id("response"),
        "WARC-Refers-To": build_record_id("response", "original_id"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Payload-Digest": _concat_parts("sha1:", base32_sha1(html)),
        "Content-Type": "application/http; msgtype=response",
    }
    metadata_fields = {
        "WARC-Record-ID": build_record_id("metadata"),
        "WARC-Concurrent-To": build_record_id("response"),
        "Content-Type": "application/warc-fields",
    }
    return [
        build_record(
            "request",
            request_fields,
            _concat_parts("GET /", path, f" HTTP/1.1{CRLF}Host: ", host, CRLF * 2),
        ),
        build_record(
            when(is_revisit, "revisit").otherwise("response"),
            response_fields,
            _concat_parts(
                http_prefix,
                octet_length(html),
                CRLF * 2,
                when(is_revisit, "").otherwise(html),
            ),
        ),
        build_record(
            "metadata",
            metadata_fields,
            _concat_parts("page-id: ", col("page_id"), CRLF),
        ),
    ]


def _concat_parts(*parts: str | Column) -> Column:
    """Concatenate string literals and columns; the result is null if any column is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def _compress(*records: bytes) -> tuple[bytes]:
    """Gzip each record and drop the final zero byte, which the text writer restores as ``lineSep``.

    That byte is the most significant byte of the last record's size. It is nonzero from 16 MiB
    upwards, in which case an empty gzip member is appended to supply the zero.
    """
    members = b"".join(gzip.compress(record, 1, mtime=0) for record in records)
    if members[-1]:
        members += gzip.compress(b"", mtime=0)
    return (members[:-1],)
