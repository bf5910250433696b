"""Decode landed file bodies into text and lines. Invalid encodings yield null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    regexp_replace,
    split,
    transform,
    try_validate_utf8,
    when,
)

from meterloom.functions.text import is_full_match

LINE_END_PATTERN = "\r?\n"

# Maps each byte to one character, so regexes can be matched against raw bytes.
SINGLE_BYTE_CHARSET = "ISO-8859-1"

# A byte-order mark (BOM) followed by complete code units with correctly paired surrogates.
UTF16_LE_PATTERN = r"\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
UTF16_BE_PATTERN = r"\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"


def filter_files_by_kind(landed_files: DataFrame, kind: str) -> DataFrame:
    """Return the landed files of the given kind."""
    return landed_files.filter(col("kind") == kind)


def decode_utf8(body: Column) -> Column:
    """Decode a body as UTF-8."""
    return try_validate_utf8(body.cast("string"))


def utf8_text_without_mark(body: Column) -> Column:
    """Decode a body as UTF-8 and strip the leading BOM that spreadsheet programs add."""
    return regexp_replace(decode_utf8(body), r"\A\x{FEFF}", "")


def utf16_text(body: Column) -> Column:
    """Decode a body as UTF-16 in either byte order. A BOM is required.

    The bytes are validated first because ``decode`` fails the whole job on one truncated file.
    """
    is_valid = is_full_match(
        decode(body, SINGLE_BYTE_CHARSET), f"(?s){UTF16_LE_PATTERN}|{UTF16_BE_PATTERN}"
    )
    return when(is_valid, decode(body, "UTF-16"))


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(text, LINE_END_PATTERN)


def decode_utf8_lines(body: Column) -> Column:
    """Decode each line of a body separately, so an invalid byte nulls only its own line."""
    lines = split_lines(decode(body, SINGLE_BYTE_CHARSET))
    return transform(lines, lambda line: decode_utf8(encode(line, SINGLE_BYTE_CHARSET)))
