"""Parse JSON documents that may be truncated, or have nulls or type mismatches at any level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    octet_length,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
)

from meterloom.operators.columns import with_column_computed_once
from meterloom.sources.bodies import filter_files_by_kind, decode_utf8

END_SENTINEL = "end of document"
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Valid documents of this size or larger may exceed the limits of the variant parser.
LARGE_DOCUMENT_BYTES = 20_000_000
STRICT_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "allowSingleQuotes": "false",
    "maxStringLen": str(2**31 - 1),
}


def with_parsed_json(
    df: DataFrame, text: Column, schema: str, output_col: str = "doc"
) -> DataFrame:
    """Add a column with the JSON in ``text`` parsed using ``schema``.

    The column is null unless the text is one complete value of the schema's top-level type; a
    nested type mismatch nulls only that value. ``from_json`` alone is insufficient because it
    returns partial results for truncated documents. It is used only as a fallback for complete
    documents too large for the variant parser, and fails the job if one does not match the schema.

    For duplicate keys, the last value is kept. Spark exposes this only as a session config, so this
    function sets it on the session.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, True)
    # The parsers ignore content after the first value; wrapping it in an array forces a full parse.
    wrapped_json = concat(lit("["), "_text", lit(f',"{END_SENTINEL}"]'))
    is_complete = try_variant_get("_parsed", "$[1]", "string") == END_SENTINEL
    is_large = (octet_length("_text") >= LARGE_DOCUMENT_BYTES) & (
        json_array_length(wrapped_json) == 2
    )
    document = when(is_complete, try_variant_get("_parsed", "$[0]", schema)).when(
        is_large, from_json("_text", schema, STRICT_JSON_OPTIONS)
    )
    parsed_df = df.withColumn("_text", text).withColumn(
        "_parsed", try_parse_json(wrapped_json)
    )
    return with_column_computed_once(parsed_df, output_col, document).drop(
        "_text", "_parsed"
    )


def with_parsed_records(df: DataFrame, text: Column) -> DataFrame:
    """Add ``records``, parsed from a JSON array of flat objects, or null for any other input."""
    parsed_df = with_parsed_json(df, text, "array<map<string, string>>", "records")
    all_objects = forall("records", lambda record: record.isNotNull())
    return parsed_df.withColumn("records", when(all_objects, col("records")))


def parse_landed_documents(
    landed_files: DataFrame, kind: str, schema: str
) -> DataFrame:
    """Parse landed files of the given kind, replacing ``body`` with ``doc`` (null if malformed)."""
    files_df = filter_files_by_kind(landed_files, kind)
    return with_parsed_json(files_df, decode_utf8(col("body")), schema).drop("body")


def explode_listing_entries(landed_files: DataFrame, kind: str) -> DataFrame:
    """Explode each listing's ``data`` array into one row per ``entry`` map, with its ``position_no``."""
    listings = parse_landed_documents(
        landed_files, kind, "struct<data: array<map<string, string>>>"
    )
    entries = posexplode("doc.data").alias("position_no", "entry")
    return listings.select("file_id", "user_id", entries)
