"""Parse the JSON message envelopes published to the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    posexplode,
    unix_micros,
)

from meterloom.sources.documents import with_parsed_json

# Uniquely identifies a message; a consumer may read the same message twice.
MESSAGE_KEY = ("topic", "partition_no", "offset_no")

HEADER_FIELDS = """
    namespace: string, user: string, collection_type: string, source: string, freq: string,
    row_keys: array<string>, logger: struct<collection: string, log_id: string>,
    message_part: string"""

# Optional per-record sort key giving the order in the source, such as upload and row number.
WRITE_ORDER_FIELD = "write_order: array<array<bigint>>"

FLAT_RECORD_TYPE = "map<string, string>"


def parse_headers(messages: DataFrame) -> DataFrame:
    """Add each message's header fields as columns, all null if the payload is malformed."""
    return _open(messages, HEADER_FIELDS)


def parse_envelopes(messages: DataFrame, record: str = FLAT_RECORD_TYPE) -> DataFrame:
    """Add the header fields and ``data``, an array of records with the DDL type ``record``."""
    return _open(
        messages, f"{HEADER_FIELDS}, {WRITE_ORDER_FIELD}, data: array<{record}>"
    )


def explode_records(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one row per ``record``, with its ``user_id`` and ``collection``.

    ``write_seq`` orders records by send time, regardless of when they are consumed. ``source_seq``
    is the record's entry in ``write_order``, if the envelope has one.
    """
    records_df = envelopes.select("*", posexplode("data").alias("position", "record"))
    source_seq = get("write_order", "position")
    sent_micros = array(unix_micros("sent_at"))
    tiebreaker = array(*MESSAGE_KEY[1:], "position")
    write_seq = concat(sent_micros, coalesce(source_seq, array()), tiebreaker)
    renamed_df = records_df.withColumnsRenamed(
        {"user": "user_id", "collection_type": "collection"}
    )
    sequenced_df = renamed_df.withColumns(
        {"write_seq": write_seq, "source_seq": source_seq}
    )
    return sequenced_df.drop("payload", "data", "write_order")


def _open(messages: DataFrame, fields_ddl: str) -> DataFrame:
    parsed_df = with_parsed_json(messages, col("payload"), f"struct<{fields_ddl}>")
    return parsed_df.select(*messages.columns, "doc.*")
