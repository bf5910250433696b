"""Publish full record sets to topics, and split and forward oversized envelopes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    map_filter,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    try_variant_get,
    unix_seconds,
    when,
)

from meterloom.functions.records import row_key
from meterloom.operators.columns import with_column_computed_once
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, materialize
from meterloom.settings import DEFAULT_NAMESPACE, DEFAULT_USER, MESSAGE_SIZE
from meterloom.sinks.envelopes import build_keyed_header, batch_into_messages, payload
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.topics import BOTH_TOPICS, fan_out
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.documents import with_parsed_json
from meterloom.sources.envelopes import MESSAGE_KEY
from meterloom.sources.tables import read_table

READING_FIELDS = (
    "reading_id",
    "measured_at",
    "kwh",
    "obtain_method",
    "peaks",
    "landed_at",
)


def build_reading_messages(
    meter_readings: DataFrame, user: str, namespace: str, log_id: str
) -> DataFrame:
    """Batch raw readings into messages for both topics, per provider and type, in ingestion order."""
    layout = RecordLayout(
        keys={"meter_id": col("meter_id"), "timestamp": unix_seconds("measured_at")},
        families={"info": struct(*READING_FIELDS)},
    )
    provider = col("provider")
    header = build_keyed_header(
        provider, list(layout.keys), row_key(lit(log_id), provider)
    ) | {
        "namespace": lit(namespace),
        "user": lit(user),
        "collection_type": col("data_type"),
    }
    record = layout.record(meter_readings)
    messages = batch_into_messages(
        meter_readings, ["provider", "data_type"], ["reading_id"], record, header
    )
    return fan_out(messages, BOTH_TOPICS)


def parse_reading_messages(messages: DataFrame) -> DataFrame:
    """Parse reading messages, with each reading's id, meter and consumption in ``data``."""
    schema = """
        source string, collection_type string, message_part string,
        data array<struct<reading_id: string, meter_id: string, kwh: string>>"""
    parsed = with_column_computed_once(
        messages, "doc", from_json("payload", schema)
    ).select("topic", "doc.*")
    return parsed.withColumnsRenamed(
        {"source": "provider", "collection_type": "data_type"}
    )


def split_messages(topic_messages: DataFrame, size: int = MESSAGE_SIZE) -> DataFrame:
    """Deduplicate messages and split each into batches of at most ``size`` records.

    Each batch retains the message's other fields. A message without a record array yields one row
    with a null ``piece_no`` and the original payload.
    """
    deduplicated = topic_messages.dropDuplicates(list(MESSAGE_KEY))
    parsed = with_parsed_json(
        deduplicated, col("payload"), "map<string, variant>"
    ).select(
        *MESSAGE_KEY,
        "sent_at",
        "payload",
        to_json(map_filter("doc", lambda name, _: name != "data")).alias("header"),
        try_variant_get(col("doc")["message_part"], "$", "string").alias(
            "message_part"
        ),
        try_variant_get(col("doc")["data"], "$", "array<variant>").alias("data"),
    )
    offsets = sequence(lit(1), greatest(F.size("data"), lit(1)), lit(size))
    batches = transform(offsets, lambda offset: F.slice("data", offset, size))
    is_parsed = col("piece").isNotNull()
    return (
        parsed.withColumn("payload", when(col("data").isNull(), col("payload")))
        .select("*", posexplode(batches).alias("piece_index", "piece"))
        .filter("piece IS NULL OR size(piece) > 0")
        .select(
            *MESSAGE_KEY,
            when(is_parsed, col("piece_index") + 1).alias("piece_no"),
            F.size("piece").alias("n_records"),
            "message_part",
            coalesce(payload(col("header"), to_json("piece")), "payload").alias(
                "payload"
            ),
            "sent_at",
        )
    )


def envelope_pack_fan_out(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_USER,
    namespace: str = DEFAULT_NAMESPACE,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish all landed readings to both topics and return a summary of each published message."""
    readings = read_table(spark, data_dir, "meter_readings")
    messages = build_reading_messages(
        readings, user, namespace, f"readings-{uuid.uuid4().hex}"
    )
    return parse_reading_messages(
        Warehouse(spark, warehouse).topics.send(messages)
    ).selectExpr(
        "topic",
        "provider",
        "data_type",
        "bigint(substring_index(message_part, '/', 1)) AS message_no",
        "message_part",
        "size(data) AS n_records",
        "bigint(element_at(data, 1).reading_id) AS first_reading_id",
        "bigint(element_at(data, -1).reading_id) AS last_reading_id",
    )


def envelope_resplit(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = MESSAGE_SIZE,
    warehouse: str | None = None,
) -> DataFrame:
    """Forward envelopes to their topics in size-limited batches and quarantine malformed ones."""
    if size < 1:
        raise ValueError(f"a message must hold at least one record, got {size}")
    target = Warehouse(spark, warehouse)
    messages = read_table(spark, data_dir, "topic_messages")
    batches = materialize(
        split_messages(messages, size), "pieces", LARGE_ROW_WRITE_OPTIONS
    )
    reason = lit("not a complete JSON object with an array data").alias("reason")
    malformed = batches.filter("piece_no IS NULL").select(
        *MESSAGE_KEY, "payload", reason
    )
    target.rejects("forwarded_messages", MESSAGE_KEY).upsert(malformed)
    valid_batches = batches.filter("piece_no IS NOT NULL")
    target.topics.send(valid_batches.orderBy("sent_at", *MESSAGE_KEY, "piece_no"))
    return valid_batches.drop("sent_at")
