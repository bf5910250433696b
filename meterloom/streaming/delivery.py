"""Delivery checks for multipart sends: completeness, fan-out to both topics, and delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    isnull,
    split,
    unix_micros,
    when,
)

from meterloom.functions.text import is_full_match
from meterloom.functions.times import SECONDS_PER_HOUR
from meterloom.sinks.topics import BOTH_TOPICS
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.envelopes import MESSAGE_KEY, parse_headers
from meterloom.streaming.runner import run_available_batches, read_message_stream

SEND_KEY = ["topic", "log_id", "collection_type", "n_expected"]
PART_KEY = ["log_id", "collection_type", "message_part"]

# Sources that publish every message to both topics, and the maximum delay between the copies.
FAN_OUT_SOURCES = ("distributor", "inventory", "measures")
MAX_DELAY_SECONDS = SECONDS_PER_HOUR

SEND_STATUS_SCHEMA = """
    topic string, log_id string, collection_type string, n_expected int, n_received int,
    n_resent bigint, missing array<int>, is_complete boolean"""

PART_STATUS_SCHEMA = """
    log_id string, collection_type string, message_part string, store_at timestamp,
    harmonize_at timestamp, status string"""


def parse_multipart_headers(messages: DataFrame) -> DataFrame:
    """Parse message headers, dropping messages that do not identify their send and part."""
    headers = parse_headers(messages).withColumn("log_id", col("logger.log_id"))
    return headers.dropna(subset=PART_KEY).select(
        *MESSAGE_KEY, "sent_at", "source", *PART_KEY
    )


def send_status(messages: DataFrame) -> DataFrame:
    """Summarize the received, resent and missing parts per topic and send.

    Part numbers are limited to six digits, which bounds the state kept per send.
    """
    part_tokens = split("message_part", "/")
    parts = parse_multipart_headers(messages).withColumns(
        {
            "part": get(part_tokens, 0).try_cast("int"),
            "n_expected": get(part_tokens, 1).try_cast("int"),
        }
    )
    return (
        parts.filter(is_full_match(col("message_part"), "[0-9]{1,6}/[0-9]{1,6}"))
        .filter("part BETWEEN 1 AND n_expected")
        .dropDuplicates(list(MESSAGE_KEY))
        .groupBy(*SEND_KEY)
        .agg(collect_set("part").alias("received"), count("*").alias("n_messages"))
        .selectExpr(
            *SEND_KEY,
            "size(received) AS n_received",
            "n_messages - size(received) AS n_resent",
            "array_except(sequence(1, n_expected), received) AS missing",
            "size(received) = n_expected AS is_complete",
        )
    )


def fan_out_status(messages: DataFrame) -> DataFrame:
    """Return each fan-out message's earliest send time per topic and its delivery ``status``."""
    first_sent_aggs = (
        F.min(when(col("topic") == topic, col("sent_at"))).alias(f"{topic}_at")
        for topic in BOTH_TOPICS
    )
    delay_micros = F.abs(unix_micros("store_at") - unix_micros("harmonize_at"))
    status = (
        when(isnull("harmonize_at"), "store_only")
        .when(isnull("store_at"), "harmonize_only")
        .when(delay_micros > MAX_DELAY_SECONDS * 1_000_000, "delayed")
        .otherwise("both")
    )
    return (
        parse_multipart_headers(messages.filter(col("topic").isin(*BOTH_TOPICS)))
        .filter(col("source").isin(*FAN_OUT_SOURCES))
        .groupBy(*PART_KEY)
        .agg(*first_sent_aggs)
        .withColumn("status", status)
    )


def stream_message_reassembly(
    spark: SparkSession,
    data_dir: str,
    *,
    own_topics: bool = False,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Track which parts of each multipart send have reached each topic."""
    target = Warehouse(spark, warehouse)
    table = target.keyed("send_status", SEND_KEY)
    updates = send_status(
        read_message_stream(target, data_dir, own_topics, files_per_batch)
    )
    run_available_batches(
        updates, target, "send_status", lambda batch, _: table.upsert(batch)
    )
    return table.read_or_empty(SEND_STATUS_SCHEMA)


def stream_topic_fan_out_check(
    spark: SparkSession,
    data_dir: str,
    *,
    own_topics: bool = False,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Check that every fan-out message reached both topics, at most an hour apart."""
    target = Warehouse(spark, warehouse)
    table = target.keyed("fan_out_status", PART_KEY)
    updates = fan_out_status(
        read_message_stream(target, data_dir, own_topics, files_per_batch)
    )
    run_available_batches(
        updates, target, "fan_out_status", lambda batch, _: table.upsert(batch)
    )
    return table.read_or_empty(PART_STATUS_SCHEMA)
