"""Consumer that writes every record from the store topic, unmodified, to the raw store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    map_filter,
    struct,
    transform,
    try_element_at,
    when,
)

from meterloom.functions.records import build_row_key
from meterloom.session import materialize
from meterloom.sinks.raw_store import RawStore
from meterloom.sinks.topics import STORE_TOPIC
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.envelopes import MESSAGE_KEY, explode_records, parse_envelopes
from meterloom.streaming.runner import (
    run_available_batches,
    log_consumed,
    read_message_stream,
)


def rejection_reason() -> Column:
    """Return the reason a parsed envelope cannot be stored, or null if it is valid."""
    return (
        when(col("data").isNull(), "not a complete JSON object with an array data")
        .when(concat("source", "collection_type", "user").isNull(), "names no table")
        .when(coalesce(array_size("row_keys"), lit(0)) == 0, "names no row keys")
    )


def store_records(store: RawStore, messages: DataFrame) -> None:
    """Upsert each message's records using the row keys specified in its envelope.

    Writes are ordered by ``source_seq``, as if the source had stored them directly. Records without
    a ``source_seq`` are ordered by send time and sort before all records that have one.

    Messages are not deduplicated: repeating their idempotent writes is cheaper than detecting them.
    """
    record = col("record")
    key_fields = col("row_keys")
    records = explode_records(
        parse_envelopes(messages).filter(rejection_reason().isNull())
    )
    row_key = build_row_key(
        transform(key_fields, lambda name: try_element_at(record, name))
    )
    fields = map_filter(
        record,
        lambda name, value: value.isNotNull() & (array_position(key_fields, name) == 0),
    )
    cells = struct(fields.alias("info"))
    write_order = coalesce(
        "source_seq", array_prepend("write_seq", lit(None).cast("bigint"))
    )
    store.put(
        records.withColumn("row_key", row_key), cells, write_order, col("sent_at")
    )


def store_messages(warehouse: Warehouse, messages: DataFrame, load_id: str) -> None:
    """Store and log a batch's valid messages, and write invalid ones to the rejects table."""
    store_records(warehouse.raw, messages)
    validated = parse_envelopes(messages, record="struct<>").withColumn(
        "reason", rejection_reason()
    )
    rejected_payload = when(isnotnull("reason"), col("payload"))
    outcomes = validated.withColumn("payload", rejected_payload).drop("data").distinct()
    outcomes = materialize(outcomes, "message-outcomes")
    rejected = outcomes.filter("reason IS NOT NULL").select(
        *MESSAGE_KEY, "payload", "reason"
    )
    warehouse.rejects("store_messages", MESSAGE_KEY).upsert(rejected)
    log_consumed(outcomes.filter("reason IS NULL"), warehouse, "store", load_id)


def consume_store_topic(messages: DataFrame, warehouse: Warehouse) -> None:
    """Process all store topic messages that arrived since the last checkpoint."""
    topic_messages = messages.filter(col("topic") == STORE_TOPIC)
    run_available_batches(
        topic_messages, warehouse, "raw_consumer", partial(store_messages, warehouse)
    )


def stream_raw_consumer(
    spark: SparkSession,
    data_dir: str,
    *,
    own_topics: bool = False,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Consume the store topic into the raw store and return the latest version of each cell."""
    target = Warehouse(spark, warehouse)
    consume_store_topic(
        read_message_stream(target, data_dir, own_topics, files_per_batch), target
    )
    return target.raw.cells().selectExpr(
        "source",
        "collection AS collection_type",
        "user_id",
        "row_key",
        "qualifier",
        "cell_value",
    )
