"""Helpers for running streaming queries over all data available since the last checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, current_timestamp, date_trunc, lit

from meterloom.functions.times import format_utc_timestamp
from meterloom.operators.columns import conform_to_schema
from meterloom.session import scoped_settings, scratch_scope
from meterloom.sinks.run import LOG_SCHEMA
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import stream_table

# Streaming state is never evicted, so use RocksDB to let it grow beyond executor memory.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def read_message_stream(
    warehouse: Warehouse, data_dir: str, own_topics: bool, files_per_batch: int | None
) -> DataFrame:
    """Stream the landed topic messages, or the warehouse's own topics if ``own_topics`` is set."""
    if own_topics:
        return warehouse.topics.stream()
    return stream_table(warehouse.spark, data_dir, "topic_messages", files_per_batch)


def run_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``write_batch`` on each available micro-batch of new or updated rows, then return.

    Progress is checkpointed in the warehouse under ``name``. After a restart, the last batch may be
    replayed with the same id, so ``write_batch`` must use that id as a load id or be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            write_batch(batch, f"{query_id or name}-{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.path(f"streams/{name}"))
        .trigger(availableNow=True)
    )
    with scoped_settings(stream.sparkSession, ROCKSDB_STATE_CONF):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def log_consumed(
    envelopes: DataFrame, warehouse: Warehouse, log_type: str, load_id: str
) -> None:
    """Append an entry for each parsed envelope to the log of the run that sent it."""
    log_entries = envelopes.filter("logger.log_id IS NOT NULL").select(
        "logger.log_id",
        format_utc_timestamp(date_trunc("second", current_timestamp())).alias("time"),
        lit(log_type).alias("log_type"),
        concat_ws(" ", lit("consumed"), "collection_type", "message_part").alias(
            "message"
        ),
    )
    warehouse.run_log.append(conform_to_schema(log_entries, LOG_SCHEMA), load_id)
