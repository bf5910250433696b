"""Producer that publishes newly landed readings to the store and harmonize topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from meterloom.jobs.messages import parse_reading_messages, build_reading_messages
from meterloom.settings import DEFAULT_NAMESPACE, DEFAULT_USER
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import stream_table
from meterloom.streaming.runner import run_available_batches


def publish_readings(
    readings: DataFrame, warehouse: Warehouse, user: str, namespace: str
) -> None:
    """Publish each micro-batch of readings to both topics atomically and exactly once."""

    def publish_batch(batch: DataFrame, batch_id: str) -> None:
        warehouse.topics.send(
            build_reading_messages(batch, user, namespace, batch_id), batch_id
        )

    run_available_batches(readings, warehouse, "envelope_producer", publish_batch)


def count_published(messages: DataFrame) -> DataFrame:
    """Return the count and id range of published readings per topic and series."""
    return (
        parse_reading_messages(messages)
        .select("topic", "provider", "data_type", inline("data"))
        .withColumn("reading_id", col("reading_id").try_cast("bigint"))
        .filter("reading_id IS NOT NULL")
        .groupBy("topic", "provider", "meter_id", "data_type")
        .agg(
            count("*").alias("n_records"),
            F.min("reading_id").alias("first_reading_id"),
            F.max("reading_id").alias("last_reading_id"),
            count("kwh").alias("n_with_kwh"),
        )
    )


def stream_envelope_producer(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_USER,
    namespace: str = DEFAULT_NAMESPACE,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish newly landed readings and return a summary of all readings on the topics."""
    target = Warehouse(spark, warehouse)
    readings = stream_table(spark, data_dir, "meter_readings", files_per_batch)
    publish_readings(readings, target, user, namespace)
    return count_published(target.topics.read())
