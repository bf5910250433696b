"""Topics stored as compressed files with the schema of the landed ``topic_messages`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from meterloom.folder import HadoopDirectory
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, scoped_settings
from meterloom.sinks.tables import LOAD_NO, Load, Table
from meterloom.sources.tables import SCHEMAS

STORE_TOPIC = "store"
HARMONIZE_TOPIC = "harmonize"
BOTH_TOPICS = (STORE_TOPIC, HARMONIZE_TOPIC)

# The low bits of monotonically_increasing_id hold the row number within a partition.
ROW_BITS = 33

# JSON payloads are many times larger than their source rows, so avoid sorting them.
SEND_SETTINGS = {
    # Build messages with sort-based aggregation; hash aggregation would spill completed messages.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Keep one file writer open per topic instead of sorting by topic.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def fan_out(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return one copy of each message per topic."""
    return messages.withColumn("topic", explode(lit(list(topics))))


class _MessageTable(Table):
    """A table in which each load's offsets are greater than those of all earlier loads."""

    def _write_files(self, df: DataFrame, load: Load) -> None:
        offset_no = col("offset_no") + (load.number << ROW_BITS)
        super()._write_files(df.withColumn("offset_no", offset_no), load)


class Topics:
    """The file-backed message topics of a warehouse."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = _MessageTable(
            spark, path, ["topic"], {"compression": "zstd", **LARGE_ROW_WRITE_OPTIONS}
        )

    def exists(self) -> bool:
        """Return whether anything has been published."""
        return self._table.exists()

    def send(self, messages: DataFrame, load_id: str | None = None) -> DataFrame:
        """Atomically publish each ``payload`` to its ``topic`` and return the published messages.

        Sorting by ``sent_at``, ``partition_no`` and ``offset_no`` restores the input order.
        """
        messages_with_offsets = messages.select(
            monotonically_increasing_id()
            .bitwiseAND((1 << ROW_BITS) - 1)
            .alias("offset_no"),
            "topic",
            spark_partition_id().alias("partition_no"),
            current_timestamp().alias("sent_at"),
            "payload",
        )
        with scoped_settings(messages.sparkSession, SEND_SETTINGS):
            return self._table.append(messages_with_offsets, load_id)

    def read(self) -> DataFrame:
        """Read all published messages."""
        return self._table.read_or_empty(SCHEMAS["topic_messages"])

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame for consumers.

        Delivery is at-least-once: messages from a send interrupted just before its commit are
        also read, so a retry delivers them twice.
        """
        spark, path = self._table.spark, self._table.path
        HadoopDirectory(spark, path).make()
        reader = spark.readStream.schema(f"{SCHEMAS['topic_messages']}, {LOAD_NO} long")
        return reader.parquet(path).drop(LOAD_NO)
