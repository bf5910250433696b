"""Lost-connection alarms, updated incrementally as poll logs land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterloom.operators.series import aggregate_event_spans, merge_spans
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import stream_table
from meterloom.streaming.runner import run_available_batches

# Failures less than this gap apart form one burst; a burst that reaches the threshold is an alarm.
BURST_GAP_SECONDS = 90 * 60
ALARM_FAILURE_THRESHOLD = 3

BUILDING_KEY = ["building_id"]
ALARM_SCHEMA = "building_id string, first_failed_at timestamp, last_failed_at timestamp, n_failed bigint"


class ConnectionAlarms:
    """Tracks bursts of failed polls per building and the alarms they trigger.

    Bursts below the alarm threshold are also stored, because late data may extend or merge them.
    """

    def __init__(self, warehouse: Warehouse):
        self._bursts = warehouse.grouped("connection_alarms/bursts", BUILDING_KEY)
        self._alarms = warehouse.grouped("connection_alarms/alarms", BUILDING_KEY)

    def add(self, poll_log: DataFrame, load_id: str) -> None:
        """Merge a batch's failures into stored bursts and recompute the affected buildings' alarms."""
        failures = poll_log.filter("NOT successful")
        spans = aggregate_event_spans(
            failures, BUILDING_KEY, "logged_at", BURST_GAP_SECONDS
        )
        if self._bursts.exists():
            spans = spans.unionByName(self._bursts.read(keys=spans))
        bursts = self._bursts.upsert(
            merge_spans(spans, BUILDING_KEY, BURST_GAP_SECONDS), load_id
        )
        alarms = bursts.filter(
            col("n_events") >= ALARM_FAILURE_THRESHOLD
        ).withColumnsRenamed(
            {
                "first_at": "first_failed_at",
                "last_at": "last_failed_at",
                "n_events": "n_failed",
            }
        )
        self._alarms.upsert(alarms, load_id)

    def read(self) -> DataFrame:
        """Read all alarms, including those for bursts that may still be ongoing."""
        return self._alarms.read_or_empty(ALARM_SCHEMA)


def stream_connection_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Raise an alarm for every burst of three or more failed polls of a building."""
    target_warehouse = Warehouse(spark, warehouse)
    alarms = ConnectionAlarms(target_warehouse)
    poll_stream = stream_table(spark, data_dir, "poll_log", files_per_batch)
    run_available_batches(
        poll_stream, target_warehouse, "connection_alarms", alarms.add
    )
    return alarms.read()
