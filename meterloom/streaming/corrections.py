"""Incrementally update meter series from new, corrected and redelivered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterloom.jobs.series import get_series_table, get_series_values
from meterloom.operators.pruning import min_timestamp, build_period_filter
from meterloom.operators.series import collapse_unchanged_writes
from meterloom.operators.spreading import GroupSkewDetector
from meterloom.session import SMALL_SPLIT_SETTINGS, materialize, scoped_settings
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table, stream_table
from meterloom.streaming.runner import run_available_batches

CORRECTED_SCHEMA = """
    provider string, meter_id string, data_type string, measured_at timestamp, kwh double,
    reading_id bigint, n_writes bigint"""

SERIES_MONTH_KEY = ["month", "provider", "meter_id", "data_type"]


class CorrectedSeries:
    """Series state after applying all readings in id order, up to the highest id processed."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self._series = get_series_table(warehouse, "corrected_series")
        self._progress = warehouse.table("state/corrections")
        self._data_dir = data_dir

    def apply(self, readings: DataFrame, load_id: str) -> None:
        """Upsert the series timestamps that get a new or changed value from this batch."""
        writes = _readings_to_writes(readings)
        summary = materialize(_summarize_by_series_month(writes), "batch-summary")
        previous_progress = self._progress.read_or_empty("reading_id bigint")
        reading_ids = previous_progress.union(summary.select("reading_id"))
        new_progress = materialize(
            reading_ids.agg(F.max("reading_id").alias("reading_id")), "last-reading"
        )
        existing = writes.limit(0)
        merge_input = writes
        key = self._series.key
        if self._series.exists():
            existing = self._series.read(
                where=build_period_filter(summary, "month"), keys=writes
            )
            merge_input, history = self._replayed(
                existing,
                writes,
                _max_reading_id(previous_progress),
                _max_reading_id(new_progress),
            )
            summary = summary.union(_summarize_by_series_month(history))
        # Estimate group sizes from the summary: counting the merge input would rerun its joins.
        # Existing rows at most double the batch size.
        skew_detector = GroupSkewDetector.counted(
            summary, SERIES_MONTH_KEY, weight=col("n_values")
        )
        collapsed = collapse_unchanged_writes(
            merge_input, key, "reading_id", "kwh", skew_detector
        )
        self._series.upsert(
            collapsed.join(existing, [*key, "reading_id", "n_writes"], "anti"), load_id
        )
        self._progress.replace(new_progress, load_id)

    def read(self) -> DataFrame:
        """Return the latest value for each series and timestamp."""
        return self._series.read_or_empty(CORRECTED_SCHEMA)

    def _replayed(
        self,
        existing: DataFrame,
        writes: DataFrame,
        previous_max_id: Column,
        new_max_id: Column,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows to collapse and the landed history scanned to build them.

        Keys whose readings arrive in order use the existing row plus the batch. Keys with an
        out-of-order reading (id below ``previous_max_id``) are replayed from the landed table.
        """
        key = self._series.key
        merge_input = existing.unionByName(writes)
        late_keys = writes.filter(col("reading_id") < previous_max_id).select(*key)
        if late_keys.isEmpty():
            return merge_input, writes.limit(0)
        landed = _readings_to_writes(
            read_table(writes.sparkSession, self._data_dir, "meter_readings")
        )
        replay_start = min_timestamp(late_keys, col("measured_at"))
        history = landed.filter(
            (col("reading_id") <= new_max_id) & (col("measured_at") >= replay_start)
        )
        merge_input = merge_input.join(late_keys, key, "anti").unionByName(
            history.join(late_keys, key, "semi")
        )
        return merge_input, history


def _readings_to_writes(readings: DataFrame) -> DataFrame:
    return get_series_values(readings).withColumn("n_writes", lit(1).cast("bigint"))


def _summarize_by_series_month(writes: DataFrame) -> DataFrame:
    return writes.groupBy(*SERIES_MONTH_KEY).agg(
        count("*").alias("n_values"), F.max("reading_id").alias("reading_id")
    )


def _max_reading_id(progress: DataFrame) -> Column:
    return lit(progress.agg(F.max("reading_id")).first()[0])


def stream_reading_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Update the series, applying corrections regardless of lateness and ignoring redeliveries."""
    target = Warehouse(spark, warehouse)
    series = CorrectedSeries(target, data_dir)
    readings = stream_table(spark, data_dir, "meter_readings", files_per_batch)
    with scoped_settings(spark, SMALL_SPLIT_SETTINGS):
        run_available_batches(readings, target, "reading_corrections", series.apply)
    return series.read()
