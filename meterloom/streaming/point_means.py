"""Incrementally aggregate polled point readings into 15-minute statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, floor, lit, when

from meterloom.functions.numbers import sensor_number
from meterloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_QUARTER_HOUR,
    time_bucket_start,
)
from meterloom.operators.columns import with_column_computed_once
from meterloom.operators.pruning import build_period_filter
from meterloom.operators.spreading import repartition_by_keys, estimate_task_count
from meterloom.reports.points import (
    POINT_KEY,
    READING_COLUMNS,
    get_successful_readings,
    quarter_hour_index,
)
from meterloom.session import SMALL_SPLIT_SETTINGS, scoped_settings
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import stream_table
from meterloom.streaming.runner import run_available_batches

POINT_DAY_KEY = [*POINT_KEY, "day"]
BIN_KEY = [*POINT_KEY, "bin_start", "day"]
BIN_SCHEMA = """
    building_id string, point_name string, bin_start timestamp, n_numeric bigint, total double,
    min_value double, max_value double"""

# Limit on absolute epoch seconds; larger values would overflow the timestamp type.
MAX_EPOCH = 9e12


def parse_numeric_readings(point_readings: DataFrame) -> DataFrame:
    """Keep numeric readings, adding ``number`` and ``day`` (null if the time is out of range)."""
    is_valid_epoch = F.abs("epoch_s") < MAX_EPOCH
    return (
        with_column_computed_once(
            get_successful_readings(point_readings),
            "number",
            sensor_number(col("raw_value")),
        )
        .filter("number IS NOT NULL")
        .withColumn(
            "day", when(is_valid_epoch, floor(floor("epoch_s") / SECONDS_PER_DAY))
        )
    )


def find_new_readings(
    readings: DataFrame, processed: DataFrame, n_tasks: int
) -> DataFrame:
    """Deduplicate readings and exclude those already ``processed``, in a single shuffle."""
    combined = readings.withColumn("is_new", lit(True)).unionByName(
        processed.withColumn("is_new", lit(False))
    )
    grouped = repartition_by_keys(combined, POINT_DAY_KEY, n_tasks).groupBy(
        *readings.columns
    )
    return (
        grouped.agg(bool_and("is_new").alias("is_new")).filter("is_new").drop("is_new")
    )


def readings_to_bins(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-value partial aggregate for its 15-minute bin."""
    return readings.select(
        *POINT_KEY,
        time_bucket_start(
            quarter_hour_index(col("epoch_s")), SECONDS_PER_QUARTER_HOUR
        ).alias("bin_start"),
        "day",
        lit(1).cast("bigint").alias("n_numeric"),
        *(col("number").alias(name) for name in ("total", "min_value", "max_value")),
    )


def merge_bins(bins: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Merge partial aggregates into one row per bin."""
    repartitioned = repartition_by_keys(bins, POINT_DAY_KEY, n_tasks)
    return repartitioned.groupBy(*BIN_KEY).agg(
        F.sum("n_numeric").alias("n_numeric"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


class PointMeans:
    """15-minute statistics per point, plus the processed readings used for deduplication.

    Both tables are sorted by point and time, which keeps their files and shuffles small.
    """

    def __init__(self, warehouse: Warehouse):
        self._reads = warehouse.table("point_means/reads", partition_by=["day"])
        self._bins = warehouse.keyed("point_means/bins", BIN_KEY, partition_by=["day"])
        self._rejects = warehouse.rejects("point_reads", READING_COLUMNS)

    def add(self, point_readings: DataFrame, load_id: str) -> None:
        """Aggregate a batch's new numeric readings and reject those with an invalid time."""
        readings = parse_numeric_readings(point_readings)
        rejected = readings.filter("day IS NULL").select(*READING_COLUMNS).distinct()
        self._rejects.upsert(
            rejected.withColumn("reason", lit("impossible time")), load_id
        )
        readings = readings.filter("day IS NOT NULL")
        processed = readings.limit(0)
        n_tasks = estimate_task_count(point_readings)
        n_processed_tasks = 0
        if self._reads.exists():
            processed = self._reads.read().filter(build_period_filter(readings, "day"))
            n_processed_tasks = estimate_task_count(processed)
        new_readings = find_new_readings(
            readings, processed, n_tasks + n_processed_tasks
        )
        bins = readings_to_bins(
            self._reads.append(
                new_readings.sortWithinPartitions("day", *READING_COLUMNS), load_id
            )
        )
        if self._bins.exists():
            bins = bins.unionByName(
                self._bins.read(where=build_period_filter(bins, "day"), keys=bins)
            )
        merged = merge_bins(bins, n_tasks)
        self._bins.upsert(
            merged.sortWithinPartitions("day", *POINT_KEY, "bin_start"), load_id
        )

    def read(self) -> DataFrame:
        """Return the count, mean, minimum and maximum of each bin."""
        mean_expr = "total / n_numeric AS mean_value"
        bins = self._bins.read_or_empty(BIN_SCHEMA)
        return bins.selectExpr(
            *POINT_KEY, "bin_start", "n_numeric", mean_expr, "min_value", "max_value"
        )


def stream_point_means_15m(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Update the 15-minute statistics of each point, counting duplicate readings only once."""
    target = Warehouse(spark, warehouse)
    means = PointMeans(target)
    readings = stream_table(spark, data_dir, "point_readings", files_per_batch)
    with scoped_settings(spark, SMALL_SPLIT_SETTINGS):
        run_available_batches(readings, target, "point_means", means.add)
    return means.read()
