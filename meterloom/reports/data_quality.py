"""Completeness and consistency checks for the landed time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    when,
    xxhash64,
)

from meterloom.functions.records import build_map
from meterloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    time_bucket_index,
    time_bucket_start,
)
from meterloom.jobs.meter_gather import count_landed_timestamps, get_dated_readings
from meterloom.operators.series import find_time_gaps
from meterloom.plans.chunks import (
    CHUNK_KEY,
    SERIES_KEY,
    merge_chunks,
    meter_chunk_plan,
    read_stored_chunks,
)
from meterloom.reports.consumption import get_valid_readings
from meterloom.settings import DEFAULT_RUN_DATE
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

# Seconds between consecutive readings for each fixed-interval data type.
STEP_SECONDS = {
    "data_15m": SECONDS_PER_QUARTER_HOUR,
    "data_1h": SECONDS_PER_HOUR,
    "data_daily": SECONDS_PER_DAY,
}

# Hourly and 15-minute readings are rounded independently, so differences below this are allowed.
TOLERANCE_KWH = 0.015

# Relative standard error of the approximate distinct point count.
SKETCH_RELATIVE_ERROR = 0.015


def audit_chunks(chunks: DataFrame, meter_readings: DataFrame) -> DataFrame:
    """Count the landed and missing timestamps per chunk and flag stale recorded counts."""
    timestamps = (
        get_dated_readings(meter_readings)
        .select(*SERIES_KEY, "measured_at", "local_day")
        .distinct()
    )
    return count_landed_timestamps(chunks, timestamps).selectExpr(
        *CHUNK_KEY,
        "total",
        "n_landed",
        "total - least(total, n_landed) AS n_missing",
        "NOT (n_values <=> n_landed) AS is_stale",
    )


def find_series_gaps(meter_readings: DataFrame) -> DataFrame:
    """Find runs of missing readings within each fixed-interval series."""
    fixed_step_readings = meter_readings.filter(col("data_type").isin(*STEP_SECONDS))
    step_seconds = build_map(STEP_SECONDS)[col("data_type")]
    return find_time_gaps(
        fixed_step_readings,
        ["provider", "meter_id", "data_type"],
        "measured_at",
        step_seconds,
    )


def reconcile_quarter_hours(meter_readings: DataFrame) -> DataFrame:
    """Compare each hourly reading with the sum of its 15-minute readings, where all four exist."""
    measured_at = col("measured_at")
    hourly = get_valid_readings(meter_readings).selectExpr(
        "cups", "measured_at AS hour_start", "kwh AS hourly_kwh"
    )
    quarter_totals = (
        get_valid_readings(meter_readings, "data_15m")
        .filter(
            measured_at
            == time_bucket_start(
                time_bucket_index(measured_at, SECONDS_PER_QUARTER_HOUR),
                SECONDS_PER_QUARTER_HOUR,
            )
        )
        .groupBy(
            "cups",
            time_bucket_start(
                time_bucket_index(measured_at, SECONDS_PER_HOUR), SECONDS_PER_HOUR
            ).alias("hour_start"),
        )
        .agg(F.sum("kwh").alias("quarters_kwh"), count("*").alias("n_quarters"))
        .filter("n_quarters = 4")
        .drop("n_quarters")
    )
    is_consistent = F.abs(col("hourly_kwh") - col("quarters_kwh")) < TOLERANCE_KWH
    return hourly.join(quarter_totals, ["cups", "hour_start"]).withColumn(
        "is_consistent", is_consistent
    )


def estimate_active_points(point_readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct points that returned a value per hour, per day and overall.

    Each task pre-aggregates its readings to one row per hour and point. The estimate depends only
    on the HyperLogLog registers, so it is unaffected by duplicates or partitioning.
    """
    point_hash = xxhash64("building_id", "point_name").alias("point")
    hourly_counts = (
        point_readings.dropna(subset=["point_name", "raw_value"])
        .groupBy(
            time_bucket_index(col("round_at"), SECONDS_PER_HOUR).alias("hour"),
            point_hash,
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("day", floor(col("hour") / 24))
        .withColumn("first_day", col("day"))
    )
    period_counts = hourly_counts.rollup("day", "hour").agg(
        F.min("first_day").alias("first_day"),
        F.sum("n_rows").alias("n_rows"),
        approx_count_distinct("point", SKETCH_RELATIVE_ERROR).alias("approx_points"),
    )
    grain = (
        when(isnotnull("hour"), "hour").when(isnotnull("day"), "day").otherwise("all")
    )
    period_start = time_bucket_start(
        coalesce("hour", col("first_day") * 24), SECONDS_PER_HOUR
    ).alias("period_start")
    return period_counts.select(
        grain.alias("grain"), period_start, "n_rows", "approx_points"
    )


def chunk_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Compare each download chunk's landed reading count with its expected and recorded counts."""
    stored_chunks = read_stored_chunks(
        Warehouse(spark, warehouse), read_table(spark, data_dir, "gather_state")
    )
    chunks = merge_chunks(
        meter_chunk_plan(spark, data_dir, run_date=run_date), stored_chunks
    )
    return audit_chunks(chunks, read_table(spark, data_dir, "meter_readings"))


def meter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in every meter series so that only those ranges need to be backfilled."""
    return find_series_gaps(read_table(spark, data_dir, "meter_readings"))


def quarter_hour_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the distributor's 15-minute readings add up to its hourly readings."""
    return reconcile_quarter_hours(read_table(spark, data_dir, "meter_readings"))


def approx_active_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of active points per hour, per day and overall."""
    return estimate_active_points(read_table(spark, data_dir, "point_readings"))
