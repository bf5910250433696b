"""Reports on catalogued points and their polled readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    when,
)

from meterloom.functions.numbers import sensor_number
from meterloom.functions.times import SECONDS_PER_QUARTER_HOUR, time_bucket_start
from meterloom.jobs.catalogue import is_point
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.operators.series import fill_missing_slots
from meterloom.operators.spreading import GroupSkewDetector
from meterloom.reports.period import ALL_BUILDINGS, Period, filter_by_buildings
from meterloom.session import SMALL_SPLIT_SETTINGS, scoped_settings
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

POINT_KEY = ["building_id", "point_name"]

# Deduplication key: rows that match on these columns are duplicates of the same reading.
READING_COLUMNS = [*POINT_KEY, "epoch_s", "raw_value"]

# A point with at least this many readings, all with the same value, is considered stuck.
STUCK_READINGS_THRESHOLD = 20

# Readings are so compact in files and shuffles that default partition sizes would put millions of
# rows in each task.
SMALL_TASK_SETTINGS = {
    **SMALL_SPLIT_SETTINGS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def get_successful_readings(point_readings: DataFrame) -> DataFrame:
    """Return readings with a non-null point name and value, including duplicates."""
    return point_readings.select(*READING_COLUMNS).dropna(
        subset=["point_name", "raw_value"]
    )


def quarter_hour_index(epoch_s: Column) -> Column:
    """Return the 15-minute bucket index of a Unix timestamp in seconds."""
    return floor(floor(epoch_s) / SECONDS_PER_QUARTER_HOUR)


def resample(
    point_readings: DataFrame, device_points: DataFrame, period: Period
) -> DataFrame:
    """Resample the given points to 15-minute means, including empty bins between readings.

    Each point is resampled in one task after a single shuffle, except for skewed points, whose
    readings are spread across tasks.
    """
    readings = get_successful_readings(point_readings).filter(
        period.holds_epoch(col("epoch_s"))
    )
    point_keys = device_points.select(*POINT_KEY)
    skew_detector = GroupSkewDetector.counted(
        readings.select(*POINT_KEY).union(point_keys), POINT_KEY
    )
    unskewed_bins = _build_point_bins(
        _sort_based_means(skew_detector.whole(readings)),
        skew_detector.whole(point_keys),
    )
    skewed_bins = _build_point_bins(
        _group_based_means(skew_detector.crowded(readings)),
        skew_detector.crowded(point_keys).distinct(),
    )
    return unskewed_bins.unionByName(skewed_bins)


def _sort_based_means(readings: DataFrame) -> DataFrame:
    """Compute 15-minute means of distinct readings using a single sort.

    The sort is the only state that a task has to buffer.
    """
    ordered_window = Window.partitionBy(*POINT_KEY, "quarter").orderBy(
        "raw_value", "epoch_s"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        readings.withColumn("quarter", quarter_hour_index(col("epoch_s")))
        .withColumns(
            {
                "position": row_number().over(ordered_window),
                "first": rank().over(ordered_window),
            }
        )
        .filter("position = first")
        .withColumn("number", sensor_number(col("raw_value")))
        .withColumn("n_numeric", count("number").over(full_window))
        .withColumn("mean_value", avg("number").over(full_window))
        .filter("position = 1")
        .select(*POINT_KEY, "quarter", "n_numeric", "mean_value")
    )


def _group_based_means(readings: DataFrame) -> DataFrame:
    """Compute 15-minute means of distinct readings, spreading each point across many tasks."""
    numeric_value = sensor_number(col("raw_value"))
    return (
        readings.distinct()
        .select(
            *POINT_KEY,
            quarter_hour_index(col("epoch_s")).alias("quarter"),
            numeric_value.alias("number"),
        )
        .groupBy(*POINT_KEY, "quarter")
        .agg(count("number").alias("n_numeric"), avg("number").alias("mean_value"))
    )


def _build_point_bins(quarter_means: DataFrame, point_keys: DataFrame) -> DataFrame:
    """Build 15-minute bins for the given points, filling gaps with empty bins."""
    return fill_missing_slots(
        quarter_means.join(point_keys, POINT_KEY, "left_semi"), POINT_KEY, "quarter"
    ).select(
        *POINT_KEY,
        time_bucket_start(col("quarter"), SECONDS_PER_QUARTER_HOUR).alias("bin_start"),
        coalesce("n_numeric", lit(0)).alias("n_numeric"),
        "mean_value",
    )


def compute_point_health(
    device_points: DataFrame, poll_log: DataFrame, point_readings: DataFrame
) -> DataFrame:
    """Compute each catalogued point's logged poll failures, reading counts and ``status``."""
    attempt_counts = (
        poll_log.select("building_id", explode("devices_logs").alias("attempt"))
        .groupBy("building_id", col("attempt.device_name").alias("point_name"))
        .agg(
            count("*").alias("n_attempts"),
            count_if(~col("attempt.successful")).alias("n_failed"),
        )
    )
    by_point = get_successful_readings(point_readings).groupBy(*POINT_KEY)
    reading_stats = by_point.agg(
        count_distinct("epoch_s").alias("n_reads"),
        F.max("epoch_s").alias("last_epoch_s"),
    )
    value_counts = by_point.agg(count_distinct("raw_value").alias("n_distinct_values"))
    count_columns = ["n_attempts", "n_failed", "n_reads", "n_distinct_values"]
    is_stuck = (col("n_reads") >= STUCK_READINGS_THRESHOLD) & (
        col("n_distinct_values") == 1
    )
    status = (
        when(col("n_reads") == 0, "silent").when(is_stuck, "stuck").otherwise("live")
    )
    return (
        device_points.select(*POINT_KEY)
        .dropna()
        .distinct()
        .join(attempt_counts, POINT_KEY, "left")
        .join(reading_stats, POINT_KEY, "left")
        .join(value_counts, POINT_KEY, "left")
        .fillna(0, count_columns)
        .select(*POINT_KEY, *count_columns, "last_epoch_s", status.alias("status"))
    )


def search_points(
    device_points: DataFrame, point_readings: DataFrame, pattern: str
) -> DataFrame:
    """Return catalogue rows whose name contains a regex match, each with its latest value."""
    is_match = col("point_name").rlike(pattern)
    latest_reading = F.max(struct("epoch_s", "raw_value"))
    latest_values = (
        get_successful_readings(point_readings)
        .filter(is_match)
        .groupBy(*POINT_KEY)
        .agg(
            latest_reading.epoch_s.alias("last_epoch_s"),
            latest_reading.raw_value.alias("latest_value"),
        )
    )
    matched_points = device_points.filter(is_match).join(
        prepare_for_skew_join(latest_values), POINT_KEY, "left"
    )
    return matched_points.select(
        "point_id",
        *POINT_KEY,
        "object_type",
        "object_id",
        "last_epoch_s",
        "latest_value",
    )


def count_objects(device_points: DataFrame) -> DataFrame:
    """Count objects and readable points per building and collect the distinct object types."""
    is_readable = is_point(col("object_type"))
    object_counts = device_points.groupBy(
        "building_id", "object_type", "object_id"
    ).count()
    return object_counts.groupBy("building_id").agg(
        F.sum("count").alias("n_objects"),
        F.sum(when(is_readable, col("count")).otherwise(0)).alias("n_points"),
        count_if(is_readable).alias("n_distinct_points"),
        sort_array(collect_set("object_type")).alias("object_types"),
    )


def point_resample_15m(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2022/04/07",
    last_day: str = "2022/04/09",
    buildings: Sequence[str] = ALL_BUILDINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Report 15-minute means for every catalogued point, including intervals without values."""
    points = filter_by_buildings(
        read_table(spark, data_dir, "device_points"), buildings
    )
    readings = read_table(spark, data_dir, "point_readings")
    with scoped_settings(spark, SMALL_TASK_SETTINGS):
        report = resample(readings, points, Period.through(first_day, last_day))
        return Warehouse(spark, warehouse).publish("point_resample_15m", report)


def point_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalogued points fail in polls, have no readings or are stuck on one value."""
    table_names = ("device_points", "poll_log", "point_readings")
    return compute_point_health(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def point_name_search(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "Temp(Ambient|Fora)|T_(zona|ext)",
) -> DataFrame:
    """Search point names in all buildings by regex; the default matches air temperature points."""
    points = read_table(spark, data_dir, "device_points")
    return search_points(points, read_table(spark, data_dir, "point_readings"), pattern)


def point_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each building's catalogue objects and readable points, and list their types."""
    return count_objects(read_table(spark, data_dir, "device_points"))
