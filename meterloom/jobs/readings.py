"""Normalize the distributor's readings into records keyed by supply and epoch second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, struct, unix_seconds, when

from meterloom.functions.numbers import nan_to_null
from meterloom.functions.records import row_key, build_struct
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.spreading import repartition_by_keys
from meterloom.session import SMALL_SPLIT_SETTINGS, scoped_settings
from meterloom.settings import DEFAULT_USER
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

SOURCE = "distributor"
CONSUMPTION_TYPES = ("data_1h", "data_15m")
TARIFF_PERIODS = range(1, 7)


def get_distributor_readings(meter_readings: DataFrame, *data_types: str) -> DataFrame:
    """Return the distributor's timestamped readings, with ``meter_id`` renamed to ``cups``.

    If ``data_types`` are given, only readings of those types are returned.
    """
    readings = meter_readings.filter(
        (col("provider") == SOURCE) & isnotnull("measured_at")
    )
    if data_types:
        readings = readings.filter(col("data_type").isin(*data_types))
    return readings.withColumnRenamed("meter_id", "cups").drop("provider")


def deduplicate_per_second(
    readings: DataFrame, *, in_ranges: bool = False
) -> DataFrame:
    """Keep the last delivered reading per series and ``epoch_s``, the second it was measured in.

    With ``in_ranges``, the result is range-partitioned by ``data_type``, ``cups`` and ``epoch_s``.
    """
    series_key = ["data_type", "cups"]
    epoch_s = unix_seconds("measured_at")
    # Add epoch_s after repartitioning to avoid shuffling an extra column.
    partitioned = repartition_by_keys(
        readings, [*series_key, epoch_s], in_ranges=in_ranges
    ).withColumn("epoch_s", epoch_s)
    return keep_latest(partitioned, [*series_key, "epoch_s"], "reading_id")


def build_peak_columns() -> dict[str, Column]:
    """Extract each tariff period's time and power from ``peaks``. Power is null if time is null."""
    columns = {}
    for period in TARIFF_PERIODS:
        peak = expr(
            f"try_element_at(filter(peaks, peak -> peak.period_no = {period}), -1)"
        )
        peak_time = unix_seconds(peak.peak_at)
        columns[f"datetime_period_{period}"] = peak_time
        columns[f"max_power_period_{period}"] = when(
            peak_time.isNotNull(), nan_to_null(peak.max_kw)
        )
    return columns


def build_consumption_layout() -> RecordLayout:
    """Build the record layout for storing and publishing hourly and quarter-hourly readings."""
    return _layout(struct("measured_at", "kwh", "obtain_method"))


def build_peaks_layout() -> RecordLayout:
    """Build the record layout for storing and publishing monthly peaks."""
    return _layout(build_struct(build_peak_columns()))


def _layout(fields: Column) -> RecordLayout:
    keys = {"cups": col("cups"), "timestamp": unix_seconds("measured_at")}
    return RecordLayout(keys, families={"info": fields}, order=["reading_id"])


def consumption_normalize(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write hourly and quarter-hourly consumption as keyed records, sorted by supply and time."""
    landed = read_table(spark, data_dir, "meter_readings")
    readings = get_distributor_readings(landed, *CONSUMPTION_TYPES)
    records = deduplicate_per_second(readings, in_ranges=True).select(
        "cups",
        "data_type",
        "epoch_s",
        row_key(col("cups"), col("epoch_s")).alias("row_key"),
        "measured_at",
        nan_to_null(col("kwh")).alias("kwh"),
        "obtain_method",
    )
    table = Warehouse(spark, warehouse).table("consumption", partition_by=["data_type"])
    with scoped_settings(spark, SMALL_SPLIT_SETTINGS):
        return table.replace(
            records.sortWithinPartitions("data_type", "cups", "epoch_s")
        )


def max_power_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_USER,
    warehouse: str | None = None,
) -> DataFrame:
    """Store monthly peaks as sparse raw records with one time and power per tariff period."""
    landed = read_table(spark, data_dir, "meter_readings")
    readings = deduplicate_per_second(get_distributor_readings(landed, "max_power"))
    rows = readings.withColumn("collection", col("data_type"))
    Warehouse(spark, warehouse).raw.upsert(rows, SOURCE, build_peaks_layout(), user)
    return (
        readings.select("cups", "epoch_s", "peaks")
        .withColumns(build_peak_columns())
        .drop("peaks")
    )
