"""Incrementally load the consumption series, upserting only new or changed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from meterloom.functions.numbers import nan_to_null
from meterloom.functions.times import parse_day, start_of_day, utc_date
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.pruning import build_period_filter
from meterloom.operators.spreading import repartition_by_keys, estimate_task_count
from meterloom.session import SMALL_SPLIT_SETTINGS, scoped_settings
from meterloom.sinks.tables import KeyedTable
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

READING_KEY = ["provider", "meter_id", "data_type", "measured_at"]


def get_series_table(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return a table keyed by series and timestamp, partitioned by month."""
    return warehouse.keyed(name, ["month", *READING_KEY], partition_by=["month"])


def get_series_values(meter_readings: DataFrame) -> DataFrame:
    """Return both providers' consumption readings that have a timestamp, with NaN as null."""
    day = utc_date(col("measured_at"))
    return meter_readings.filter(
        "data_type != 'max_power' AND measured_at IS NOT NULL"
    ).select(
        (year(day) * 100 + month(day)).alias("month"),
        *READING_KEY,
        nan_to_null(col("kwh")).alias("kwh"),
        "reading_id",
    )


def find_changed_values(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming values that are new or differ from the stored ones (null-safe comparison)."""
    join_keys = ["month", *READING_KEY]
    old_values = stored.selectExpr(
        *join_keys, "'update' AS change_type", "kwh AS old_kwh"
    )
    return (
        incoming.join(old_values, join_keys, "left")
        .filter("change_type IS NULL OR NOT (old_kwh <=> kwh)")
        .selectExpr(
            *join_keys,
            "coalesce(change_type, 'insert') AS change_type",
            "old_kwh",
            "kwh",
        )
    )


def upsert_changed_readings(
    series_table: KeyedTable, meter_readings: DataFrame
) -> DataFrame:
    """Upsert new or changed readings and return those rows. The operation is idempotent."""
    values = get_series_values(meter_readings)
    stored = values.limit(0)
    n_tasks = estimate_task_count(values)
    if series_table.exists():
        month_filter = build_period_filter(values, "month")
        stored = series_table.read(where=month_filter)
        n_tasks = max(
            n_tasks, estimate_task_count(series_table.writes().filter(month_filter))
        )
    # Co-partition both sides so that deduplication and the join share one shuffle.
    incoming = keep_latest(
        repartition_by_keys(values, series_table.key, n_tasks),
        series_table.key,
        "reading_id",
    )
    stored = repartition_by_keys(stored, series_table.key, n_tasks).hint("merge")
    with scoped_settings(values.sparkSession, SMALL_SPLIT_SETTINGS):
        return series_table.upsert(find_changed_values(incoming, stored))


def series_change_only_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    landed_since: str = "2022-03-15",
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert the readings landed on or after ``landed_since`` and return the inserts and updates.

    If the series table does not exist, it is first backfilled from the earlier readings.
    """
    readings = read_table(spark, data_dir, "meter_readings")
    is_recent = col("landed_at") >= start_of_day(parse_day(landed_since))
    series_table = get_series_table(Warehouse(spark, warehouse), "series")
    if not series_table.exists():
        upsert_changed_readings(series_table, readings.filter(~is_recent))
    changes = upsert_changed_readings(series_table, readings.filter(is_recent))
    return changes.selectExpr(*READING_KEY, "change_type", "old_kwh", "kwh AS new_kwh")
