"""Incremental ingestion of platform series: fetch planned windows, store them, report per series.

A run writes the readings, its step log, the report with the new coverage and the series version, in
that order. The last two are written once per run id, so an interrupted run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    map_values,
    max_by,
    posexplode,
    size,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    unix_seconds,
    when,
)

from meterloom.functions.numbers import nan_to_null
from meterloom.functions.records import row_key
from meterloom.functions.times import (
    SECONDS_PER_DAY,
    replace_utc_date,
    parse_day,
    start_of_day,
    utc_date,
    format_utc_timestamp,
)
from meterloom.jobs.fetch import failed_windows
from meterloom.operators.columns import cross_join_variants
from meterloom.operators.pruning import min_timestamp
from meterloom.plans.windows import (
    SERIES_KEY,
    select_device_batch,
    select_frequencies,
    read_combined_coverage,
    plan_series,
    get_report_table,
    read_reported_coverage,
)
from meterloom.session import materialize
from meterloom.settings import DEFAULT_RUN_DATE, DEFAULT_USER
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.run import Run
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

SOURCE = "platform"

# Error reported for a series that has neither saved coverage nor a start date.
NO_START_DATE_ERROR = "can't find data"

REPORT_COLUMNS = [
    *SERIES_KEY,
    "n_saved",
    "date_from",
    "date_to",
    "error_text",
    "updated_at",
]


def fetch_series(series: DataFrame, meter_readings: DataFrame) -> DataFrame:
    """Return all delivered readings that fall within the windows of the planned series.

    A series' windows are contiguous, so they are joined as a single time range.
    """
    last_day_micros = unix_micros(try_element_at("windows", lit(-1)).window_to)
    stop = timestamp_micros(last_day_micros + SECONDS_PER_DAY * 1_000_000).alias("stop")
    time_ranges = series.select(
        *SERIES_KEY, "step_months", "step_seconds", "start", stop
    )
    is_recent = col("measured_at") >= min_timestamp(series, col("start"))
    readings = meter_readings.filter(
        (col("provider") == SOURCE) & is_recent
    ).selectExpr(
        "meter_id AS device",
        "data_type AS frequency",
        "measured_at",
        "kwh",
        "reading_id",
    )
    in_range = readings.join(time_ranges, SERIES_KEY).filter(
        "measured_at >= start AND measured_at < stop"
    )
    return in_range.drop("start", "stop")


def get_measurement_interval(timestamp: Column) -> list[Column]:
    """Return the interval start and end, in epoch seconds, for a planned series' reading."""
    months_later = replace_utc_date(
        timestamp, add_months(utc_date(timestamp), col("step_months"))
    )
    return [
        unix_seconds(timestamp).alias("measurement_start"),
        (unix_seconds(months_later) + col("step_seconds")).alias("measurement_end"),
    ]


def measurements(readings: DataFrame) -> DataFrame:
    """Keep the last delivered reading per series and second, with its interval in epoch seconds.

    ``instants`` lists the distinct timestamps within the second: usually one, at most a million.
    """
    return readings.groupBy(
        *SERIES_KEY, *get_measurement_interval(col("measured_at"))
    ).agg(
        nan_to_null(max_by("kwh", "reading_id")).alias("kwh"),
        F.max("reading_id").alias("reading_id"),
        collect_set("measured_at").alias("instants"),
    )


def store_measurements(
    records: DataFrame,
    warehouse: Warehouse,
    order: Sequence[str],
    user: str | None = None,
) -> None:
    """Upsert measurements into one raw table per frequency, under ``user`` or each row's user."""
    layout = RecordLayout(
        keys={"device": col("device"), "measurement_start": col("measurement_start")},
        families={
            "v": struct(col("kwh").alias("value")),
            "info": struct("measurement_end"),
        },
        order=order,
    )
    warehouse.raw.upsert(
        records.withColumn("collection", col("frequency")), SOURCE, layout, user
    )


def report_series(series: DataFrame, records: DataFrame, run_date: date) -> DataFrame:
    """Build a report row per planned series. Coverage only grows; earlier errors are cleared."""
    series_stats = records.groupBy(*SERIES_KEY).agg(
        F.sum(size("instants")).alias("n_found"),
        F.min(array_min("instants")).alias("first_found"),
        F.max(array_max("instants")).alias("last_found"),
    )
    first_error = get(map_values("errors"), 0)
    return series.join(series_stats, SERIES_KEY, "left").select(
        *SERIES_KEY,
        coalesce("n_found", lit(0)).alias("n_saved"),
        least("date_from", "first_found").alias("date_from"),
        greatest("date_to", "last_found").alias("date_to"),
        when(col("start").isNull(), NO_START_DATE_ERROR)
        .otherwise(first_error)
        .alias("error_text"),
        lit(start_of_day(run_date)).alias("updated_at"),
    )


def build_step_log_lines(series: DataFrame) -> DataFrame:
    """Build log lines with the outcome of every request for each planned series."""

    def format_request(window: Column) -> Column:
        start = format_utc_timestamp(window.window_from)
        end = format_utc_timestamp(window.window_to)
        error = try_element_at("errors", start)
        outcome = when(error.isNull(), "fetched from ").otherwise("failed from ")
        return concat_ws(": ", concat(outcome, start, lit(" to "), end), error)

    request_lines = when(
        col("start").isNull(), lit(["no date to start from"])
    ).otherwise(coalesce(transform("windows", format_request), array()))
    steps = concat(lit(["start"]), request_lines, lit(["finish"]))
    return series.select(*SERIES_KEY, posexplode(steps).alias("line_no", "message"))


def gather_series(
    run: Run, planned_series: DataFrame, meter_readings: DataFrame, run_date: date
) -> DataFrame:
    """Fetch and store the planned series, upsert their report, and return the measurements."""
    failures = failed_windows(run.warehouse, run_date)
    series = materialize(planned_series.join(failures, SERIES_KEY, "left"), "series")
    records = materialize(
        measurements(fetch_series(series, meter_readings)), "measurements"
    )
    store_measurements(records, run.warehouse, ["reading_id"], DEFAULT_USER)
    run.log_each(build_step_log_lines(series))
    run.flush("readings saved to the raw store", once=True)
    report = report_series(series, records, run_date).withColumn("run_id", lit(run.id))
    get_report_table(run.warehouse).upsert(report, run.id)
    return records


def raise_series_version(run: Run) -> None:
    """Increment the zero-based series version after a run, so that readers can detect updates."""
    version_table = run.warehouse.table("state/metering_version")
    if version_table.exists():
        next_version = version_table.read().selectExpr("version + 1 AS version")
    else:
        next_version = run.warehouse.spark.range(0, 1, 1, 1).toDF("version")
    version_table.replace(next_version.withColumn("run_id", lit(run.id)), run.id)


def metering_gather(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency: str = "all",
    date_from: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    user: str = "all",
    after: str | None = None,
    limit: int | None = None,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load platform series from their saved coverage to the run date; return one report row each.

    ``date_from`` overrides the coverage. ``user``, ``after`` and ``limit`` select a device batch.
    The default run id is derived from these parameters, so repeating a call retries the same run.
    """
    frequencies = select_frequencies(frequency)
    since = None if date_from is None else parse_day(date_from)
    until = parse_day(run_date)
    device_batch = select_device_batch(
        read_table(spark, data_dir, "raw_cells"), user, after, limit
    )
    devices = materialize(device_batch.select("user_id", "device"), "devices")
    run_params = (run_date, frequency, user, date_from, after, limit)
    default_id = "-".join(
        ["metering", *("" if param is None else str(param) for param in run_params)]
    )

    target = Warehouse(spark, warehouse)
    with Run(target, SOURCE, run_id or default_id.rstrip("-")) as run:
        if not get_report_table(target).has_load(run.id):
            target.work_list("devices").replace(devices)
            coverage = read_combined_coverage(
                target, read_table(spark, data_dir, "gather_state")
            )
            planned_series = plan_series(devices, frequencies, coverage, since, until)
            gather_series(
                run,
                planned_series,
                read_table(spark, data_dir, "meter_readings"),
                until,
            )
        raise_series_version(run)
    return (
        get_report_table(target)
        .read(keys=cross_join_variants(devices, frequencies))
        .select(*REPORT_COLUMNS)
    )


def metering_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: str = "2021-10-01",
    run_date: str = DEFAULT_RUN_DATE,
    frequency: str = "all",
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill all platform series from ``date_from`` and return the stored measurements."""
    since = parse_day(date_from)
    until = parse_day(run_date)
    frequencies = select_frequencies(frequency)
    devices = select_device_batch(read_table(spark, data_dir, "raw_cells"))
    target = Warehouse(spark, warehouse)
    with Run(target, SOURCE) as run:
        planned_series = plan_series(
            devices, frequencies, read_reported_coverage(target), since, until
        )
        records = gather_series(
            run, planned_series, read_table(spark, data_dir, "meter_readings"), until
        )
    key = row_key(col("device"), col("measurement_start")).alias("row_key")
    return records.select(
        *SERIES_KEY, "measurement_start", "measurement_end", key, "kwh"
    )
