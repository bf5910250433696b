"""Plan the incremental request windows for devices on the metering platform."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct, transform

from meterloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    replace_utc_date,
    parse_day,
    start_of_day,
    utc_date,
)
from meterloom.operators.cells import latest_value
from meterloom.operators.columns import cross_join_variants
from meterloom.operators.ordering import top_n_per_group
from meterloom.plans.periods import period_end, period_starts
from meterloom.session import materialize
from meterloom.settings import DEFAULT_RUN_DATE
from meterloom.sinks.tables import KeyedTable
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table


@dataclass(frozen=True)
class Frequency:
    """A frequency served by the platform, with its request window length and reading interval."""

    frequency: str
    window_months: int
    step_months: int
    step_seconds: int


FREQUENCIES = (
    Frequency("data_1h", window_months=1, step_months=0, step_seconds=SECONDS_PER_HOUR),
    Frequency(
        "data_daily", window_months=6, step_months=0, step_seconds=SECONDS_PER_DAY
    ),
    Frequency("data_month", window_months=12, step_months=1, step_seconds=0),
)

SERIES_KEY = ["device", "frequency"]


def select_frequencies(name: str) -> Sequence[Frequency]:
    """Return the frequencies matching ``name``, where ``all`` matches every frequency."""
    selected = [freq for freq in FREQUENCIES if name in (freq.frequency, "all")]
    if not selected:
        valid_names = ", ".join(freq.frequency for freq in FREQUENCIES)
        raise ValueError(
            f"the frequency must be one of {valid_names} or all, got {name!r}"
        )
    return selected


def extract_platform_supplies(raw_cells: DataFrame) -> DataFrame:
    """Extract ``user_id``, ``device`` and ``cups`` rows from every user's raw supplies table."""
    return (
        raw_cells.filter("collection = 'supplies'")
        .groupBy("user_id", col("row_key").alias("device"))
        .agg(latest_value("info:cups").alias("cups"))
    )


def select_device_batch(
    raw_cells: DataFrame,
    user: str = "all",
    after: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return up to ``limit`` devices per user following ``after``, in lexicographic ID order."""
    devices = extract_platform_supplies(raw_cells)
    if user != "all":
        devices = devices.filter(col("user_id") == user)
        if devices.isEmpty():
            raise ValueError(f"the user {user!r} has no supplies on the platform")
    if after is not None:
        devices = devices.filter(col("device") > after)
    if limit is not None:
        devices = top_n_per_group(
            devices, ["user_id"], ["device"], limit, "device_no"
        ).drop("device_no")
    return devices


def parse_landed_coverage(gather_state: DataFrame) -> DataFrame:
    """Return each series' coverage (``date_from`` to ``date_to``) from the landed state."""
    return (
        gather_state.filter("job = 'metering'")
        .groupBy(col("entity_id").alias("device"), col("data_type").alias("frequency"))
        .agg(F.min("date_ini").alias("date_from"), F.max("date_end").alias("date_to"))
    )


def get_report_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores each series' latest result and the ``run_id`` that wrote it."""
    return warehouse.keyed("state/metering", SERIES_KEY)


def read_reported_coverage(warehouse: Warehouse) -> DataFrame:
    """Read each series' coverage from the report table, which is empty before the first run."""
    schema = "device string, frequency string, date_from timestamp, date_to timestamp"
    return get_report_table(warehouse).read_or_empty(schema)


def read_combined_coverage(warehouse: Warehouse, gather_state: DataFrame) -> DataFrame:
    """Merge the landed state and the report table into one coverage range per series."""
    by_series = (
        parse_landed_coverage(gather_state)
        .union(read_reported_coverage(warehouse))
        .groupBy(*SERIES_KEY)
    )
    return by_series.agg(
        F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to")
    )


def plan_series(
    devices: DataFrame,
    frequencies: Sequence[Frequency],
    coverage: DataFrame,
    since: date | None,
    until: date,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per device and frequency with its coverage, ``start`` and ``windows``.

    A series starts at ``since`` if given, otherwise at the end of its coverage. With neither, it
    has no windows. Window end dates are inclusive, and the last window is not clipped to ``until``.
    ``per`` adds columns to the series key; they must exist in both ``devices`` and ``coverage``.
    """
    start = lit(start_of_day(since)) if since else col("date_to")
    window_length = col("window_months"), lit(0)
    windows = transform(
        period_starts(utc_date(start), lit(until), *window_length),
        lambda day: struct(
            replace_utc_date(start, day).alias("window_from"),
            replace_utc_date(start, period_end(day, *window_length)).alias("window_to"),
        ),
    )
    return (
        cross_join_variants(devices.select(*per, "device").distinct(), frequencies)
        .join(
            coverage.select(*per, *SERIES_KEY, "date_from", "date_to"),
            [*per, *SERIES_KEY],
            "left",
        )
        .withColumns({"start": start, "windows": windows})
    )


def explode_request_windows(series: DataFrame) -> DataFrame:
    """Explode the planned series into one row per request window."""
    windows = series.select(
        *SERIES_KEY, posexplode("windows").alias("window_no", "window")
    )
    return windows.select(*SERIES_KEY, "window_no", "window.*")


def metering_request_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Plan the requests that bring each platform device and frequency up to the run date."""
    devices = extract_platform_supplies(read_table(spark, data_dir, "raw_cells"))
    gather_state = read_table(spark, data_dir, "gather_state")
    coverage = read_combined_coverage(Warehouse(spark, warehouse), gather_state)
    return explode_request_windows(
        plan_series(devices, FREQUENCIES, coverage, None, parse_day(run_date))
    )


def metering_worklist_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    after: str | None = "3000",
    limit: int | None = 20,
    frequency: str = "all",
    warehouse: str | None = None,
) -> DataFrame:
    """List each user's next batch of devices so that a long ingestion can run in batches."""
    frequencies = select_frequencies(frequency)
    batch = select_device_batch(
        read_table(spark, data_dir, "raw_cells"), after=after, limit=limit
    )
    devices = materialize(batch, "devices")
    Warehouse(spark, warehouse).work_list("devices").replace(
        devices.select("user_id", "device")
    )
    return cross_join_variants(devices, frequencies).select(
        "user_id", *SERIES_KEY, "cups"
    )
