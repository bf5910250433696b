"""Simulate a repair schedule and compute the final chunk states from reading arrival times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, unix_seconds

from meterloom.functions.numbers import floor_div
from meterloom.functions.times import SECONDS_PER_DAY, parse_day, start_of_day
from meterloom.jobs.meter_gather import count_landed_timestamps, get_dated_readings
from meterloom.plans.chunks import (
    CHUNK_KEY,
    POLICY_REPAIR,
    SERIES_KEY,
    STATE_COLUMNS,
    build_run_chunks,
    read_stored_chunks,
)
from meterloom.plans.lifetimes import get_latest_listings, with_lifetime
from meterloom.session import materialize
from meterloom.settings import DEFAULT_RUN_DATE
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table


def find_first_seen_runs(
    meter_readings: DataFrame, first_run: date, every_days: int
) -> DataFrame:
    """Return each series' distinct timestamps with ``run_no``, the first repair after landing."""
    if every_days < 1:
        raise ValueError(f"repairs must be at least a day apart, got {every_days}")
    delay_seconds = unix_seconds(F.min("landed_at")) - int(
        start_of_day(first_run).timestamp()
    )
    runs_missed = greatest(
        floor_div(delay_seconds, every_days * SECONDS_PER_DAY) + 1, lit(0)
    )
    by_timestamp = get_dated_readings(meter_readings).groupBy(
        *SERIES_KEY, "measured_at", "local_day"
    )
    return by_timestamp.agg((runs_missed + 1).alias("run_no"))


def compute_final_chunk_states(
    due_chunks: DataFrame, first_seen_runs: DataFrame
) -> DataFrame:
    """Return the state and ``n_attempts`` of each due chunk after its last repair attempt.

    Once a timestamp has landed, every later run sees it, so the runs need not be simulated
    iteratively. A chunk's count is a cumulative sum over the runs that add values to it, and the
    chunk is fetched until that sum reaches its total or its retries are exhausted.
    """
    chunk_window = Window.partitionBy(*CHUNK_KEY).orderBy("run_no")
    previous_runs = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    group_cols = [name for name in STATE_COLUMNS if name != "n_values"]
    return (
        count_landed_timestamps(
            due_chunks.select(*group_cols), first_seen_runs, "run_no"
        )
        .withColumn(
            "n_earlier", coalesce(F.sum("n_landed").over(previous_runs), lit(0))
        )
        .withColumn(
            "is_fetched",
            expr("run_no = 1 OR (run_no <= retries AND n_earlier < total)"),
        )
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(n_landed) FILTER (WHERE is_fetched), 0) AS n_values"),
            expr("coalesce(max(run_no) FILTER (WHERE is_fetched), 1) AS last_gain"),
        )
        .withColumn(
            "n_attempts", expr("int(if(n_values >= total, last_gain, retries))")
        )
        .withColumn("retries", col("retries") - col("n_attempts"))
        .select(*STATE_COLUMNS, "n_attempts")
    )


def meter_repair_until_settled(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    first_run: str = "2022-03-07",
    every_days: int = 7,
    warehouse: str | None = None,
) -> DataFrame:
    """Simulate repairs over late-arriving readings until every chunk is complete or out of retries.

    This shows whether the retry limit covers the arrival delays. No readings are delivered, so the
    final state is written to a separate table instead of the gather jobs' state table.
    """
    run_day = parse_day(run_date)
    target = Warehouse(spark, warehouse)
    readings = read_table(spark, data_dir, "meter_readings")
    first_seen_runs = find_first_seen_runs(readings, parse_day(first_run), every_days)
    lifetimes = with_lifetime(
        get_latest_listings(read_table(spark, data_dir, "supplies")), run_day
    )
    stored_chunks = read_stored_chunks(
        target, read_table(spark, data_dir, "gather_state")
    )
    chunks = materialize(
        build_run_chunks(lifetimes, stored_chunks, POLICY_REPAIR, run_day), "chunks"
    )

    skipped_chunks = chunks.filter("NOT is_due").select(*STATE_COLUMNS, lit(0))
    final_states = compute_final_chunk_states(
        chunks.filter("is_due"), first_seen_runs
    ).union(skipped_chunks)
    is_complete = "coalesce(n_values >= total, false) AS is_complete"
    saved_states = target.table("state/settled_chunks").replace(final_states)
    return saved_states.selectExpr(
        *CHUNK_KEY, "n_attempts", "n_values", "total", "retries", is_complete
    )
