"""Operational reports for gather jobs: delays, gaps behind the watermark, and orphaned state."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from meterloom.functions.times import SECONDS_PER_HOUR, utc_date
from meterloom.jobs.series import READING_KEY
from meterloom.jobs.weather import get_observed_spaces, get_active_stations
from meterloom.operators.dedupe import find_non_repeated_rows
from meterloom.operators.series import find_time_gaps
from meterloom.plans.windows import extract_platform_supplies
from meterloom.sources.tables import read_table


def compute_landing_delays(meter_readings: DataFrame) -> DataFrame:
    """Count distinct readings by provider, data type and UTC days until they first landed.

    ``share_landed`` is the cumulative fraction of readings that landed within that delay, per
    provider and data type.
    """
    group_cols = ["provider", "data_type"]
    delay = datediff(utc_date(F.min("landed_at")), utc_date(col("measured_at")))
    window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("n_instants").over(window.orderBy("delay_days"))
    cumulative_share = cumulative_count / F.sum("n_instants").over(window)
    return (
        meter_readings.filter("measured_at IS NOT NULL")
        .groupBy(*READING_KEY)
        .agg(delay.alias("delay_days"))
        .groupBy(*group_cols, "delay_days")
        .agg(count("*").alias("n_instants"))
        .withColumn("share_landed", cumulative_share)
    )


def find_state_mismatches(
    ids_by_job: Mapping[str, DataFrame], gather_state: DataFrame
) -> DataFrame:
    """Find each job's entities that exist only in the source or only in the gather state."""
    tagged_ids = (ids.select(lit(job), *ids.columns) for job, ids in ids_by_job.items())
    source_ids = (
        reduce(DataFrame.union, tagged_ids).toDF("job", "entity_id").dropna().distinct()
    )
    state_ids = (
        gather_state.filter(col("job").isin(*ids_by_job))
        .select(*source_ids.columns)
        .distinct()
    )
    return find_non_repeated_rows(
        {"no_state": source_ids, "entity_gone": state_ids}, "status"
    )


def reading_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days readings take to land, which determines the backfill window needed."""
    return compute_landing_delays(read_table(spark, data_dir, "meter_readings"))


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in active stations' weather observations; the gather job never backfills them."""
    stations = get_active_stations(
        get_observed_spaces(read_table(spark, data_dir, "graph_elements"))
    )
    observations = read_table(spark, data_dir, "weather_obs")
    gaps = find_time_gaps(observations, ["station_id"], "observed_at", SECONDS_PER_HOUR)
    return gaps.join(stations, "station_id", "left_semi")


def gather_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplies, devices and stations without landed state, and orphaned state rows."""
    spaces = get_observed_spaces(read_table(spark, data_dir, "graph_elements"))
    ids_by_job = {
        "meter": read_table(spark, data_dir, "supplies").select("cups"),
        "metering": extract_platform_supplies(
            read_table(spark, data_dir, "raw_cells")
        ).select("device"),
        "weather": spaces.select("station_id"),
    }
    return find_state_mismatches(
        ids_by_job, read_table(spark, data_dir, "gather_state")
    )
