"""Gateway reliability reports. A poll fails if the building's gateway does not connect.

The reports cover both the landed poll log and the polls logged in the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from meterloom.functions.numbers import percentage
from meterloom.functions.times import time_bucket_index, utc_date
from meterloom.jobs.polling import PollLog
from meterloom.operators.ordering import with_position, with_exclusive_cumsum
from meterloom.reports.period import ALL_BUILDINGS, Period, filter_by_buildings
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

FIRST_DAY = "2022/03/27"
LAST_DAY = "2022/04/07"

MINUTES_PER_DAY = 1440


def read_all_polls(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Read all polls from the landed poll log and from the warehouse's own runs."""
    return PollLog(warehouse).after(read_table(warehouse.spark, data_dir, "poll_log"))


def compute_daily_losses(poll_log: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute poll count, failure count and loss rate per building name and UTC day with polls."""
    n_failed = count_if(~col("successful")).alias("n_failed")
    return (
        poll_log.groupBy("building_name", utc_date(col("logged_at")).alias("log_day"))
        .agg(count("*").alias("n_polls"), n_failed, *aggregates)
        .withColumn("loss_pct", percentage(col("n_failed"), col("n_polls")))
    )


def build_loss_calendar(poll_log: DataFrame, period: Period) -> DataFrame:
    """Return the daily losses of every building ever polled, for every day of the period.

    A day without polls has a null loss rate, to distinguish it from a day without failures.
    """
    building_names = poll_log.select(col("building_name").alias("name")).distinct()
    calendar = building_names.withColumn("day", explode(period.days()))
    losses = compute_daily_losses(poll_log.filter(period.holds(col("logged_at"))))
    return (
        calendar.join(losses, expr("name <=> building_name AND day = log_day"), "left")
        .selectExpr(
            "name AS building_name", "day AS log_day", "n_polls", "n_failed", "loss_pct"
        )
        .fillna(0, ["n_polls", "n_failed"])
    )


def compute_availability_by_minute(poll_log: DataFrame) -> DataFrame:
    """Compute the poll success rate per building name and UTC minute of the day."""
    minute = pmod(time_bucket_index(col("logged_at"), 60), lit(MINUTES_PER_DAY)).alias(
        "minute"
    )
    label = "concat(lpad(minute div 60, 2, '0'), ':', lpad(minute % 60, 2, '0')) AS minute_label"
    return (
        poll_log.groupBy("building_name", minute)
        .agg(count("*").alias("n_polls"), count_if("successful").alias("n_successful"))
        .selectExpr(
            "building_name", label, "n_polls", "n_successful / n_polls AS availability"
        )
    )


def rank_failures(poll_log: DataFrame) -> DataFrame:
    """Rank the building names with failed polls by descending failure count, then by name."""
    failed_polls = poll_log.filter(~col("successful"))
    counts = failed_polls.groupBy("building_name").agg(count("*").alias("n_failed"))
    order = [desc("n_failed"), asc_nulls_last("building_name")]
    return with_position(counts, [], order, "rank_no").withColumn(
        "rank_no", col("rank_no") + 1
    )


def find_outages(poll_log: DataFrame) -> DataFrame:
    """Find each building's runs of consecutive failed polls, with their recovery times.

    This is a gaps-and-islands query. The failures in a run and the success that ends it have the
    same number of preceding successes, so one cumulative sum and one aggregation find both.
    """
    polls = poll_log.select("building_id", "logged_at", "poll_id", "successful")
    polls_with_run_no = with_exclusive_cumsum(
        polls,
        ["building_id"],
        ["logged_at", "poll_id"],
        col("successful").cast("int"),
        "run_no",
    )
    failure = when(~col("successful"), struct("logged_at", "poll_id"))
    return (
        polls_with_run_no.groupBy("building_id", "run_no")
        .agg(
            F.min(failure).poll_id.alias("first_poll_id"),
            F.min(failure.logged_at).alias("started_at"),
            F.max(failure.logged_at).alias("last_failed_at"),
            F.max(when(col("successful"), col("logged_at"))).alias("recovered_at"),
            count(failure).alias("n_failed"),
        )
        .filter("n_failed > 0")
        .drop("run_no")
    )


def daily_loss_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    buildings: Sequence[str] = ALL_BUILDINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Report the percentage of failed polls per building and day."""
    target = Warehouse(spark, warehouse)
    polls = filter_by_buildings(read_all_polls(target, data_dir), buildings)
    report = build_loss_calendar(polls, Period.through(first_day, last_day))
    return target.publish("daily_loss_rate", report)


def loss_by_day_label(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report each building's mean daily loss rate per day of the year, such as ``02/Apr``."""
    return (
        compute_daily_losses(read_all_polls(Warehouse(spark, warehouse), data_dir))
        .groupBy("building_name", date_format("log_day", "dd/MMM").alias("day_label"))
        .agg(count("*").alias("n_days"), avg("loss_pct").alias("mean_loss_pct"))
    )


def availability_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    buildings: Sequence[str] = ALL_BUILDINGS,
    warehouse: str | None = None,
) -> DataFrame:
    """Report each building's poll success rate for each minute of the day."""
    target = Warehouse(spark, warehouse)
    polls = filter_by_buildings(read_all_polls(target, data_dir), buildings)
    period = Period.through(first_day, last_day)
    report = compute_availability_by_minute(
        polls.filter(period.holds(col("logged_at")))
    )
    return target.publish("availability_profile", report)


def failure_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = FIRST_DAY,
    stop_day: str = LAST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Rank buildings by failed poll count from ``first_day`` to ``stop_day`` (exclusive)."""
    target = Warehouse(spark, warehouse)
    period = Period.until(first_day, stop_day)
    report = rank_failures(
        read_all_polls(target, data_dir).filter(period.holds(col("logged_at")))
    )
    return target.publish("failure_ranking", report)


def connection_outages(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """List each building's outages and their recovery times."""
    return find_outages(read_all_polls(Warehouse(spark, warehouse), data_dir))
