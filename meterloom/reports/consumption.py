"""Electricity usage per supply and per organization, from the distributor's hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    percentile_approx,
    trunc,
)

from meterloom.functions.numbers import is_finite
from meterloom.functions.times import local_date, local_hours_between
from meterloom.jobs.organizations import resolve_source_roots
from meterloom.jobs.readings import get_distributor_readings
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.operators.spreading import repartition_by_keys
from meterloom.plans.lifetimes import get_latest_listings
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

SUPPLY_DAY_KEY = ["cups", "local_day"]

QUANTILES = {"p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}

# The rank error of an approximate quantile is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 1000


def get_valid_readings(
    meter_readings: DataFrame, data_type: str = "data_1h"
) -> DataFrame:
    """Return the latest reading per supply and timestamp if its ``kwh`` is finite and non-negative.

    Deduplication runs before validation, so an invalid correction drops the timestamp rather than
    restoring the previous value. The result is partitioned by supply and ``local_day``, so daily
    aggregations need no further shuffle.
    """
    readings = get_distributor_readings(meter_readings, data_type).selectExpr(
        "cups",
        "measured_at",
        "kwh",
        "obtain_method <=> 'Estimada' AS is_estimated",
        "reading_id",
    )
    partitioned = repartition_by_keys(
        readings.withColumn("local_day", local_date(col("measured_at"))), SUPPLY_DAY_KEY
    )
    deduplicated = keep_latest(
        partitioned, [*SUPPLY_DAY_KEY, "measured_at"], "reading_id"
    ).drop("reading_id")
    return deduplicated.filter(is_finite(col("kwh")) & (col("kwh") >= 0))


def compute_daily_usage(meter_readings: DataFrame) -> DataFrame:
    """Sum usage per supply and local day, flagging days that have a reading for every hour."""
    day = col("local_day")
    return (
        get_valid_readings(meter_readings)
        .groupBy(*SUPPLY_DAY_KEY)
        .agg(
            F.sum("kwh").alias("kwh"),
            count("*").alias("n_hours"),
            count_if("is_estimated").alias("n_estimated"),
        )
        .withColumn(
            "expected_hours", local_hours_between(day, date_add(day, 1)).cast("int")
        )
        .withColumn("is_complete", col("n_hours") == col("expected_hours"))
    )


def compute_monthly_usage(
    owner_supplies: DataFrame, owner_col: str, meter_readings: DataFrame
) -> DataFrame:
    """Sum monthly usage per owner, given its supplies as distinct ``(owner_col, cups)`` rows.

    Usage is aggregated by month before the join, so a shared supply fans out only its monthly rows.
    """
    sum_exprs = F.sum("n_hours").alias("n_hours"), F.sum("kwh").alias("kwh")
    return (
        compute_daily_usage(meter_readings)
        .groupBy("cups", trunc("local_day", "month").alias("month_start"))
        .agg(*sum_exprs)
        .join(owner_supplies.select(owner_col, "cups"), "cups")
        .groupBy(owner_col, "month_start")
        .agg(count("*").alias("n_supplies"), *sum_exprs)
    )


def compute_load_quantiles(supplies: DataFrame, meter_readings: DataFrame) -> DataFrame:
    """Compute each account's hour count, peak load and quantiles, using a mergeable sketch."""
    approx_quantiles = percentile_approx(
        "kwh", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_valid_readings(meter_readings)
        .join(
            prepare_for_skew_join(
                get_latest_listings(supplies).select("cups", "account")
            ),
            "cups",
        )
        .groupBy("account")
        .agg(
            count("*").alias("n_hours"),
            F.max("kwh").alias("max_kwh"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def daily_consumption(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Sum each supply's corrected hourly readings by local day and flag the complete days."""
    report = compute_daily_usage(read_table(spark, data_dir, "meter_readings"))
    return Warehouse(spark, warehouse).publish("daily_consumption", report)


def root_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each root organization's monthly usage across all accounts in its hierarchy."""
    source_roots = resolve_source_roots(read_table(spark, data_dir, "graph_elements"))
    accounts = source_roots.selectExpr("root_id", "username AS account").distinct()
    root_supplies = get_latest_listings(read_table(spark, data_dir, "supplies")).join(
        accounts, "account"
    )
    return compute_monthly_usage(
        root_supplies, "root_id", read_table(spark, data_dir, "meter_readings")
    )


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of hourly usage per account, for capacity sizing."""
    supplies = read_table(spark, data_dir, "supplies")
    return compute_load_quantiles(
        supplies, read_table(spark, data_dir, "meter_readings")
    )
