"""Week-ahead hourly load forecast, used to impute readings that have not arrived.

The model is a table of median loads per supply point, local weekday and hour, which is robust to
outliers. Recent weeks are weighted more heavily to track seasonality. Estimates with little history
are shrunk toward the same hour on similar days (weekday or weekend), which is in turn shrunk toward
the supply point's mean.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    percentile,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

from meterloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    local_date,
    local_hour,
    parse_day,
    time_bucket_index,
    time_bucket_start,
    start_of_day,
)
from meterloom.reports.consumption import get_valid_readings
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

HOURS_PER_WEEK = 168
WEEKDAY_HOURS = 120
MIN_READINGS = 2 * HOURS_PER_WEEK

# A reading of this age has weight 1/8. Weights follow a power-law decay, so they never reach zero.
AGE_SCALE_DAYS = 60

# percentile() requires integer frequencies, so weights are rounded up to this unit.
WEIGHT_UNIT = 1e-6

# Prior weights, as pseudo-counts of a supply point's most recent reading.
SIMILAR_DAYS_WEIGHT = 8.0
MEAN_WEIGHT = 0.05


def week_hour(timestamp: Column) -> Column:
    """Return the local hour of the week, where 0 is Monday 00:00."""
    return weekday(local_date(timestamp)) * 24 + local_hour(timestamp)


def aggregate_by_week_hour(readings: DataFrame, start: datetime) -> DataFrame:
    """Return all 168 ``week_hour`` rows per supply point with enough readings before ``start``.

    ``weight`` is the total weight of a row's readings, normalized so that the supply point's latest
    reading has weight 1. ``load`` is their weighted median times ``weight``, and ``mean_kwh`` is
    the supply point's unweighted mean. Readings are first averaged per hour, so each median is
    computed over one value per calendar week.
    """
    measured_at = col("measured_at")
    hourly_df = (
        readings.filter(measured_at < start)
        .groupBy(
            "cups",
            time_bucket_start(
                time_bucket_index(measured_at, SECONDS_PER_HOUR), SECONDS_PER_HOUR
            ).alias("measured_at"),
        )
        .agg(count("*").alias("n"), F.sum("kwh").alias("kwh"))
    )
    weight = F.pow(
        1
        + (start.timestamp() - unix_seconds(measured_at))
        / (AGE_SCALE_DAYS * SECONDS_PER_DAY),
        -3,
    )
    median = percentile(col("kwh") / col("n"), 0.5, ceil(weight / WEIGHT_UNIT))
    week_hour_stats = hourly_df.groupBy(
        "cups", week_hour(measured_at).alias("week_hour")
    ).agg(
        F.sum("n").alias("n"),
        F.sum("kwh").alias("kwh"),
        F.max(weight).alias("newest"),
        struct(F.sum(weight).alias("weight"), median.alias("median")).alias("typical"),
    )
    supply_stats = week_hour_stats.groupBy("cups").agg(
        F.sum("n").alias("n"),
        (F.sum("kwh") / F.sum("n")).alias("mean_kwh"),
        F.max("newest").alias("newest"),
        map_from_entries(collect_list(struct("week_hour", "typical"))).alias("week"),
    )
    dense_week = expr(
        f"transform(sequence(0, {HOURS_PER_WEEK - 1}), hour -> week[hour])"
    )
    return (
        supply_stats.filter(col("n") >= MIN_READINGS)
        .select("*", posexplode(dense_week).alias("week_hour", "typical"))
        .selectExpr(
            "cups",
            "week_hour",
            "coalesce(typical.weight / newest, 0) AS weight",
            "coalesce(typical.weight / newest * typical.median, 0) AS load",
            "mean_kwh",
        )
    )


def fit_typical_loads(readings: DataFrame, start: datetime) -> DataFrame:
    """Fit ``forecast_kwh`` per supply point and ``week_hour`` on readings before ``start``."""
    hour, load, weight = map(col, ("week_hour", "load", "weight"))
    similar_days_window = Window.partitionBy("cups", hour % 24, hour < WEEKDAY_HOURS)
    similar_days_prior = _shrink_toward_prior(
        F.sum(load).over(similar_days_window),
        F.sum(weight).over(similar_days_window),
        col("mean_kwh"),
        MEAN_WEIGHT,
    )
    forecast = _shrink_toward_prior(
        load, weight, similar_days_prior, SIMILAR_DAYS_WEIGHT
    ).alias("forecast_kwh")
    return aggregate_by_week_hour(readings, start).select(
        "cups", "week_hour", forecast, "mean_kwh"
    )


def _shrink_toward_prior(
    weighted_sum: Column, weight: Column, prior: Column, prior_weight: float
) -> Column:
    """Shrink a weighted mean toward ``prior``; the smaller ``weight`` is, the more it shrinks."""
    return (weighted_sum + prior * prior_weight) / (weight + prior_weight)


def forecast_week(model: DataFrame, readings: DataFrame, start: datetime) -> DataFrame:
    """Forecast the 168 hours from ``start`` and left join the actual readings."""
    start_epoch = int(start.timestamp())
    epoch_seconds = sequence(
        lit(start_epoch),
        lit(start_epoch + (HOURS_PER_WEEK - 1) * SECONDS_PER_HOUR),
        lit(SECONDS_PER_HOUR),
    )
    forecast_hours = (
        model.filter("week_hour = 0")
        .select("cups", explode(epoch_seconds).alias("seconds"))
        .select("cups", timestamp_seconds("seconds").alias("hour_start"))
        .withColumn("week_hour", week_hour(col("hour_start")))
    )
    in_week = col("measured_at").between(start, start + timedelta(hours=HOURS_PER_WEEK))
    actuals = readings.filter(in_week).selectExpr(
        "cups", "measured_at hour_start", "kwh actual_kwh"
    )
    return forecast_hours.join(model, ["cups", "week_hour"]).join(
        actuals, ["cups", "hour_start"], "left"
    )


def compute_forecast_error(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and a per-supply mean baseline."""
    return forecast.selectExpr(
        "count(actual_kwh) AS n_hours",
        "sum(abs(actual_kwh - forecast_kwh)) AS error_kwh",
        "sum(abs(actual_kwh - mean_kwh)) AS error_of_mean_kwh",
    )


def hourly_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2022-04-03",
    warehouse: str | None = None,
) -> DataFrame:
    """Forecast the week from ``first_day`` for supply points with at least two weeks of history.

    The model is stored, and its error against that week's readings is published as a report.
    """
    start = start_of_day(parse_day(first_day))
    target = Warehouse(spark, warehouse)
    readings = get_valid_readings(read_table(spark, data_dir, "meter_readings"))
    model = target.table("models/typical_loads").replace(
        fit_typical_loads(readings, start)
    )
    forecast = target.publish(
        "hourly_load_forecast", forecast_week(model, readings, start)
    )
    target.publish("hourly_load_forecast_error", compute_forecast_error(forecast))
    return forecast.select("cups", "hour_start", "forecast_kwh", "actual_kwh")
