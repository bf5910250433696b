"""Daily temperatures and heating degree days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, when

from meterloom.functions.numbers import is_finite
from meterloom.functions.times import local_date
from meterloom.sources.tables import read_table

# Daily mean temperature, in degrees Celsius, below which buildings need heating.
BASE_TEMPERATURE = 18.0

# With fewer observed hours, the daily mean is too sensitive to which hours are missing.
MIN_HOURS_PER_DAY = 20


def compute_degree_days(
    weather_obs: DataFrame, base: float = BASE_TEMPERATURE
) -> DataFrame:
    """Compute the mean temperature and heating degrees below ``base`` per station and local day.

    Duplicate observations for an hour are collapsed to the mean of their distinct values.
    """
    degrees_below_base = greatest(base - col("mean_temperature"), lit(0.0))
    return (
        weather_obs.filter(is_finite(col("temperature")))
        .groupBy("station_id", "observed_at")
        .agg(expr("avg(DISTINCT temperature) AS temperature"))
        .groupBy("station_id", local_date(col("observed_at")).alias("local_day"))
        .agg(count("*").alias("n_hours"), avg("temperature").alias("mean_temperature"))
        .withColumn(
            "heating_degrees",
            when(col("n_hours") >= MIN_HOURS_PER_DAY, degrees_below_base),
        )
    )


def station_degree_days(
    spark: SparkSession, data_dir: str, *, base: float = BASE_TEMPERATURE
) -> DataFrame:
    """Aggregate hourly weather into each station's daily mean temperature and heating degrees."""
    return compute_degree_days(read_table(spark, data_dir, "weather_obs"), base)
