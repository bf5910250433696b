"""Weather baselines: linear regression of each supply point's daily usage on heating degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    regr_intercept,
    regr_slope,
    sqrt,
)

from meterloom.jobs.weather import get_observed_spaces
from meterloom.reports.consumption import compute_daily_usage
from meterloom.reports.degree_days import compute_degree_days
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

# A fit requires at least this many days and a heating degree range above this threshold.
MIN_TRAINING_DAYS = 14
MIN_DEGREE_DAY_RANGE = 1.0


def build_training_days(
    graph: DataFrame, daily_usage: DataFrame, degree_days: DataFrame
) -> DataFrame:
    """Join each supply point's complete days to the heating degrees at its lowest-id station."""
    spaces = get_observed_spaces(graph).dropna(subset=["cups", "station_id"])
    stations = spaces.groupBy("cups").agg(F.min("station_id").alias("station_id"))
    return (
        daily_usage.filter("is_complete")
        .join(stations, "cups")
        .join(
            degree_days.filter("heating_degrees IS NOT NULL"),
            ["station_id", "local_day"],
        )
        .select("cups", "station_id", "kwh", "heating_degrees")
    )


def fit_baselines(training_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression and compute its RMSE for each supply point with enough data.

    RMSE is computed from the residuals, because subtracting sums of squares loses precision when
    the fit is good. This requires a window, whose partitions hold one row per calendar day.
    """
    group_keys = ["cups", "station_id"]
    supply_window = Window.partitionBy(*group_keys)
    kwh = col("kwh")
    degrees = col("heating_degrees")
    coefficients = {
        "base_kwh": regr_intercept(kwh, degrees).over(supply_window),
        "kwh_per_degree": regr_slope(kwh, degrees).over(supply_window),
    }
    residual = kwh - col("base_kwh") - col("kwh_per_degree") * degrees
    return (
        training_df.withColumns(coefficients)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_days"),
            *(first(name).alias(name) for name in coefficients),
            sqrt(avg(residual * residual)).alias("rmse"),
            (F.max(degrees) - F.min(degrees)).alias("span"),
        )
        .filter(
            (col("n_days") >= MIN_TRAINING_DAYS) & (col("span") > MIN_DEGREE_DAY_RANGE)
        )
        .drop("span")
    )


def weather_baseline_fit(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Fit and store each supply point's daily base load and extra usage per heating degree."""
    training_df = build_training_days(
        read_table(spark, data_dir, "graph_elements"),
        compute_daily_usage(read_table(spark, data_dir, "meter_readings")),
        compute_degree_days(read_table(spark, data_dir, "weather_obs")),
    )
    model_table = Warehouse(spark, warehouse).table("models/weather_baselines")
    return model_table.replace(fit_baselines(training_df))
