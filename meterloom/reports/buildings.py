"""Building reports that join inventory, meter, efficiency measure and certificate data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    least,
    lit,
    split,
    struct,
    try_divide,
    when,
)

from meterloom.functions.times import utc_date
from meterloom.jobs.certificates import (
    KEY_FIELD,
    build_pages_and_versions,
    extract_page_records,
    build_snapshot_cells,
)
from meterloom.jobs.inventory import get_current_buildings
from meterloom.jobs.measures import build_measure_records
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.graph import select_nodes
from meterloom.operators.joins import attach_days, salted_join
from meterloom.reports.consumption import compute_daily_usage, compute_monthly_usage
from meterloom.sources.tables import read_table

# Days compared before and after a measure, and the minimum number of complete days on each side.
COMPARISON_WINDOW_DAYS = 28
MIN_COMPARISON_DAYS = 7


def get_building_supplies(graph: DataFrame) -> DataFrame:
    """Return the distinct ``(building_code, cups)`` pairs of the graph's building spaces."""
    spaces = select_nodes(graph, "BuildingSpace", "space_id", "building_code", "cups")
    return spaces.drop("space_id").dropna().distinct()


def compute_energy_intensity(
    buildings: DataFrame, supplies: DataFrame, meter_readings: DataFrame
) -> DataFrame:
    """Compute each building's monthly usage, in total and per square metre of built area."""
    area = col("sup_const_total")
    return (
        compute_monthly_usage(supplies, "building_code", meter_readings)
        .join(buildings, "building_code")
        .select(
            "building_code",
            "month_start",
            "municipi",
            area.alias("area_m2"),
            "n_supplies",
            "n_hours",
            "kwh",
            when(area > 0, col("kwh") / area).alias("kwh_per_m2"),
        )
    )


def compare_usage_around_measures(
    measures: DataFrame, supplies: DataFrame, daily_usage: DataFrame
) -> DataFrame:
    """Compute mean daily usage before and after each measure, for each supply of its building.

    Measures in a building often share dates, so each distinct date range is aggregated only once.
    """
    period_key = ["building_code", "first_day", "last_day"]
    dated_measures = measures.filter("date_start <= date_end").withColumns(
        {
            "first_day": utc_date(col("date_start")),
            "last_day": utc_date(col("date_end")),
        }
    )
    windows_expr = f"""inline(array(
        struct(false AS is_after, first_day - {COMPARISON_WINDOW_DAYS} AS since, first_day - 1 AS until),
        struct(true AS is_after, last_day + 1 AS since, last_day + {COMPARISON_WINDOW_DAYS} AS until)))"""
    supply_periods = salted_join(
        dated_measures.select(*period_key).distinct(), supplies, ["building_code"]
    )
    complete_days = daily_usage.filter("is_complete").select("cups", "local_day", "kwh")
    kwh_before, kwh_after = (
        when(condition, col("kwh")) for condition in (~col("is_after"), col("is_after"))
    )
    mean_usage = (
        attach_days(
            supply_periods.selectExpr("*", windows_expr),
            complete_days,
            ["cups"],
            ("since", "until"),
            "local_day",
        )
        .groupBy(*period_key, "cups")
        .agg(
            count(kwh_before).alias("n_before"),
            count(kwh_after).alias("n_after"),
            avg(kwh_before).alias("kwh_before"),
            avg(kwh_after).alias("kwh_after"),
        )
        .filter(least("n_before", "n_after") >= MIN_COMPARISON_DAYS)
    )
    metric_columns = ("n_before", "n_after", "kwh_before", "kwh_after")
    ratio = try_divide("kwh_after", "kwh_before").alias("after_ratio")
    measure_usage = dated_measures.join(mean_usage, period_key)
    return measure_usage.select(
        "file_id", "row_no", "cups", "building_code", *metric_columns, ratio
    )


def match_certificates(buildings: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each building's certificate count and latest certificate, matched by cadastral plot.

    A certificate references one plot, so certificates are aggregated per plot before the join.
    """
    fields = ("referencia_cadastral", "data_entrada", "qualificacio")
    pivot_exprs = (
        F.max(when(col("qualifier") == f, col("cell_value"))).alias(f) for f in fields
    )
    certificates_per_plot = (
        cells.filter(col("qualifier").isin(*fields) & (col(KEY_FIELD) != ""))
        .groupBy("user_id", KEY_FIELD)
        .agg(*pivot_exprs)
        .groupBy(col("referencia_cadastral").alias("plot"))
        .agg(
            count("*").alias("n"),
            F.max(struct("data_entrada", KEY_FIELD, "user_id", "qualificacio")).alias(
                "newest"
            ),
        )
    )
    plots = array_remove(array_distinct(split("ref_cadastral", ";")), "")
    latest_fields = (
        F.max("newest")[name].alias(name)
        for name in (KEY_FIELD, "data_entrada", "qualificacio")
    )
    return (
        buildings.select("building_code", explode_outer(plots).alias("plot"))
        .join(certificates_per_plot, "plot", "left")
        .groupBy("building_code")
        .agg(coalesce(F.sum("n"), lit(0)).alias("n_certificates"), *latest_fields)
    )


def building_energy_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buildings by their monthly electricity usage per square metre."""
    return compute_energy_intensity(
        get_current_buildings(read_table(spark, data_dir, "sheet_rows")),
        get_building_supplies(read_table(spark, data_dir, "graph_elements")),
        read_table(spark, data_dir, "meter_readings"),
    )


def measure_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily usage before and after each efficiency measure, not adjusted for weather."""
    return compare_usage_around_measures(
        build_measure_records(read_table(spark, data_dir, "sheet_rows")),
        get_building_supplies(read_table(spark, data_dir, "graph_elements")),
        compute_daily_usage(read_table(spark, data_dir, "meter_readings")),
    )


def building_certificate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each building to its latest energy certificate by cadastral reference."""
    pages, versions = build_pages_and_versions(
        read_table(spark, data_dir, "landed_files")
    )
    current_records = extract_page_records(
        pages, keep_latest(versions, ["user_id"], "version_no")
    )
    buildings = get_current_buildings(read_table(spark, data_dir, "sheet_rows"))
    return match_certificates(buildings, build_snapshot_cells(current_records))
