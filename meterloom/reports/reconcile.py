"""Reconciliation reports: matches and mismatches between two sources for the same entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, left, lit, trim, when

from meterloom.functions.text import ascii_upper
from meterloom.jobs.catalogue import (
    parse_controller_exports,
    is_point,
    get_valid_listed_points,
)
from meterloom.operators.dedupe import find_non_repeated_rows
from meterloom.operators.joins import prepare_for_skew_join, salted_join
from meterloom.plans.windows import extract_platform_supplies
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

NAME = ["building_id", "point_name"]
OBJECT_KEY = ["building_id", "object_type", "object_id"]

# Any characters beyond this length are a suffix that identifies a meter at the supply point.
SUPPLY_CODE_LENGTH = 20


def find_mismatches(
    label: str, source_df: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Find rows that occur exactly once across ``source_df`` and the catalogue.

    Only buildings present in ``source_df`` are reported.
    """
    buildings = prepare_for_skew_join(source_df.select("building_id").distinct())
    unmatched = find_non_repeated_rows(
        {label: source_df, "catalogue": catalogue.select(*source_df.columns)},
        "found_in",
    )
    return unmatched.join(buildings, "building_id", "left_semi")


def match_exports(exports: DataFrame, device_points: DataFrame) -> DataFrame:
    """Join exported values to all catalogue rows with the same building and null-safe name."""
    values = exports.select("file_id", "record_no", *NAME, "export_type", "raw_value")
    points = device_points.select(*NAME, "point_id", "object_type", "object_id")
    return salted_join(values.filter("building_id IS NOT NULL"), points, NAME).select(
        "file_id",
        "record_no",
        "point_id",
        *NAME,
        "export_type",
        "raw_value",
        *OBJECT_KEY[1:],
    )


def match_point_lists(listed_points: DataFrame, device_points: DataFrame) -> DataFrame:
    """Join listed points to all catalogue points with the same building, object type and id."""
    entries = listed_points.selectExpr(
        "file_id", "record_no", *OBJECT_KEY, "point_name AS listed_name"
    )
    points = device_points.filter(is_point(col("object_type"))).dropna(
        subset=OBJECT_KEY
    )
    points = points.selectExpr(*OBJECT_KEY, "point_id", "point_name AS catalogue_name")
    name_exprs = (
        "listed_name",
        "catalogue_name",
        "listed_name <=> catalogue_name AS same_name",
    )
    matched = salted_join(entries.dropna(subset=OBJECT_KEY), points, OBJECT_KEY)
    return matched.selectExpr(
        "file_id", "record_no", "point_id", *OBJECT_KEY, *name_exprs
    )


def supply_code(cups: Column) -> Column:
    """Normalize a supply code: trim it, drop the meter suffix and convert it to upper case."""
    return ascii_upper(left(trim(cups), lit(SUPPLY_CODE_LENGTH)))


def compare_supply_sources(supplies: DataFrame, devices: DataFrame) -> DataFrame:
    """Count accounts and platform devices per supply code, and add a match ``status``."""
    code = supply_code(col("cups")).alias("cups")
    account_counts = supplies.groupBy(code).agg(
        count_distinct("account").alias("n_accounts")
    )
    device_counts = devices.groupBy(code).agg(count("*").alias("n_devices"))
    status = (
        when(col("n_devices") == 0, "distributor_only")
        .when(col("n_accounts") == 0, "platform_only")
        .otherwise("both")
    )
    joined = account_counts.join(device_counts, "cups", "full").filter("cups != ''")
    return joined.fillna(0).withColumn("status", status)


def controller_export_reconcile(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report point name mismatches between each building's controller exports and catalogue."""
    exported_names = parse_controller_exports(
        read_table(spark, data_dir, "landed_files")
    ).select(*NAME)
    report = find_mismatches(
        "export", exported_names, read_table(spark, data_dir, "device_points")
    )
    return Warehouse(spark, warehouse).publish("controller_export_reconcile", report)


def point_list_reconcile(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report object mismatches between each building's point lists and catalogue."""
    listed_points = get_valid_listed_points(
        read_table(spark, data_dir, "landed_files")
    ).select(*OBJECT_KEY)
    points = read_table(spark, data_dir, "device_points").filter(
        is_point(col("object_type"))
    )
    report = find_mismatches("point_list", listed_points, points)
    return Warehouse(spark, warehouse).publish("point_list_reconcile", report)


def controller_export_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich exported values with the object type and id of the same-named catalogue point."""
    exports = parse_controller_exports(read_table(spark, data_dir, "landed_files"))
    return match_exports(exports, read_table(spark, data_dir, "device_points"))


def point_list_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listed points to catalogue points by object type and id to detect renames."""
    listed_points = get_valid_listed_points(read_table(spark, data_dir, "landed_files"))
    return match_point_lists(
        listed_points, read_table(spark, data_dir, "device_points")
    )


def supply_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each supply point is in the distributor data, metering platform or both."""
    cups_cells = read_table(spark, data_dir, "raw_cells").filter("qualifier = 'cups'")
    return compare_supply_sources(
        read_table(spark, data_dir, "supplies"), extract_platform_supplies(cups_cells)
    )
