"""The date range to fetch for each supply, and the work buckets for each account's supplies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when

from meterloom.functions.numbers import ceil_div
from meterloom.functions.records import row_key
from meterloom.functions.times import parse_day, parse_slash_date
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.ordering import with_position
from meterloom.settings import DEFAULT_RUN_DATE
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

SUPPLIES_PER_BUCKET = 4


def get_planning_horizon(run_date: date) -> date:
    """Return the date that a run plans up to: the day after ``run_date``."""
    return run_date + timedelta(days=1)


def get_latest_listings(supplies: DataFrame) -> DataFrame:
    """Return the latest listing for each supply, which also determines the supply's account."""
    return keep_latest(supplies.filter("cups IS NOT NULL"), ["cups"], "listing_id")


def with_lifetime(listings: DataFrame, run_date: date) -> DataFrame:
    """Add ``status`` and the period from ``date_ini`` to ``date_end``.

    A supply is *rejected* if its start date cannot be parsed, *finished* if it ends on or before
    the planning horizon, and otherwise *open*, with the horizon as its end date.
    """
    start, end = (
        parse_slash_date(col(name)) for name in ("valid_date_from", "valid_date_to")
    )
    horizon = lit(get_planning_horizon(run_date))
    status = (
        when(start.isNull(), "rejected")
        .when(end <= horizon, "finished")
        .otherwise("open")
    )
    return listings.withColumns(
        {
            "status": status,
            "date_ini": start,
            "date_end": when(start.isNotNull(), least(end, horizon)),
        }
    )


def quarantine_supplies(
    supplies: DataFrame, lifetimes: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert rejected supplies and listings with no supply code into the rejects table."""
    listing_cols = ["listing_id", "account", "cups", "valid_date_from"]
    rejected = lifetimes.filter("status = 'rejected'")
    missing_cups = supplies.filter("cups IS NULL")
    warehouse.rejects("supplies", ["listing_id"]).upsert(
        rejected.select(*listing_cols, lit("unreadable start").alias("reason")).union(
            missing_cups.select(*listing_cols, lit("no supply code"))
        )
    )


def assign_work_buckets(
    supplies: DataFrame, bucket_size: int = SUPPLIES_PER_BUCKET
) -> DataFrame:
    """Assign each account's listings to buckets in ``listing_id`` order.

    Bucket 0 contains only the first listing; later buckets hold up to ``bucket_size`` listings.
    """
    listings = supplies.select("listing_id", "account", "cups")
    return (
        with_position(listings, ["account"], ["listing_id"], "position_no")
        .withColumn("bucket_no", ceil_div(col("position_no"), bucket_size))
        .withColumn("work_key", row_key(col("account"), col("bucket_no")))
    )


def supply_lifetimes(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute the date range to fetch per supply, and quarantine those with an invalid start."""
    supplies = read_table(spark, data_dir, "supplies")
    lifetimes = with_lifetime(get_latest_listings(supplies), parse_day(run_date))
    quarantine_supplies(supplies, lifetimes, Warehouse(spark, warehouse))
    return lifetimes.select("cups", "account", "status", "date_ini", "date_end")


def supply_work_buckets(
    spark: SparkSession, data_dir: str, *, bucket_size: int = SUPPLIES_PER_BUCKET
) -> DataFrame:
    """Split each account's supplies into small work buckets, so no account becomes a straggler."""
    return assign_work_buckets(read_table(spark, data_dir, "supplies"), bucket_size)
