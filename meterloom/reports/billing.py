"""Reconcile invoiced energy with the distributor's meter readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, max_by, struct, when

from meterloom.functions.numbers import plain_number
from meterloom.functions.text import null_if_empty
from meterloom.functions.times import parse_iso_date
from meterloom.jobs.invoices import (
    INVOICE_KEY,
    LISTING_ORDER,
    invoice_listings,
    parse_invoice_revisions,
)
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.joins import attach_days, clip_periods_to_days
from meterloom.reports.consumption import compute_daily_usage
from meterloom.reports.reconcile import supply_code
from meterloom.session import SMALL_SPLIT_SETTINGS, materialize, scoped_settings
from meterloom.sources.tables import read_table

PERIOD_COLUMNS = ("first_day", "last_day")


def get_latest_invoices(revisions: DataFrame) -> DataFrame:
    """Return the supply, billed energy and billing period of each invoice's latest revision.

    Values that cannot be parsed are null.
    """

    def latest_non_null(field_name: str) -> Column:
        value = col("fields")[field_name]
        return max_by(value, when(value.isNotNull(), struct(*LISTING_ORDER)))

    valid_revisions = revisions.filter("invoice_id != '' AND size(fields) > 0")
    merged = valid_revisions.groupBy(*INVOICE_KEY, "d_mod").agg(
        null_if_empty(supply_code(latest_non_null("cups"))).alias("cups"),
        plain_number(latest_non_null("consum")).alias("billed_kwh"),
        parse_iso_date(latest_non_null("data_inici")).alias("first_day"),
        parse_iso_date(latest_non_null("data_fi")).alias("last_day"),
    )
    return keep_latest(merged, INVOICE_KEY, "d_mod").drop("d_mod")


def compare_with_meters(invoices: DataFrame, meter_readings: DataFrame) -> DataFrame:
    """Compare each invoice with the usage on the fully metered days of its billing period.

    ``difference_kwh`` is null unless every day is fully metered, since a gap would look like
    overbilling.
    """
    metered_days = (
        compute_daily_usage(meter_readings)
        .filter("is_complete")
        .select("cups", "local_day", "kwh")
    )
    with scoped_settings(metered_days.sparkSession, SMALL_SPLIT_SETTINGS):
        # Daily usage grows with the readings, so hint a sort-merge join to prevent a broadcast.
        metered_days = materialize(metered_days, "metered-days").hint("merge")
    first_day, last_day = map(col, PERIOD_COLUMNS)
    n_days = when(first_day <= last_day, datediff(last_day, first_day) + 1).cast(
        "bigint"
    )
    difference = expr("IF(n_metered_days = n_days, billed_kwh - metered_kwh, NULL)")
    billing_periods = invoices.withColumn("n_days", n_days)
    clipped_periods = clip_periods_to_days(
        billing_periods, metered_days, ["cups"], PERIOD_COLUMNS, "local_day"
    )
    return (
        attach_days(
            clipped_periods, metered_days, ["cups"], PERIOD_COLUMNS, "local_day"
        )
        .groupBy(*INVOICE_KEY, "cups", "n_days")
        .agg(
            count("local_day").alias("n_metered_days"),
            F.max("billed_kwh").alias("billed_kwh"),
            F.sum("kwh").alias("metered_kwh"),
        )
        .withColumn("difference_kwh", difference)
    )


def invoice_consumption_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the energy billed on each current invoice with the metered usage for its period."""
    listings = invoice_listings(read_table(spark, data_dir, "service_responses"))
    invoices = get_latest_invoices(parse_invoice_revisions(listings))
    return compare_with_meters(invoices, read_table(spark, data_dir, "meter_readings"))
