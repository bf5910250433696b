"""Incrementally track the time range covered by each meter series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from meterloom.plans.windows import parse_landed_coverage
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table, stream_table
from meterloom.streaming.runner import run_available_batches

SERIES_KEY = ["provider", "meter_id", "data_type"]
COVERAGE_SCHEMA = """
    provider string, meter_id string, data_type string, date_from timestamp, date_to timestamp,
    n_rows bigint, last_landed_at timestamp"""


def compute_landed_coverage(readings: DataFrame) -> DataFrame:
    """Compute the time range, row count and latest landing time of each series."""
    return (
        readings.filter("measured_at IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("measured_at").alias("date_from"),
            F.max("measured_at").alias("date_to"),
            count("*").alias("n_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def extend_coverage(coverage: DataFrame, gather_state: DataFrame) -> DataFrame:
    """Extend each platform series' time range with the coverage saved by earlier gather runs."""
    saved_coverage = parse_landed_coverage(gather_state).toDF(
        "meter_id", "data_type", "saved_from", "saved_to"
    )
    extended_bounds = {
        "date_from": least("date_from", "saved_from"),
        "date_to": greatest("date_to", "saved_to"),
    }
    joined = coverage.join(
        saved_coverage.withColumn("provider", lit("platform")), SERIES_KEY, "left"
    )
    return joined.withColumns(extended_bounds).select(*coverage.columns)


def stream_series_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Update the time range covered by each meter series from newly landed readings."""
    target = Warehouse(spark, warehouse)
    table = target.keyed("series_coverage", SERIES_KEY)
    gather_state = read_table(spark, data_dir, "gather_state")

    def upsert_batch(batch: DataFrame, _: str) -> None:
        table.upsert(extend_coverage(batch, gather_state))

    readings = stream_table(spark, data_dir, "meter_readings", files_per_batch)
    run_available_batches(
        compute_landed_coverage(readings), target, "series_coverage", upsert_batch
    )
    return table.read_or_empty(COVERAGE_SCHEMA)
