"""End-to-end building automation pipeline: catalogue, polling and reports in one warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.jobs.catalogue import ede_catalogue_load, point_list_load
from meterloom.jobs.polling import log_landed_polls
from meterloom.reports.polls import (
    read_all_polls,
    compute_availability_by_minute,
    compute_daily_losses,
    rank_failures,
)
from meterloom.sinks.warehouse import Warehouse

POINT_TOTAL_COLUMNS = ("n_attempts", "n_point_failures")


def polling_chain_run(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load installer files, poll the resulting catalogue, and report on the full poll log.

    Returns poll counts, losses, and point attempt and failure counts per building name and day.
    The failure ranking and availability profile are published alongside this report.
    Every step is idempotent, so the pipeline is safe to rerun at any time.
    """
    target = Warehouse(spark, warehouse)
    point_list_load(spark, data_dir, warehouse=target.root)
    ede_catalogue_load(spark, data_dir, warehouse=target.root)
    log_landed_polls(target, data_dir)

    polls = read_all_polls(target, data_dir)
    target.publish("failure_ranking", rank_failures(polls))
    target.publish("availability_profile", compute_availability_by_minute(polls))
    losses = compute_daily_losses(
        polls, *(F.sum(name).alias(name) for name in POINT_TOTAL_COLUMNS)
    )
    report = losses.select(
        *losses.drop(*POINT_TOTAL_COLUMNS).columns, *POINT_TOTAL_COLUMNS
    )
    return target.publish("poll_losses", report.fillna(0, POINT_TOTAL_COLUMNS))
