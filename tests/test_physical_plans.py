"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import json
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterloom.functions.times import SECONDS_PER_DAY, time_bucket_start
from meterloom.jobs.meter_gather import fetch_chunks
from meterloom.jobs.metering import measurements
from meterloom.jobs.raw_tables import raw_prefix_scan_reverse, raw_range_scan
from meterloom.jobs.run_logs import metering_step_log
from meterloom.jobs.weather import weather_messages
from meterloom.operators.pruning import build_time_range_filter
from meterloom.reports.consumption import compute_daily_usage
from meterloom.reports.data_quality import chunk_completeness
from meterloom.sinks.run import Run
from meterloom.sources.tables import read_table
from tests.support import at, make_dataframe, collect_rows, collect_values


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def _get_plan_field(plan: str, label: str) -> str:
    return re.search(f"{label}: (.*)", plan)[1]


def test_range_scan_pushes_down_key_filters(spark, odd_dir, plan_of):
    pushed_filters = _get_plan_field(
        plan_of(raw_range_scan(spark, odd_dir)), "PushedFilters"
    )
    assert (
        "GreaterThanOrEqual(row_key,1000)" in pushed_filters
        and "LessThan(row_key,800)" in pushed_filters
    )


def test_scan_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        raw_prefix_scan_reverse(spark, odd_dir)
    )


def test_daily_usage_prunes_columns_and_avoids_sort(spark, odd_dir, plan_of):
    plan = plan_of(compute_daily_usage(read_table(spark, odd_dir, "meter_readings")))
    assert not re.search("peaks|landed_at", _get_plan_field(plan, "ReadSchema"))
    assert "Sort" not in plan


def test_fetch_chunks_pushes_down_lower_time_bound(spark, odd_dir, plan_of):
    schema = "cups string, data_type string, chunk_ini date, chunk_end date"
    chunks = make_dataframe(
        spark, schema, [("S1", "data_1h", date(2022, 4, 2), date(2022, 6, 2))]
    )
    plan = plan_of(fetch_chunks(chunks, read_table(spark, odd_dir, "meter_readings")))
    assert "GreaterThanOrEqual(measured_at,2022-0" in _get_plan_field(
        plan, "PushedFilters"
    )


def test_fetch_chunks_pushes_down_separate_ranges_for_distant_chunks(
    spark, odd_dir, plan_of
):
    schema = "cups string, data_type string, chunk_ini date, chunk_end date"
    rows = [
        ("S1", "data_1h", date(year, 4, 2), date(year, 6, 2)) for year in (2015, 2022)
    ]
    fetched = fetch_chunks(
        make_dataframe(spark, schema, rows),
        read_table(spark, odd_dir, "meter_readings"),
    )
    pushed_filters = _get_plan_field(plan_of(fetched), "PushedFilters")
    assert "LessThan(measured_at,2015-06" in pushed_filters
    assert "GreaterThanOrEqual(measured_at,2022-0" in pushed_filters


def test_time_range_filter_covers_all_sparse_periods(spark):
    start_days = [n**3 for n in range(-20, 21)]
    periods = make_dataframe(
        spark, "first long, last long", [(first, first + 40) for first in start_days]
    )
    day, first, last = (
        time_bucket_start(col(name), SECONDS_PER_DAY)
        for name in ("id", "first", "last")
    )
    days = spark.range(-10_000, 10_000)
    matched_days = set(
        collect_values(
            days.filter(build_time_range_filter(day, periods, first, last)), "id"
        )
    )
    assert (
        matched_days >= {first + n for first in start_days for n in range(41)}
        and len(matched_days) < 5000
    )
    assert days.filter(
        build_time_range_filter(day, periods.limit(0), first, last)
    ).isEmpty()


def test_measurements_shuffle_once_and_keep_subsecond_timestamps(spark, plan_of):
    schema = """device string, frequency string, step_months int, step_seconds long,
        measured_at timestamp, kwh double, reading_id long"""
    whole_second = at("1970-01-01 01:00:00")
    half_second = at("1970-01-01 01:00:00.5")
    readings = [(whole_second, 1.0, 1), (whole_second, 3.0, 3), (half_second, 2.0, 2)]
    fetched = make_dataframe(
        spark, schema, [("7", "data_1h", 0, 3600, *row) for row in readings]
    )
    assert len(re.findall(r"\) Exchange", plan_of(measurements(fetched)))) == 1
    columns = ("measurement_start", "measurement_end", "kwh", "size(instants)")
    assert collect_rows(measurements(fetched), *columns) == [(3600, 7200, 3.0, 2)]


def test_weather_is_sorted_by_time_without_range_partitioning(
    spark, warehouse, plan_of
):
    rows = [
        ("1~2", at("1969-12-01") + timedelta(hours=n // 2), float(n))
        for n in range(2500)
    ]
    observations = make_dataframe(spark, "weather_obs", rows[::-1])
    messages = weather_messages(observations, "", Run(warehouse, "weather"))
    assert not re.search("rangepartitioning|ExistingRDD", plan_of(messages))
    batches = [json.loads(payload)["data"] for *_, payload in collect_rows(messages)]
    assert [len(records) for records in batches] == [1000, 1000, 500]
    assert [float(r["temperature"]) for records in batches for r in records] == list(
        range(2500)
    )


def test_range_join_is_planned_as_equi_join_on_bins(spark, odd_dir, plan_of):
    plan = plan_of(chunk_completeness(spark, odd_dir))
    assert re.search(r"Left keys \[3\]: \[cups#\d+, data_type#\d+, _bin#", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


def test_json_is_parsed_once_for_multiple_field_checks(spark, odd_dir, plan_of):
    assert plan_of(metering_step_log(spark, odd_dir)).count("parseJson") == 1
