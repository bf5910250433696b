"""Tests for report parameters, hand-computed cases and the accuracy of approximate aggregates."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col

from meterloom.definitions import load_sql_definition
from meterloom.operators import spreading
from meterloom.reports import consumption, data_quality, points, polls
from tests.support import at, land, with_sequential_ids, collect_rows, run_duckdb_query


def test_loss_rate_rounds_one_failure_in_800_to_0_12(spark, odd_dir, warehouse):
    date_range = {"first_day": "2022/03/30", "last_day": "2022/03/31"}
    polls.daily_loss_rate(
        spark, odd_dir, buildings=["Half"], warehouse=warehouse.root, **date_range
    )
    assert collect_rows(warehouse.table("reports/daily_loss_rate").read()) == [
        ("Half", date(2022, 3, 30), 800, 1, 0.12),
        ("Half", date(2022, 3, 31), 0, 0, None),
    ]


@pytest.mark.parametrize("first_day", ["2022-03-27", "2022/3/27", "2023/01/01"])
@pytest.mark.parametrize(
    "report",
    [
        polls.daily_loss_rate,
        polls.availability_profile,
        polls.failure_ranking,
        points.point_resample_15m,
    ],
)
def test_reports_reject_invalid_date_ranges(spark, odd_dir, report, first_day):
    with pytest.raises(ValueError):
        report(spark, odd_dir, first_day=first_day)


@pytest.mark.parametrize("task_rows", [2, 20, 1000], ids=["crowded", "mixed", "whole"])
def test_resampling_skips_null_keys_and_deduplicates_readings(
    spark, data_dir, monkeypatch, task_rows
):
    monkeypatch.setattr(spreading, "TASK_ROWS", task_rows)
    start = at("2022-04-07")
    # Synthetic (second of day, value) pairs with duplicate, padded, missing and unparseable values.
    values_by_point = {
        ("b", "p"): [
            (0, "1"),
            (0, " 1"),
            (0, "1"),
            (0, "6"),
            (9, "4"),
            (900, None),
            (1800, "nan"),
        ],
        ("b", ""): [(-1, "3"), (899.5, ""), (899.5, "")],
        ("b", "unlisted"): [(0, "1")],
        ("b", None): [(0, "1")],
        (None, "p"): [(0, "1")],
    }
    readings = [
        (
            building,
            start,
            name,
            None,
            None,
            None,
            start.timestamp() + offset_s,
            raw_value,
        )
        for building, name in values_by_point
        for offset_s, raw_value in values_by_point[building, name]
    ]
    null_time_reading = ("b", start, "p", None, None, None, None, "1")
    known_points = [
        (building, "B", name)
        for building, name in values_by_point
        if name != "unlisted"
    ]
    land(
        data_dir,
        point_readings=[*readings, null_time_reading],
        device_points=with_sequential_ids(known_points * 2),
    )
    assert collect_rows(points.point_resample_15m(spark, data_dir)) == [
        ("b", "", start, 0, None),
        ("b", "p", start, 4, 3.0),
        ("b", "p", at("2022-04-07 00:15"), 0, None),
        ("b", "p", at("2022-04-07 00:30"), 0, None),
    ]
    assert points.point_resample_15m(spark, data_dir, first_day="2022/04/08").isEmpty()


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_active_points_are_close_to_exact_counts(spark, request, data):
    input_dir = request.getfixturevalue(data)
    exact_table = run_duckdb_query(
        load_sql_definition("exact_active_points"), input_dir
    )
    approx_df = data_quality.approx_active_points(spark, input_dir)
    rows = collect_rows(
        approx_df, "grain", "unix_seconds(period_start)", "n_rows", "approx_points"
    )
    for (*period, estimate), expected in zip(
        rows, exact_table.to_pylist(), strict=True
    ):
        *expected_period, exact_count = expected.values()
        assert period == expected_period
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_high_cardinality_active_point_estimate_is_within_five_percent(spark):
    readings_df = spark.range(600_000).selectExpr(
        "string(id % 300) AS building_id",
        "string(id div 300 % 1000) AS point_name",
        "timestamp_seconds(id div 4) AS round_at",
        "'1' AS raw_value",
    )
    total_row = (
        data_quality.estimate_active_points(readings_df)
        .filter(col("grain") == "all")
        .first()
    )
    assert total_row.approx_points == pytest.approx(300_000, rel=0.05)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_load_quantiles_are_within_rank_error_tolerance(spark, request, data):
    input_dir = request.getfixturevalue(data)
    exact_table = run_duckdb_query(load_sql_definition("account_loads"), input_dir)
    rows = collect_rows(consumption.approx_load_quantiles(spark, input_dir))
    for (account, n_hours, peak, *estimates), expected in zip(
        rows, exact_table.to_pylist(), strict=True
    ):
        loads = expected["loads"]
        assert (account, n_hours, peak) == (expected["account"], len(loads), loads[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(
            consumption.QUANTILES.values(), estimates, strict=True
        ):
            ranks = range(
                bisect_left(loads, estimate) + 1, bisect_right(loads, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * n_hours) for rank in ranks)
                <= 0.005 * n_hours + 1
            )
