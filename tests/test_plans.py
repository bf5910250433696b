"""Tests for chunk and window planning, checked against a plain Python date reference."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest
from dateutil.relativedelta import relativedelta

from meterloom.plans import chunks, windows
from meterloom.plans.lifetimes import supply_lifetimes, assign_work_buckets
from tests.support import make_dataframe, land, collect_rows, collect_values

WINDOW_SIZES = {
    "data_1h": relativedelta(months=2),
    "data_15m": relativedelta(days=15),
    "max_power": relativedelta(months=6),
}


def _expected_value_count(data_type: str, first_day: date, last_day: date) -> int:
    if data_type == "max_power":
        span = relativedelta(last_day, first_day - relativedelta(months=1))
        return span.years * 12 + span.months
    start, end = (
        datetime.combine(day, time(), ZoneInfo("Europe/Madrid"))
        for day in (first_day, last_day)
    )
    hours = 24 + int(end.timestamp() - start.timestamp()) // 3600
    return hours if data_type == "data_1h" else 4 * hours


def test_planned_chunks_match_python_reference(spark):
    rng = random.Random(3)
    lifetimes, expected = [], []
    for n in range(400):
        start = date(2019, 12, 1) + timedelta(days=n)
        end = start + timedelta(days=rng.randrange(-5, 900))
        status = rng.choice(["open", "finished"])
        lifetimes.append((n, status, start, end))
        for data_type, window_size in WINDOW_SIZES.items():
            first_day = start
            while first_day < end:
                last_day = (
                    min(first_day + window_size, end)
                    if status == "finished"
                    else first_day + window_size
                )
                expected.append(
                    (
                        n,
                        data_type,
                        f"{first_day}~{last_day}",
                        _expected_value_count(data_type, first_day, last_day),
                    )
                )
                first_day = last_day + timedelta(days=1)

    df = make_dataframe(
        spark, "cups int, status string, date_ini date, date_end date", lifetimes
    )
    assert collect_rows(chunks.plan_chunks(df), *chunks.CHUNK_KEY, "total") == sorted(
        expected
    )


def test_first_supply_is_assigned_its_own_bucket(spark):
    supplies_df = make_dataframe(spark, "supplies", [(n * 10, "A") for n in range(7)])
    assert collect_values(assign_work_buckets(supplies_df), "work_key") == [
        "A~0",
        *["A~1"] * 4,
        *["A~2"] * 2,
    ]


def test_invalid_listings_are_rejected_once_across_reruns(spark, data_dir, warehouse):
    listings = [("good", "2022/1/1"), ("bad", "2021/02/30"), (None, "2022/1/1")]
    land(
        data_dir,
        supplies=[
            (n, "A", cups, None, None, start)
            for n, (cups, start) in enumerate(listings)
        ],
    )
    for _ in range(2):
        supply_lifetimes(spark, data_dir, warehouse=warehouse.root)
    rejects_df = warehouse.rejects("supplies", ["listing_id"]).read()
    assert collect_rows(rejects_df, "listing_id", "reason") == [
        (1, "unreadable start"),
        (2, "no supply code"),
    ]


def test_merge_inserts_only_new_chunks_even_when_supply_ends(
    spark, data_dir, warehouse
):
    def run_merge():
        merged_df = chunks.chunk_state_merge(spark, data_dir, warehouse=warehouse.root)
        return collect_rows(
            merged_df.filter("data_type = 'data_1h'"), "seq", "chunk_key", "is_new"
        )

    land(data_dir, supplies=[(1, "A", "S", None, None, "2022/03/01")], gather_state=[])
    assert run_merge() == [(0, "2022-03-01~2022-05-01", True)]
    assert run_merge() == [(0, "2022-03-01~2022-05-01", False)]
    land(data_dir, supplies=[(2, "A", "S", None, None, "2022/03/01", "2022/04/01")])
    assert run_merge() == [
        (0, "2022-03-01~2022-05-01", False),
        (1, "2022-03-01~2022-04-01", True),
    ]


def test_worklist_pagination_has_no_gaps_or_duplicates(spark, data_dir, warehouse):
    devices = ["10000", "3000", "30000", "400", "5"]
    land(
        data_dir,
        raw_cells=[
            (n, "ana", "supplies", key, "info", "nom", "x")
            for n, key in enumerate(devices)
        ],
    )
    listed_devices = [""]
    for _ in range(2):
        windows.metering_worklist_resume(
            spark, data_dir, after=listed_devices[-1], limit=3, warehouse=warehouse.root
        )
        listed_devices += collect_values(
            warehouse.work_list("devices").read(), "device"
        )
    assert listed_devices[1:] == devices
    with pytest.raises(ValueError, match="negative"):
        windows.metering_worklist_resume(spark, data_dir, limit=-1)
