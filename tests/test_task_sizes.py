"""Test that task sizes, shuffles and file counts stay bounded as readings and users grow."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id, struct

from meterloom.jobs import polling, raw_tables, series
from meterloom.jobs.meter_gather import fetch_chunks
from meterloom.jobs.readings import (
    consumption_normalize,
    get_distributor_readings,
    deduplicate_per_second,
)
from meterloom.operators import spreading
from meterloom.operators.columns import conform_to_schema
from meterloom.operators.spreading import GroupSkewDetector
from meterloom.reports import billing
from meterloom.reports.consumption import compute_daily_usage, get_valid_readings
from meterloom.reports.points import point_resample_15m
from meterloom.sinks import raw_store
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.tables import Table
from meterloom.sources.tables import SCHEMAS
from meterloom.streaming.corrections import stream_reading_corrections
from meterloom.streaming.point_means import PointMeans
from tests.support import (
    at,
    make_dataframe,
    land,
    with_sequential_ids,
    collect_rows,
    collect_values,
)


def count_rows_per_file(folder: str) -> list[int]:
    """Return the row count of each Parquet file under a directory."""
    return [pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")]


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return collect_values(
        df.select(spark_partition_id().alias("n")).groupBy("n").count(), "count"
    )


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower the target task size to 200 rows."""
    monkeypatch.setattr(spreading, "TASK_ROWS", 200)


@pytest.fixture
def write_plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table, keyed by table name."""

    def explain_and_write(table, df, load):
        df.explain()
        plans[Path(table.path).name] = capsys.readouterr().out
        original_write(table, df, load)

    plans, original_write = {}, Table._write_files
    monkeypatch.setattr(Table, "_write_files", explain_and_write)
    return plans


@pytest.fixture
def hourly(spark, warehouse, small_tasks) -> DataFrame:
    """Create two local days of hourly readings for 50 supplies, each corrected from 0 to 1 kWh."""
    df = spark.range(4800).selectExpr(
        "id AS reading_id",
        "'distributor' AS provider",
        "string(id % 50) AS meter_id",
        "'data_1h' AS data_type",
        "timestamp_seconds(3600 * (23 + id div 50 % 48)) AS measured_at",
        "id div 2400 AS kwh",
    )
    return warehouse.table("landed").append(
        conform_to_schema(df, SCHEMAS["meter_readings"])
    )


def test_poll_responses_and_attempts_are_exploded_after_last_shuffle(
    spark, warehouse, monkeypatch, capsys
):
    def explain_and_append(table, df, load_id=None):
        df.explain()
        plans[Path(table.path).relative_to(warehouse.root).parts[0]] = (
            capsys.readouterr().out
        )
        return original_append(table, df, load_id)

    plans, original_append = {}, Table.append
    monkeypatch.setattr(Table, "append", explain_and_append)
    rounds = [at("2022-04-07 23:50"), at("2022-04-07 23:55"), at("2022-04-08")]
    responses = [(0, "p", "1"), (0, "p", "1"), (1, "renamed", "2"), (2, "p", None)]
    readings = [
        ("b", rounds[n], name, "in", 1, None, float(n), raw)
        for n, name, raw in responses
    ]
    points_df = make_dataframe(
        spark, "device_points", [(n, "b", "B", "p", "in", n) for n in (1, 1, 2)]
    )
    poll_log = polling.PollLog(warehouse)
    poll_log.add(
        make_dataframe(spark, "point_readings", readings),
        make_dataframe(spark, "building_id string, user_id string", [("b", "ana")]),
        points_df.selectExpr("*", "1 AS file_id"),
    )
    assert collect_rows(
        poll_log.outcomes.read(), "round_at", "point_id", "answered"
    ) == [
        (round_at, n, n == 1 and round_at != rounds[2])
        for round_at in rounds
        for n in (1, 1, 2)
    ]
    assert collect_values(warehouse.raw.writes(), "row_key") == [
        "b~p~0.000000",
        "b~renamed~1.000000",
    ]
    for table in ("raw", "poll_outcomes"):
        assert "Generate" in plans[table].partition("Exchange")[0]


def test_poll_summary_pushes_down_failed_attempt_filter(spark, warehouse, capsys):
    schema = """building_id string, round_at timestamp, building_name string, successful boolean,
        point_id long, answered boolean"""
    attempts = [
        ("a", 3, False),
        ("a", 1, False),
        ("a", 1, False),
        ("a", 2, True),
        ("b", 4, True),
    ]
    rows = [(building, None, None, True, *attempt) for building, *attempt in attempts]
    outcomes_df = warehouse.table("t").append(
        make_dataframe(spark, schema, [*rows, ("c", None, "C", False)])
    )
    summary_df = polling.summarize_polls(outcomes_df)
    assert collect_rows(
        summary_df, "building_id", "n_points", "n_failed", "failed_points"
    ) == [
        ("a", 4, 3, [1, 1, 3]),
        ("b", 1, 0, []),
        ("c", 0, 0, []),
    ]
    summary_df.explain("formatted")
    assert "PushedFilters: [IsNotNull(answered)" in capsys.readouterr().out


def test_key_generation_scales_task_count_with_record_count(spark, warehouse):
    records_df = spark.range(0, 900_000, 5, 1).selectExpr(
        "id", "array('a', 'b') AS entries"
    )
    keyed_df = raw_tables.store_with_generated_keys(
        warehouse.raw, records_df, "id", ("s", "c", "ana"), "call"
    )
    assert keyed_df.filter("row_key = concat('call~', id div 5)").count() == 180_000
    row_counts = count_rows_per_file(warehouse.path("raw"))
    assert sum(row_counts) == 180_000 and len(row_counts) >= 6


def test_corrections_use_small_tasks_and_aggregate_without_extra_shuffle(
    hourly, capsys
):
    for corrected_df in (
        get_valid_readings(hourly),
        deduplicate_per_second(get_distributor_readings(hourly)),
    ):
        row_counts = count_rows_per_task(corrected_df)
        assert sum(row_counts) == 2400 and max(row_counts) <= 400
    daily_df = compute_daily_usage(hourly)
    daily_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_rows(daily_df, "kwh", "is_complete") == [(24.0, True)] * 100


def test_open_ended_invoice_joins_only_metered_days(spark, hourly, monkeypatch):
    def attach_days_spy(*args):
        row_counts.append((joined_df := original_attach_days(*args)).count())
        return joined_df

    row_counts = []
    original_attach_days = billing.attach_days
    monkeypatch.setattr(billing, "attach_days", attach_days_spy)
    schema = """user_id string, invoice_id string, cups string, billed_kwh double,
        first_day date, last_day date"""
    day = date(1970, 1, 3)
    periods = [
        ("7", day, date.max),
        ("none", day, date.max),
        ("7", None, day),
        ("7", day, day),
    ]
    rows = [
        ("ana", str(n), cups, 30.0, *bounds)
        for n, (cups, *bounds) in enumerate(periods)
    ]
    result_df = billing.compare_with_meters(make_dataframe(spark, schema, rows), hourly)
    n_days = (date.max - day).days + 1
    assert collect_rows(
        result_df, "invoice_id", "n_days", "n_metered_days", "difference_kwh"
    ) == [
        ("0", n_days, 1, None),
        ("1", n_days, 0, None),
        ("2", None, 0, None),
        ("3", 1, 1, 6.0),
    ]
    assert row_counts == [4]


def test_fetch_chunks_shuffles_readings_once_into_small_tasks(spark, hourly, capsys):
    schema = "cups string, data_type string, chunk_ini date, chunk_end date"
    rows = [(str(n), "data_1h", date(1969, 12, 1), date(1970, 1, 2)) for n in range(40)]
    fetched_df = fetch_chunks(make_dataframe(spark, schema, rows * 2), hourly)
    fetched_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan
    assert max(count_rows_per_task(fetched_df)) <= 200
    assert collect_values(fetched_df, "kwh") == [1.0] * 40 * 24


def test_raw_store_bounds_file_count_and_isolates_users(spark, warehouse, monkeypatch):
    def upsert_users(users_df: DataFrame, key: str) -> None:
        df = users_df.selectExpr("id", "string(id) AS user_id", "'c' AS collection")
        warehouse.raw.upsert(
            df, "s", RecordLayout({"key": lit(key)}, {"info": struct("id")})
        )

    upsert_users(spark.range(100), "shared")
    row_counts = count_rows_per_file(warehouse.path("raw"))
    assert sum(row_counts) == 100 and len(row_counts) <= 16
    with monkeypatch.context() as patch:
        patch.setattr(raw_store, "_folder_of", raw_store._safe_folder_name)
        upsert_users(spark.range(42, 44), "own folder")
    records_df = warehouse.raw.records({"id": "info:id"}, "s", "c", "42")
    assert collect_rows(records_df, "row_key", "id") == [
        ("own folder", "42"),
        ("shared", "42"),
    ]


def test_point_means_writes_small_files_with_readings_in_time_order(
    spark, warehouse, small_tasks
):
    def make_readings(start: int, stop: int) -> DataFrame:
        return spark.range(start, stop).selectExpr(
            "'b' AS building_id",
            "string(id % 100) AS point_name",
            "double(id div 100 * 300) AS epoch_s",
            "string(id div 100 % 3) AS raw_value",
        )

    means = PointMeans(warehouse)
    means.add(make_readings(0, 2000), "first")
    means.add(make_readings(1000, 3000), "second")
    assert collect_rows(means.read(), "n_numeric", "mean_value") == [(3, 1.0)] * 1000
    assert max(count_rows_per_file(warehouse.path("point_means"))) <= 400
    for path in Path(warehouse.path("point_means/reads")).rglob("*.parquet"):
        readings = pq.ParquetFile(path).read()
        assert readings == readings.sort_by(
            [("point_name", "ascending"), ("epoch_s", "ascending")]
        )


def test_series_upsert_detects_changes_in_small_tasks(warehouse, hourly):
    table = series.get_series_table(warehouse, "series")
    series.upsert_changed_readings(table, hourly.filter("reading_id < 1400"))
    changes_df = series.upsert_changed_readings(table, hourly)
    assert collect_rows(changes_df, "change_type", "old_kwh", "kwh") == (
        [("insert", None, 1.0)] * 1000 + [("update", 0.0, 1.0)] * 1400
    )
    assert series.upsert_changed_readings(table, hourly).isEmpty()
    assert max(count_rows_per_file(table.path)) <= 400


def test_skewed_group_is_separated_from_regular_groups(spark, small_tasks):
    df = spark.range(3000).selectExpr("if(id < 1000, NULL, id % 200) AS key")
    detector = GroupSkewDetector.counted(df, ["key"])
    row_counts = count_rows_per_task(detector.whole(df))
    assert sum(row_counts) == 2000 and max(row_counts) <= 400
    assert collect_values(detector.crowded(df), "key") == [None] * 1000


def test_corrections_batch_is_shuffled_once_into_small_tasks(
    spark, data_dir, warehouse, small_tasks, write_plans
):
    hours = [at("2022-01-31 20:00") + timedelta(hours=n) for n in range(8)]
    keys = [("p", str(n), "data_1h", hour) for n in range(300) for hour in hours]
    land(
        data_dir,
        meter_readings=with_sequential_ids(
            (*key, kwh) for kwh in (0.0, 1.0) for key in keys
        ),
    )
    stored_df = stream_reading_corrections(spark, data_dir, warehouse=warehouse.root)
    assert collect_rows(stored_df, "kwh", "n_writes") == [(1.0, 2)] * 2400
    plan = write_plans["corrected_series"]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
    assert max(count_rows_per_file(warehouse.path("corrected_series"))) <= 400


def test_skewed_key_history_is_replayed_in_blocks(
    spark, data_dir, small_tasks, write_plans
):
    start = at("2022-01-01")
    skewed_rows = [
        (n << 15, "p", "busy", "data_1h", start, float(n // 2)) for n in range(300)
    ]
    regular_rows = [
        (n + 2, "p", "m", "data_1h", start + timedelta(hours=n), 1.0) for n in range(3)
    ]
    land(data_dir, meter_readings=skewed_rows + regular_rows)
    land(data_dir, meter_readings=[(1, "p", "busy", "data_1h", start, 7.0)])
    stored_df = stream_reading_corrections(spark, data_dir, files_per_batch=1)
    assert collect_rows(stored_df, "meter_id", "kwh", "reading_id", "n_writes") == [
        ("busy", 149.0, 298 << 15, 152),
        *(("m", 1.0, n, 1) for n in (2, 3, 4)),
    ]
    assert "_block" in write_plans["corrected_series"]


def test_points_are_resampled_in_small_tasks_without_hash_aggregation(
    spark, data_dir, warehouse, small_tasks, write_plans
):
    start = at("2022-04-07")
    names = [str(n) for n in range(300)]
    readings = [
        ("b", start, name, None, None, None, start.timestamp() + 450 * n, str(n % 2))
        for name in names
        for n in range(16)
    ]
    land(
        data_dir,
        point_readings=readings,
        device_points=with_sequential_ids(("b", "B", name) for name in names),
    )
    report_df = point_resample_15m(spark, data_dir, warehouse=warehouse.root)
    assert collect_rows(report_df, "n_numeric", "mean_value") == [(2, 0.5)] * 2400
    assert max(count_rows_per_file(warehouse.path("reports"))) <= 400
    assert "HashAggregate" not in write_plans["point_resample_15m"]


def test_consumption_is_sorted_with_one_shuffle_that_splits_long_series(
    spark, data_dir, warehouse, small_tasks, write_plans
):
    lengths = {"long": 1200, **{str(n): 24 for n in range(50)}}
    keys = [
        (cups, 3600 * hour)
        for cups in lengths
        for hour in reversed(range(lengths[cups]))
    ]
    rows = [
        (
            "distributor",
            cups,
            "data_1h",
            at("1970-01-01") + timedelta(seconds=epoch_s),
            1.0,
        )
        for cups, epoch_s in keys
    ]
    land(data_dir, meter_readings=with_sequential_ids(rows))
    consumption_normalize(spark, data_dir, warehouse=warehouse.root)
    paths = sorted(Path(warehouse.path("consumption")).rglob("*.parquet"))
    stored_rows = [
        row for path in paths for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert [(row["cups"], row["epoch_s"]) for row in stored_rows] == sorted(keys)
    plan = write_plans["consumption"]
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    assert max(count_rows_per_file(warehouse.path("consumption"))) <= 400
