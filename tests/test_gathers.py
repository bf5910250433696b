"""Test the output, saved state and crash recovery of the gather (ingestion) jobs."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from meterloom.definitions import load_sql_definition
from meterloom.jobs import meter_gather, metering, polling, weather
from meterloom.jobs.organizations import resolve_source_roots
from meterloom.jobs.run_logs import summarize_series_steps
from meterloom.sinks.raw_store import RawStore
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table
from meterloom.streaming.raw_consumer import consume_store_topic
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    land,
    collect_rows,
    run_duckdb_query,
    stop,
    collect_values,
)

APRIL_2_ROW_KEY = "S~1648857600"


@pytest.fixture
def meters(data_dir) -> str:
    """One active supply with a corrected reading in its only hourly chunk and a reading before it."""
    readings = [
        (1, "2022-04-02", 1.0),
        (2, "2022-04-02", 2.0),
        (3, "2022-03-31 21:00", 9.0),
    ]
    return land(
        data_dir,
        supplies=[
            (1, "A", "S", None, None, "2022/04/01"),
            (2, "A", "bad", None, None, ""),
        ],
        meter_readings=[
            (n, "distributor", "S", "data_1h", at(t), kwh) for n, t, kwh in readings
        ],
    )


def _collect_hourly_state(state_df) -> list[tuple]:
    return collect_rows(
        state_df.filter("data_type = 'data_1h'"), "n_values", "retries", "fetched"
    )


def _collect_stored_kwh(warehouse: Warehouse) -> list[tuple]:
    return collect_rows(warehouse.raw.records({"kwh": "info:kwh"}), "row_key", "kwh")


def test_repair_recovers_from_crashes_and_decrements_retries_once(
    spark, meters, warehouse, monkeypatch
):
    def run_repair(**options):
        return meter_gather.meter_gather_repair(
            spark, meters, warehouse=warehouse.root, **options
        )

    for step in ((RawStore, "upsert"), (meter_gather.MeterGather, "save")):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(*step, stop)
            run_repair()
    assert (
        _collect_hourly_state(run_repair())
        == _collect_hourly_state(run_repair())
        == [(1, 5, True)]
    )
    assert _collect_stored_kwh(warehouse) == [(APRIL_2_ROW_KEY, "2.0")]
    assert "gathered 3 chunks with 1 readings" in collect_values(
        warehouse.run_log.read(), "message"
    )
    assert collect_values(
        warehouse.rejects("supplies", ["listing_id"]).read(), "cups"
    ) == ["bad"]
    assert _collect_hourly_state(run_repair(run_id="once more")) == [(1, 4, True)]


def test_daily_gather_publishes_messages_without_decrementing_retries(
    spark, meters, warehouse
):
    state_df = meter_gather.meter_gather_last(
        spark, meters, route="k", warehouse=warehouse.root
    )
    assert _collect_hourly_state(state_df) == [(1, 6, True)]
    payload_by_topic = dict(collect_rows(warehouse.topics.read(), "topic", "payload"))
    envelope = json.loads(payload_by_topic["store"])
    assert payload_by_topic["harmonize"] == payload_by_topic["store"]
    assert (envelope["row_keys"], envelope["message_part"]) == (
        ["cups", "timestamp"],
        "1/1",
    )
    assert [(r["cups"], r["timestamp"], r["kwh"]) for r in envelope["data"]] == [
        ("S", "1648857600", "2.0")
    ]


def test_undeliverable_readings_are_not_counted(spark, meters, warehouse):
    state_df = meter_gather.meter_gather_repair(
        spark, meters, route="x", warehouse=warehouse.root
    )
    assert state_df.isEmpty() and not warehouse.raw.exists()
    with pytest.raises(ValueError, match="policy"):
        meter_gather.meter_gather_run(spark, meters, policy="all")


def test_include_own_resolves_source_attached_to_root(spark, odd_dir):
    graph_df = read_table(spark, odd_dir, "graph_elements")
    resolved_df = resolve_source_roots(graph_df, include_own=True).filter(
        "username = 'C'"
    )
    assert collect_rows(resolved_df, "root_id", "user_id", "hops") == [
        ("root", "ana", 0)
    ]


def test_shared_account_is_published_for_each_user(spark, odd_dir, warehouse):
    meter_gather.meter_gather_run(spark, odd_dir, route="k", warehouse=warehouse.root)
    accounts = collect_rows(
        warehouse.work_list("accounts").read().filter("account = 'A'")
    )
    assert accounts == [
        ("A", "Ana", "https://b.example#"),
        ("A", "ana", "https://a.example#"),
    ]
    envelopes = map(
        json.loads,
        collect_values(warehouse.topics.read().filter("topic = 'store'"), "payload"),
    )
    hourly_by_user = {user: [] for _, user, _ in accounts}
    for envelope in envelopes:
        assert ("A", envelope["user"], envelope["namespace"]) in accounts
        if envelope["collection_type"] == "data_1h":
            hourly_by_user[envelope["user"]] += [
                r for r in envelope["data"] if r["cups"] == "S1"
            ]
    assert hourly_by_user["Ana"] == hourly_by_user["ana"] != []
    assert "accounts-repair-2022-04-10~ana~B" in collect_values(
        warehouse.run_log.read(), "log_id"
    )

    consume_store_topic(warehouse.topics.stream(), warehouse)
    actual = meter_gather.describe_raw_tables(warehouse).toArrow()
    assert_same_rows(
        actual, run_duckdb_query(load_sql_definition("meter_gather_run"), odd_dir)
    )


@pytest.fixture
def devices(data_dir) -> str:
    """Two platform devices, of which only the first has saved coverage."""
    return land(
        data_dir,
        raw_cells=[(n, "ana", "supplies", str(n), "info", "cups", "S") for n in (1, 2)],
        gather_state=[
            ("metering", "1", "data_month", "", 0, at("2021-01-01"), at("2022-01-01"))
        ],
        meter_readings=[(1, "platform", "1", "data_month", at("2022-01-31"), 7.5)],
    )


def test_metering_gather_resumes_after_crash(spark, devices, warehouse, monkeypatch):
    def run_gather(**options):
        report_df = metering.metering_gather(
            spark, devices, frequency="data_month", warehouse=warehouse.root, **options
        )
        return collect_rows(report_df, "device", "n_saved", "date_to", "error_text")

    for step in ("report_series", "raise_series_version"):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(metering, step, stop)
            run_gather()
    expected = [("1", 1, at("2022-01-31"), None), ("2", 0, None, "can't find data")]
    assert run_gather() == run_gather() == expected
    assert collect_rows(
        warehouse.raw.cells(), "row_key", "cf", "qualifier", "cell_value"
    ) == [
        ("1~1643587200", "info", "measurement_end", "1646006400"),
        ("1~1643587200", "v", "value", "7.5"),
    ]
    steps = collect_rows(
        summarize_series_steps(warehouse.run_log.read()),
        "device",
        "messages[1]",
        "is_finished",
    )
    assert steps == [
        ("1", "fetched from 2022-01-01 00:00:00 to 2023-01-01 00:00:00", True),
        ("2", "no date to start from", True),
    ]

    assert run_gather(after="1", date_from="2022-01-01") == [("2", 0, None, None)]
    assert collect_values(metering.get_report_table(warehouse).read(), "n_saved") == [
        0,
        1,
    ]
    assert collect_values(warehouse.work_list("devices").read(), "device") == ["2"]
    assert collect_values(
        warehouse.table("state/metering_version").read(), "version"
    ) == [1]


@pytest.mark.parametrize(
    "options",
    [
        {"frequency": "data_15m"},
        {"date_from": "2022/01/01"},
        {"limit": -1},
        {"user": "nobody"},
    ],
    ids=str,
)
def test_metering_gather_rejects_invalid_parameters(spark, devices, options):
    with pytest.raises(ValueError):
        metering.metering_gather(spark, devices, **options)


def test_weather_is_published_before_watermark_advances(
    spark, data_dir, warehouse, monkeypatch
):
    def make_observations(start, count):
        return [
            ("1.000~2.000", at(start) + timedelta(hours=n), 9.5) for n in range(count)
        ]

    def run_gather():
        watermarks_df = weather.weather_gather(
            spark, data_dir, warehouse=warehouse.root
        )
        return collect_rows(watermarks_df, "n_sent", "n_messages")

    graph = [
        {
            "element_id": "w",
            "kind": "WeatherStation",
            "latitude": "1",
            "longitude": "2",
        },
        ("p", "BuildingSpace"),
        ("e", "isObservedBy", "p", "w"),
    ]
    other_station_state = ("weather", "other", "hourly", "", 0, None, at("2022-02-01"))
    land(
        data_dir,
        graph_elements=graph,
        gather_state=[other_station_state],
        weather_obs=make_observations("2022-01-01", 1001),
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(weather, "weather_messages", stop)
        run_gather()
    assert run_gather() == [(1001, 2)]
    envelopes = [
        json.loads(payload)
        for payload in collect_values(warehouse.topics.read(), "payload")
    ]
    assert sorted(len(envelope["data"]) for envelope in envelopes) == [1, 1000]
    assert envelopes[0].keys() == {
        "namespace",
        "collection_type",
        "source",
        "freq",
        "logger",
        "data",
    }

    land(data_dir, weather_obs=make_observations("2022-04-01", 5))
    assert run_gather() == [(6, 1)]
    watermarks_df = warehouse.keyed("state/weather", ["station_id"]).read()
    assert collect_values(watermarks_df, "date_end") == [
        at("2022-02-01"),
        at("2022-04-01 04:00"),
    ]


def test_poll_logging_is_idempotent(spark, odd_dir, warehouse, monkeypatch):
    def run_polling():
        return collect_rows(
            polling.building_poll_run(spark, odd_dir, warehouse=warehouse.root)
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(polling, "poll_outcomes", stop)
        run_polling()
    stored_cells = collect_rows(warehouse.raw.cells())
    logged_polls = run_polling()
    assert run_polling() == logged_polls != []
    assert collect_rows(warehouse.raw.cells()) == stored_cells
    entries_df = polling.PollLog(warehouse).entries.read().drop("n_landed")
    assert collect_rows(entries_df) == [poll[:-1] for poll in logged_polls]
    stuck_point_df = warehouse.raw.cells().filter(
        "row_key = 'b1~stuck~1649289600.000000'"
    )
    assert collect_rows(stuck_point_df, "cf", "qualifier", "cell_value") == [
        ("info", "object_id", "1"),
        ("info", "type", "analogInput"),
        ("v", "value", "1"),
    ]
