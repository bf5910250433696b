"""Streams end with the same tables however their input is cut, ordered or interrupted."""

from __future__ import annotations

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterloom.definitions import load_sql_definition
from meterloom.operators import spreading
from meterloom.sinks.tables import Table
from meterloom.sources.envelopes import MESSAGE_KEY
from meterloom.streaming import (
    alarms,
    corrections,
    coverage,
    delivery,
    harmonize,
    point_means,
    producer,
    raw_consumer,
)
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    land,
    collect_rows,
    run_duckdb_query,
    collect_values,
)

STREAMED_TABLES = {
    raw_consumer.stream_raw_consumer: "topic_messages",
    delivery.stream_message_reassembly: "topic_messages",
    delivery.stream_topic_fan_out_check: "topic_messages",
    producer.stream_envelope_producer: "meter_readings",
    coverage.stream_series_coverage: "meter_readings",
    corrections.stream_reading_corrections: "meter_readings",
    point_means.stream_point_means_15m: "point_readings",
    alarms.stream_connection_alarms: "poll_log",
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_stream_resumes_without_losing_or_doubling(
    spark, odd_dir, data_dir, warehouse, monkeypatch, job
):
    name = STREAMED_TABLES[job]
    table = pq.read_table(f"{odd_dir}/{name}.parquet")
    table = table.take(random.Random(5).sample(range(len(table)), len(table)))
    third = len(table) // 3

    def run():
        return job(spark, data_dir, files_per_batch=1, warehouse=warehouse.root)

    def write_then_stop(*arguments):
        append(*arguments)
        raise Stop

    append = Table.append
    land(data_dir, gather_state=pq.read_table(f"{odd_dir}/gather_state.parquet"))
    land(data_dir, **{name: table[:third]})
    run()
    land(data_dir, **{name: table[third : 2 * third]})
    land(data_dir, **{name: table[2 * third :]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(Table, "append", write_then_stop)
        run()
    assert_same_rows(
        run().toArrow(), run_duckdb_query(load_sql_definition(job.__name__), odd_dir)
    )


def test_a_late_log_unites_two_alarms(spark, data_dir, warehouse):
    def alarms_after(*minutes):
        start = at("2022-04-01")
        land(
            data_dir,
            poll_log=[
                (m, "b", "B", start + timedelta(minutes=m), False) for m in minutes
            ],
        )
        return collect_rows(
            alarms.stream_connection_alarms(spark, data_dir, warehouse=warehouse.root)
        )

    assert [alarm[-1] for alarm in alarms_after(0, 10, 20, 110, 120, 130)] == [3, 3]
    assert alarms_after(60) == [("b", at("2022-04-01"), at("2022-04-01 02:10"), 7)]


def test_only_new_and_changed_values_are_written(spark, data_dir, warehouse):
    for reading_id, kwh in enumerate([5.0, 5.0, 6.0, 5.0]):
        land(
            data_dir,
            meter_readings=[(reading_id, "p", "m", "data_1h", at("2022-01-01"), kwh)],
        )
    stored = corrections.stream_reading_corrections(
        spark, data_dir, files_per_batch=1, warehouse=warehouse.root
    )
    assert collect_rows(stored, "kwh", "reading_id", "n_writes") == [(5.0, 3, 3)]
    assert warehouse.table("corrected_series").read().count() == 3


@pytest.mark.parametrize("n_files", [1, None])
def test_interleaved_files_are_folded_in_id_order(spark, data_dir, n_files):
    for values in ({1: 5.0, 3: 5.0}, {2: 6.0}):
        rows = [
            (n, "p", "m", "data_1h", at("2022-01-01"), kwh) for n, kwh in values.items()
        ]
        land(data_dir, meter_readings=rows)
    stored = corrections.stream_reading_corrections(
        spark, data_dir, files_per_batch=n_files
    )
    assert collect_rows(stored, "kwh", "reading_id", "n_writes") == [(5.0, 3, 3)]


@pytest.mark.parametrize("task_rows", [1, 12, 1000], ids=["crowded", "mixed", "whole"])
def test_null_keys_and_repeated_ids_are_folded(spark, data_dir, monkeypatch, task_rows):
    monkeypatch.setattr(spreading, "TASK_ROWS", task_rows)
    values = {
        None: [(1, 5.0), (2**21, 6.0)],
        "": [(2, None), (3, float("nan"))],
        "no ids": [(None, 5.0), (None, 5.0)],
        "some ids": [(None, 5.0), (4, 5.0)],
        "twice": [(5, 5.0), (5, 5.0), (2**22, 5.0), (2**23, 6.0), (2**23, 6.0)],
    }
    start = at("2022-01-01")
    rows = [
        (n, "p", name, "data_1h", start, kwh)
        for name in values
        for n, kwh in values[name]
    ]
    land(data_dir, meter_readings=rows)
    stored = corrections.stream_reading_corrections(spark, data_dir)
    assert collect_rows(stored, "meter_id", "kwh", "reading_id", "n_writes") == [
        (None, 6.0, 2**21, 2),
        ("", None, 2, 1),
        ("no ids", None, None, 2),
        ("some ids", 5.0, 4, 2),
        ("twice", 6.0, 2**23, 2),
    ]


def test_a_batch_without_timed_readings_writes_no_series(spark, data_dir):
    land(data_dir, meter_readings=[(1, "p", "m", "data_1h", None, 5.0)])
    assert corrections.stream_reading_corrections(spark, data_dir).isEmpty()


def test_a_read_outside_the_calendar_is_set_aside(spark, data_dir, warehouse):
    reads = [
        ("b", at("2022-04-07"), "p", None, None, None, time, "1")
        for time in (60.0, 1e300)
    ]
    land(data_dir, point_readings=reads)
    bins = point_means.stream_point_means_15m(spark, data_dir, warehouse=warehouse.root)
    assert collect_values(bins, "n_numeric") == [1]
    assert collect_values(warehouse.table("rejects/point_reads").read(), "epoch_s") == [
        1e300
    ]


def test_sent_and_stored_records_meet_in_one_model(spark, data_dir, warehouse):
    def message(offset, source, collection, *data, **header):
        envelope = {
            "source": source,
            "collection_type": collection,
            "data": data,
            **header,
        }
        return offset, "harmonize", 0, at("2022-04-01"), json.dumps(envelope)

    reading = {"cups": "S", "timestamp": "3600"}
    messages = [
        message(
            0,
            "distributor",
            "data_1h",
            reading | {"kwh": "1"},
            {"cups": "S"},
            user="ana",
        ),
        message(
            1,
            "distributor",
            "data_1h",
            reading | {"kwh": "2.5"},
            {"kwh": "9"},
            user="ana",
        ),
        message(
            2,
            "platform",
            "buildings",
            {"id": "7", "nom": "new", "x": "kept"},
            user="ana",
        ),
        message(
            3,
            "weather",
            "hourly",
            {"station": "1~2", "ts": "2022-01-01 00:00:00", "temperature": "9"},
        ),
        message(4, "elsewhere", "things", {"a": "b"}),
        (5, "harmonize", 0, at("2022-04-01"), '{"source":'),
    ]
    cells = [
        (1, "ana", "buildings", "7", "info", "nom", "old", at("2021-01-01")),
        (2, "ana", "buildings", "7", "info", "superficie", "120.5", at("2021-01-01")),
        (
            3,
            "ana",
            "point_data",
            "b~a~1~60.5",
            "v",
            "value",
            "active",
            at("2021-01-01"),
        ),
    ]
    land(data_dir, topic_messages=messages * 2, raw_cells=cells)
    model = harmonize.stream_harmonize_consumer(
        spark, data_dir, warehouse=warehouse.root
    )
    assert collect_rows(
        model, "entity_type", "entity_id", "attribute", "observed_at", "value", "number"
    ) == [
        ("Building", "platform:7", "floor_area_m2", None, "120.5", 120.5),
        ("Building", "platform:7", "name", None, "new", None),
        ("Building", "platform:7", "platform:x", None, "kept", None),
        (
            "Point",
            "building:b~a~1",
            "value",
            at("1970-01-01 00:01:00.5"),
            "active",
            None,
        ),
        ("Supply", "cups:S", "energy_kwh", at("1970-01-01 01:00"), "2.5", 2.5),
        ("WeatherStation", "location:1~2", "temperature_c", at("2022-01-01"), "9", 9.0),
    ]
    rejects = warehouse.rejects("harmonize_messages", [*MESSAGE_KEY, "reason"]).read()
    assert collect_rows(rejects, "offset_no", "reason", "count") == [
        (0, "record without a time", 1),
        (1, "record without its id", 1),
        (4, "unknown source or collection", 1),
        (5, "unreadable message", 1),
    ]


def test_what_the_producer_publishes_can_be_harmonized(spark, data_dir, warehouse):
    readings = [
        (1, "distributor", "S", "data_15m", at("2022-01-01"), 1.5),
        (2, "platform", "400", "data_daily", at("2022-01-01"), 30.0),
    ]
    land(data_dir, meter_readings=readings)
    producer.stream_envelope_producer(spark, data_dir, warehouse=warehouse.root)
    model = harmonize.stream_harmonize_consumer(
        spark, data_dir, replay=False, own_topics=True, warehouse=warehouse.root
    )
    energy = model.filter("attribute = 'energy_kwh'")
    assert collect_rows(energy, "entity_id", "number") == [
        ("cups:S", 1.5),
        ("platform:400", 30.0),
    ]


def test_messages_that_cannot_be_stored_are_set_aside_once(spark, data_dir, warehouse):
    named = {"source": "s", "collection_type": "c", "user": "u", "data": [{"a": "1"}]}
    payloads = [None, json.dumps({"data": []}), json.dumps(named)]
    messages = [
        (n, "store", 0, at("2022-04-01"), text) for n, text in enumerate(payloads)
    ]
    land(data_dir, topic_messages=messages * 2)
    assert raw_consumer.stream_raw_consumer(
        spark, data_dir, warehouse=warehouse.root
    ).isEmpty()
    assert collect_rows(
        warehouse.rejects("store_messages", MESSAGE_KEY).read(), "payload", "reason"
    ) == [
        (payloads[0], "not a complete JSON object with an array data"),
        (payloads[1], "names no table"),
        (payloads[2], "names no row keys"),
    ]
