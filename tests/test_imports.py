"""Test file import output on the direct and topic routes, and behavior on reruns."""

from __future__ import annotations

import json
import uuid

import pytest

from meterloom.jobs import catalogue, certificates, gateways, platform, run_logs
from meterloom.jobs.inventory import inventory_import, inventory_reimport_upsert
from meterloom.jobs.measures import measures_import
from meterloom.jobs.messages import envelope_pack_fan_out, envelope_resplit
from meterloom.jobs.raw_tables import raw_store_auto_keys
from meterloom.jobs.readings import consumption_normalize, max_power_normalize
from meterloom.jobs.series import series_change_only_upsert
from meterloom.jobs.supplies import FIELD_MAPPING, supplies_snapshot
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.envelopes import MESSAGE_KEY
from meterloom.sources.tables import read_table
from meterloom.streaming.delivery import send_status
from meterloom.streaming.raw_consumer import consume_store_topic
from tests.support import (
    Stop,
    at,
    land,
    make_landed_file,
    collect_rows,
    stop,
    collect_values,
)

CELL_COLUMNS = (
    "source",
    "collection",
    "user_id",
    "row_key",
    "cf",
    "qualifier",
    "cell_value",
)


def _read_envelopes(warehouse: Warehouse, topic: str) -> list[dict]:
    messages = warehouse.topics.read().filter(f"topic = '{topic}'")
    return [
        json.loads(row[-1])
        for row in collect_rows(messages, "sent_at", *MESSAGE_KEY, "payload")
    ]


@pytest.mark.parametrize("job", [inventory_import, measures_import, supplies_snapshot])
def test_both_routes_produce_identical_raw_tables(spark, odd_dir, warehouse, job):
    job(spark, odd_dir, route="h", warehouse=warehouse.root)
    topic_warehouse = Warehouse(spark, warehouse.path("by-topics"))
    consume_store_topic(topic_warehouse.topics.stream(), topic_warehouse)
    job(spark, odd_dir, route="k", warehouse=topic_warehouse.root)
    assert not topic_warehouse.raw.exists()
    assert _read_envelopes(topic_warehouse, "store") == _read_envelopes(
        topic_warehouse, "harmonize"
    )
    assert set(
        collect_rows(
            send_status(topic_warehouse.topics.read()), "is_complete", "n_resent"
        )
    ) == {(True, 0)}

    consume_store_topic(topic_warehouse.topics.stream(), topic_warehouse)
    assert (
        collect_rows(topic_warehouse.raw.cells(), *CELL_COLUMNS)
        == collect_rows(warehouse.raw.cells(), *CELL_COLUMNS)
        != []
    )
    consumed_logs = run_logs.run_documents(topic_warehouse.run_log.read()).filter(
        "log_id LIKE '%~%'"
    )
    assert set(collect_rows(consumed_logs, "size(gather_log)", "size(store_log)")) == {
        (1, 1)
    }


@pytest.mark.parametrize(
    "job", [inventory_import, platform.platform_inventory_republish]
)
def test_unknown_route_is_logged_and_writes_no_data(spark, odd_dir, warehouse, job):
    job(spark, odd_dir, route="x", warehouse=warehouse.root)
    assert not warehouse.raw.exists() and not warehouse.topics.exists()
    assert "route x is not supported" in collect_values(
        warehouse.run_log.read(), "message"
    )


def test_upsert_keeps_latest_upload_per_cell_regardless_of_run_order(
    spark, tmp_path, warehouse
):
    def upsert(file_id, cells):
        input_dir = land(
            tmp_path / uuid.uuid4().hex,
            sheet_rows=[(file_id, 9, "inventory", "f", "ana", cells)],
        )
        stored = inventory_reimport_upsert(spark, input_dir, warehouse=warehouse.root)
        return collect_rows(stored, "qualifier", "cell_value", "file_id")

    upsert(1, ["B", "Tarragona", "Reus (43201)"])
    expected = [
        ("codi_postal", "43201", 1),
        ("municipi", "Flix", 2),
        ("provincia", "Tarragona", 1),
        ("tipus_us", "[null]", 2),
    ]
    assert upsert(2, ["B", None, "Flix"]) == expected
    assert upsert(1, ["B", "Tarragona", "Reus (43201)"]) == expected


def test_supplies_snapshot_matches_raw_table(spark, odd_dir, warehouse):
    snapshot = supplies_snapshot(spark, odd_dir, warehouse=warehouse.root)
    stored = warehouse.raw.records(
        {field: f"info:{field}" for field in FIELD_MAPPING}, "distributor"
    )
    assert collect_rows(stored, "row_key", *FIELD_MAPPING) == collect_rows(
        snapshot, "row_key", *FIELD_MAPPING
    )


def test_publishes_joined_supplies_and_logs_incomplete_users(
    spark, data_dir, warehouse
):
    cells = [
        ("ana", "supplies", "7", "info", "id_centres_consum", "1"),
        ("ana", "supplies", "7", "info", "nom", "meter"),
        ("ana", "supplies", "8", "info", "id", "stale"),
        ("ana", "buildings", "1", "info", "nom", "school"),
        ("pau", "supplies", "9", "info", "nom", "alone"),
    ]
    land(data_dir, raw_cells=[(n, *cell) for n, cell in enumerate(cells)])
    platform.supply_building_harmonize(spark, data_dir, warehouse=warehouse.root)
    (envelope,) = _read_envelopes(warehouse, "harmonize")
    assert (envelope["collection_type"], envelope["row_keys"]) == (
        "harmonize",
        ["dev_gem_id"],
    )
    assert envelope["data"] == [
        {
            "dev_gem_id": "7",
            "id_centres_consum": "1",
            "nombuilding": "school",
            "nomsupply": "meter",
        },
        {"dev_gem_id": "8"},
    ]
    (skipped_log_id,) = collect_values(
        warehouse.run_log.read().filter("message LIKE 'skipped%'"), "log_id"
    )
    assert skipped_log_id.endswith("~pau")

    platform.platform_inventory_republish(
        spark, data_dir, route="h", warehouse=warehouse.root
    )
    assert collect_rows(
        warehouse.raw.cells("platform", "supplies", "pau"), "cell_value"
    ) == [("alone",)]


def test_certificate_versions_increment_and_recover_after_failure(
    spark, data_dir, warehouse, monkeypatch
):
    def land_page(file_id, batch_no, body):
        page = make_landed_file(
            file_id, "certificate_page", body, batch_no=batch_no, page_no=0
        )
        land(data_dir, landed_files=[page])

    def run_import():
        cells = certificates.certificates_import(
            spark, data_dir, warehouse=warehouse.root
        )
        return collect_rows(cells, "version_no", "cell_value")

    land_page(1, 40, [{"num_cas": "C", "qualificacio": "E"}])
    assert run_import() == [(1, "E")]
    land_page(2, 50, b'[{"num_cas"')
    land_page(3, 60, [{"num_cas": "C", "qualificacio": "B"}])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(certificates, "describe_versions", stop)
        run_import()
    assert run_import() == run_import() == [(3, "B")]

    snapshots = certificates.CertificateSnapshotStore(warehouse)
    assert collect_values(snapshots.cells(version_no=1), "cell_value") == ["E"]
    assert collect_rows(snapshots.versions(), "version_no", "batch_no") == [
        (1, 40),
        (2, 50),
        (3, 60),
    ]
    assert collect_values(
        warehouse.rejects("certificate_pages", ["file_id"]).read(), "file_id"
    ) == [2]


def test_catalogue_loads_each_file_once_and_rejects_invalid_input(
    spark, data_dir, warehouse
):
    body = b"BACnet Name,BACnet Type,Object ID,Description\na,analog-input,1,\nb,analog-input,?,\n"
    contents = [body, b"\xff", body, b"x,y\n1,2"]
    point_lists = [
        make_landed_file(n, "point_list", content)
        for n, content in enumerate(contents, 1)
    ]
    land(data_dir, landed_files=point_lists[:2])
    catalogue.point_list_load(spark, data_dir, warehouse=warehouse.root)
    land(data_dir, landed_files=point_lists[2:])
    loaded = catalogue.point_list_load(spark, data_dir, warehouse=warehouse.root)

    assert collect_rows(loaded, "file_id", "object_type") == [
        (1, "analogInput"),
        (3, "analogInput"),
    ]
    rejected_files = warehouse.rejects("point_list_files", ["file_id"]).read()
    assert collect_rows(rejected_files) == [
        (2, "wrong encoding"),
        (4, "header lacks a column"),
    ]
    rejected_records = warehouse.rejects(
        "point_list_records", ["file_id", "record_no"]
    ).read()
    assert collect_rows(rejected_records, "file_id", "reason") == [
        (1, "no object id"),
        (3, "no object id"),
    ]


def test_empty_listing_preserves_stored_gateways(spark, tmp_path, warehouse):
    def load_listing(file_id, *agent_ids):
        listing = make_landed_file(
            file_id,
            "agent_list",
            {"data": [{"publicId": agent_id} for agent_id in agent_ids]},
        )
        input_dir = land(tmp_path / str(file_id), landed_files=[listing])
        stored = gateways.agent_collection_replace(
            spark, input_dir, warehouse=warehouse.root
        )
        return collect_values(stored, "doc_id")

    assert [load_listing(1, "a", "b"), load_listing(2), load_listing(3, "c")] == [
        ["a", "b"],
        ["a", "b"],
        ["c"],
    ]


def test_duplicate_json_key_uses_last_value(spark, data_dir):
    listing = b'{"data":[{"publicId":"first","publicId":"last"}]}'
    land(data_dir, landed_files=[make_landed_file(1, "agent_list", listing)])
    assert collect_values(
        gateways.agent_slot_assignment(spark, data_dir), "agent_id"
    ) == ["last"]


def test_appends_log_files_once_and_rejects_malformed_lines(spark, data_dir, warehouse):
    line = json.dumps({"log_id": "r", "time": "t", "log_type": "store", "message": "m"})
    body = f"{line}\n\n{line}\n{line[:-3]}".encode()
    land(data_dir, landed_files=[make_landed_file(1, "run_log", body)])
    for _ in range(2):
        documents = run_logs.run_log_documents(
            spark, data_dir, warehouse=warehouse.root
        )
    assert collect_rows(documents) == [("r", "t", 2, [], ["t: m", "t: m"], [])]
    rejects = warehouse.rejects("run_log_lines", ["file_id", "line_no"]).read()
    assert collect_values(rejects, "line_no") == [4]


def test_generated_keys_follow_id_order_and_are_unique_across_runs(
    spark, odd_dir, warehouse
):
    poll_ids = collect_values(read_table(spark, odd_dir, "poll_log"), "poll_id")
    keys_by_call = [
        collect_rows(raw_store_auto_keys(spark, odd_dir, warehouse=warehouse.root))
        for _ in "ab"
    ]
    for keys in keys_by_call:
        call_id = uuid.UUID(keys[0][2].partition("~")[0])
        assert keys == [
            (poll_id, n, f"{call_id}~{n}") for n, poll_id in enumerate(poll_ids)
        ]
    stored = warehouse.raw.records({"poll_id": "info:poll_id"})
    assert dict(collect_rows(stored, "row_key", "bigint(poll_id)")) == {
        key: poll_id for keys in keys_by_call for poll_id, _, key in keys
    }


def test_publishes_readings_in_id_order_with_nan_as_null(spark, data_dir, warehouse):
    kwh_by_id = {9: 1.5, 2: float("nan"), 5: None}
    land(
        data_dir,
        meter_readings=[
            (n, "p", "m", "data_1h", at("2022-01-01"), v) for n, v in kwh_by_id.items()
        ],
    )
    envelope_pack_fan_out(spark, data_dir, user="ana", warehouse=warehouse.root)
    (envelope,) = _read_envelopes(warehouse, "store")
    header_fields = {
        "namespace",
        "user",
        "collection_type",
        "source",
        "row_keys",
        "logger",
        "message_part",
    }
    assert envelope.keys() == header_fields | {"data"}
    published = [(record["reading_id"], record["kwh"]) for record in envelope["data"]]
    assert published == [("2", None), ("5", None), ("9", "1.5")]


def test_resplit_chunks_preserve_original_payload(spark, odd_dir, warehouse):
    expected, malformed_keys = [], []
    for *message_key, payload in set(
        collect_rows(
            read_table(spark, odd_dir, "topic_messages"), *MESSAGE_KEY, "payload"
        )
    ):
        try:
            original = json.loads(payload)
            data = original["data"] + []
        except (TypeError, ValueError):
            malformed_keys.append(tuple(message_key))
            continue
        for offset in range(0, len(data), 1000):
            chunk = original | {"data": data[offset : offset + 1000]}
            number_and_size = offset // 1000 + 1, len(chunk["data"])
            expected.append(
                (*message_key, *number_and_size, original.get("message_part"), chunk)
            )

    chunks = collect_rows(envelope_resplit(spark, odd_dir, warehouse=warehouse.root))
    assert [(*row[:-1], json.loads(row[-1])) for row in chunks] == sorted(expected)
    assert collect_rows(warehouse.topics.read(), "topic", "payload") == sorted(
        (row[0], row[-1]) for row in chunks
    )
    assert collect_rows(
        warehouse.rejects("forwarded_messages", MESSAGE_KEY).read(), *MESSAGE_KEY
    ) == sorted(malformed_keys)


def test_consumption_files_are_sorted_by_supply_and_time(spark, odd_dir, warehouse):
    stored = consumption_normalize(spark, odd_dir, warehouse=warehouse.root)
    for path in stored.inputFiles():
        keys = spark.read.parquet(path).select("cups", "epoch_s").collect()
        assert "/data_type=data_1" in path and keys == sorted(keys)


def test_consumption_keeps_null_keys_and_deduplicates_ids(spark, data_dir):
    whole_second = at("1969-12-31 23:59:59")
    half_second = at("1969-12-31 23:59:59.5")
    land(data_dir, meter_readings=[(1, "distributor", "S", "data_1h", None, 1.0)])
    assert consumption_normalize(spark, data_dir).isEmpty()
    rows = [
        (2, "distributor", "S", "data_1h", whole_second, 2.0, "Estimada"),
        (3, "distributor", "S", "data_1h", half_second, float("nan"), None),
        (4, "distributor", None, "data_1h", whole_second, -4.0, "Real"),
        (5, "distributor", "", "data_15m", whole_second, 5.0, ""),
        (6, "distributor", "S", None, whole_second, 6.0, "Real"),
        (None, "distributor", "T", "data_1h", whole_second, 7.0, "Real"),
    ]
    land(data_dir, meter_readings=rows * 2)
    assert collect_rows(consumption_normalize(spark, data_dir)) == [
        (None, "data_1h", -1, "~-1", whole_second, -4.0, "Real"),
        ("", "data_15m", -1, "~-1", whole_second, 5.0, ""),
        ("S", "data_1h", -1, "S~-1", half_second, None, None),
        ("T", "data_1h", -1, "T~-1", None, None, None),
    ]


def test_peak_with_null_timestamp_writes_no_cell(spark, data_dir, warehouse):
    peaks = [(1, at("1970-01-02"), None), (2, None, 4.5)]
    land(
        data_dir,
        meter_readings=[
            (1, "distributor", "S", "max_power", at("1970-01-01"), None, None, peaks)
        ],
    )
    max_power_normalize(spark, data_dir, warehouse=warehouse.root)
    cells = collect_rows(warehouse.raw.cells(), "row_key", "qualifier", "cell_value")
    assert cells == [("S~0", "datetime_period_1", "86400")]


def test_change_only_upsert_is_idempotent(spark, odd_dir, warehouse):
    initial_changes = series_change_only_upsert(
        spark, odd_dir, warehouse=warehouse.root
    )
    assert set(collect_values(initial_changes, "change_type")) == {"insert", "update"}
    assert series_change_only_upsert(spark, odd_dir, warehouse=warehouse.root).isEmpty()
