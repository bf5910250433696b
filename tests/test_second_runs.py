"""Tests for job reruns and for jobs that read upstream output in a shared warehouse."""

from __future__ import annotations

import json
from datetime import date

import pytest

from meterloom.jobs import certificates, fetch, meter_gather, metering, user_metering
from meterloom.jobs.automation import polling_chain_run
from meterloom.jobs.inventory import inventory_import, inventory_reimport_upsert
from meterloom.jobs.invoices import platform_invoices_import
from meterloom.jobs.raw_tables import raw_range_scan
from meterloom.jobs.register import building_register_replay
from meterloom.jobs.run_logs import extract_run_headers, summarize_series_steps
from meterloom.reports.polls import daily_loss_rate
from meterloom.sinks.landing import LandingZone
from meterloom.sinks.raw_store import ROW_KEY_COLUMNS
from meterloom.sources.remote import Fetcher
from meterloom.streaming.harmonize import stream_harmonize_consumer
from meterloom.streaming.raw_consumer import consume_store_topic
from tests.support import (
    Stop,
    at,
    land,
    make_landed_file,
    with_sequential_ids,
    collect_rows,
    make_sheet_row,
    stop,
    collect_values,
)
from tests.test_worked_examples import a_building_with_controllers, a_platform_account


def test_latest_upload_wins_regardless_of_route(spark, tmp_path, warehouse):
    first_dir, second_dir, third_dir = (
        land(
            tmp_path / town,
            sheet_rows=[make_sheet_row(file_id, 9, "inventory", {0: "B", 2: town})],
        )
        for file_id, town in enumerate(["Reus", "Flix", "Valls"], 1)
    )

    def import_via_topics(input_dir: str) -> None:
        inventory_import(spark, input_dir, route="k", warehouse=warehouse.root)
        consume_store_topic(warehouse.topics.stream(), warehouse)

    def reimport_second_upload() -> list[tuple]:
        cells_df = inventory_reimport_upsert(
            spark, second_dir, warehouse=warehouse.root
        )
        return collect_rows(
            cells_df.filter("qualifier = 'municipi'"), "cell_value", "file_id"
        )

    import_via_topics(first_dir)
    assert reimport_second_upload() == [("Flix", 2)]
    import_via_topics(third_dir)
    assert reimport_second_upload() == [("Valls", 3)]


def test_late_arriving_pages_rebuild_their_snapshot_version(spark, data_dir, warehouse):
    def import_page(file_id, batch_no, page_no, body) -> list[tuple]:
        page = make_landed_file(
            file_id, "certificate_page", body, batch_no=batch_no, page_no=page_no
        )
        land(data_dir, landed_files=[page])
        cells_df = certificates.certificates_import(
            spark, data_dir, warehouse=warehouse.root
        )
        return collect_rows(cells_df, "version_no", "num_cas")

    assert import_page(1, 7, 0, b'[{"num_cas"') == []
    assert import_page(2, 7, 0, [{"num_cas": "C", "x": "1"}]) == [(1, "C")]
    assert import_page(3, 7, 1, [{"num_cas": "D", "x": "1"}]) == [(1, "C"), (1, "D")]
    versions_df = certificates.CertificateSnapshotStore(warehouse).versions()
    assert collect_rows(versions_df, "version_no", "n_pages") == [(1, 2)]


def test_reports_include_loaded_points_and_late_readings(spark, data_dir, warehouse):
    def run_polling_chain() -> list[tuple]:
        report_df = polling_chain_run(spark, data_dir, warehouse=warehouse.root)
        return collect_rows(
            report_df.filter("building_name = 'A'"), "n_polls", "n_failed", "n_attempts"
        )

    land(data_dir, **a_building_with_controllers()[0])
    assert run_polling_chain() == [(1, 1, 0)]
    late_reading = ("a", at("2022-04-07"), "P", "binaryValue", 7, None, 62.0, "on")
    land(data_dir, point_readings=[late_reading])
    assert run_polling_chain() == [(1, 0, 1)]
    assert ("a~P~62.000000", "on") in collect_rows(
        warehouse.raw.cells(), "row_key", "cell_value"
    )

    date_range = {"first_day": "2022/04/07", "last_day": "2022/04/07"}
    loss_rate_df = daily_loss_rate(
        spark, data_dir, warehouse=warehouse.root, **date_range
    )
    assert collect_rows(loss_rate_df, "building_name", "n_polls", "loss_pct") == [
        ("A", 1, 0),
        ("B", 1, 0),
    ]
    assert collect_rows(warehouse.table("reports/failure_ranking").read()) == [
        ("B", 2, 1)
    ]


def test_imports_can_be_scanned_harmonized_and_replayed(spark, data_dir, warehouse):
    land(data_dir, **a_platform_account()[0])
    building_register_replay(spark, data_dir, warehouse=warehouse.root)
    land(data_dir, sheet_rows=[make_sheet_row(3, 9, "inventory", {0: "B", 10: "90"})])
    register_df = building_register_replay(spark, data_dir, warehouse=warehouse.root)
    assert collect_rows(register_df)[0] == ("ana", "B", 1, 1, "School", 90, ["S"], 1, 1)
    assert collect_values(
        warehouse.rejects("register_buildings", ROW_KEY_COLUMNS).read(), "row_key"
    ) == ["2"]

    store_options = {"store": warehouse.root, "source": "inventory"}
    scanned_df = raw_range_scan(
        spark, data_dir, start="A", stop="C", qualifiers=["espai"], **store_options
    )
    assert collect_rows(scanned_df, "row_key", "cell_value") == [("B", "School")]

    empty_dir = warehouse.path("nothing")
    model_df = stream_harmonize_consumer(
        spark, empty_dir, own_topics=True, warehouse=store_options["store"]
    )
    linked_df = model_df.filter("entity_id IN ('inventory:B', 'cups:S')").select(
        "entity_id", "record_id"
    )
    assert collect_rows(linked_df.distinct()) == [
        ("cups:S", "cups:S"),
        ("cups:S", "platform:7"),
        ("inventory:B", "inventory:B"),
        ("inventory:B", "platform:1"),
    ]


@pytest.mark.parametrize(
    ("gather", "retries"),
    [(meter_gather.meter_gather_last, 6), (meter_gather.meter_gather_repair, 5)],
)
def test_same_day_rerun_delivers_to_second_destination(
    spark, data_dir, warehouse, gather, retries
):
    land(
        data_dir,
        supplies=[(1, "A", "S", None, None, "2022/04/01")],
        meter_readings=[(1, "distributor", "S", "data_1h", at("2022-04-02"), 1.0)],
    )
    gather(spark, data_dir, warehouse=warehouse.root)
    state_df = gather(spark, data_dir, route="k", user="pau", warehouse=warehouse.root)
    assert set(collect_rows(state_df, "retries", "fetched")) == {(retries, True)}
    envelopes = map(json.loads, collect_values(warehouse.topics.read(), "payload"))
    assert [(envelope["user"], len(envelope["data"])) for envelope in envelopes] == [
        ("pau", 1)
    ] * 2


def test_failed_fetch_is_still_reported_after_backfill(spark, data_dir, warehouse):
    options = {"frequency": "data_1h", "warehouse": warehouse.root}
    land(data_dir, **a_platform_account()[0])
    daily_fetch = fetch.DailyFetch(
        LandingZone(spark, data_dir), warehouse, date(2022, 4, 10)
    )
    truncating_fetcher = Fetcher(
        lambda request, _: b"[" if "03-01" in str(request["params"]) else b"[]", 2
    )
    daily_fetch.ask(daily_fetch.plan("last"), truncating_fetcher)

    report_df = metering.metering_gather(spark, data_dir, **options)
    assert collect_values(report_df, "error_text") == ["not a complete JSON array"]
    assert collect_values(
        summarize_series_steps(warehouse.run_log.read()), "n_failed_requests"
    ) == [1]
    metering.metering_backfill(spark, data_dir, **options)
    assert collect_values(
        metering.metering_gather(spark, data_dir, **options), "device"
    ) == ["7"]


def test_user_imports_are_isolated_and_recover_from_failures(
    spark, data_dir, warehouse, monkeypatch
):
    def make_response(window_start: str, status: int | None, *records: tuple) -> tuple:
        body = json.dumps(
            [{"datetime": timestamp, "value": value} for timestamp, value in records]
        )
        return "metering", "7", "data_1h", window_start, 0, status, body

    def run_job(**options) -> list[tuple]:
        options |= {"frequency": "data_1h", "warehouse": warehouse.root}
        return collect_rows(
            user_metering.platform_metering_run(spark, data_dir, **options)
        )

    noon = "2022-03-20 12:00:00"
    start = at("2022-01-15")
    user_devices = [("ana", "7"), ("ana", "8"), ("pau", "7")]
    land(
        data_dir,
        raw_cells=with_sequential_ids(
            (user, "supplies", device) for user, device in user_devices
        ),
        gather_state=[("metering", "7", "data_1h", "", 0, start, start)],
        service_responses=with_sequential_ids(
            [
                ("login", "pau", "", "", 0, 200),
                ("login", "pau", "", "", 0, None),
                make_response("2022-01-15", 200),
                make_response("2022-02-16", 503, (noon, "refused")),
                make_response("2022-03-17", 200, ("2022-03-21 00:00:00", "superseded")),
                make_response(
                    "2022-03-17",
                    200,
                    (noon, "9"),
                    (noon, "2"),
                    ("2022-02-30 00:00:00", "3"),
                ),
                make_response("2022-03-17", None),
            ]
        ),
    )
    for failing_step in ("report_user_series", "raise_user_versions"):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(user_metering, failing_step, stop)
            run_job()
    assert run_job() == [
        ("ana", "7", "data_1h", 3, [at("2022-02-16")], 1, start, at(noon), None),
        ("ana", "8", "data_1h", 0, [], 0, None, None, "can't find data"),
        ("pau", "7", "data_1h", 0, [], 0, start, start, "login refused"),
    ]
    stored_df = warehouse.raw.records(
        {"value": "v:value", "end": "info:measurement_end"}
    )
    assert collect_rows(stored_df) == [
        ("platform", "data_1h", "ana", "7~1647777600", "2", "1647781200")
    ]
    log_df = warehouse.run_log.read()
    headers = collect_rows(
        extract_run_headers(log_df), "user_id", "frequency", "started_at IS NOT NULL"
    )
    assert headers == [("ana", "data_1h", True), ("pau", "data_1h", True)]
    steps = collect_rows(
        summarize_series_steps(log_df),
        "n_failed_requests",
        "size(messages)",
        "is_finished",
    )
    assert steps == [(0, 3, True), (0, 3, True), (1, 5, True)]

    assert run_job(user="ana")[0][3:5] == (1, [at(noon)])
    versions_df = warehouse.keyed("state/user_metering_version", ["user_id"]).read()
    assert collect_rows(versions_df) == [("ana", 1), ("pau", 0)]


def test_invoice_listings_merge_in_response_order_not_import_order(
    spark, tmp_path, warehouse
):
    def import_listing(
        response_id: int, route: str, status: int, *records: dict
    ) -> list[tuple]:
        listing = (
            response_id,
            "invoices",
            "ana",
            "",
            "",
            0,
            status,
            json.dumps(records),
        )
        input_dir = land(tmp_path / str(response_id), service_responses=[listing])
        cells_df = platform_invoices_import(
            spark, input_dir, route=route, warehouse=warehouse.root
        )
        return collect_rows(cells_df.drop("user_id"))

    import_listing(
        2, "h", 200, {"id": "1", "d_mod": "a", "x": "new", "y": None}, {"x": "no id"}
    )
    import_listing(3, "h", 500, {"id": "1", "d_mod": "z", "x": "failed"})
    earlier_records = [
        {"id": "1", "d_mod": "a", "x": "old", "y": "kept"},
        {"id": "1", "d_mod": "b", "x": ""},
        {"id": "1", "d_mod": "c"},
    ]
    assert import_listing(1, "k", 200, *earlier_records) == [
        ("", "", "x", "no id", True),
        ("1", "a", "x", "new", False),
        ("1", "a", "y", "kept", False),
        ("1", "b", "x", "", True),
    ]
    assert collect_values(warehouse.topics.read(), "topic") == ["store"]
    consume_store_topic(warehouse.topics.stream(), warehouse)
    stored_cells = collect_rows(
        warehouse.raw.cells("platform", "invoices", "ana"), "row_key", "cell_value"
    )
    assert stored_cells == [
        ("1~a", "kept"),
        ("1~a", "new"),
        ("1~b", ""),
        ("~", "no id"),
    ]
    assert "failed listing 3: status 500" in collect_values(
        warehouse.run_log.read(), "message"
    )
