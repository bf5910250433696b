"""End-to-end job tests on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from meterloom.cli import discover_jobs
from meterloom.sources.tables import SCHEMAS
from tests.support import (
    at,
    land,
    make_landed_file,
    with_sequential_ids,
    collect_rows,
    make_sheet_row,
)

JOBS = discover_jobs()
JANUARY_START = date(2022, 1, 1)
Example = tuple[dict[str, list], dict[str, list[tuple]]]


def get_local_hours(day: int) -> list:
    """Return the 24 hourly timestamps of the given local day in January 2022."""
    return [
        at("2021-12-30 23:00") + timedelta(days=day, hours=hour) for hour in range(24)
    ]


def a_school_in_january() -> Example:
    """Build an example of a school before and after an efficiency measure on 8 January.

    It uses 2 kWh per hour at 8 degrees Celsius the week before, and 1 kWh per hour at
    13 degrees the week after.
    """
    weeks = [(range(1, 8), 2.0, 8.0), (range(9, 16), 1.0, 13.0)]
    days = [(day, kwh, temp_c) for week, kwh, temp_c in weeks for day in week]
    hours = [
        (hour, kwh, temp_c)
        for day, kwh, temp_c in days
        for hour in get_local_hours(day)
    ]
    measure_date = "2022-01-08 00:00:00"
    base_invoice = {"cups": " s", "consum": "100", "data_inici": "2022-01-01"}
    invoices = [
        {"id": "1", "d_mod": "a", **base_invoice, "data_fi": "2022-01-31"},
        {"id": "1", "d_mod": "b", **base_invoice, "data_fi": "2022-01-02"},
        {"id": "2", **base_invoice, "data_fi": "2022-01-08"},
        {"id": "3", **base_invoice, "consum": "1e3", "data_fi": "2022-02-30"},
        base_invoice,
    ]
    tables = {
        "graph_elements": [
            {
                "element_id": "root",
                "kind": "Organization",
                "uri": "u#town",
                "user_id": "ana",
            },
            ("unit", "Organization"),
            {"element_id": "s", "kind": "MeterSource", "username": "A"},
            {
                "element_id": "w",
                "kind": "WeatherStation",
                "latitude": "41.0625",
                "longitude": "2",
            },
            {
                "element_id": "p",
                "kind": "BuildingSpace",
                "building_code": "B",
                "cups": "S",
            },
            ("e1", "hasSubOrganization", "root", "unit"),
            ("e2", "hasSource", "s", "unit"),
            ("e3", "isObservedBy", "p", "w"),
        ],
        "supplies": [(1, "A", "S")],
        "sheet_rows": [
            make_sheet_row(1, 9, "inventory", {0: "B", 2: "Flix (43750)", 10: "100"}),
            make_sheet_row(
                2, 1, "measures", {0: "B", 7: measure_date, 8: measure_date}
            ),
        ],
        "meter_readings": with_sequential_ids(
            ("distributor", "S", "data_1h", t, kwh) for t, kwh, _ in hours
        ),
        "weather_obs": [("41.063~2.000", hour, temp_c) for hour, _, temp_c in hours],
        "gather_state": [("meter", "S"), ("weather", "gone")],
        "service_responses": [
            (1, "invoices", "ana", "", "", 0, 200, json.dumps(invoices))
        ],
    }
    return tables, {
        "source_root_resolution": [("s", "root", "A", "ana", "u#", 1)],
        "organization_hierarchy_audit": [
            ("root", 0, 1, 0, False),
            ("unit", 1, 1, 1, False),
        ],
        "organization_supply_rollup": [("root", 2, 1, 1), ("unit", 1, 1, 1)],
        "weather_station_list": [("41.063~2.000", "41.063", "2.000")],
        "weather_gap_report": [
            ("41.063~2.000", get_local_hours(8)[0], get_local_hours(9)[0], 24)
        ],
        "station_degree_days": [
            ("41.063~2.000", date(2022, 1, day), 24, mean, 18 - mean)
            for day, _, mean in days
        ],
        "daily_consumption": [
            ("S", date(2022, 1, day), 24 * kwh, 24, 0, 24, True) for day, kwh, _ in days
        ],
        "root_monthly_consumption": [("root", JANUARY_START, 1, 336, 504)],
        "building_energy_intensity": [
            ("B", JANUARY_START, "Flix", 100, 1, 336, 504, 5.04)
        ],
        "measure_before_after": [(2, 1, "S", "B", 7, 7, 48, 24, 0.5)],
        "weather_baseline_fit": [("S", "41.063~2.000", 14, 0, 4.8, 0)],
        "gather_state_audit": [
            ("weather", "41.063~2.000", "no_state"),
            ("weather", "gone", "entity_gone"),
        ],
        "invoice_consumption_check": [
            ("ana", "1", "S", 2, 2, 100, 96, 4),
            ("ana", "2", "S", 8, 7, 100, 336, None),
            ("ana", "3", "S", None, 0, None, None, None),
        ],
    }


def a_supply_over_the_clock_change() -> Example:
    """Build an example of a supply active from 26 to 28 March, across the DST transition.

    Its readings arrive two days late and cover only one complete hour.
    """
    start = at("2022-03-26 10:00")
    ingested_at = at("2022-03-28 09:00")
    readings = [
        *(
            ("data_15m", start + timedelta(minutes=m), 0.25)
            for m in (0, 15, 30, 45, 90)
        ),
        ("data_1h", start, 1.02),
        ("max_power", start, None),
    ]
    tables = {
        "supplies": [
            (1, "A", "S", None, None, "2022/03/26", "2022/3/28"),
            *((listing_id, "A") for listing_id in range(2, 7)),
        ],
        "meter_readings": with_sequential_ids(
            ("distributor", "S", *r, None, None, ingested_at) for r in readings
        ),
    }
    chunk_key = "2022-03-26~2022-03-28"
    bounds = (date(2022, 3, 26), date(2022, 3, 28))
    return tables, {
        "meter_chunk_plan": [
            ("S", "data_15m", chunk_key, 0, *bounds, 284),
            ("S", "data_1h", chunk_key, 0, *bounds, 71),
            ("S", "max_power", chunk_key, 0, *bounds, 1),
        ],
        "meter_repair_until_settled": [
            ("S", "data_15m", chunk_key, 6, 5, 284, 0, False),
            ("S", "data_1h", chunk_key, 6, 1, 71, 0, False),
            ("S", "max_power", chunk_key, 5, 1, 1, 1, True),
        ],
        "supply_work_buckets": [
            (1, "A", "S", 0, 0, "A~0"),
            *(
                (listing_id, "A", None, listing_id - 1, 1, "A~1")
                for listing_id in range(2, 6)
            ),
            (6, "A", None, 5, 2, "A~2"),
        ],
        "meter_gap_report": [
            (
                "distributor",
                "S",
                "data_15m",
                at("2022-03-26 11:00"),
                at("2022-03-26 11:30"),
                2,
            )
        ],
        "quarter_hour_consistency": [("S", start, 1.02, 1, False)],
        "reading_delay_report": [
            ("distributor", "data_15m", 2, 5, 1),
            ("distributor", "data_1h", 2, 1, 1),
            ("distributor", "max_power", 2, 1, 1),
        ],
    }


def a_building_with_controllers() -> Example:
    """Build an example in which the point catalogue and the landed files match on one point.

    A second building is missing from the catalogue, and its points come only from a file.
    """

    def make_agent(name: str, building_id: str) -> dict:
        controllers = [{"ipAddress": "c", "dataProtocol": {"publicId": "bacnet-ip"}}]
        return {
            "publicId": name,
            "deviceId": building_id,
            "activeVpnSession": {"vpnAddress": "v"},
            "config": {"routerLan": {"network": "n", "netMask": "255.255.240.0"}},
            "devices": [{"ipAddress": "other"}, *controllers],
        }

    points_csv = "BACnet Name,BACnet Type,Object ID,Description\nT,analog-input,1,\nN,binary-value,9,"
    ede_csv = (
        "\n" * 7
        + "#keyname;object-type;object-instance;description\nD;8;1;\nP;5;7;pump"
    )
    export_csv = b"TYPE,NAME,DESCR,Value\nt,T_ext,,9\nt,X,,"
    building_b, building_a = (
        {"building_id": b, "building_name": b.upper()} for b in "ba"
    )
    polled_at = at("2022-04-07")
    sensor = ("T_ext", "analogInput", 1)
    attempts = [("T_ext", 1, "analogInput", False), ("T_ext", 1, "analogInput", None)]
    tables = {
        "landed_files": [
            make_landed_file(1, "agent", {"data": make_agent("g1", "b")}),
            make_landed_file(2, "agent", {"data": make_agent("g2", "a")}),
            make_landed_file(
                3,
                "point_list",
                points_csv.encode(),
                building_id="b",
                building_name="other",
            ),
            make_landed_file(4, "ede", ede_csv.encode("utf-16"), **building_a),
            make_landed_file(5, "controller_export", export_csv, **building_b),
        ],
        "device_points": [(1, "b", "B", *sensor), (2, "b", "B", "box", "device", 1)],
        "point_readings": [
            ("b", polled_at, *sensor, None, 60.5, "10"),
            ("b", polled_at, *sensor, None, 60.5, "9"),
            ("a", polled_at, None, None, None, None, 61.0),
        ],
        "poll_log": [
            (1, "b", "B", at("2021-04-02 08:00"), False, []),
            (2, "b", "B", at("2022-04-02 08:00"), False, []),
            (3, "b", "B", at("2022-04-02 09:00"), True, attempts),
        ],
    }
    outage = (at("2021-04-02 08:00"), at("2022-04-02 08:00"), at("2022-04-02 09:00"))
    return tables, {
        "agent_network_config": [
            ("g1", "ana", "b", None, "v", "n", "255.255.240.0", 20, "c"),
            ("g2", "ana", "a", None, "v", "n", "255.255.240.0", 20, "c"),
        ],
        "ede_catalogue_load": [(4, 2, "a", "A", "P", "binaryValue", 7, "pump")],
        "point_readings_store": [("b~T_ext~60.500000", "9", "analogInput", None, "1")],
        "point_health_report": [
            ("b", "T_ext", 2, 1, 1, 2, 60.5, "live"),
            ("b", "box", 0, 0, 0, 0, None, "silent"),
        ],
        "point_name_search": [(1, "b", *sensor, 60.5, "9")],
        "point_type_census": [("b", 2, 1, 1, ["analogInput", "device"])],
        "approx_active_points": [
            (grain, polled_at, 2, 1) for grain in ("all", "day", "hour")
        ],
        "loss_by_day_label": [("B", "02/Apr", 2, 75)],
        "connection_outages": [("b", 1, *outage, 2)],
        "controller_export_reconcile": [
            ("b", "X", "export"),
            ("b", "box", "catalogue"),
        ],
        "controller_export_match": [
            (5, 1, 1, "b", "T_ext", "t", "9", "analogInput", 1)
        ],
        "point_list_reconcile": [("b", "binaryValue", 9, "point_list")],
        "point_list_match": [(3, 1, 1, "b", "analogInput", 1, "T", "T_ext", False)],
        "polling_chain_run": [
            ("A", date(2022, 4, 7), 1, 1, 100, 0, 0),
            ("B", date(2021, 4, 2), 1, 1, 100, 0, 0),
            ("B", date(2022, 4, 2), 2, 1, 50, 2, 1),
            ("B", date(2022, 4, 7), 1, 0, 0, 4, 2),
        ],
    }


def downloads_and_listings() -> Example:
    """Build an example with two certificate downloads, a discovery response and a work list."""
    old_certificates = [
        {"num_cas": "C", "qualificacio": "E"},
        {"num_cas": "D", "qualificacio": "G"},
    ]
    new_certificates = [
        {
            "num_cas": "C",
            "qualificacio": "B",
            "referencia_cadastral": "r1",
            "data_entrada": "2022",
        },
        {"num_cas": "E", "referencia_cadastral": "r2"},
    ]
    links = [
        {"rel": "a", "href": "old"},
        {"href": "no name"},
        {"rel": "a", "href": "new"},
    ]
    tables = {
        "landed_files": [
            make_landed_file(
                1, "certificate_page", old_certificates, batch_no=10, page_no=0
            ),
            make_landed_file(
                2, "certificate_page", new_certificates, batch_no=20, page_no=0
            ),
            make_landed_file(3, "certificate_page", [], batch_no=20, page_no=1),
            make_landed_file(4, "discovery", {"links": links}),
            make_landed_file(5, "work_list", b"A\tana\tns\textra\r\n\nB\t\n"),
        ],
        "sheet_rows": [make_sheet_row(1, 9, "inventory", {0: "B", 15: "r1;r2;"})],
    }
    return tables, {
        "certificate_versions": [
            ("ana", 1, 10, 1, 2, 2, "missing", None, False),
            ("ana", 2, 20, 1, 2, 2, "empty", None, True),
        ],
        "certificate_version_changes": [
            (
                "ana",
                2,
                "C",
                "changed",
                ["data_entrada", "qualificacio", "referencia_cadastral"],
            ),
            ("ana", 2, "D", "removed", ["qualificacio"]),
            ("ana", 2, "E", "added", ["referencia_cadastral"]),
        ],
        "building_certificate_match": [("B", 2, "C", "2022", "B")],
        "api_link_discovery": [(4, "ana", "a", "new")],
        "work_list_read": [
            (5, 1, "A", "ana", "ns", True),
            (5, 3, "B", None, None, False),
        ],
    }


def a_platform_account() -> Example:
    """Build an example with one platform device in a building that is also in the inventory."""
    november_ts = at("2021-11-01")
    march_ts = at("2022-03-01")
    cells = [
        ("supplies", "7", "info", "cups", " s ", november_ts),
        ("supplies", "7", "info", "tarifa", "T2", november_ts),
        ("supplies", "7", "info", "tarifa", "T9", march_ts),
        ("supplies", "7", "info", "id_centres_consum", "1", march_ts),
        ("buildings", "1", "info", "codi", "B ", march_ts),
        ("buildings", "1", "info", "nom", "Platform's name", march_ts),
        ("buildings", "1", "info", "superficie", "80.5", march_ts),
        ("buildings", "2", "info", "nom", "No code", march_ts),
        ("point_data", "b~a~1~1648512000.5", "v", "value", "21", march_ts),
        ("point_data", "b~a~1~1648511999", "v", "value", "too early", march_ts),
    ]
    tables = {
        "raw_cells": with_sequential_ids(("ana", *cell) for cell in cells),
        "supplies": [(1, "A", "S"), (2, "A2", "S"), (3, "A", "T")],
        "sheet_rows": [
            make_sheet_row(1, 9, "inventory", {0: "B", 6: "School"}),
            make_sheet_row(1, 10, "inventory", {0: "C", 10: "12000000"}),
            make_sheet_row(2, 1, "measures", {0: " B"}),
            make_sheet_row(2, 2, "measures", {0: "unknown"}),
        ],
        "device_points": [(1, "b", "B", "a~1")],
        "gather_state": [
            ("metering", "7", "data_1h", "", 0, None, at("2022-01-31 06:00"))
        ],
        "meter_readings": [
            (1, "platform", "7", "data_month", at("2022-01-31"), float("nan"))
        ],
    }
    return tables, {
        "raw_scan_as_of": [
            ("ana", "7", "info", "cups", " s ", november_ts),
            ("ana", "7", "info", "tarifa", "T2", november_ts),
        ],
        "raw_point_time_slice": [
            ("ana", "b~a~1~1648512000.5", "b", "a~1", at("2022-03-29 00:00:00.5"), "21")
        ],
        "supply_source_reconcile": [
            ("S", 2, 1, "both"),
            ("T", 1, 0, "distributor_only"),
        ],
        "metering_request_windows": [
            ("7", "data_1h", 0, at("2022-01-31 06:00"), at("2022-02-28 06:00")),
            ("7", "data_1h", 1, at("2022-03-01 06:00"), at("2022-04-01 06:00")),
            ("7", "data_1h", 2, at("2022-04-02 06:00"), at("2022-05-02 06:00")),
        ],
        "metering_backfill": [
            ("7", "data_month", 1643587200, 1646006400, "7~1643587200", None)
        ],
        "building_register_replay": [
            ("ana", "B", 1, 1, "School", 80.5, ["S"], 1, 1),
            ("ana", "C", 1, 0, None, 12_000_000, [], 0, 0),
        ],
    }


EXAMPLES: dict[str, Callable[[], Example]] = {
    name: example
    for example in (
        a_school_in_january,
        a_supply_over_the_clock_change,
        a_building_with_controllers,
        downloads_and_listings,
        a_platform_account,
    )
    for name in example()[1]
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs in a thread pool and yield their futures, keyed by job name.

    On small datasets the jobs spend most of their time waiting, so they run concurrently.
    """
    empty_tables = {name: [] for name in SCHEMAS}
    data_dirs = {
        example: land(tmp_path_factory.mktemp("example"), **empty_tables | example()[0])
        for example in set(EXAMPLES.values())
    }

    def run_job(name: str) -> list[tuple]:
        return collect_rows(JOBS[name](spark.newSession(), data_dirs[EXAMPLES[name]]))

    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_job, name)
        for name in (i.callspec.params["name"] for i in items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    rounded_rows = [
        tuple(round(value, 5) if isinstance(value, float) else value for value in row)
        for row in results[name].result()
    ]
    assert rounded_rows == EXAMPLES[name]()[1][name]
