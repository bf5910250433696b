"""Test ingestion from uploaded files and remote services, and the command-line interface."""

from __future__ import annotations

import io
import json
import urllib.request
from datetime import date
from urllib.error import HTTPError

import pytest

from meterloom import cli
from meterloom.jobs.catalogue import controller_export_parse
from meterloom.jobs.fetch import DailyFetch, fetch_providers
from meterloom.jobs.uploads import land_files, land_sheets
from meterloom.sinks.landing import LandingZone
from meterloom.sources.remote import Fetcher, HttpClient
from tests.support import (
    Stop,
    at,
    make_dataframe,
    land,
    collect_rows,
    stop,
    collect_values,
)

SINGLE_ACCOUNT_NODES = [
    {"element_id": "root", "kind": "Organization", "user_id": "ana"},
    ("unit", "Organization"),
    {"element_id": "s", "kind": "MeterSource", "username": "A"},
    ("e1", "hasSubOrganization", "root", "unit"),
    ("e2", "hasSource", "unit", "s"),
]


def test_land_files_is_idempotent(spark, tmp_path, data_dir):
    (tmp_path / "export.csv").write_text('TYPE,NAME,DESCR,Value\nt,n,,"8,66 %"\n')
    for _ in range(2):
        land_files(
            spark,
            data_dir,
            path=f"{tmp_path}/*.csv",
            kind="controller_export",
            user="ana",
        )
    assert collect_rows(
        controller_export_parse(spark, data_dir), "num_value", "unit"
    ) == [(8.66, "%")]


def test_land_sheets_preserves_row_numbers_and_assigns_increasing_ids(
    spark, tmp_path, data_dir
):
    sheet = tmp_path / "sheet.csv"
    sheet.write_bytes('a,b\r\n\r\n"two\nlines, ""é""",,3\r\n'.encode("utf-8-sig"))
    first, second = (
        land_sheets(
            spark, data_dir, path=str(sheet), kind="measures", user="ana"
        ).first()
        for _ in "ab"
    )
    assert first.file_id < second.file_id
    rows = (
        LandingZone(spark, data_dir)
        .read("sheet_rows")
        .filter(f"file_id = {second.file_id}")
    )
    assert collect_rows(rows, "row_no", "cells") == [
        (0, ["a", "b"]),
        (1, [None]),
        (2, ['two\nlines, "é"', None, "3"]),
    ]


def test_http_client_uses_offset_pagination(monkeypatch):
    def echo_request(request, timeout):
        return io.BytesIO(
            f"{request.full_url} {request.get_header('Accept')} {timeout}".encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", echo_request)
    client = HttpClient("https://api.example/", {"Accept": "json"}, page_size=10)
    response = client(
        {"resource": "things", "params": [("id", "a&b"), ("unset", None)]}, 2
    )
    assert (
        response == b"https://api.example/things?id=a%26b&limit=10&offset=20 json 100"
    )


def test_fetcher_paginates_retries_and_records_errors_without_failing(spark):
    calls = []

    def fake_client(request, page_no):
        calls.append(request["request_id"])
        attempt = calls.count(request["request_id"])
        if request["request_id"] == "paged":
            return b"[{}]" if page_no < 2 else b" [ ] "
        if request["request_id"] == "quota":
            return b'{"error":"quota"}'
        if request["request_id"] == "flaky" and attempt == 3:
            return b"[]"
        raise HTTPError(
            "",
            404 if request["request_id"] == "gone" else 503,
            f"try {attempt}",
            {},
            None,
        )

    request_ids = ["down", "flaky", "gone", "paged", "quota"]
    requests = make_dataframe(
        spark,
        "request_id string, is_paged boolean",
        [(rid, rid in ("paged", "quota")) for rid in request_ids],
    )
    assert collect_rows(
        Fetcher(fake_client, connections=2, pause_seconds=0).fetch(requests)
    ) == [
        ("down", None, None, "HTTP Error 503: try 3"),
        ("flaky", None, b"[]", None),
        ("gone", None, None, "HTTP Error 404: try 1"),
        ("paged", 0, b"[{}]", None),
        ("paged", 1, b"[{}]", None),
        ("paged", 2, b" [ ] ", None),
        ("quota", 0, b'{"error":"quota"}', None),
    ]


def test_fetch_rerun_requests_and_lands_only_missing_data(
    spark, data_dir, warehouse, monkeypatch
):
    land(
        data_dir,
        graph_elements=SINGLE_ACCOUNT_NODES,
        supplies=[(1, "A", "S", None, None, "2022/04/01")],
    )
    responses = {
        "supplies": json.dumps([{"cups": "S", "valid_date_from": "2022/04/01"}]),
        "meter_readings": json.dumps(
            [{"measured_at": "2022-04-02T00:00:00Z", "kwh": 1.5}]
        ),
        "certificates": json.dumps([{"num_cas": "C"}]),
    }
    landing = LandingZone(spark, data_dir)
    fetch = DailyFetch(landing, warehouse, date(2022, 4, 10))

    def run_fetch(bodies):
        fetcher = Fetcher(
            lambda request, page_no: (
                b"[]" if page_no else bodies[request["resource"]].encode()
            ),
            2,
        )
        fetch.ask(fetch.plan("last"), fetcher)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(
                landing,
                "append",
                lambda *args: stop(LandingZone.append(landing, *args)),
            )
            fetch.land(landing)
        fetch.land(landing)
        return collect_values(fetch.outcomes().filter("error IS NOT NULL"), "resource")

    assert run_fetch(responses | {"meter_readings": '[{"kwh'}) == ["meter_readings"] * 3
    assert run_fetch({"meter_readings": responses["meter_readings"]}) == []

    assert collect_rows(landing.read("supplies"), "listing_id > 1", "account") == [
        (False, "A"),
        (True, "A"),
    ]
    assert collect_rows(landing.read("landed_files"), "user_id", "page_no") == [
        ("ana", 0),
        ("ana", 1),
    ]
    assert collect_rows(
        landing.read("meter_readings"), "data_type", "meter_id", "measured_at", "kwh"
    ) == [
        (data_type, "S", at("2022-04-02"), 1.5)
        for data_type in ("data_15m", "data_1h", "max_power")
    ]


def test_initial_fetch_requires_only_graph_elements(spark, data_dir, tmp_path):
    land(data_dir, graph_elements=SINGLE_ACCOUNT_NODES)
    # The URL fragment (after '#') is ignored, so every request resolves to this file.
    response_file = tmp_path / "answer.json"
    response_file.write_text("[]")
    outcomes = fetch_providers(
        spark, data_dir, base_url=f"{response_file.as_uri()}#", connections=2
    )
    assert collect_rows(outcomes, "resource", "params", "n_responses", "error") == [
        ("certificates", '{"user_id":"ana"}', 1, None),
        ("supplies", '{"account":"A"}', 1, None),
    ]


def test_cli_runs_job_with_options(spark, odd_dir, warehouse, tmp_path):
    path_args = [
        "--data-dir",
        odd_dir,
        "--warehouse",
        warehouse.root,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["availability_profile", *path_args, "--buildings", "Half", "nowhere"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("Half", "00:00", 800, 799 / 800)
    ]


def test_cli_reports_expected_format_for_invalid_date(
    spark, odd_dir, warehouse, capsys
):
    path_args = ["--data-dir", odd_dir, "--warehouse", warehouse.root]
    with pytest.raises(SystemExit):
        cli.main(["failure_ranking", *path_args, "--first-day", "27.3.2022"])
    assert "yyyy/MM/dd" in capsys.readouterr().err
