"""Check each job that has a SQL definition against it, on sample and edge-case data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from meterloom.cli import discover_jobs
from meterloom.definitions import load_sql_definition, has_sql_definition
from tests.support import assert_same_rows, run_duckdb_query

JOBS = {name: job for name, job in discover_jobs().items() if has_sql_definition(name)}

# Results must not depend on the session time zone, so the edge cases run in a zone with a
# half-hour offset and DST.
TIME_ZONES = {"sample_dir": "UTC", "odd_dir": "America/St_Johns"}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected jobs to a thread pool, since on small data they are mostly idle."""

    def run_job(name: str, data_dir: str, time_zone: str):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        return JOBS[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job,
            case["name"],
            request.getfixturevalue(case["data"]),
            TIME_ZONES[case["data"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", TIME_ZONES)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(results, request, name, data):
    expected = run_duckdb_query(
        load_sql_definition(name), request.getfixturevalue(data)
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, data].result(), expected)
