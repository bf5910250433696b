"""Import metering data per user from the platform's recorded responses.

Users that share a device each have their own coverage, raw tables and report. A run writes the
readings, its log, the report and the users' series versions, in that order. The last two are
written once per run ID, so an interrupted run can safely be restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from meterloom.functions.times import (
    parse_day,
    parse_utc_timestamp,
    utc_date,
    format_utc_timestamp,
)
from meterloom.jobs.metering import (
    NO_START_DATE_ERROR,
    SOURCE,
    get_measurement_interval,
    store_measurements,
)
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.plans.windows import (
    SERIES_KEY,
    Frequency,
    select_device_batch,
    select_frequencies,
    plan_series,
    parse_landed_coverage,
)
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, materialize
from meterloom.settings import DEFAULT_RUN_DATE
from meterloom.sinks.run import Run
from meterloom.sinks.tables import KeyedTable
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.responses import read_responses, find_failed_login_users
from meterloom.sources.tables import read_table

LOGIN_REFUSED_ERROR = "login refused"

USER_SERIES_KEY = ["user_id", *SERIES_KEY]
REQUEST_KEY = [*SERIES_KEY, "span"]
COVERAGE_SCHEMA = "user_id string, device string, frequency string, date_from timestamp, date_to timestamp"


def plan_user_series(
    devices: DataFrame,
    frequencies: Sequence[Frequency],
    coverage: DataFrame,
    failed_login_users: DataFrame,
    until: date,
) -> DataFrame:
    """Plan the request ``windows`` of each user's series, or set ``error_text`` if it cannot run."""
    merged_coverage = coverage.groupBy(*USER_SERIES_KEY).agg(
        F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to")
    )
    series = plan_series(
        devices, frequencies, merged_coverage, None, until, per=["user_id"]
    )
    login_errors = prepare_for_skew_join(
        failed_login_users.withColumn("refusal", lit(LOGIN_REFUSED_ERROR))
    )
    error = coalesce("refusal", when(isnull("start"), NO_START_DATE_ERROR))
    return series.join(login_errors, "user_id", "left").withColumns(
        {"error_text": error, "windows": when(error.isNull(), col("windows"))}
    )


def get_valid_responses(service_responses: DataFrame) -> DataFrame:
    """Return successful responses with the requested device, frequency and window start date."""
    responses = read_responses(service_responses.filter("page_no = 0"), "metering")
    return responses.filter("failure IS NULL").selectExpr(
        "entity_id AS device",
        "data_type AS frequency",
        "span",
        "response_id",
        "records",
    )


def match_requests_to_responses(series: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per window with its latest valid ``response_id``, or null if it failed."""
    windows = series.select("*", posexplode("windows").alias("window_no", "window"))
    requests = windows.select(
        *USER_SERIES_KEY, "step_months", "step_seconds", "window_no", "window.*"
    )
    latest_responses = responses.groupBy(*REQUEST_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    span = utc_date(col("window_from")).cast("string")
    return requests.withColumn("span", span).join(
        prepare_for_skew_join(latest_responses), REQUEST_KEY, "left"
    )


def extract_response_readings(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the response records with a valid timestamp, without filtering by value or window."""
    matched = requests.join(responses.select("response_id", "records"), "response_id")
    records = matched.select("*", posexplode("records").alias("position", "record"))
    parsed = records.withColumn(
        "measured_at", parse_utc_timestamp(col("record")["datetime"])
    )
    return parsed.filter("measured_at IS NOT NULL").select(
        *USER_SERIES_KEY,
        "measured_at",
        *get_measurement_interval(col("measured_at")),
        col("record")["value"].alias("kwh"),
        "response_id",
        "position",
    )


def build_request_log_lines(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each series' log lines: start, request outcomes or the planning error, and finish."""
    outcome = when(isnull("response_id"), "failed from ").otherwise("succeed from ")
    from_text, to_text = (
        format_utc_timestamp(col(name)) for name in ("window_from", "window_to")
    )
    request_lines = requests.select(
        *USER_SERIES_KEY,
        col("window_no") + 1,
        concat(outcome, from_text, lit(" to "), to_text),
    )
    status_lines_expr = "stack(3, 0, 'start', 1, error_text, 2 + coalesce(array_size(windows), 0), 'finish')"
    lines = request_lines.union(series.selectExpr(*USER_SERIES_KEY, status_lines_expr))
    return lines.toDF(*USER_SERIES_KEY, "line_no", "message").filter(
        "message IS NOT NULL"
    )


def report_user_series(
    series: DataFrame, requests: DataFrame, readings: DataFrame
) -> DataFrame:
    """Summarize each series. Coverage extends to all readings, even those after a failed window."""
    failed_window = when(isnull("response_id"), col("window_from"))
    request_stats = requests.groupBy(*USER_SERIES_KEY).agg(
        count("*").alias("n_requests"),
        sort_array(collect_list(failed_window)).alias("failed"),
    )
    reading_stats = readings.groupBy(*USER_SERIES_KEY).agg(
        count_distinct("measured_at").alias("n_saved"),
        F.min("measured_at").alias("first_saved"),
        F.max("measured_at").alias("last_saved"),
    )
    outcomes = series.join(request_stats, USER_SERIES_KEY, "left").join(
        reading_stats, USER_SERIES_KEY, "left"
    )
    return outcomes.fillna(0, ["n_requests", "n_saved"]).select(
        *USER_SERIES_KEY,
        "n_requests",
        coalesce("failed", array()).alias("failed_windows"),
        "n_saved",
        least("date_from", "first_saved").alias("date_from"),
        greatest("date_to", "last_saved").alias("date_to"),
        "error_text",
    )


def raise_user_versions(
    version_table: KeyedTable, users: DataFrame, run_id: str
) -> None:
    """Increment each user's version, starting at 0, so that readers can detect a finished run."""
    stored_versions = version_table.read_or_empty("user_id string, version bigint")
    user_versions = users.distinct().join(stored_versions, "user_id", "left")
    version_table.upsert(
        user_versions.selectExpr("user_id", "coalesce(version + 1, 0) AS version"),
        run_id,
    )


def platform_metering_run(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = "all",
    frequency: str = "all",
    end_date: str = "2022-04-01",
    run_date: str = DEFAULT_RUN_DATE,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Import the windows that start before ``end_date`` and return one row per user and series.

    No requests are made for users whose login failed. A request succeeds if any attempt received a
    valid response. The default run ID is derived from the parameters, so repeating a call restarts
    the same run.
    """
    frequencies = select_frequencies(frequency)
    until = min(map(parse_day, (end_date, run_date)))
    device_batch = select_device_batch(read_table(spark, data_dir, "raw_cells"), user)
    responses = read_table(spark, data_dir, "service_responses")
    target = Warehouse(spark, warehouse)
    report_table = target.keyed("state/user_metering", USER_SERIES_KEY)
    run_id = run_id or f"user-metering-{run_date}-{end_date}-{frequency}-{user}"

    with Run(target, SOURCE, run_id) as run:
        devices = materialize(device_batch.select("user_id", "device"), "devices")
        if not report_table.has_load(run.id):
            landed_coverage = parse_landed_coverage(
                read_table(spark, data_dir, "gather_state")
            )
            coverage = report_table.read_or_empty(COVERAGE_SCHEMA).unionByName(
                devices.join(landed_coverage, "device")
            )
            failed_login_users = find_failed_login_users(responses)
            series = plan_user_series(
                devices, frequencies, coverage, failed_login_users, until
            )
            run.log_headers(
                devices.select("user_id", lit(frequency).alias("frequency"))
            )
            report_table.upsert(
                _import_series(run, materialize(series, "series"), responses), run.id
            )
        version_table = target.keyed("state/user_metering_version", ["user_id"])
        raise_user_versions(version_table, devices.select("user_id"), run.id)
    return report_table.read_load(run.id)


def _import_series(
    run: Run, series: DataFrame, service_responses: DataFrame
) -> DataFrame:
    """Store the readings of the planned series, log their steps and return their report."""
    responses = materialize(
        get_valid_responses(service_responses), "answers", LARGE_ROW_WRITE_OPTIONS
    )
    requests = materialize(match_requests_to_responses(series, responses), "requests")
    readings = materialize(extract_response_readings(requests, responses), "readings")
    store_measurements(readings, run.warehouse, ["response_id", "position"])
    run.log_each(build_request_log_lines(series, requests), "user_id")
    run.flush("readings saved to the raw store", once=True)
    return report_user_series(series, requests, readings)
