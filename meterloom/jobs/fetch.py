"""Provider API ingestion: plan requests, execute them in parallel and land the responses.

Each service returns a JSON array of records whose field names match the landing table. Responses
are persisted before they are landed. A rerun for the same day retries only the failed requests and
skips responses that have already been landed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    current_timestamp,
    isnull,
    lit,
    map_from_entries,
    md5,
    octet_length,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from meterloom.functions.records import stringify_columns, build_map
from meterloom.functions.times import parse_day, start_of_day
from meterloom.jobs import weather
from meterloom.jobs.gateways import parse_agent_documents, get_pollable_agents
from meterloom.jobs.organizations import get_import_accounts, resolve_source_roots
from meterloom.plans import chunks, windows
from meterloom.plans.lifetimes import (
    get_latest_listings,
    get_planning_horizon,
    with_lifetime,
)
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, materialize
from meterloom.settings import DEFAULT_RUN_DATE
from meterloom.sinks.landing import LandingZone
from meterloom.sinks.tables import GroupedTable
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.bodies import decode_utf8
from meterloom.sources.documents import with_parsed_json
from meterloom.sources.remote import Fetcher, HttpClient
from meterloom.sources.tables import SCHEMAS

# Certificates are paginated and landed as whole files. Every other resource is named after its
# landing table and maps to (id column, columns populated from the request parameters).
CERTIFICATES_RESOURCE = "certificates"
RECORD_RESOURCES = {
    "supplies": ("listing_id", ["account"]),
    "meter_readings": ("reading_id", ["provider", "meter_id", "data_type"]),
    "weather_obs": (None, ["station_id"]),
    "point_readings": (None, ["building_id"]),
}


def get_response_table(warehouse: Warehouse, run_date: date) -> GroupedTable:
    """Return the response table for a run date. Failed responses have a non-null ``error``."""
    return warehouse.grouped(
        f"fetch/{run_date}/responses", ["request_id"], options=LARGE_ROW_WRITE_OPTIONS
    )


def failed_windows(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the platform series with failed requests, with ``errors`` keyed by window start date."""
    schema = "params map<string, string>, error string"
    responses = get_response_table(warehouse, run_date).read_or_empty(schema)
    failed = responses.filter(
        "error IS NOT NULL AND params.provider = 'platform'"
    ).selectExpr(
        "params.meter_id AS device",
        "params.data_type AS frequency",
        "params.date_from",
        "error",
    )
    errors = map_from_entries(sort_array(collect_list(struct("date_from", "error"))))
    return failed.groupBy(*windows.SERIES_KEY).agg(errors.alias("errors"))


class DailyFetch:
    """Fetch provider data for one run date, planning from the same state as downstream gather jobs."""

    def __init__(self, inputs: LandingZone, warehouse: Warehouse, run_date: date):
        self._inputs = inputs
        self._warehouse = warehouse
        self._run_date = run_date
        self._responses = get_response_table(warehouse, run_date)

    def plan(self, policy: str) -> DataFrame:
        """Build the day's requests, each identified by a hash of its resource and parameters."""
        source_roots = resolve_source_roots(self._inputs.read("graph_elements"))
        accounts = materialize(get_import_accounts(source_roots), "accounts")
        agents = get_pollable_agents(
            parse_agent_documents(self._inputs.read("landed_files"))
        )
        resource_params = [
            ("supplies", accounts.select("account").distinct()),
            ("meter_readings", self._due_chunks(accounts, policy)),
            ("meter_readings", self._due_windows()),
            ("weather_obs", self._due_stations()),
            (
                "point_readings",
                agents.select("building_id", "ip_vpn", "bacnet_device").distinct(),
            ),
            (CERTIFICATES_RESOURCE, accounts.select("user_id").distinct()),
        ]
        requests = (
            params.select(lit(resource), build_map(stringify_columns(params))).toDF(
                "resource", "params"
            )
            for resource, params in resource_params
        )
        return reduce(DataFrame.union, requests).withColumns(
            {
                "request_id": md5(concat("resource", to_json("params"))),
                "is_paged": col("resource") == CERTIFICATES_RESOURCE,
            }
        )

    def ask(self, requests: DataFrame, fetcher: Fetcher) -> None:
        """Execute the requests that have not yet succeeded and upsert their responses."""
        if self._responses.exists():
            requests = requests.join(self._answered(), "request_id", "left_anti")
        pending = materialize(requests, "requests")
        request_metadata = pending.select("request_id", "resource", "params")
        responses = materialize(
            fetcher.fetch(pending), "responses", LARGE_ROW_WRITE_OPTIONS
        )
        validated = _flag_truncated_responses(responses).join(
            request_metadata, "request_id"
        )
        self._responses.upsert(validated.withColumn("landed_at", current_timestamp()))

    def land(self, landing: LandingZone) -> None:
        """Append the responses of successful requests to the landing zone.

        Idempotent, even after an interrupted run: each row records its source response in ``origin``.
        """
        date_prefix = f"{self._run_date}/"
        successful = self._responses.read().join(
            self._answered(), "request_id", "left_semi"
        )
        origin = concat(lit(date_prefix), concat_ws("/", "request_id", "page_no"))

        def get_new_responses(resource: str, table: str) -> DataFrame:
            landed = (
                landing.origins(table)
                .filter(col("origin").startswith(date_prefix))
                .distinct()
            )
            responses = successful.filter(col("resource") == resource).withColumn(
                "origin", origin
            )
            return materialize(
                responses.join(landed, "origin", "left_anti"),
                "answers",
                LARGE_ROW_WRITE_OPTIONS,
            )

        for table, (id_column, param_columns) in RECORD_RESOURCES.items():
            rows = _records(get_new_responses(table, table), table, param_columns)
            landing.append(
                landing.with_ids(rows, table, id_column) if id_column else rows, table
            )
        pages = get_new_responses(CERTIFICATES_RESOURCE, "landed_files").withColumns(
            {
                "kind": lit("certificate_page"),
                "file_path": concat_ws("/", "resource", "request_id", "page_no"),
                "user_id": col("params")["user_id"],
                "batch_no": lit(int(f"{self._run_date:%Y%m%d}")),
            }
        )
        landing.append(
            landing.with_ids(pages, "landed_files", "file_id"), "landed_files"
        )

    def outcomes(self) -> DataFrame:
        """Summarize each executed request: response count, total bytes and ``error``, if any."""
        return (
            self._responses.read()
            .groupBy("request_id", "resource", to_json("params").alias("params"))
            .agg(
                count("body").alias("n_responses"),
                F.sum(octet_length("body")).alias("n_bytes"),
                F.max("error").alias("error"),
            )
        )

    def _answered(self) -> DataFrame:
        by_request = self._responses.read().groupBy("request_id")
        return by_request.agg(count("error").alias("n")).filter("n = 0").drop("n")

    def _due_chunks(self, accounts: DataFrame, policy: str) -> DataFrame:
        listings = get_latest_listings(self._inputs.read("supplies"))
        account_listings = listings.join(accounts, "account", "left_semi")
        lifetimes = materialize(
            with_lifetime(account_listings, self._run_date), "lifetimes"
        )
        stored_chunks = chunks.read_stored_chunks(
            self._warehouse, self._inputs.read("gather_state")
        )
        due_chunks = chunks.build_run_chunks(
            lifetimes, stored_chunks, policy, self._run_date
        ).filter("is_due")
        return due_chunks.join(lifetimes, "cups").selectExpr(
            "'distributor' AS provider",
            "cups AS meter_id",
            "data_type",
            "chunk_ini AS date_from",
            "chunk_end AS date_to",
            "account",
            "distributor_code",
            "point_type",
        )

    def _due_windows(self) -> DataFrame:
        devices = windows.extract_platform_supplies(self._inputs.read("raw_cells"))
        coverage = windows.read_combined_coverage(
            self._warehouse, self._inputs.read("gather_state")
        )
        series = windows.plan_series(
            devices, windows.FREQUENCIES, coverage, None, self._run_date
        )
        return windows.explode_request_windows(series).selectExpr(
            "'platform' AS provider",
            "device AS meter_id",
            "frequency AS data_type",
            "window_from AS date_from",
            "window_to AS date_to",
        )

    def _due_stations(self) -> DataFrame:
        spaces = weather.get_observed_spaces(self._inputs.read("graph_elements"))
        watermarks = weather.get_watermark_table(
            self._warehouse, self._inputs.read("gather_state")
        ).read()
        return weather.plan_stations(
            weather.get_active_stations(spaces), watermarks
        ).select(
            "station_id",
            "latitude",
            "longitude",
            col("start").alias("date_from"),
            lit(start_of_day(get_planning_horizon(self._run_date))).alias("date_to"),
        )


def _flag_truncated_responses(responses: DataFrame) -> DataFrame:
    """Set ``error`` on responses that are not a complete JSON array, so that they are retried."""
    parsed = with_parsed_json(responses, decode_utf8(col("body")), "array<struct<>>")
    error = coalesce("error", when(isnull("doc"), "not a complete JSON array"))
    return parsed.withColumn("error", error).drop("doc")


def _records(responses: DataFrame, table: str, param_columns: list[str]) -> DataFrame:
    """Parse response bodies into landing table rows, filling ``param_columns`` from the request."""
    record_schema = StructType.fromDDL(SCHEMAS[table]).simpleString()
    parsed = with_parsed_json(
        responses, decode_utf8(col("body")), f"array<{record_schema}>"
    )
    rows = parsed.selectExpr(
        "params", "origin", "landed_at AS fetched_at", "inline(array_compact(doc))"
    )
    param_exprs = {name: col("params")[name] for name in param_columns}
    return rows.withColumns({**param_exprs, "landed_at": col("fetched_at")})


def fetch_providers(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str,
    token_file: str | None = None,
    policy: str = chunks.POLICY_LAST,
    run_date: str = DEFAULT_RUN_DATE,
    connections: int = 8,
    warehouse: str | None = None,
) -> DataFrame:
    """Fetch all due data from the services under ``base_url`` and land it in ``data_dir``."""
    token = Path(token_file).read_text().strip() if token_file else None
    headers = {"Authorization": f"Bearer {token}"} if token else {}
    landing = LandingZone(spark, data_dir)
    job = DailyFetch(landing, Warehouse(spark, warehouse), parse_day(run_date))
    job.ask(job.plan(policy), Fetcher(HttpClient(base_url, headers), connections))
    job.land(landing)
    return job.outcomes()
