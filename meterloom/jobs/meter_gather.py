"""Smart-meter ingestion: plan chunks, fetch the due ones, write their readings and save the state.

The ``last`` policy is the daily run and fetches only the current chunk of each series. The
``repair`` policy refetches every incomplete chunk and decrements its remaining retries. Fetching is
a range join against the landed readings.

State is committed last, in a single write. Every call writes to its own route and user, so a restart
may redeliver readings, which keyed stores deduplicate. A repair commits its state once per run id;
rerunning it delivers the same chunks without consuming another retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    lit,
    when,
)

from meterloom.functions.records import split_key_last
from meterloom.functions.times import local_date, parse_day, utc_midnight
from meterloom.jobs.organizations import get_import_accounts, resolve_source_roots
from meterloom.jobs.readings import (
    SOURCE,
    build_consumption_layout,
    get_distributor_readings,
    build_peaks_layout,
)
from meterloom.jobs.supplies import deliver_listings
from meterloom.operators.dedupe import keep_latest
from meterloom.operators.joins import (
    DAY_BIN,
    attach_days,
    range_semi_join,
    repartition_by_day_bin,
)
from meterloom.operators.pruning import build_time_range_filter
from meterloom.plans.chunks import (
    BOUND_COLUMNS,
    POLICY_LAST,
    POLICY_REPAIR,
    SERIES_KEY,
    STATE_COLUMNS,
    validate_policy,
    get_chunk_table,
    build_run_chunks,
)
from meterloom.plans.lifetimes import (
    get_latest_listings,
    quarantine_supplies,
    with_lifetime,
)
from meterloom.session import SMALL_SPLIT_SETTINGS, materialize, scoped_settings
from meterloom.settings import DEFAULT_NAMESPACE, DEFAULT_RUN_DATE, DEFAULT_USER
from meterloom.sinks.run import TO_RAW_STORE, Destination, Run
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table


def get_dated_readings(meter_readings: DataFrame) -> DataFrame:
    """Return distributor readings with the ``local_day`` used to assign them to chunks."""
    readings = get_distributor_readings(meter_readings)
    return readings.withColumn("local_day", local_date(col("measured_at")))


def fetch_chunks(chunks: DataFrame, meter_readings: DataFrame) -> DataFrame:
    """Return the latest reading for each series and timestamp that falls within a chunk.

    Files outside the chunks' time ranges are pruned, so an old chunk scans only its own period.
    """
    start = utc_midnight(date_sub("chunk_ini", 1))
    end = utc_midnight(date_add("chunk_end", 2))
    time_filter = build_time_range_filter(col("measured_at"), chunks, start, end)
    candidates = repartition_by_day_bin(
        get_dated_readings(meter_readings).filter(time_filter), SERIES_KEY, "local_day"
    )
    deduplicated = keep_latest(
        candidates.drop("landed_at"),
        [*SERIES_KEY, DAY_BIN, "measured_at"],
        "reading_id",
    )
    return range_semi_join(deduplicated, chunks, SERIES_KEY, BOUND_COLUMNS, "local_day")


def count_landed_timestamps(
    chunks: DataFrame, timestamps: DataFrame, *group_columns: str
) -> DataFrame:
    """Add ``n_landed``, the number of timestamps in each chunk, grouped by ``group_columns``.

    Counts are pre-aggregated by day, so the range join processes one row per day, not per reading.
    """
    daily_counts = timestamps.groupBy(*SERIES_KEY, "local_day", *group_columns).count()
    return (
        attach_days(chunks, daily_counts, SERIES_KEY, BOUND_COLUMNS, "local_day")
        .groupBy(*chunks.columns, *group_columns)
        .agg(coalesce(F.sum("count"), lit(0)).alias("n_landed"))
    )


class MeterGather:
    """A single meter ingestion run over a data directory.

    The default run id is derived from the policy and run date, so a rerun for the same date does not
    consume another retry. Pass a different ``run_id`` to retry again on the same date.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        policy: str,
        run_date: str,
        warehouse: str | None = None,
        run_id: str | None = None,
    ):
        self.policy = validate_policy(policy)
        self.run_date = parse_day(run_date)
        self.warehouse = Warehouse(spark, warehouse)
        self.run = Run(self.warehouse, SOURCE, run_id or f"meters-{policy}-{run_date}")
        self.supplies = read_table(spark, data_dir, "supplies")
        self.readings = read_table(spark, data_dir, "meter_readings")
        self.state = get_chunk_table(
            self.warehouse, read_table(spark, data_dir, "gather_state")
        )

    def plan(self, lifetimes: DataFrame) -> DataFrame:
        """Return the chunks that this run adds to the state or fetches (flagged ``is_due``)."""
        if self.state.has_load(self.run.id):
            saved_chunks = self.state.read_load(self.run.id)
            return saved_chunks.selectExpr(
                *STATE_COLUMNS, "fetched_in IS NOT NULL AS is_due"
            )
        planned_chunks = build_run_chunks(
            lifetimes, self.state.read(), self.policy, self.run_date
        )
        return materialize(planned_chunks.filter("is_new OR is_due"), "chunks")

    def checked_supplies(self) -> DataFrame:
        """Return the latest supply listings with their lifetimes, and quarantine invalid ones."""
        listings = with_lifetime(get_latest_listings(self.supplies), self.run_date)
        lifetimes = materialize(listings, "lifetimes")
        quarantine_supplies(self.supplies, lifetimes, self.warehouse)
        return lifetimes

    def gather(
        self,
        lifetimes: DataFrame,
        destination: Destination,
        owners: DataFrame | None = None,
    ) -> DataFrame:
        """Fetch and write the due chunks of the given supplies, then save and return their state.

        ``owners`` maps each ``cups`` to its users and namespaces when ``destination`` has none.
        """
        chunks = self.plan(lifetimes)
        due_chunks = chunks.filter("is_due")
        with scoped_settings(due_chunks.sparkSession, SMALL_SPLIT_SETTINGS):
            readings = materialize(fetch_chunks(due_chunks, self.readings), "fetched")

        rows = readings.withColumn("collection", col("data_type"))
        if owners is not None:
            rows = rows.join(owners.select("cups", "user_id", "namespace"), "cups")
        self.run.deliver(
            rows.filter("data_type != 'max_power'"),
            build_consumption_layout(),
            destination,
        )
        self.run.deliver(
            rows.filter("data_type = 'max_power'"), build_peaks_layout(), destination
        )

        saved_chunks = self.save(
            count_landed_timestamps(due_chunks, readings), chunks.filter("NOT is_due")
        )
        saved_chunks = saved_chunks.filter("fetched_in IS NOT NULL")
        n_chunks, n_readings = saved_chunks.agg(count("*"), F.sum("n_values")).first()
        self.run.log(f"gathered {n_chunks} chunks with {n_readings or 0} readings")
        return saved_chunks

    def save(self, chunk_counts: DataFrame, planned_chunks: DataFrame) -> DataFrame:
        """Upsert the state of both fetched and planned-only chunks in a single load."""
        retries_used = 1 if self.policy == POLICY_REPAIR else 0
        fetched_chunks = chunk_counts.withColumns(
            {"n_values": col("n_landed"), "retries": col("retries") - retries_used}
        ).select(*STATE_COLUMNS, lit(self.run.id).alias("fetched_in"))
        rows = fetched_chunks.unionByName(
            planned_chunks.select(*STATE_COLUMNS), allowMissingColumns=True
        )
        return self.state.upsert(rows, self.run.id if retries_used else None)

    def gather_for_accounts(self, graph: DataFrame, route: str) -> None:
        """Deliver the supplies and readings of each account in the graph to all of its users."""
        with self.run as run:
            if not run.accepts(route):
                return
            accounts = materialize(
                get_import_accounts(resolve_source_roots(graph)), "accounts"
            )
            self.warehouse.work_list("accounts").replace(accounts)
            lifetimes = self.checked_supplies()
            listings = materialize(lifetimes.join(accounts, "account"), "listings")
            deliver_listings(run, listings, Destination(route))

            account_lifetimes = lifetimes.join(accounts, "account", "left_semi")
            fetched_chunks = self.gather(
                account_lifetimes, Destination(route), listings
            ).join(listings, "cups")
            run.log_counts(fetched_chunks, "fetched %d chunks", "user_id", "account")

    def gather_for_user(self, destination: Destination) -> DataFrame:
        """Ingest readings of all listed supplies for one user and return the updated chunk state."""
        with self.run:
            if self.run.accepts(destination.route):
                self.gather(self.checked_supplies(), destination)
        is_fetched = col("fetched_in").eqNullSafe(self.run.id)
        return self.state.read().select(*STATE_COLUMNS, is_fetched.alias("fetched"))


def describe_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, supply count and key range per user and distributor collection."""
    group_columns = ["user_id", "collection"]
    key = col("row_key")
    cups = when(col("collection") == "supplies", key).otherwise(split_key_last(key)[0])
    return (
        warehouse.raw.writes(SOURCE)
        .select(*group_columns, "row_key")
        .distinct()
        .groupBy(*group_columns)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(cups).alias("n_supplies"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )
    )


def meter_gather_last(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    route: str = TO_RAW_STORE,
    user: str = DEFAULT_USER,
    namespace: str = DEFAULT_NAMESPACE,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest the current chunk of every listed supply and return the chunk state."""
    job = MeterGather(spark, data_dir, POLICY_LAST, run_date, warehouse, run_id)
    return job.gather_for_user(Destination(route, user, namespace))


def meter_gather_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    route: str = TO_RAW_STORE,
    user: str = DEFAULT_USER,
    namespace: str = DEFAULT_NAMESPACE,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Retry every incomplete chunk that has retries left and return the chunk state."""
    job = MeterGather(spark, data_dir, POLICY_REPAIR, run_date, warehouse, run_id)
    return job.gather_for_user(Destination(route, user, namespace))


def meter_gather_run(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: str = POLICY_REPAIR,
    run_date: str = DEFAULT_RUN_DATE,
    route: str = TO_RAW_STORE,
    warehouse: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Import supplies and readings for every user in the organization graph.

    An account shared by several users is fetched once and delivered to each. Returns a summary of
    the raw tables after the run.
    """
    run_id = run_id or f"accounts-{policy}-{run_date}"
    job = MeterGather(spark, data_dir, policy, run_date, warehouse, run_id)
    job.gather_for_accounts(read_table(spark, data_dir, "graph_elements"), route)
    return describe_raw_tables(job.warehouse)
