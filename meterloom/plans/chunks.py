"""Download chunks of smart-meter series, and the state that tracks how complete each one is."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from meterloom.functions.records import row_key
from meterloom.functions.times import (
    local_hours_between,
    parse_day,
    utc_date,
    whole_months_between,
)
from meterloom.operators.columns import cross_join_variants
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.plans.lifetimes import (
    get_latest_listings,
    get_planning_horizon,
    with_lifetime,
)
from meterloom.plans.periods import period_end, period_starts
from meterloom.settings import DEFAULT_RUN_DATE
from meterloom.sinks.tables import KeyedTable
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table


@dataclass(frozen=True)
class SeriesType:
    """A type of series provided by the distributor, and its chunk length.

    ``values_per_hour=0`` means the series has one value per month.
    """

    data_type: str
    months: int
    days: int
    values_per_hour: int


SERIES_TYPES = (
    SeriesType("data_1h", months=2, days=0, values_per_hour=1),
    SeriesType("data_15m", months=0, days=15, values_per_hour=4),
    SeriesType("max_power", months=6, days=0, values_per_hour=0),
)
DATA_TYPES = [series.data_type for series in SERIES_TYPES]

# Number of retries that a new chunk is allowed under the repair policy.
MAX_RETRIES = 6

# Fetch policies: each series' current chunk, or every incomplete chunk that has retries left.
POLICY_LAST = "last"
POLICY_REPAIR = "repair"

SERIES_KEY = ["cups", "data_type"]
CHUNK_KEY = [*SERIES_KEY, "chunk_key"]
BOUND_COLUMNS = ("chunk_ini", "chunk_end")
STATE_COLUMNS = [*CHUNK_KEY, "seq", *BOUND_COLUMNS, "n_values", "total", "retries"]
STATE_TABLE = "state/meter_chunks"


def plan_chunks(lifetimes: DataFrame) -> DataFrame:
    """Split each lifetime into chunks per series type, with the expected value count in ``total``.

    The last chunk is truncated only for finished supplies. For open supplies it extends into the
    future, so that its key is stable across runs.
    """
    chunk_length = col("months"), col("days")
    start, end = map(col, BOUND_COLUMNS)
    chunk_starts = period_starts(col("date_ini"), col("date_end"), *chunk_length)
    max_end = when(col("status") == "finished", col("date_end"))
    values_per_hour = col("values_per_hour")
    hours = local_hours_between(start, end) + 24
    months = whole_months_between(add_months(start, -1), end)
    return (
        cross_join_variants(lifetimes, SERIES_TYPES)
        .select("*", posexplode(chunk_starts).alias("chunk_no", "chunk_ini"))
        .withColumn("chunk_end", least(period_end(start, *chunk_length), max_end))
        .select(
            *SERIES_KEY,
            row_key(start, end).alias("chunk_key"),
            "chunk_no",
            *BOUND_COLUMNS,
            when(values_per_hour > 0, hours * values_per_hour)
            .otherwise(months)
            .alias("total"),
        )
    )


def parse_landed_chunks(gather_state: DataFrame) -> DataFrame:
    """Extract the meter chunks from the landed ``gather_state`` table."""
    column_mapping = {
        "cups": col("entity_id"),
        "chunk_ini": utc_date(col("date_ini")),
        "chunk_end": utc_date(col("date_end")),
    }
    return (
        gather_state.filter("job = 'meter'")
        .withColumns(column_mapping)
        .select(*STATE_COLUMNS)
    )


def merge_chunks(plan: DataFrame, stored: DataFrame) -> DataFrame:
    """Append newly planned chunks, flagged ``is_new``, to the unchanged stored chunks."""
    last_seqs = stored.groupBy(*SERIES_KEY).agg(F.max("seq").alias("last_seq"))
    # Each window partition holds the plan of one series, so its size is bounded by the date range.
    seq_offset = row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("chunk_no"))
    new_chunks = (
        plan.join(stored, CHUNK_KEY, "left_anti")
        .join(last_seqs, SERIES_KEY, "left")
        .withColumns(
            {
                "seq": coalesce("last_seq", lit(-1)) + seq_offset,
                "n_values": lit(0).cast("bigint"),
                "retries": lit(MAX_RETRIES),
            }
        )
    )
    return _union_known_and_new(stored, new_chunks)


def _union_known_and_new(stored: DataFrame, new_chunks: DataFrame) -> DataFrame:
    return stored.selectExpr(*STATE_COLUMNS, "false AS is_new").union(
        new_chunks.selectExpr(*STATE_COLUMNS, "true")
    )


def validate_policy(policy: str) -> str:
    """Return ``policy`` unchanged, or raise ``ValueError`` if it is unknown."""
    if policy not in (POLICY_LAST, POLICY_REPAIR):
        raise ValueError(
            f"the policy must be {POLICY_LAST} or {POLICY_REPAIR}, got {policy!r}"
        )
    return policy


def mark_due(
    chunks: DataFrame, lifetimes: DataFrame, policy: str, run_date: date
) -> DataFrame:
    """Add ``is_due`` for the chunks to fetch under ``policy``; only usable supplies qualify."""
    usable = lifetimes.filter("status != 'rejected'").select(
        "cups", lit(True).alias("is_usable")
    )
    joined = chunks.join(usable, "cups", "left")
    if validate_policy(policy) == POLICY_REPAIR:
        matches_policy = expr("n_values < total AND retries > 0")
    else:
        latest_key = F.max(struct("seq", "chunk_key")).chunk_key.alias("newest_key")
        joined = joined.join(
            prepare_for_skew_join(chunks.groupBy(*SERIES_KEY).agg(latest_key)),
            SERIES_KEY,
        )
        is_current = lit(get_planning_horizon(run_date)).between(
            *map(col, BOUND_COLUMNS)
        )
        matches_policy = (col("chunk_key") == col("newest_key")) & is_current
    is_due = col("is_usable") & col("data_type").isin(DATA_TYPES) & matches_policy
    return joined.select(*chunks.columns, coalesce(is_due, lit(False)).alias("is_due"))


def build_run_chunks(
    lifetimes: DataFrame, stored: DataFrame, policy: str, run_date: date
) -> DataFrame:
    """Return all stored and planned chunks with their ``is_new`` and ``is_due`` flags."""
    return mark_due(
        merge_chunks(plan_chunks(lifetimes), stored), lifetimes, policy, run_date
    )


def read_stored_chunks(warehouse: Warehouse, gather_state: DataFrame) -> DataFrame:
    """Read the chunk state from the warehouse, or the landed state if no run has written it yet."""
    table = warehouse.keyed(STATE_TABLE, CHUNK_KEY)
    return table.read() if table.exists() else parse_landed_chunks(gather_state)


def get_chunk_table(warehouse: Warehouse, gather_state: DataFrame) -> KeyedTable:
    """Return the writable chunk state table. ``fetched_in`` is the last run to fetch a chunk."""
    landed = parse_landed_chunks(gather_state).withColumn(
        "fetched_in", lit(None).cast("string")
    )
    return warehouse.keyed(STATE_TABLE, CHUNK_KEY).seeded(landed)


def meter_chunk_plan(
    spark: SparkSession, data_dir: str, *, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split each supply's lifetime into download chunks and compute their expected value counts."""
    listings = get_latest_listings(read_table(spark, data_dir, "supplies"))
    return plan_chunks(with_lifetime(listings, parse_day(run_date)))


def chunk_state_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Insert newly planned chunks into the chunk state, leaving existing counters unchanged."""
    plan = meter_chunk_plan(spark, data_dir, run_date=run_date)
    state_table = get_chunk_table(
        Warehouse(spark, warehouse), read_table(spark, data_dir, "gather_state")
    )
    stored = state_table.read()
    new_chunks = merge_chunks(plan, stored).filter("is_new")
    inserted = state_table.upsert(
        new_chunks.select(*STATE_COLUMNS, lit(None).cast("string").alias("fetched_in"))
    )
    return _union_known_and_new(stored, inserted)
