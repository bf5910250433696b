"""Store the values polled from building controllers and log the outcome of each poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterloom.functions.numbers import format_six_decimals
from meterloom.functions.records import row_key, build_struct
from meterloom.functions.times import SECONDS_PER_DAY, time_bucket_index
from meterloom.jobs.catalogue import get_combined_catalogue
from meterloom.jobs.gateways import parse_agent_documents, get_pollable_agents
from meterloom.operators.joins import salted_join
from meterloom.operators.pruning import min_timestamp
from meterloom.session import SMALL_SPLIT_SETTINGS, materialize, scoped_settings
from meterloom.settings import DEFAULT_USER
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

SOURCE = "gateway"
COLLECTION = "point_data"

POLL_KEY = ["building_id", "round_at"]
OBJECT_KEY = ["object_type", "object_id"]
POINT_DAY_KEY = ["building_id", "day", *OBJECT_KEY]
POINT_COUNT_COLUMNS = ["n_points", "n_failed"]

# Source column for each cell of a stored value, by column family and qualifier.
CELL_MAPPING = {
    "v": {"value": "raw_value"},
    "info": {
        "type": "object_type",
        "description": "description",
        "object_id": "object_id",
    },
}


def build_value_key() -> Column:
    """Build the ``building~point~time`` row key of a polled value."""
    return row_key(
        col("building_id"), col("point_name"), format_six_decimals(col("epoch_s"))
    )


def with_value_key(responses: DataFrame) -> DataFrame:
    """Add the ``row_key`` of each polled value."""
    return responses.withColumn("row_key", build_value_key())


def merge_values(keyed: DataFrame) -> DataFrame:
    """Deduplicate by row key. Readings are unordered, so each cell keeps its maximum string."""
    names = [name for columns in CELL_MAPPING.values() for name in columns.values()]
    return keyed.groupBy("row_key").agg(
        *(F.max(col(n).cast("string")).alias(n) for n in names)
    )


def store_values(
    values: DataFrame,
    warehouse: Warehouse,
    user: str | None = None,
    packed: str | None = None,
) -> DataFrame:
    """Upsert values into the raw table of ``user`` or of each row's user; return them as stored.

    Each row is either one value with its ``row_key``, or a point with multiple values in the array
    column named by ``packed``.
    """
    families = {
        family: build_struct(
            {qualifier: col(name).cast("string") for qualifier, name in columns.items()}
        )
        for family, columns in CELL_MAPPING.items()
    }
    layout = RecordLayout(
        {"row_key": build_value_key() if packed else col("row_key")}, families
    )
    rows = values.withColumn("collection", lit(COLLECTION))
    return warehouse.raw.upsert(rows, SOURCE, layout, user, packed)


def get_pollable_buildings(agents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the buildings that have a usable gateway and a catalogue, with their name and user."""
    building_names = catalogue.groupBy("building_id").agg(
        min_by("building_name", struct("file_id", "point_id")).alias("building_name")
    )
    building_users = agents.groupBy("building_id").agg(
        F.min("user_id").alias("user_id")
    )
    return building_names.join(building_users, "building_id")


def find_polls(point_readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return one row per poll of these buildings, ``successful`` if the controller connected."""
    is_connected = bool_or(col("point_name").isNotNull()).alias("successful")
    polls = point_readings.groupBy(*POLL_KEY).agg(
        is_connected, count("*").alias("n_landed")
    )
    return polls.join(buildings, "building_id")


def _poll_day() -> Column:
    return time_bucket_index(col("round_at"), SECONDS_PER_DAY).alias("day")


def daily_answers(responses: DataFrame) -> DataFrame:
    """Collect the distinct responses per point and ``day`` into ``answers``, sorted by poll time.

    A point's identifying columns make up most of a response, so this shuffles them only once per
    day. The array grows with the number of polls per day, not with the size of the building.
    """
    response = struct("round_at", "epoch_s", "raw_value")
    return (
        responses.dropna(subset=OBJECT_KEY)
        .groupBy("building_id", _poll_day(), *OBJECT_KEY, "point_name", "description")
        .agg(sort_array(collect_set(response)).alias("answers"))
    )


def poll_outcomes(
    polls: DataFrame, device_points: DataFrame, daily_responses: DataFrame
) -> DataFrame:
    """Return a row per poll and attempted point, or one row with no point for a failed connection.

    A campus has too many points for an array in one row, so each poll is logged as a group of rows.
    Each point's rounds are compared with its :func:`daily_answers` one day at a time, and exploded
    only after the last shuffle. That shuffle co-locates a building's points, so that readers of the
    log can aggregate most polls within a single task.
    """
    entries = polls.select(*POLL_KEY, "building_name", "successful")
    building_cols = ["building_id", "building_name", "successful"]
    point_cols = [*OBJECT_KEY, "point_id", "point_name"]
    # Wrap in a struct so that collect_list keeps rounds with a null timestamp.
    rounds = sort_array(collect_list(struct("round_at")))["round_at"].alias("rounds")
    daily_polls = (
        entries.filter("successful").groupBy(*building_cols, _poll_day()).agg(rounds)
    )
    point_responses = daily_responses.groupBy(*POINT_DAY_KEY).agg(
        flatten(collect_list("answers.round_at")).alias("heard_in")
    )
    answered_rounds = coalesce("heard_in", array())
    rounds_by_outcome = map_from_arrays(
        lit([True, False]),
        array(
            array_intersect("rounds", answered_rounds),
            array_except("rounds", answered_rounds),
        ),
    )
    # Force a sort-merge join: responses grow with the readings and must never be broadcast.
    attempts = (
        salted_join(
            daily_polls,
            device_points.select("building_id", *point_cols),
            ["building_id"],
        )
        .join(point_responses.hint("merge"), POINT_DAY_KEY, "left")
        .select(
            *building_cols,
            "day",
            *point_cols,
            explode(rounds_by_outcome).alias("answered", "rounds"),
        )
        .hint("rebalance", "building_id", "day")
        .select(
            *building_cols, *point_cols, "answered", explode("rounds").alias("round_at")
        )
    )
    return entries.filter("NOT successful").unionByName(
        attempts, allowMissingColumns=True
    )


def summarize_polls(outcomes: DataFrame) -> DataFrame:
    """Return one row per logged poll, with attempt and failure counts and the failed point ids.

    ``collect_list`` sorts all of its input rows, so it is applied only to the failures.
    """
    keyed = outcomes.withColumn(
        "poll", struct(*POLL_KEY, "building_name", "successful")
    )
    counts = keyed.groupBy("poll").agg(
        count("point_id").alias("n_points"),
        count(when(~col("answered"), col("point_id"))).alias("n_failed"),
    )
    failed_points = sort_array(collect_list("point_id")).alias("failed_points")
    failures = keyed.filter("NOT answered").groupBy("poll").agg(failed_points)
    return counts.join(failures.hint("merge"), "poll", "left").select(
        "poll.*",
        *POINT_COUNT_COLUMNS,
        coalesce("failed_points", array()).alias("failed_points"),
    )


class PollLog:
    """A warehouse's poll log: one entry per poll, plus the poll's outcome for every point.

    Values are written first and the entry last, so an interrupted run is safe to retry. The entry
    records how many rows had landed for its poll. If late data arrives, the poll is reprocessed
    and its previously logged rows are replaced.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.entries = warehouse.keyed("polls", POLL_KEY)
        self.outcomes = warehouse.grouped("poll_outcomes", POLL_KEY)

    def add(self, readings: DataFrame, agents: DataFrame, catalogue: DataFrame) -> None:
        """Store the responses of polls that are new or have late data, and log those polls."""
        buildings = materialize(get_pollable_buildings(agents, catalogue), "buildings")
        polls = find_polls(readings, buildings)
        if self.entries.exists():
            polls = polls.join(
                self.entries.read(), [*POLL_KEY, "n_landed"], "left_anti"
            )
        polls = materialize(polls, "polls")

        since = min_timestamp(polls, col("round_at"))
        responses = readings.filter(isnotnull("raw_value") & (col("round_at") >= since))
        pending = (
            responses.join(polls, POLL_KEY, "left_semi")
            if self.entries.exists()
            else responses
        )
        point_users = catalogue.join(buildings, "building_id").select(
            "building_id", *OBJECT_KEY, "user_id"
        )
        point_users = materialize(point_users.distinct(), "owned-points")
        with scoped_settings(readings.sparkSession, SMALL_SPLIT_SETTINGS):
            daily_responses = materialize(daily_answers(pending), "daily-answers")
        packed_values = arrays_zip(
            *(col("answers")[n].alias(n) for n in ("epoch_s", "raw_value"))
        )
        values = daily_responses.withColumn("answers", packed_values).join(
            point_users, ["building_id", *OBJECT_KEY]
        )
        store_values(values, self._warehouse, packed="answers")

        outcomes = self.outcomes.upsert(
            poll_outcomes(polls, catalogue, daily_responses)
        )
        poll_counts = summarize_polls(outcomes).drop("failed_points")
        self.entries.upsert(
            poll_counts.join(polls.select(*POLL_KEY, "n_landed"), POLL_KEY)
        )

    def after(self, poll_log: DataFrame) -> DataFrame:
        """Union the landed poll log with this one, with attempt and failure counts per poll."""
        poll_cols = ("building_id", "building_name", "successful")
        landed = poll_log.selectExpr(
            "poll_id",
            "logged_at",
            *poll_cols,
            "bigint(size(devices_logs)) AS n_attempts",
            "bigint(size(filter(devices_logs, log -> NOT log.successful))) AS n_point_failures",
        )
        if not self.entries.exists():
            return landed
        logged = self.entries.read()
        return landed.union(
            logged.select(
                xxhash64(*POLL_KEY), "round_at", *poll_cols, *POINT_COUNT_COLUMNS
            )
        )


def log_landed_polls(warehouse: Warehouse, data_dir: str) -> PollLog:
    """Store and log the landed polls, using the combined landed and warehouse catalogues."""
    readings, points, files = (
        read_table(warehouse.spark, data_dir, name)
        for name in ("point_readings", "device_points", "landed_files")
    )
    log = PollLog(warehouse)
    log.add(
        readings,
        get_pollable_agents(parse_agent_documents(files)),
        get_combined_catalogue(points, warehouse),
    )
    return log


def building_poll_run(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the responses of all landed polls, log per-point outcomes and summarize the log."""
    return summarize_polls(
        log_landed_polls(Warehouse(spark, warehouse), data_dir).outcomes.read()
    )


def point_readings_store(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_USER,
    warehouse: str | None = None,
) -> DataFrame:
    """Store every polled value, catalogued or not, in a user's raw table; return a row per key."""
    responses = read_table(spark, data_dir, "point_readings").filter(
        "raw_value IS NOT NULL"
    )
    cells = (
        col("cells")[family][qualifier].alias(f"{family}_{qualifier}")
        for family, columns in CELL_MAPPING.items()
        for qualifier in columns
    )
    stored = store_values(
        merge_values(with_value_key(responses)), Warehouse(spark, warehouse), user
    )
    return stored.select("row_key", *cells)
