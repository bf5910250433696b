"""Publish each weather station's observations since its watermark, then advance the watermark."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    greatest,
    lit,
    split,
)

from meterloom.functions.numbers import ceil_div, coordinate_text
from meterloom.functions.records import KEY_SEPARATOR, stringify_columns, build_struct
from meterloom.functions.times import (
    SECONDS_PER_MINUTE,
    parse_day,
    time_bucket_index,
    start_of_day,
)
from meterloom.operators.graph import linked, select_nodes
from meterloom.operators.pruning import min_timestamp
from meterloom.plans.lifetimes import get_planning_horizon
from meterloom.session import materialize
from meterloom.settings import DEFAULT_RUN_DATE, MESSAGE_SIZE
from meterloom.sinks.envelopes import build_logger_field, batch_into_messages
from meterloom.sinks.run import Run
from meterloom.sinks.tables import KeyedTable
from meterloom.sinks.topics import HARMONIZE_TOPIC, fan_out
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

SOURCE = "weather"
COLLECTION = "hourly"
NAMESPACE = "https://weather.example#"

# Start date for stations that have no watermark yet.
DEFAULT_START_DATE = date(2022, 1, 1)

MEASUREMENT_COLUMNS = ("temperature", "humidity", "wind_speed", "summary")
WATERMARK_COLUMNS = ("station_id", "date_ini", "date_end")


def get_observed_spaces(graph: DataFrame) -> DataFrame:
    """Join each building space, with its ``cups``, to the stations that observe it.

    ``station_id`` is built from the coordinates rounded to three decimals, so nearby stations share
    an ID. It is null if the coordinates cannot be parsed.
    """
    stations = select_nodes(
        graph, "WeatherStation", "element_id", "latitude", "longitude"
    )
    latitude, longitude = (
        coordinate_text(col(name)) for name in ("latitude", "longitude")
    )
    keyed_stations = stations.withColumn(
        "station_id", concat(latitude, lit(KEY_SEPARATOR), longitude)
    )
    return linked(
        graph,
        "isObservedBy",
        keyed_stations,
        select_nodes(graph, "BuildingSpace", "space_id", "cups"),
    )


def get_active_stations(spaces: DataFrame) -> DataFrame:
    """Return the distinct valid stations of the observed spaces, with their rounded coordinates."""
    coordinates = split("station_id", KEY_SEPARATOR)
    stations = spaces.select("station_id").dropna().distinct()
    return stations.withColumns(
        {"latitude": coordinates[0], "longitude": coordinates[1]}
    )


def write_station_list(graph: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write active stations to a work list and return them; reject any with invalid coordinates."""
    linked_stations = get_observed_spaces(graph).select(
        "element_id", "latitude", "longitude", "station_id"
    )
    linked_stations = materialize(linked_stations.distinct(), "stations")
    invalid_stations = linked_stations.filter("station_id IS NULL").drop("station_id")
    warehouse.rejects("stations", ["element_id"]).upsert(
        invalid_stations.withColumn("reason", lit("unreadable coordinates"))
    )
    stations = get_active_stations(linked_stations)
    warehouse.work_list("stations").replace(stations.drop("station_id"))
    return stations


def get_saved_watermarks(gather_state: DataFrame) -> DataFrame:
    """Return each station's covered time range from the landed gather state."""
    return (
        gather_state.filter("job = 'weather'")
        .groupBy(col("entity_id").alias("station_id"))
        .agg(F.min("date_ini").alias("date_ini"), F.max("date_end").alias("date_end"))
    )


def get_watermark_table(warehouse: Warehouse, gather_state: DataFrame) -> KeyedTable:
    """Return the table of watermarks and last-run sent counts, seeded from the landed state."""
    seed = get_saved_watermarks(gather_state).selectExpr(
        *WATERMARK_COLUMNS, "0L AS n_sent", "string(NULL) AS run_id"
    )
    return warehouse.keyed("state/weather", ["station_id"]).seeded(seed)


def plan_stations(stations: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each station with its watermark and the ``start`` timestamp to fetch from."""
    default_start = lit(start_of_day(DEFAULT_START_DATE))
    return stations.join(
        watermarks.select(*WATERMARK_COLUMNS), "station_id", "left"
    ).withColumns(
        {
            "date_ini": coalesce("date_ini", default_start),
            "start": coalesce("date_end", default_start),
        }
    )


def fetch_observations(
    plan: DataFrame, weather_obs: DataFrame, run_date: date
) -> DataFrame:
    """Return each planned station's observations from ``start`` to the horizon, both inclusive."""
    observed_at = col("observed_at")
    start = col("start")
    recent = weather_obs.filter(
        observed_at.between(
            min_timestamp(plan, start), start_of_day(get_planning_horizon(run_date))
        )
    )
    joined = recent.join(plan.select("station_id", "start"), "station_id")
    return joined.filter(observed_at >= start).drop("start")


def weather_messages(observations: DataFrame, namespace: str, run: Run) -> DataFrame:
    """Build time-ordered messages per station. Weather data has no user and is not stored raw."""
    records = observations.selectExpr(
        "station_id AS station", "observed_at AS ts", *MEASUREMENT_COLUMNS
    )
    header = {
        "namespace": lit(namespace),
        "collection_type": lit(COLLECTION),
        "source": lit(SOURCE),
        "freq": lit("1h"),
        "logger": build_logger_field(lit(SOURCE), run.log_id("station")),
    }
    record = build_struct(stringify_columns(records))
    minute = time_bucket_index(col("ts"), SECONDS_PER_MINUTE)
    return batch_into_messages(
        records, ["station"], ["ts", *MEASUREMENT_COLUMNS], record, header, clock=minute
    )


def advance_watermarks(plan: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each planned station's updated watermark and the number of observations sent."""
    sent_stats = observations.groupBy("station_id").agg(
        count("*").alias("n_sent"), F.max("observed_at").alias("last_sent")
    )
    joined = plan.join(sent_stats, "station_id", "left").fillna(0, ["n_sent"])
    return joined.withColumn("date_end", greatest("date_end", "last_sent")).select(
        *WATERMARK_COLUMNS, "n_sent"
    )


def weather_station_list(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """List the distinct weather stations that observe at least one building space."""
    return write_station_list(
        read_table(spark, data_dir, "graph_elements"), Warehouse(spark, warehouse)
    )


def weather_gather(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: str = DEFAULT_RUN_DATE,
    namespace: str = NAMESPACE,
    limit: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish new observations from the active stations and return the updated watermarks.

    Watermarks advance only after sending, so delivery is at-least-once if a run is interrupted.
    ``limit`` restricts a trial run to the first stations by ID.
    """
    run_day = parse_day(run_date)
    target = Warehouse(spark, warehouse)
    with Run(target, SOURCE) as run:
        watermark_table = get_watermark_table(
            target, read_table(spark, data_dir, "gather_state")
        )
        stations = write_station_list(
            read_table(spark, data_dir, "graph_elements"), target
        )
        if limit is not None:
            stations = stations.orderBy("station_id").limit(limit)
        plan = materialize(
            plan_stations(stations, watermark_table.read()), "station-plan"
        )
        fetched = fetch_observations(
            plan, read_table(spark, data_dir, "weather_obs"), run_day
        )
        observations = materialize(fetched, "observations")
        messages = weather_messages(observations, namespace, run)
        target.topics.send(fan_out(messages, [HARMONIZE_TOPIC]))
        new_watermarks = watermark_table.upsert(
            advance_watermarks(plan, observations).withColumn("run_id", lit(run.id))
        )
        log_message = format_string("sent %d observations", "n_sent")
        run.log_each(new_watermarks.withColumn("message", log_message), "station_id")
    n_messages = ceil_div(col("n_sent"), MESSAGE_SIZE)
    return new_watermarks.select(
        *WATERMARK_COLUMNS, "n_sent", n_messages.alias("n_messages")
    )
