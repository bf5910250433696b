"""Landed table schemas and readers. Each table is a ``<name>.parquet`` file or directory in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.folder import HadoopDirectory
from meterloom.operators.columns import empty_dataframe

SCHEMAS = {
    # Rows of uploaded spreadsheets, with cells stored by position.
    "sheet_rows": """
        file_id bigint, row_no int, kind string, file_path string, user_id string,
        cells array<string>""",
    # Whole files and service responses, as raw bytes.
    "landed_files": """
        file_id bigint, kind string, file_path string, user_id string, building_id string,
        building_name string, batch_no int, page_no int, landed_at timestamp, body binary""",
    # The organization graph, one node or edge per row.
    "graph_elements": """
        element_id string, kind string, src string, dst string, uri string, user_id string,
        username string, latitude string, longitude string, building_code string, cups string""",
    # Supply points (identified by CUPS code) per account, as listed by the distributor.
    "supplies": """
        listing_id bigint, account string, cups string, distributor_code string, point_type string,
        valid_date_from string, valid_date_to string, address string, postal_code string""",
    # All readings from the distributor and the metering platform, including corrections.
    "meter_readings": """
        reading_id bigint, provider string, meter_id string, data_type string,
        measured_at timestamp, kwh double, obtain_method string,
        peaks array<struct<period_no: int, peak_at: timestamp, max_kw: double>>,
        landed_at timestamp""",
    # Hourly weather observations per station.
    "weather_obs": """
        station_id string, observed_at timestamp, temperature double, humidity double,
        wind_speed double, summary string""",
    # Legacy progress state saved by gather runs that predate the warehouse.
    "gather_state": """
        job string, entity_id string, data_type string, chunk_key string, seq int,
        date_ini timestamp, date_end timestamp, n_values bigint, total bigint, retries int,
        updated_at timestamp, error_text string""",
    # One row per cell write to a key-value store.
    "raw_cells": """
        write_seq bigint, user_id string, collection string, row_key string, cf string,
        qualifier string, cell_value string, written_at timestamp""",
    # JSON envelopes as consumed from the topics.
    "topic_messages": """
        offset_no bigint, topic string, partition_no int, sent_at timestamp, payload string""",
    # Sensor and command points on each building's controllers.
    "device_points": """
        point_id bigint, building_id string, building_name string, point_name string,
        object_type string, object_id bigint, description string, standard_name string""",
    # One row per poll of a building's gateway.
    "poll_log": """
        poll_id bigint, building_id string, building_name string, logged_at timestamp,
        successful boolean,
        devices_logs array<struct<
            device_name: string, device_id: bigint, device_type: string, successful: boolean>>""",
    # Readings from polls that have not been logged yet.
    "point_readings": """
        building_id string, round_at timestamp, point_name string, object_type string,
        object_id bigint, description string, epoch_s double, raw_value string""",
    # Recorded responses from the remote services, one row per request, page and attempt.
    "service_responses": """
        response_id bigint, resource string, entity_id string, data_type string, span string,
        page_no int, status int, body string""",
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a landed table with this name exists."""
    return bool(HadoopDirectory(spark, str(data_dir)).find(f"{name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema. Only ``gather_state`` may be missing."""
    if name == "gather_state" and not has_table(spark, data_dir, name):
        return empty_dataframe(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed table as a file stream, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
