"""Aggregate log lines from multiple workers by run and by metering series.

The views accept lines from either landed log files or the warehouse's run log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from meterloom.functions.numbers import floor_div
from meterloom.operators.columns import conform_to_schema
from meterloom.operators.ordering import with_position
from meterloom.sinks.run import LOG_SCHEMA
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.bodies import filter_files_by_kind, decode_utf8_lines
from meterloom.sources.documents import with_parsed_json
from meterloom.sources.tables import read_table

LOG_TYPES = ("gather", "store", "harmonize")
LINE_ORDER = ("time", "file_id", "line_no")
LINES_PER_PART = 1000

LOG_LINE_SCHEMA = """struct<
    log_id: string, time: string, log_type: string, message: string, device: string,
    frequency: string>"""

READABLE_LINE_CONDITION = (
    "log_id IS NOT NULL AND time IS NOT NULL AND message IS NOT NULL"
)


def parse_log_lines(landed_files: DataFrame) -> DataFrame:
    """Return each non-empty landed log line with its raw ``text`` and, if parsable, its fields."""
    files = filter_files_by_kind(landed_files, "run_log")
    lines = files.select(
        "file_id", posexplode(decode_utf8_lines(col("body"))).alias("pos", "text")
    )
    parsed = with_parsed_json(
        lines.filter("NOT (text <=> '')"), col("text"), LOG_LINE_SCHEMA
    )
    return parsed.selectExpr("doc.*", "file_id", "pos + 1 AS line_no", "text")


def _collect_sorted(entry: Column, *order_by: str) -> Column:
    """Aggregate the non-null entries into an array sorted by the ``order_by`` columns."""
    sortable_entry = when(entry.isNotNull(), struct(*order_by, entry.alias("entry")))
    return sort_array(collect_list(sortable_entry)).entry


def build_document_parts(lines: DataFrame, size: int = LINES_PER_PART) -> DataFrame:
    """Group ``time: message`` entries by run and log type into numbered parts of up to ``size``."""
    log_key = ["log_id", "log_type"]
    valid_lines = lines.filter(READABLE_LINE_CONDITION).filter(
        col("log_type").isin(*LOG_TYPES)
    )
    numbered = with_position(
        valid_lines.select(*log_key, *LINE_ORDER, "message"),
        log_key,
        LINE_ORDER,
        "place",
    )
    return numbered.groupBy(
        *log_key, floor_div(col("place"), size).alias("part_no")
    ).agg(
        F.min("time").alias("first_time"),
        _collect_sorted(concat_ws(": ", "time", "message"), "place").alias("entries"),
    )


def merge_document_parts(parts: DataFrame) -> DataFrame:
    """Return one row per run with an array per log type. For very long runs, read parts instead."""
    entries = {
        log_type: when(col("log_type") == log_type, col("entries"))
        for log_type in LOG_TYPES
    }
    return parts.groupBy("log_id").agg(
        F.min("first_time").alias("first_time"),
        F.sum(F.size("entries")).alias("n_lines"),
        *(
            flatten(_collect_sorted(entries[log_type], "part_no")).alias(
                f"{log_type}_log"
            )
            for log_type in entries
        ),
    )


def run_documents(lines: DataFrame) -> DataFrame:
    """Return one row per run, with an array of ``time: message`` entries for each log type."""
    return merge_document_parts(build_document_parts(lines))


def extract_run_headers(lines: DataFrame) -> DataFrame:
    """Return the user, account, frequency and run start time of each log that has a user."""
    fields = ("user_id", "account", "frequency", "started_at")
    user_lines = lines.filter("user_id IS NOT NULL AND device IS NULL")
    return user_lines.groupBy("log_id").agg(
        *(F.min(name).alias(name) for name in fields)
    )


def summarize_series_steps(lines: DataFrame) -> DataFrame:
    """Return the messages, failed request count and finish flag per run, device and frequency."""
    message = col("message")
    return (
        lines.filter(READABLE_LINE_CONDITION)
        .dropna(subset=["device", "frequency"])
        .groupBy("log_id", "device", "frequency")
        .agg(
            _collect_sorted(message, *LINE_ORDER).alias("messages"),
            count_if(message.startswith("failed")).alias("n_failed_requests"),
        )
        .withColumn("is_finished", element_at("messages", -1) == "finish")
    )


def run_log_documents(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append new log files to the run log, publish its documents in parts, return them merged."""
    target = Warehouse(spark, warehouse)
    loaded_file_ids = target.run_log.read_or_empty("file_id bigint").distinct()
    new_files = read_table(spark, data_dir, "landed_files").join(
        loaded_file_ids, "file_id", "left_anti"
    )
    lines = parse_log_lines(new_files)
    reason = lit("not a complete JSON object with log_id, time and message").alias(
        "reason"
    )
    malformed_lines = lines.filter(f"NOT ({READABLE_LINE_CONDITION})").select(
        "file_id", "line_no", "text", reason
    )
    target.rejects("run_log_lines", ["file_id", "line_no"]).upsert(malformed_lines)
    target.run_log.append(
        conform_to_schema(lines.filter(READABLE_LINE_CONDITION), LOG_SCHEMA)
    )
    return merge_document_parts(
        target.publish("run_documents", build_document_parts(target.run_log.read()))
    )


def metering_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps and completion status of each series in the landed metering logs."""
    return summarize_series_steps(
        parse_log_lines(read_table(spark, data_dir, "landed_files"))
    )
