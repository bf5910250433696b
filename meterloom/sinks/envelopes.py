"""Batch records into numbered JSON messages of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from meterloom.functions.numbers import ceil_div, floor_div
from meterloom.functions.records import build_struct
from meterloom.functions.text import drop_last_char
from meterloom.operators.ordering import Order, with_position
from meterloom.session import get_shuffle_partitions
from meterloom.settings import MESSAGE_SIZE


def batch_into_messages(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    record: Column,
    header: Mapping[str, Column],
    size: int = MESSAGE_SIZE,
    write_order: Sequence[str] = (),
    clock: Column | None = None,
) -> DataFrame:
    """Batch each group's rows, in order, into messages of ``size`` records; the last may have fewer.

    Rows are grouped by ``group_cols``. The ``header`` fields may reference those columns and
    ``message_part``, formatted as ``n/N``. If ``write_order`` is given, a header field of that name
    lists those columns' values for each record. For ``clock``, see :func:`with_position`.

    The result has ``group_cols``, ``message_no`` and ``payload``, ordered within each group. A large
    group is spread across all partitions: only the records of one message are collected together.
    """
    if size < 1:
        raise ValueError(f"a message must hold at least one record, got {size}")
    message_key = [*group_cols, "message_no"]
    message_index = floor_div(col("_position"), size)
    n_messages = ceil_div(col("_records"), size)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_group_partitions = least(n_messages, lit(n_partitions))
    first_partition = pmod(
        xxhash64(lit(0), *group_cols), n_partitions - n_group_partitions + 1
    )
    partition_id = (
        first_partition + floor_div(message_index * n_group_partitions, n_messages)
    ).cast("int")
    numbered = with_position(
        df, group_cols, order, "_position", size="_records", clock=clock
    )

    entry_fields = [
        col("_position"),
        to_json(record, {"ignoreNullFields": "false"}).alias("json"),
    ]
    if write_order:
        entry_fields.append(array(*write_order).alias("write_order"))
        header = {**header, "write_order": col("_data.write_order")}
    data = concat(lit("["), array_join("_data.json", ","), lit("]"))
    return (
        numbered.withColumns({"message_no": message_index + 1, "_task": partition_id})
        .repartitionById(n_partitions, col("_task"))
        .groupBy(*message_key, "_records", "_task")
        .agg(sort_array(collect_list(struct(*entry_fields))).alias("_data"))
        .withColumn("message_part", concat_ws("/", "message_no", n_messages))
        .select(
            *message_key, payload(to_json(build_struct(header)), data).alias("payload")
        )
        .sortWithinPartitions(*message_key)
    )


def payload(header: Column, data: Column) -> Column:
    """Append the JSON array ``data`` as the last field of the JSON object ``header``."""
    prefix = when(header == "{}", "{").otherwise(
        concat(drop_last_char(header), lit(","))
    )
    return concat(prefix, lit('"data":'), data, lit("}"))


def build_logger_field(source: Column, log_id: Column) -> Column:
    """Build the log reference that lets a consumer append to the producing run's log."""
    return struct(
        concat(source, lit("_log")).alias("collection"), log_id.alias("log_id")
    )


def build_keyed_header(
    source: Column, row_keys: Sequence[str], log_id: Column
) -> dict[str, Column]:
    """Build the message header that a consumer needs to store the records.

    The grouping columns must include ``namespace``, ``user_id`` and ``collection``.
    """
    return {
        "namespace": col("namespace"),
        "user": col("user_id"),
        "collection_type": col("collection"),
        "source": source,
        "row_keys": lit(list(row_keys)),
        "logger": build_logger_field(source, log_id),
        "message_part": col("message_part"),
    }
