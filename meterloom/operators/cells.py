"""Read key-value tables from their cell write history.

A history has the columns ``user_id, collection, row_key, cf, qualifier, cell_value, write_seq,
written_at``. ``(user_id, collection)`` identifies a table, and ``write_seq`` orders a cell's writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    map_from_entries,
    regexp_replace,
    sort_array,
    struct,
    unix_micros,
    when,
)

from meterloom.operators.ordering import top_n_per_group

TABLE_KEY_COLUMNS = ("user_id", "collection")
ROW_KEY_COLUMNS = (*TABLE_KEY_COLUMNS, "row_key")
WRITE_COLUMNS = ("cell_value", "write_seq", "written_at")


def matches_column(column: str) -> Column:
    """Return a predicate matching the cells in ``family:qualifier`` or in an entire ``family``."""
    family, separator, qualifier = column.partition(":")
    in_family = col("cf") == family
    return in_family & (col("qualifier") == qualifier) if separator else in_family


def get_latest_cells(history: DataFrame) -> DataFrame:
    """Return the latest write to each cell.

    Ties on ``write_seq`` are broken by the greatest value, then the earliest ``written_at``, so the
    result is independent of load order and reloads are idempotent.
    """
    key_columns = [name for name in history.columns if name not in WRITE_COLUMNS]
    version = struct(
        "write_seq", "cell_value", (-unix_micros("written_at")).alias("age")
    )
    return (
        history.groupBy(*key_columns)
        .agg(F.max(version).alias("last"))
        .selectExpr(
            *key_columns,
            "last.cell_value",
            "last.write_seq",
            "timestamp_micros(-last.age) AS written_at",
        )
    )


def latest_value(column: str) -> Column:
    """Aggregate a row's writes to the latest value of ``column``, or null if never written."""
    version = when(matches_column(column), struct("write_seq", "cell_value"))
    return F.max(version)["cell_value"]


def scan(
    history: DataFrame,
    *,
    start: str | None = None,
    stop: str | None = None,
    prefix: str | None = None,
    columns: Sequence[str] | None = None,
    before: datetime | None = None,
    having: Column | None = None,
    limit: int | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Return the latest cells of the matching rows from every table in the history.

    Row keys must lie in ``[start, stop)``, compared by code point, and begin with ``prefix``.
    ``before`` excludes writes at or after that time. ``having`` keeps rows in which at least one
    cell satisfies the predicate. ``limit`` keeps each table's first rows, or its last if
    ``reverse``, and numbers them in ``scan_no``. Key, column and time filters are pushed down to
    the file scan.
    """
    row_key = col("row_key")
    if start is not None:
        history = history.filter(row_key >= start)
    if stop is not None:
        history = history.filter(row_key < stop)
    if prefix is not None:
        history = history.filter(row_key.startswith(prefix))
    if before is not None:
        history = history.filter(col("written_at") < before)
    if columns is not None:
        column_filter = lit(False)
        for column in columns:
            column_filter |= matches_column(column)
        history = history.filter(column_filter)

    cells = get_latest_cells(history)
    if having is None and limit is None:
        return cells
    matched_keys = (
        (history if having is None else cells.filter(having))
        .select(*ROW_KEY_COLUMNS)
        .distinct()
    )
    if limit is not None:
        matched_keys = top_n_per_group(
            matched_keys,
            TABLE_KEY_COLUMNS,
            [row_key.desc() if reverse else row_key],
            limit,
            "scan_no",
        )
    return cells.join(matched_keys, list(ROW_KEY_COLUMNS))


def get_latest_fields(history: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest cells as ``field_name`` and ``field_value``, without any ``info:`` prefix."""
    field_name = regexp_replace(concat_ws(":", "cf", "qualifier"), "^info:", "")
    return (
        history.groupBy(
            *group_columns, *ROW_KEY_COLUMNS, field_name.alias("field_name")
        )
        .agg(F.max(struct("write_seq", "cell_value", "written_at")).alias("last"))
        .select(*group_columns, *ROW_KEY_COLUMNS, "field_name", "last.*")
        .withColumnRenamed("cell_value", "field_value")
    )


def get_latest_records(history: DataFrame) -> DataFrame:
    """Return one row per key with its ``fields`` map and latest ``write_seq`` and ``written_at``.

    A stored field named ``id`` is excluded, because a record's id is its row key.
    """
    field_entry = when(col("field_name") != "id", struct("field_name", "field_value"))
    return (
        get_latest_fields(history)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            map_from_entries(sort_array(collect_list(field_entry))).alias("fields"),
            F.max("write_seq").alias("write_seq"),
            F.max("written_at").alias("written_at"),
        )
    )
