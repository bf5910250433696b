"""Load, scan and compact key-value tables.

Scans read the landed cell writes by default. If ``store`` names a warehouse, they instead read the
cells imported into its raw store from one ``source``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, create_map, lit, struct

from meterloom.functions.records import split_key_first, split_key_last
from meterloom.functions.times import parse_day, parse_epoch, start_of_day
from meterloom.operators.cells import latest_value, matches_column, scan
from meterloom.operators.ordering import with_position
from meterloom.operators.spreading import estimate_task_count
from meterloom.settings import DEFAULT_USER
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.raw_store import RawStore
from meterloom.sinks.tables import KeyedTable
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

# The source under which a landed history of cell writes is stored.
HISTORY_SOURCE = "history"

# Approximate number of full records, including nested arrays, that one task sorts and indexes.
RECORDS_PER_TASK = 30_000


def load_history(store: RawStore, raw_cells: DataFrame) -> None:
    """Apply landed cell writes to the store, preserving their order and timestamps."""
    store.put(
        raw_cells.withColumn("source", lit(HISTORY_SOURCE)),
        cells=create_map("cf", create_map("qualifier", "cell_value")),
        write_seq=array("write_seq"),
        written_at=col("written_at"),
    )


def store_with_generated_keys(
    store: RawStore,
    records: DataFrame,
    order: str,
    table: tuple[str, str, str],
    call_id: str,
) -> DataFrame:
    """Store records under the keys ``call_id~0``, ``call_id~1``, ..., ordered by an id column.

    ``table`` is ``(source, collection, user)``. Returns the id, ``row_index`` and ``row_key``.
    """
    source, collection, user = table
    layout = RecordLayout(
        keys={"call_id": lit(call_id), "row_index": col("row_index")},
        families={"info": struct(*records.columns)},
    )
    n_tasks = estimate_task_count(records, RECORDS_PER_TASK)
    indexed = with_position(records, [], [order], "row_index", n_tasks=n_tasks)
    store.upsert(
        indexed.withColumn("collection", lit(collection)), source, layout, user
    )
    return indexed.select(order, "row_index", layout.row_key.alias("row_key"))


def parse_point_key(key: Column) -> dict[str, Column]:
    """Parse a ``building~point~seconds`` key into columns. The point name may contain ``~``."""
    prefix, epoch_seconds = split_key_last(key)
    building_id, point_name = split_key_first(prefix)
    return {
        "building_id": building_id,
        "point_name": point_name,
        "read_at": parse_epoch(epoch_seconds),
    }


def _read_collection(
    spark: SparkSession, data_dir: str, name: str, store: str | None, source: str
) -> DataFrame:
    """Read a collection's landed writes or, with ``store``, a source's writes in that warehouse."""
    if store is not None:
        return Warehouse(spark, store).raw.history(source, name).drop("source")
    return read_table(spark, data_dir, "raw_cells").filter(col("collection") == name)


def raw_store_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Apply a history of cell writes to the raw store and return each cell's latest version."""
    store = Warehouse(spark, warehouse).raw
    load_history(store, read_table(spark, data_dir, "raw_cells"))
    cell_cols = ("user_id", "collection", "row_key", "cf", "qualifier", "cell_value")
    return store.cells(HISTORY_SOURCE).selectExpr(
        *cell_cols, "write_seq[0] AS write_seq", "written_at"
    )


def raw_store_auto_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_USER,
    call_id: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store the poll log, which has no natural key, under generated row keys.

    Each call generates a new UUID and so overwrites nothing; pass an earlier ``call_id`` to retry.
    """
    return store_with_generated_keys(
        Warehouse(spark, warehouse).raw,
        read_table(spark, data_dir, "poll_log"),
        order="poll_id",
        table=("gateway", "poll_log", user),
        call_id=call_id or str(uuid.uuid4()),
    )


def raw_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = "buildings",
    start: str = "1000",
    stop: str = "800",
    qualifiers: Sequence[str] = ("nom", "codi", "superficie"),
    store: str | None = None,
    source: str = "platform",
) -> DataFrame:
    """Scan a lexicographic key range for the given ``info`` cells and their write timestamps."""
    columns = [f"info:{qualifier}" for qualifier in qualifiers]
    history = _read_collection(spark, data_dir, collection, store, source)
    cells = scan(history, start=start, stop=stop, columns=columns)
    return cells.select("user_id", "row_key", "qualifier", "cell_value", "written_at")


def raw_prefix_scan_reverse(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = "supplies",
    prefix: str = "1",
    limit: int = 5,
    store: str | None = None,
    source: str = "platform",
) -> DataFrame:
    """Read up to ``limit`` rows with a key prefix from each user's table, by descending key."""
    history = _read_collection(spark, data_dir, collection, store, source)
    cells = scan(history, prefix=prefix, limit=limit, reverse=True)
    return cells.select(
        "user_id", "scan_no", "row_key", "cf", "qualifier", "cell_value"
    )


def raw_scan_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = "supplies",
    before: str = "2022-01-01",
    column: str = "info:tarifa",
    values: Sequence[str] = ("T2", "T3"),
    store: str | None = None,
    source: str = "platform",
) -> DataFrame:
    """Read rows as of the start of day ``before``, keeping those with ``column`` in ``values``."""
    cells = scan(
        _read_collection(spark, data_dir, collection, store, source),
        before=start_of_day(parse_day(before)),
        having=matches_column(column) & col("cell_value").isin(*values),
    )
    return cells.select(
        "user_id", "row_key", "cf", "qualifier", "cell_value", "written_at"
    )


def raw_point_time_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2022-03-29",
    stop: str = "2022-04-05",
    store: str | None = None,
    source: str = "gateway",
) -> DataFrame:
    """Read the stored values of all catalogued points in the date range ``[start, stop)``."""
    start_ts = start_of_day(parse_day(start))
    stop_ts = start_of_day(parse_day(stop))
    point_key = ["building_id", "point_name"]
    return (
        _read_collection(spark, data_dir, "point_data", store, source)
        .withColumns(parse_point_key(col("row_key")))
        .filter((col("read_at") >= start_ts) & (col("read_at") < stop_ts))
        .groupBy("user_id", "row_key")
        .agg(latest_value("v:value").alias("raw_value"))
        .withColumns(parse_point_key(col("row_key")))
        .join(read_table(spark, data_dir, "device_points"), point_key, "left_semi")
        .select("user_id", "row_key", *point_key, "read_at", "raw_value")
    )


def compact_raw_store(spark: SparkSession, *, warehouse: str) -> DataFrame:
    """Rewrite a warehouse's raw store in key order and return the write count per table."""
    store = Warehouse(spark, warehouse).raw
    store.compact()
    return store.writes().groupBy("source", "collection", "user_id").count()


def compact_table(spark: SparkSession, *, name: str, warehouse: str) -> DataFrame:
    """Compact the partitions of a keyed table, such as ``series``, that have unmerged upserts."""
    n_merged = KeyedTable.open(spark, Warehouse(spark, warehouse).path(name)).compact()
    return spark.range(1).select(
        lit(name).alias("table"), lit(n_merged).alias("n_merged")
    )
