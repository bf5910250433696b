"""The raw store: unprocessed records in one key-value table per source, collection and user.

Each stored row is one write to a row key, with its cells grouped by column family and its write
sequence. Null values produce no cell. Reads apply last-write-wins per *cell* (merge-on-read), so
an upsert never reads or rewrites existing data. The write sequence comes from the data (upload,
listing or message order) rather than the clock, so late or duplicate loads yield the same tables.
Messages include the write sequence, so the result does not depend on the delivery route.

Cells are read as strings. Those with names known in advance are stored as typed Parquet columns,
which are much cheaper to write than a map and support column pruning; each such layout has its own
directory. Within it, the users of a source and collection are hashed into a fixed number of bucket
partitions, so the number of directories to list does not grow with the number of users.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    explode_outer,
    inline,
    left,
    lit,
    pmod,
    struct,
    url_encode,
    when,
    xxhash64,
)

from meterloom.folder import HadoopDirectory
from meterloom.functions.records import build_map, to_string_map
from meterloom.operators.cells import get_latest_cells
from meterloom.operators.columns import empty_dataframe
from meterloom.session import SMALL_SPLIT_SETTINGS, scoped_settings
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.tables import LOAD_NO, Table

TABLE_KEY_COLUMNS = ("source", "collection", "user_id")
ROW_KEY_COLUMNS = (*TABLE_KEY_COLUMNS, "row_key")
SCHEMA = """
    source string, collection string, user_id string, row_key string,
    cells map<string, map<string, string>>, write_seq array<bigint>, written_at timestamp,
    raw_table string"""

MANY_TABLES_SETTINGS = {
    # Opening a file per partition dominates a small load, so avoid coalescing it into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Shuffled time series compress so well that the default would put millions of rows in a task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Escaping can triple a name's length, and file systems limit names to 255 bytes.
MAX_FOLDER_NAME_LENGTH = 80

# Partition lookups depend on the bucket count, so it must not change for an existing warehouse.
NUM_USER_BUCKETS = 16


class RawStore:
    """All raw tables of a warehouse. Each table is created on its first write."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def exists(self) -> bool:
        """Return whether any data has been loaded."""
        return bool(self._layouts())

    def upsert(
        self,
        df: DataFrame,
        source: str,
        layout: RecordLayout,
        user: str | None = None,
        packed: str | None = None,
    ) -> DataFrame:
        """Upsert rows as records into the table for their ``collection``; return the stored rows.

        Rows go to the tables of ``user`` if given, otherwise to those of their ``user_id``. If
        ``packed`` names an array of structs, it is exploded after the shuffle, one record per element.
        """
        df = df.withColumn("source", lit(source))
        # A single user has few tables, so skip the shuffle and let each task write its own rows.
        df = (
            _rebalance_by_table(df)
            if user is None
            else df.withColumn("user_id", lit(user))
        )
        if packed:
            df = df.select("*", inline(packed))
        keyed = df.withColumn("row_key", layout.row_key)
        writes = _to_store_rows(
            keyed, layout.cells, array(*layout.order), current_timestamp()
        )
        settings = MANY_TABLES_SETTINGS if user is None else SMALL_SPLIT_SETTINGS
        with scoped_settings(df.sparkSession, settings):
            return self._append(writes)

    def put(
        self, df: DataFrame, cells: Column, write_seq: Column, written_at: Column
    ) -> DataFrame:
        """Write ``cells`` under each row's ``source``, ``collection``, ``user_id`` and ``row_key``.

        ``cells`` is a struct or map of column families, and ``write_seq`` is an integer array
        compared lexicographically. Rows are rebalanced by output partition, so a small partition
        gets one file and a large one is split across many tasks.
        """
        writes = _to_store_rows(_rebalance_by_table(df), cells, write_seq, written_at)
        with scoped_settings(df.sparkSession, MANY_TABLES_SETTINGS):
            return self._append(writes)

    def writes(
        self,
        source: str | None = None,
        collection: str | None = None,
        user_id: str | None = None,
    ) -> DataFrame:
        """Return all writes to the selected tables, using partition pruning."""
        layout_dfs = (_with_text_cells(layout.read()) for layout in self._layouts())
        df = reduce(DataFrame.union, layout_dfs, empty_dataframe(self._spark, SCHEMA))
        table_key = (source, collection, user_id)
        for name, value in zip(TABLE_KEY_COLUMNS, table_key, strict=True):
            if value is not None:
                df = df.filter(col(name) == value)
        if None not in table_key:
            # A warehouse may also contain legacy loads with one partition per user.
            key_literals = [lit(value) for value in table_key]
            df = df.filter(
                col("raw_table").isin(
                    _folder_of(*key_literals), _safe_folder_name(*key_literals)
                )
            )
        elif key_prefix := table_key[: table_key.index(None)]:
            df = df.filter(
                col("raw_table").startswith(_safe_folder_name(*map(lit, key_prefix)))
            )
        return df.drop("raw_table")

    def history(self, *table: str | None) -> DataFrame:
        """Return the selected tables' cell writes in :mod:`meterloom.operators.cells` format."""
        write_cols = (*ROW_KEY_COLUMNS, "write_seq", "written_at")
        return (
            self.writes(*table)
            .select(*write_cols, explode_outer("cells").alias("cf", "fields"))
            .select(
                *write_cols,
                "cf",
                explode_outer("fields").alias("qualifier", "cell_value"),
            )
            .filter("cell_value IS NOT NULL")
        )

    def cells(self, *table: str | None) -> DataFrame:
        """Return the latest version of each cell in the selected tables."""
        return get_latest_cells(self.history(*table))

    def records(self, columns: Mapping[str, str], *table: str | None) -> DataFrame:
        """Return one row per key, with the latest value of each ``family:qualifier`` in ``columns``."""

        def get_latest_value(column: str) -> Column:
            family, _, qualifier = column.partition(":")
            value = col("cells")[family][qualifier]
            versioned_value = when(
                value.isNotNull(), struct("write_seq", value.alias("value"))
            )
            return F.max(versioned_value)["value"]

        aggregates = (
            get_latest_value(column).alias(name) for name, column in columns.items()
        )
        return self.writes(*table).groupBy(*ROW_KEY_COLUMNS).agg(*aggregates)

    def compact(self) -> None:
        """Rewrite the loads range-partitioned by key, so that key scans open few files.

        Writes that were loaded repeatedly, such as the daily gather job's current chunk, are
        deduplicated. Overwritten cells are retained for point-in-time reads.
        """

        def deduplicate_and_cluster(writes: DataFrame) -> DataFrame:
            audit_cols = ("written_at", LOAD_NO)
            grouped = writes.groupBy(*writes.drop(*audit_cols).columns)
            deduplicated = grouped.agg(
                *(F.min(name).alias(name) for name in audit_cols)
            )
            partitioned = deduplicated.repartitionByRange(
                "raw_table", "user_id", "row_key", "write_seq"
            )
            return partitioned.sortWithinPartitions("raw_table", "user_id", "row_key")

        for layout in self._layouts():
            layout.compact(deduplicate_and_cluster)

    def _append(self, writes: DataFrame) -> DataFrame:
        cells_type = writes.schema["cells"].dataType.simpleString()
        name = f"layout-{hashlib.sha256(cells_type.encode()).hexdigest()[:12]}"
        return _with_text_cells(self._layout(name).append(writes))

    def _layout(self, name: str) -> Table:
        return Table(self._spark, f"{self._path}/{name}", partition_by=["raw_table"])

    def _layouts(self) -> list[Table]:
        paths = HadoopDirectory(self._spark, self._path).find("layout-*")
        layouts = (self._layout(path.rpartition("/")[2]) for path in paths)
        return [layout for layout in layouts if layout.exists()]


def _rebalance_by_table(df: DataFrame) -> DataFrame:
    with_partition = df.withColumn(
        "raw_table", _folder_of(*map(col, TABLE_KEY_COLUMNS))
    )
    return with_partition.hint("rebalance", "raw_table")


def _to_store_rows(
    df: DataFrame, cells: Column, write_seq: Column, written_at: Column
) -> DataFrame:
    """Project rows to the raw store schema, sorted by user and row key within each file."""
    with_partition = df.withColumn(
        "raw_table", _folder_of(*map(col, TABLE_KEY_COLUMNS))
    )
    return with_partition.sortWithinPartitions(
        "raw_table", "user_id", "row_key"
    ).select(
        *ROW_KEY_COLUMNS,
        cells.alias("cells"),
        write_seq.cast("array<bigint>").alias("write_seq"),
        written_at.alias("written_at"),
        "raw_table",
    )


def _with_text_cells(writes: DataFrame) -> DataFrame:
    """Convert ``cells`` to a nested map of column family to qualifier to string value."""
    cells_type = writes.schema["cells"].dataType
    if cells_type.typeName() == "map":
        return writes
    families = {
        f.name: to_string_map(col("cells")[f.name], f.dataType) for f in cells_type
    }
    return writes.withColumn("cells", build_map(families))


def _folder_of(source: Column, collection: Column, user_id: Column) -> Column:
    """Return the name of the partition that a table is written to."""
    bucket = pmod(xxhash64(user_id), lit(NUM_USER_BUCKETS))
    return concat_ws("_", _safe_folder_name(source, collection), bucket)


def _safe_folder_name(*parts: Column) -> Column:
    """Build a filesystem-safe name. Rows store the exact names, so collisions are harmless."""
    return left(url_encode(concat_ws("_", *parts)), lit(MAX_FOLDER_NAME_LENGTH))
