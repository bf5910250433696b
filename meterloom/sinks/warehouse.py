"""The warehouse directory that holds all job output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterloom.session import new_scratch_path
from meterloom.sinks.raw_store import RawStore
from meterloom.sinks.tables import GroupedTable, KeyedTable, Table, WorkList
from meterloom.sinks.topics import Topics


class Warehouse:
    """Named tables under a common root directory.

    If no root is given, a new scratch directory under ``spark.checkpoint.dir`` is used. This suits
    one-off runs that start with no state and need only the returned result.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    @property
    def raw(self) -> RawStore:
        """The raw store."""
        return RawStore(self.spark, self.path("raw"))

    @property
    def topics(self) -> Topics:
        """The message topics."""
        return Topics(self.spark, self.path("topics"))

    @property
    def run_log(self) -> Table:
        """The table of log entries for all runs."""
        return self.table("run_log")

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table that supports append and replace writes."""
        return Table(self.spark, self.path(name), partition_by)

    def keyed(self, name: str, key: Sequence[str], **kwargs) -> KeyedTable:
        """Return a table with one row per key."""
        return KeyedTable(self.spark, self.path(name), key, **kwargs)

    def grouped(self, name: str, key: Sequence[str], **kwargs) -> GroupedTable:
        """Return a table in which all rows for a key are replaced together."""
        return GroupedTable(self.spark, self.path(name), key, **kwargs)

    def work_list(self, name: str) -> WorkList:
        """Return a TSV work list."""
        return WorkList(self.spark, self.path(f"work_lists/{name}"))

    def rejects(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a table of rejected input records, each with a ``reason``, deduplicated by key."""
        return self.keyed(f"rejects/{name}", key)

    def publish(self, name: str, report: DataFrame) -> DataFrame:
        """Overwrite a report table and return it as stored."""
        return self.table(f"reports/{name}").replace(report)
