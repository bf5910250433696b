"""Parquet tables with atomic append, replace and upsert, so a job can be interrupted at any time.

Every write is a *load*: a new ``load_no=N`` directory that is committed by writing a marker file.
Readers therefore never see a partial write, a DataFrame keeps reading the snapshot it was created
from, and nothing is ever deleted. A load may have an ID; each ID is written only once, which makes
retries idempotent. Concurrent writers are supported, including during compaction.
"""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from meterloom.folder import HadoopDirectory
from meterloom.operators.columns import conform_to_schema, empty_dataframe
from meterloom.operators.dedupe import keep_latest
from meterloom.session import WRITE_SETTINGS, scoped_settings

LOAD_NO = "load_no"
SCHEMA_FILE = "_schema.json"

# A compaction records the directories it supersedes, and its rows keep their original load number.
MERGED_FILE = "_merged.json"
FIRST_LOAD_NO = "_first_load_no"

APPEND = "append"
REPLACE = "replace"
COMPACT = "compact"


@dataclass(frozen=True, order=True)
class Load:
    """A committed write. A ``REPLACE`` load supersedes all earlier loads."""

    number: int
    kind: str
    load_id: str

    @property
    def folder(self) -> str:
        return f"{LOAD_NO}={self.number}"

    @property
    def marker(self) -> str:
        return f"{self.folder}/_done.{quote(self.load_id, safe='')}.{self.kind}"

    @classmethod
    def of_marker(cls, path: str) -> Load:
        folder, marker_name = path.split("/")[-2:]
        load_id, _, kind = marker_name.removeprefix("_done.").rpartition(".")
        return cls(_parse_load_number(folder), kind, unquote(load_id))


def _parse_load_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _find_overlapping_folders(folders: Sequence[str]) -> list[str]:
    """Return directories that share a partition with another; a whole load counts as one partition."""
    partition_counts = Counter(folder.partition("/")[2] for folder in folders)
    return [
        folder for folder in folders if partition_counts[folder.partition("/")[2]] > 1
    ]


class Table:
    """A table that supports append and replace writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.options = dict(options or {})
        self._folder = HadoopDirectory(spark, path)

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._loads())

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return self._find(load_id) is not None

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append rows and return them as stored."""
        return self._load(df, APPEND, load_id)

    def replace(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Overwrite the table with these rows and return them as stored."""
        return self._load(df, REPLACE, load_id)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        loads = self._live_loads()
        return self._scan(loads, self._folders_of(loads)).drop(LOAD_NO)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by a committed load, regardless of later writes."""
        return self._rows_of(self._find(load_id))

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the columns in ``schema``, or an empty DataFrame if the table does not exist."""
        return (
            conform_to_schema(self.read(), schema)
            if self.exists()
            else empty_dataframe(self.spark, schema)
        )

    def compact(self, rewrite: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Compact partitions that span multiple loads and return the number of directories read.

        If ``rewrite`` is given, it receives the rows with their ``load_no`` and all partitions are
        rewritten. Only the directories read are superseded, so in-flight writes are preserved. Run
        only one compaction per table at a time.
        """
        loads = self._live_loads()
        folders = self._folders_of(loads, by_partition=True)
        folders = folders if rewrite else _find_overlapping_folders(folders)
        if folders:
            compacted_df = (rewrite or self._merge)(self._scan(loads, folders))
            load = Load(self._claim_number(), COMPACT, "")
            self._folder.write_text(f"{load.folder}/{MERGED_FILE}", json.dumps(folders))
            self._write(
                compacted_df.withColumnRenamed(LOAD_NO, FIRST_LOAD_NO),
                load,
                self._schema(loads),
            )
        return len(folders)

    def live_folders(self) -> list[str]:
        """Return the directories in the current snapshot; data files in others may be expired."""
        return [
            f"{self.path}/{folder}" for folder in self._folders_of(self._live_loads())
        ]

    def _loads(self) -> list[Load]:
        return sorted(map(Load.of_marker, self._folder.find(f"{LOAD_NO}=*/_done.*")))

    def _live_loads(self) -> list[Load]:
        loads = self._loads()
        if not loads:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        last_replace_no = max(
            (load.number for load in loads if load.kind == REPLACE), default=0
        )
        return [load for load in loads if load.number >= last_replace_no]

    def _folders_of(
        self, loads: Sequence[Load], by_partition: bool = False
    ) -> list[str]:
        """Return the directories of ``loads``, excluding any superseded by a compaction among them."""
        manifests = (
            f"{load.folder}/{MERGED_FILE}" for load in loads if load.kind == COMPACT
        )
        superseded = {
            folder
            for name in manifests
            for folder in json.loads(self._folder.read_text(name))
        }
        folders = {load.folder for load in loads}
        if self.partition_by and (superseded or by_partition):
            paths = self._folder.find(f"{LOAD_NO}=*/{self.partition_by[0]}=*")
            path_parts = (path.split("/")[-2:] for path in paths)
            folders = {
                f"{load}/{partition}"
                for load, partition in path_parts
                if load in folders
            }
        return sorted(folders - superseded)

    def _load(self, df: DataFrame, kind: str, load_id: str | None) -> DataFrame:
        load = self._find(load_id) if load_id else None
        if load is None:
            load = Load(self._claim_number(), kind, load_id or "")
            self._write(df, load, df.schema)
        return self._rows_of(load)

    def _write(self, df: DataFrame, load: Load, schema: StructType) -> None:
        with scoped_settings(df.sparkSession, WRITE_SETTINGS):
            self._write_files(df, load)
        metadata = {**schema.jsonValue(), **self._description()}
        self._folder.write_text(f"{load.folder}/{SCHEMA_FILE}", json.dumps(metadata))
        self._folder.write_text(load.marker)

    def _description(self) -> dict:
        return {}

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _find(self, load_id: str) -> Load | None:
        return next((load for load in self._loads() if load.load_id == load_id), None)

    def _claim_number(self) -> int:
        """Reserve a load number not used by any other load, committed or not.

        A writer creates its claim file and then checks for others. If two writers collide, at least
        one sees the other and retries with a higher number, so no atomic file system operations
        are required.
        """
        load_no = (
            max(map(_parse_load_number, self._folder.find(f"{LOAD_NO}=*")), default=0)
            + 1
        )
        while True:
            self._folder.write_text(f"{LOAD_NO}={load_no}/_claim.{uuid.uuid4().hex}")
            if len(self._folder.find(f"{LOAD_NO}={load_no}/_claim.*")) <= 1:
                return load_no
            load_no += random.randint(1, 8)

    def _path_of(self, load: Load) -> str:
        return f"{self.path}/{load.folder}"

    def _schema(self, loads: Sequence[Load]) -> StructType:
        schema_json = self._folder.read_text(f"{loads[-1].folder}/{SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def _rows_of(self, load: Load) -> DataFrame:
        return self._scan([load], [load.folder]).drop(LOAD_NO)

    def _scan(self, loads: Sequence[Load], folders: Sequence[str]) -> DataFrame:
        """Read ``folders`` using the latest load's schema, including each row's ``load_no``."""
        schema = self._schema(loads).add(LOAD_NO, "long")
        columns = list(schema.names)
        reader = self.spark.read.schema(schema.add(FIRST_LOAD_NO, "long"))
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self._read_files(reader.option("basePath", self.path), paths)
        if any(load.kind == COMPACT for load in loads):
            df = df.withColumn(LOAD_NO, coalesce(FIRST_LOAD_NO, LOAD_NO))
            df = df.filter(col(LOAD_NO) >= loads[0].number)
        return df.select(*columns)

    def _write_files(self, df: DataFrame, load: Load) -> None:
        df.write.options(**self.options).parquet(
            self._path_of(load), "append", self.partition_by
        )

    def _read_files(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where a new row replaces the existing one.

    An upsert writes only the incoming rows; they are merged with older rows at read time.
    If ``version`` columns are given, the highest version takes precedence over the latest load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        version: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, partition_by, options)
        self.key = list(key)
        self.version = list(version)

    @staticmethod
    def open(spark: SparkSession, path: str) -> KeyedTable:
        """Open the keyed table at ``path`` using the metadata of its latest load."""
        latest_load = Table(spark, path)._live_loads()[-1]
        metadata = json.loads(
            HadoopDirectory(spark, path).read_text(
                f"{latest_load.folder}/{SCHEMA_FILE}"
            )
        )
        if "keyed" not in metadata:
            raise ValueError(f"{path} is not a keyed table")
        table_cls = GroupedTable if metadata["is_grouped"] else KeyedTable
        return table_cls(spark, path, **metadata["keyed"])

    def upsert(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Upsert rows, which must have unique keys, and return them as stored."""
        return self.append(df, load_id)

    def seeded(self, df: DataFrame) -> KeyedTable:
        """Return this table, initializing it from ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)
        return self

    def writes(self) -> DataFrame:
        """Read the stored rows without merging, including superseded versions."""
        return super().read()

    def read(
        self, where: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only those whose key matches ``where`` and is in ``keys``.

        Both filters are applied before the merge, so a lookup avoids merging the whole table.
        """
        loads = self._live_loads()
        folders = self._folders_of(loads)
        df = self._scan(loads, folders)
        columns = df.drop(LOAD_NO).columns
        if where is not None:
            df = df.filter(where)
        if keys is not None:
            df = df.join(keys.select(*self.key).distinct(), self.key, "left_semi")
        return (self._merge(df) if _find_overlapping_folders(folders) else df).select(
            *columns
        )

    def _description(self) -> dict:
        table_config = {
            name: vars(self)[name]
            for name in ("key", "partition_by", "version", "options")
        }
        return {"keyed": table_config, "is_grouped": isinstance(self, GroupedTable)}

    def _merge(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.key, *self.version, LOAD_NO)


class GroupedTable(KeyedTable):
    """A table with multiple rows per key, where an upsert replaces all rows for each incoming key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_loads = df.groupBy(*self.key).agg(F.max(LOAD_NO).alias(LOAD_NO))
        return df.join(latest_loads, [*self.key, LOAD_NO], "left_semi")


class WorkList(Table):
    """A table stored as headerless TSV, for tools that dispatch one task per line."""

    TSV = {
        "sep": "\t",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }

    def _write_files(self, df: DataFrame, load: Load) -> None:
        writer = df.write.options(escapeQuotes=False, emptyValue="", **self.TSV)
        writer.csv(self._path_of(load), "append")

    def _read_files(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.options(multiLine=True, **self.TSV).csv(paths)
