"""Spark session setup, and helpers that truncate lineage while tolerating executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Applied to every write, including in externally created sessions.
WRITE_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

RECOMMENDED_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Time series compress so well that file size alone would let oversized tables be broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Loading ICU case mappings takes seconds per executor; the JVM's mappings are sufficient here.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat their stages, so cache generated code and share it across sessions.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Parquet options for rows that contain entire messages or files. A reader loads thousands of rows
# from a row group at once, so row groups must be small to limit memory use.
LARGE_ROW_WRITE_OPTIONS = {"parquet.block.row.count.limit": "128"}

# For scans whose tasks sort their input, including shuffles to many partitions. A reading takes a
# few bytes on disk but hundreds in memory, so a split of the default size would spill to disk.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("meterloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine that names none gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="meterloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/meterloom/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer its actual size.
    This matters before a join, because the size estimate for exploded rows is far too low.
    """
    path = new_scratch_path(df.sparkSession, name)
    with scoped_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.options(**options or {}).parquet(path)
    _scratch_tables.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` wrote inside the block.

    DataFrames created in the block may depend on those tables, so consume them before it exits.
    """
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
