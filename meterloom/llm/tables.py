"""Corpus table schemas, and helpers for reading, deduplicating and staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from meterloom.session import materialize, scoped_settings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A step's shuffle files are safe to delete once its output has been written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stage_dataframe(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with scoped_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, name)


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns`` with one row per id, for operators that need a unique key.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    greatest values is kept. Only the duplicate rows, if any, are shuffled.
    """
    keyed_df = df.select(col(key).cast("bigint"), *columns).filter(col(key).isNotNull())
    duplicate_ids = stage_dataframe(
        keyed_df.groupBy(key).count().filter("count > 1").select(key), "shared_ids"
    )
    if duplicate_ids.isEmpty():
        return keyed_df
    deduped_df = (
        keyed_df.join(duplicate_ids, key, "semi")
        .groupBy(key)
        .agg(F.max(struct(*columns)).alias("r"))
    )
    return keyed_df.join(duplicate_ids, key, "anti").unionByName(
        deduped_df.select(key, "r.*")
    )
