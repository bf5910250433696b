"""Deduplication operators.

These use aggregations rather than windows, so each task partially aggregates its rows of a hot key
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    struct,
)


def keep_latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which must not have ties."""
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def keep_latest_with_distinct_values(
    df: DataFrame, keys: Sequence[str], order_by: str, column: str
) -> DataFrame:
    """Return the latest row per key, with ``column`` replaced by the key's distinct values.

    Values, including null, are listed in order of first appearance. They are deduplicated before
    being collected, so the array grows with the number of distinct values, not the row count.
    """
    other_cols = [name for name in df.columns if name not in (*keys, column)]
    per_value = df.groupBy(*keys, column).agg(
        F.min(order_by).alias("_first"),
        max_by(struct(*other_cols), order_by).alias("_row"),
    )
    values = sort_array(collect_list(struct("_first", column)))[column]
    return (
        per_value.groupBy(*keys)
        .agg(max_by("_row", col("_row")[order_by]).alias("_row"), values.alias(column))
        .select(*keys, column, "_row.*")
        .select(*df.columns)
    )


def find_non_repeated_rows(
    sources: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Return rows that occur exactly once across all sources, naming the source in ``source_col``.

    Unlike a symmetric difference, this also drops rows that are duplicated within one source.
    """
    tagged_dfs = [df.withColumn(source_col, lit(name)) for name, df in sources.items()]
    combined = reduce(DataFrame.unionByName, tagged_dfs)
    return (
        combined.groupBy(*combined.drop(source_col).columns)
        .agg(count("*").alias("_n"), F.min(source_col).alias(source_col))
        .filter("_n = 1")
        .drop("_n")
    )
