"""Exact row positions and cumulative sums for groups of any size.

A window partitioned by group sends the whole group to one task. These operators instead split each
group into ordered blocks. Block totals are prefix-summed separately, and each block's offset is
prepended to it as an extra row, so no window partition is larger than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from meterloom.session import checkpoint

Order = Sequence[str | Column]

# Distinct integers are bucketed by their high bits. Whatever their distribution, a block has at
# most 2^14 rows, a section has at most 2^25 blocks, and there are at most 2^25 sections.
BLOCK_SHIFT = 14
SECTION_SHIFT = 39

# Up to this limit, Spark applies a ranking window's group limit in each task before the shuffle.
GROUP_LIMIT_THRESHOLD = 1000


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    size: str | None = None,
    clock: Column | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add each row's zero-based position in its group and, if ``size`` is set, the group size.

    ``clock`` is an integer expression that is non-decreasing in the sort order and has few ties
    within a group. Deriving blocks from it avoids both sampling and a checkpoint. If ``order_by``
    is a single integer column, it is assumed to be an id and is used as ``clock``.

    If ``n_tasks`` is set, blocks are shuffled into that many partitions, regardless of their
    compressed size.
    """
    id_col = (
        order_by[0] if len(order_by) == 1 and isinstance(order_by[0], str) else None
    )
    if id_col and isinstance(df.schema[id_col].dataType, IntegralType):
        clock = col(id_col)
    if clock is not None:
        clock_value = clock.cast("bigint")
        level_exprs = {
            "_section": shiftright(clock_value, SECTION_SHIFT),
            "_block": shiftright(clock_value, BLOCK_SHIFT),
        }
        blocked = df.withColumns(level_exprs)
        levels = list(level_exprs)
    else:
        blocked = _assign_range_blocks(df, keys, order_by)
        levels = ["_block"]
    prefix_sums = _compute_prefix_sums(
        blocked.withColumn("_weight", lit(1)), keys, levels, order_by, n_tasks
    )
    size_cols = [col("_total").alias(size)] if size else []
    return prefix_sums.select(*df.columns, col("_before").alias(output_col), *size_cols)


def with_exclusive_cumsum(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, excluding the current row."""
    blocked = _assign_range_blocks(df, keys, order_by).withColumn("_weight", weight)
    prefix_sums = _compute_prefix_sums(blocked, keys, ["_block"], order_by)
    return prefix_sums.select(*df.columns, col("_before").alias(output_col))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    if limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    if limit <= GROUP_LIMIT_THRESHOLD:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
    top_rows = with_position(df, keys, order_by, rank_col).filter(col(rank_col) < limit)
    return top_rows.withColumn(rank_col, (col(rank_col) + 1).cast("int"))


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows evenly and add each row's partition id as ``_block``.

    The source partition id breaks ties, so duplicate rows can also be split across blocks. Range
    boundaries are sampled; the checkpoint ensures all downstream reads see the same ones.
    """
    partitioned = df.withColumn("_block", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_block"
    )
    return checkpoint(partitioned.withColumn("_block", spark_partition_id()))


def _compute_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    order_by: Order,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum (``_before``) and group total (``_total``) of ``_weight``.

    ``levels`` lists the block id columns, from coarsest to finest.
    """
    weight = col("_weight")
    if not levels:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "_before": F.sum(weight).over(running_window) - weight,
                "_total": F.sum(weight).over(full_window),
            }
        )

    block_keys = [*keys, *levels]
    block_totals = df.groupBy(*block_keys).agg(F.sum(weight).alias("_weight"))
    block_offsets = _compute_prefix_sums(
        block_totals, keys, levels[:-1], levels[-1:]
    ).select(
        *block_keys, col("_before").alias("_weight"), col("_total").alias("_carried")
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(asc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_exprs = {
        "_before": F.sum(weight).over(running_window) - weight,
        "_total": F.max("_carried").over(running_window),
    }
    combined = df.unionByName(block_offsets, allowMissingColumns=True)
    if n_tasks:
        combined = combined.repartition(n_tasks, *block_keys)
    return combined.withColumns(sum_exprs).filter("_carried IS NULL").drop("_carried")
