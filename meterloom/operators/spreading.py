"""Partition sizing based on row counts.

Adaptive query execution sizes partitions by compressed bytes. Time series and logs compress so well
that one task can receive millions of rows, all of which a sort or aggregation must then buffer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when, xxhash64

# Approximate maximum number of narrow rows per task.
TASK_ROWS = 400_000

# Fewer rows than this do not justify the overhead of a task, even if a core is idle.
MIN_ROWS_PER_TASK = 10_000

# Range partitions have sampled boundaries and are uneven, so they target this share of TASK_ROWS.
RANGE_SHARE = 0.75

# A group is considered skewed if its row count exceeds this share of TASK_ROWS.
SKEW_THRESHOLD_RATIO = 0.25

# Number of hash buckets used to track skewed groups, which bounds what the driver collects.
GROUP_BUCKETS = 4096


def estimate_task_count(df: DataFrame, rows_per_task: int | None = None) -> int:
    """Estimate the tasks needed for ``df``. Runs a count, so ``df`` should be a simple scan."""
    return _task_count_for_rows(df.sparkSession, df.count(), rows_per_task)


def _task_count_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int | None = None
) -> int:
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return max(ceil(n_rows / (rows_per_task or TASK_ROWS)), min_parallelism, 1)


def repartition_by_keys(
    df: DataFrame,
    keys: Sequence[str | Column],
    n_tasks: int | None = None,
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Repartition by high-cardinality keys, deriving the default partition count from the rows.

    Grouping by these keys, or a superset, then needs no extra shuffle. When nearly every row is its
    own group, partial aggregation before the shuffle saves nothing and buffers a whole file split.

    With ``in_ranges``, rows are range-partitioned, so sorting within partitions gives a global
    order. Sampling the range boundaries costs an extra scan.
    """
    if in_ranges:
        return df.repartitionByRange(
            n_tasks or estimate_task_count(df, int(RANGE_SHARE * TASK_ROWS)), *keys
        )
    return df.repartition(n_tasks or estimate_task_count(df), *keys)


@dataclass(frozen=True)
class GroupSkewDetector:
    """Separates groups that fit in a single task from skewed groups that must be split."""

    keys: Sequence[str]
    n_tasks: int
    is_crowded: Column

    @classmethod
    def counted(
        cls, df: DataFrame, keys: Sequence[str], weight: Column | int = 1
    ) -> GroupSkewDetector:
        """Build a detector from the group sizes in ``df``, counting each row as ``weight`` rows."""
        group_sizes = df.groupBy(*keys).agg(F.sum(lit(weight)).alias("_size"))
        bucket = pmod(xxhash64(*keys), lit(GROUP_BUCKETS))
        fits_in_task = col("_size") <= SKEW_THRESHOLD_RATIO * TASK_ROWS
        n_rows, skewed_buckets = group_sizes.agg(
            F.sum(when(fits_in_task, col("_size"))),
            collect_set(when(~fits_in_task, bucket)),
        ).first()
        return cls(
            keys,
            _task_count_for_rows(df.sparkSession, n_rows or 0),
            bucket.isin(skewed_buckets),
        )

    def whole(self, df: DataFrame) -> DataFrame:
        """Return the non-skewed rows, repartitioned so that each group is in one partition."""
        return repartition_by_keys(df.filter(~self.is_crowded), self.keys, self.n_tasks)

    def crowded(self, df: DataFrame) -> DataFrame:
        """Return the rows of skewed groups, and of the few groups that share their hash buckets."""
        return df.filter(self.is_crowded)
