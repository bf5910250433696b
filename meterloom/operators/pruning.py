"""Literals and predicates derived from a small table, used to skip files in a large table scan."""

from __future__ import annotations

import operator
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from meterloom.functions.times import (
    SECONDS_PER_DAY,
    time_bucket_index,
    time_bucket_start,
)

# Periods are widened to slots of SLOT_SECONDS, then merged into at most MAX_FILTER_RANGES ranges.
SLOT_SECONDS = 16 * SECONDS_PER_DAY
MAX_FILTER_RANGES = 16


def min_timestamp(df: DataFrame, timestamp: Column) -> Column:
    """Return the minimum of ``timestamp`` as a literal, or null if there are no values."""
    micros = df.agg(unix_micros(F.min(timestamp))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


def build_time_range_filter(
    timestamp: Column, periods: DataFrame, start: Column, end: Column
) -> Column:
    """Build a predicate that matches every ``timestamp`` in a period, and few far outside them.

    The number of slots collected to the driver is bounded by the date range. Only the widest gaps
    are excluded, keeping the predicate short enough to evaluate against every file's statistics.
    """
    covered = periods.select(
        explode(
            sequence(
                time_bucket_index(start, SLOT_SECONDS),
                time_bucket_index(end, SLOT_SECONDS),
            )
        )
    )
    slots = sorted(row[0] for row in covered.distinct().collect())
    if not slots:
        return lit(False)
    gaps = (
        (prev_slot + 1, slot)
        for prev_slot, slot in pairwise(slots)
        if slot > prev_slot + 1
    )
    widest_gaps = sorted(
        nlargest(MAX_FILTER_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [slots[0], *(bound for gap in widest_gaps for bound in gap), slots[-1] + 1]
    bound_times = [time_bucket_start(lit(bound), SLOT_SECONDS) for bound in bounds]
    ranges = zip(bound_times[::2], bound_times[1::2], strict=True)
    return reduce(
        operator.or_,
        ((timestamp >= lower) & (timestamp < upper) for lower, upper in ranges),
    )


def build_period_filter(df: DataFrame, period_col: str) -> Column:
    """Build an ``IN`` predicate for the ``period_col`` values (days, months or versions) in ``df``.

    The number of values collected to the driver is bounded by the date range.
    """
    return col(period_col).isin(
        [row[0] for row in df.select(period_col).distinct().collect()]
    )
