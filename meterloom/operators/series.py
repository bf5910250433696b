"""Time series operators.

Operators that need a window first aggregate rows into time slots or id blocks, so the size of a
window partition depends on the time range rather than on the number of rows in a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    shiftright,
    unix_micros,
    when,
)

from meterloom.functions.times import time_bucket_index, time_bucket_start
from meterloom.operators.spreading import GroupSkewDetector

# Consecutive values of a key are compared in blocks of 2^20 ids.
CHANGE_BLOCK_SHIFT = 20


def fill_missing_slots(df: DataFrame, keys: Sequence[str], slot_col: str) -> DataFrame:
    """Fill the gaps between each key's first and last slot with null rows, one row per slot."""
    value_cols = [name for name in df.columns if name not in (*keys, slot_col)]
    next_slot = lead(slot_col).over(Window.partitionBy(*keys).orderBy(slot_col))
    spans = df.withColumn("_last", coalesce(next_slot - 1, col(slot_col)))
    filled = spans.select(
        *keys,
        *value_cols,
        posexplode(sequence(slot_col, "_last")).alias("_offset", slot_col),
    )
    is_original = col("_offset") == 0
    return filled.select(
        *keys, slot_col, *(when(is_original, col(c)).alias(c) for c in value_cols)
    )


def find_slot_gaps(df: DataFrame, keys: Sequence[str], slot_col: str) -> DataFrame:
    """Return the gaps between each key's filled slots as ``first_empty`` and ``next_filled``.

    Filled slots are packed into 64-bit bitmaps before the shuffle, which deduplicates them and
    shrinks a dense series by a factor of 64. A gap ends wherever a set bit follows an unset bit.
    """
    bitmaps = df.groupBy(*keys, shiftright(slot_col, 6).alias("word")).agg(
        expr(f"bit_or(shiftleft(1L, int({slot_col} & 63))) AS bits")
    )
    runs = bitmaps.selectExpr(
        *keys,
        "word",
        _bitmap_to_slots_sql("bits & ~shiftleft(bits, 1)") + " AS starts",
        _bitmap_to_slots_sql("bits & ~shiftrightunsigned(bits, 1)") + " AS ends",
    )
    prev_run_end = lag(element_at("ends", -1)).over(
        Window.partitionBy(*keys).orderBy("word")
    )
    return (
        runs.withColumn("ends", array_prepend("ends", prev_run_end))
        .select(*keys, inline(arrays_zip("ends", "starts")))
        .selectExpr(*keys, "ends + 1 AS first_empty", "starts AS next_filled")
        .filter("first_empty < next_filled")
    )


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, step: int | Column
) -> DataFrame:
    """Find gaps in series that should have a row every ``step`` seconds, and count missing rows."""
    slots = df.filter(isnotnull(time_col)).select(
        *keys, time_bucket_index(col(time_col), step).alias("slot")
    )
    return find_slot_gaps(slots, keys, "slot").select(
        *keys,
        time_bucket_start(col("first_empty"), step).alias("gap_start"),
        time_bucket_start(col("next_filled"), step).alias("gap_end"),
        (col("next_filled") - col("first_empty")).alias("n_missing"),
    )


def _bitmap_to_slots_sql(bitmap: str) -> str:
    """Return a SQL expression listing the slots set in a bitmap word, in ascending order."""
    return f"transform(filter(sequence(0, 63), i -> getbit({bitmap}, i) = 1), i -> word * 64 + i)"


def aggregate_event_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into ``(first_at, last_at, n_events)`` spans shorter than ``gap_seconds``."""
    return (
        events.groupBy(
            *keys, time_bucket_index(col(time_col), gap_seconds).alias("_slot")
        )
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            count("*").alias("n_events"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are less than ``gap_seconds`` apart.

    The output schema matches the input, so later spans can be merged in incrementally.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = (
        unix_micros("first_at") - unix_micros(prev_max_end) >= gap_seconds * 1_000_000
    )
    return (
        spans.withColumn("_is_apart", is_new_span)
        .withColumn("_span", count_if("_is_apart").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("_span")
    )


def collapse_unchanged_writes(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    value_col: str,
    skew_detector: GroupSkewDetector | None = None,
) -> DataFrame:
    """Replay each key's values in ``id_col`` order, counting only writes that change the value.

    Each row represents ``n_writes`` writes ending in its value: 1 for a new value, possibly more
    for a previous result. The output has the same columns, with the last write and the total write
    count per key. Merging is associative, so rows are merged within id blocks, then across blocks.

    This takes two shuffles. Given a ``skew_detector`` on a subset of the keys, only skewed groups
    are merged in blocks; the rest are shuffled once and stay co-located, which also compresses
    better.
    """
    first_exprs = {"_first_id": col(id_col), "_first_value": col(value_col)}
    if skew_detector:
        non_skewed = _merge_consecutive_segments(
            skew_detector.whole(df).withColumns(first_exprs), keys, id_col, value_col
        )
        skewed = collapse_unchanged_writes(
            skew_detector.crowded(df), keys, id_col, value_col
        )
        return non_skewed.select(*df.columns).unionByName(skewed)
    blocked = df.withColumns(first_exprs).withColumn(
        "_block", shiftright(id_col, CHANGE_BLOCK_SHIFT)
    )
    per_block = _merge_consecutive_segments(
        blocked, [*keys, "_block"], id_col, value_col
    )
    return _merge_consecutive_segments(per_block, keys, id_col, value_col).select(
        *df.columns
    )


def _merge_consecutive_segments(
    df: DataFrame, keys: Sequence[str], id_col: str, value_col: str
) -> DataFrame:
    """Merge each key's segments, skipping a segment's first write if it repeats the prior value.

    The rows are already sorted, so totals use a running window. A ``groupBy`` would have to buffer
    every key again.
    """
    window = Window.partitionBy(*keys).orderBy("_first_id")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_unchanged = lag("_first_id").over(window).isNotNull() & (
        lag(value_col).over(window).eqNullSafe(col("_first_value"))
    )
    return (
        df.withColumn("n_writes", col("n_writes") - is_unchanged.cast("int"))
        .select(
            *keys,
            F.min("_first_id").over(running_window).alias("_first_id"),
            min_by("_first_value", "_first_id")
            .over(running_window)
            .alias("_first_value"),
            max_by(value_col, "_first_id").over(running_window).alias(value_col),
            F.max(when(col("n_writes") > 0, col(id_col)))
            .over(running_window)
            .alias(id_col),
            F.sum("n_writes").over(running_window).alias("n_writes"),
            lead(lit(False), default=True).over(window).alias("_is_last"),
        )
        .filter("_is_last")
        .drop("_is_last")
    )
