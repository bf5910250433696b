"""Range and skew joins, for cases where a plain equi-join would be slow or run in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
)

from meterloom.functions.numbers import ceil_div
from meterloom.operators.spreading import repartition_by_keys
from meterloom.session import materialize, get_shuffle_partitions

# Range joins match days to periods using bins of 2^5 days.
BIN_SHIFT = 5
DAY_BIN = "_day_bin"

# Approximate number of rows per key and salt value on each side of a salted join.
SLICE_ROWS = 1000


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it to a side that may be skewed.

    If a side is already partitioned by the join key, adaptive query execution (AQE) cannot see its
    size or split a hot key. The extra exchange gives AQE runtime statistics, so it can broadcast
    this side if it is small, or otherwise split the other side's skewed partitions.
    """
    return df.hint("rebalance")


def attach_days(
    periods: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    day: str,
) -> DataFrame:
    """Left join each period to the rows with the same key and a ``day`` in its inclusive bounds.

    An unmatched period appears one or more times with nulls in the columns of ``days``, so the
    result should be aggregated per period.
    """
    right, condition = _prepare_range_join(
        _with_day_bin(days, day), keys, bounds, col(day)
    )
    joined = _explode_period_bins(periods, bounds).join(right, condition, "left")
    return joined.drop("_bin", DAY_BIN, *(f"_{key}" for key in keys))


def clip_periods_to_days(
    periods: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    day: str,
) -> DataFrame:
    """Clip each period to its key's min and max ``day``; bounds are null if there is no overlap.

    A clipped period matches the same days, but :func:`attach_days` no longer explodes one that ends
    in the year 9999 into roughly 100,000 empty bins.
    """
    day_ranges = days.groupBy(*keys).agg(
        F.min(day).alias("_first"), F.max(day).alias("_last")
    )
    start_col, end_col = bounds
    overlaps = (col(start_col) <= col("_last")) & (col(end_col) >= col("_first"))
    clipped_bounds = {
        start_col: when(overlaps, greatest(start_col, "_first")),
        end_col: when(overlaps, least(end_col, "_last")),
    }
    joined = periods.join(prepare_for_skew_join(day_ranges), list(keys), "left")
    return joined.withColumns(clipped_bounds).select(*periods.columns)


def range_semi_join(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    day: str,
) -> DataFrame:
    """Keep rows whose ``day`` is in any period of their key; overlaps do not duplicate rows."""
    binned = _explode_period_bins(periods.select(*keys, *bounds), bounds)
    right, condition = _prepare_range_join(binned, keys, bounds, col(day))
    # Force a sort-merge join: Spark's size estimate ignores the exploded bins, so it could
    # broadcast too many rows.
    return (
        _with_day_bin(df, day)
        .join(right.hint("merge"), condition, "left_semi")
        .drop(DAY_BIN)
    )


def repartition_by_day_bin(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Add ``DAY_BIN`` and repartition into bounded partitions for :func:`range_semi_join`.

    That join then shuffles only the periods, even after grouping by ``keys``, the bin and
    additional columns.
    """
    return repartition_by_keys(_with_day_bin(df, day), [*keys, DAY_BIN])


def _with_day_bin(df: DataFrame, day: str) -> DataFrame:
    return (
        df if DAY_BIN in df.columns else df.withColumn(DAY_BIN, _day_to_bin(col(day)))
    )


def _day_to_bin(day: Column) -> Column:
    return shiftright(unix_date(day), BIN_SHIFT)


def _explode_period_bins(periods: DataFrame, bounds: tuple[str, str]) -> DataFrame:
    """Emit one row per period and overlapping bin, so days are compared only to nearby periods."""
    start, end = map(col, bounds)
    bins = when(start <= end, sequence(_day_to_bin(start), _day_to_bin(end)))
    return periods.withColumn("_bin", explode_outer(bins))


def _prepare_range_join(
    right: DataFrame, keys: Sequence[str], bounds: tuple[str, str], day: Column
) -> tuple[DataFrame, list[Column]]:
    """Return the right side, with its keys renamed to avoid ambiguity, and the join conditions."""
    same_key = [col(key) == col(f"_{key}") for key in keys]
    in_period = [col("_bin") == col(DAY_BIN), day.between(*map(col, bounds))]
    return (
        right.withColumnsRenamed({key: f"_{key}" for key in keys}),
        same_key + in_period,
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted, null-safe, many-to-many inner join on two DataFrames of distinct rows.

    AQE detects skew from the size of a join's input, but here it is the output that is large. Each
    side's rows for a hot key are therefore salted and replicated for every salt value of the other
    side, and the salt pairs are distributed across tasks. Other keys have a single salt pair.
    """
    join_key = struct(*keys)
    left = left.withColumn("_key", join_key)
    right = right.withColumn("_key", join_key).drop(*keys)
    left_keys = left.selectExpr("_key", "1 AS _left", "0 AS _right")
    salt_counts = (
        left_keys.union(right.selectExpr("_key", "0", "1"))
        .groupBy("_key")
        .agg(
            *(
                ceil_div(F.sum(side), SLICE_ROWS).alias(side)
                for side in ("_left", "_right")
            )
        )
    )
    hot_keys = materialize(
        salt_counts.filter("_left > 1 OR _right > 1"), "frequent-keys"
    )
    salted_keys = ["_key", "_left", "_right"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.join(hot_keys, "_key", "left")
            .fillna(1, [salt_col, other_salt_col])
            .filter(col(other_salt_col) > 0)
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)
        )

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), salted_keys)
        .drop(*salted_keys)
    )
