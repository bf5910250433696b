"""Helpers for splitting a date range into consecutive periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    date_add,
    datediff,
    element_at,
    floor,
    lit,
    sequence,
    transform,
    when,
)

MIN_DAYS_PER_MONTH = 28


def period_end(start: Column, months: Column, days: Column) -> Column:
    """Return the last day of a period. Adding months clamps to the end of a shorter month."""
    return date_add(add_months(start, months), days)


def period_starts(
    first_start: Column, stop: Column, months: Column, days: Column
) -> Column:
    """Return the start dates of all periods that begin before ``stop``, or null if there are none.

    Each period starts the day after the previous one ends. With months, that date depends on all
    earlier month-end clamping, so the starts are built iteratively with ``aggregate``. With days
    alone they are a fixed-step sequence.
    """
    n_days = datediff(stop, first_start)
    day_based_starts = transform(
        sequence(lit(0), n_days - 1, days + 1), lambda n: date_add(first_start, n)
    )

    def append_next_start(starts: Column, _: Column) -> Column:
        next_start = date_add(period_end(element_at(starts, -1), months, days), 1)
        return array_append(starts, next_start)

    iterations = sequence(
        lit(0), floor(n_days / (months * MIN_DAYS_PER_MONTH + days + 1))
    )
    month_based_starts = F.filter(
        aggregate(iterations, array(first_start), append_next_start),
        lambda start: start < stop,
    )
    return when(
        n_days > 0, when(months == 0, day_based_starts).otherwise(month_based_starts)
    )
