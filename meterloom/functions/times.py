"""Date and timestamp helpers.

Every expression uses an explicit time zone, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from meterloom.functions.text import is_full_match
from meterloom.settings import LOCAL_ZONE

SECONDS_PER_MINUTE = 60
SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def parse_day(text: str, separator: str = "-") -> date:
    """Parse a date parameter, accepting only a zero-padded year, month and day in that order."""
    pattern = separator.join(("%Y", "%m", "%d"))
    try:
        day = datetime.strptime(text, pattern).date()
    except (TypeError, ValueError):
        day = None
    if day is None or day.isoformat().replace("-", separator) != text:
        raise ValueError(
            f"{text!r} is not a date in the form yyyy{separator}MM{separator}dd"
        )
    return day


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def time_bucket_index(timestamp: Column, bucket_seconds: int | Column) -> Column:
    """Return the index of the fixed-width time bucket for a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(bucket_index: Column, bucket_seconds: int | Column) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return timestamp_seconds(bucket_index.cast("bigint") * bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return time_bucket_start(unix_date(day), SECONDS_PER_DAY)


def local_date(timestamp: Column) -> Column:
    """Return the date of a timestamp in the local time zone."""
    return utc_date(from_utc_timestamp(timestamp, LOCAL_ZONE))


def local_hour(timestamp: Column) -> Column:
    """Return the hour (0-23) of a timestamp in the local time zone."""
    return pmod(
        time_bucket_index(from_utc_timestamp(timestamp, LOCAL_ZONE), SECONDS_PER_HOUR),
        lit(24),
    ).cast("int")


def local_hours_between(start_date: Column, end_date: Column) -> Column:
    """Return the hours between local midnight on two dates, accounting for DST transitions."""
    start, end = (
        unix_seconds(to_utc_timestamp(utc_midnight(day), LOCAL_ZONE))
        for day in (start_date, end_date)
    )
    return floor((end - start) / SECONDS_PER_HOUR)


def whole_months_between(start_date: Column, end_date: Column) -> Column:
    """Return how many months can be added to ``start_date`` without exceeding ``end_date``."""
    months = (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
    return months - (add_months(start_date, months) > end_date).cast("int")


def replace_utc_date(timestamp: Column, day: Column) -> Column:
    """Replace the UTC date of a timestamp, preserving its UTC time of day."""
    time_of_day = pmod(unix_micros(timestamp), lit(SECONDS_PER_DAY * 1_000_000))
    return timestamp_micros(unix_micros(utc_midnight(day)) + time_of_day)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds if nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp; null if invalid."""
    pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]"
    return when(
        is_full_match(text, pattern), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; null if invalid."""
    return when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_slash_date(text: Column) -> Column:
    """Parse a date such as ``2021/01/05`` or ``2021/1/5``; null if invalid."""
    pattern = "(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
    return when(
        is_full_match(text, pattern), translate(text, "/", "-").try_cast("date")
    )


def parse_epoch(text: Column) -> Column:
    """Parse Unix epoch seconds, optionally fractional, as a microsecond-precision timestamp."""
    seconds = when(
        is_full_match(text, r"[0-9]+(?:\.[0-9]+)?"), text.try_cast("decimal(18,6)")
    )
    return timestamp_micros((seconds * 1_000_000).cast("bigint"))
