"""Date range and building filters for operations reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sequence

from meterloom.functions.times import parse_day, start_of_day

ALL_BUILDINGS = ("all",)


@dataclass(frozen=True)
class Period:
    """A range of whole UTC days from ``first`` (inclusive) to ``stop`` (exclusive)."""

    first: date
    stop: date

    def __post_init__(self) -> None:
        if self.stop <= self.first:
            raise ValueError(f"the period that starts on {self.first} holds no day")

    @classmethod
    def through(cls, first: str, last: str) -> Period:
        """Create a period from two ``yyyy/MM/dd`` dates, both inclusive."""
        return cls(parse_day(first, "/"), parse_day(last, "/") + timedelta(days=1))

    @classmethod
    def until(cls, first: str, stop: str) -> Period:
        """Create a period from two ``yyyy/MM/dd`` dates, with ``stop`` exclusive."""
        return cls(parse_day(first, "/"), parse_day(stop, "/"))

    def holds(self, timestamp: Column) -> Column:
        """Return whether a timestamp falls within the period."""
        return (timestamp >= start_of_day(self.first)) & (
            timestamp < start_of_day(self.stop)
        )

    def holds_epoch(self, epoch_s: Column) -> Column:
        """Return whether a Unix timestamp in seconds falls within the period."""
        start_s = start_of_day(self.first).timestamp()
        stop_s = start_of_day(self.stop).timestamp()
        return (epoch_s >= start_s) & (epoch_s < stop_s)

    def days(self) -> Column:
        """Return the period's dates as an array column."""
        return sequence(lit(self.first), lit(self.stop - timedelta(days=1)))


def filter_by_buildings(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter rows to the named buildings, or keep all rows if the only name is ``all``."""
    names = (names,) if isinstance(names, str) else tuple(names)
    return (
        df if names == ALL_BUILDINGS else df.filter(col("building_name").isin(*names))
    )
