"""Strict parsing and exact formatting of numbers.

A plain cast is too lenient for manually entered data: it accepts ``1d``, ``nan`` and ``inf``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    call_function,
    coalesce,
    expr,
    format_string,
    isnan,
    length,
    lit,
    nullif,
    pmod,
    regexp_substr,
    rint,
    split,
    substr,
    translate,
    trim,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from meterloom.functions.text import is_full_match, null_if_empty

PLAIN_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
SENSOR_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
LEADING_COMMA_DECIMAL_PATTERN = r"\A-?[0-9]++(?:,[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null so that it does not propagate through aggregations."""
    return when(~isnan(number), number)


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def ceil_div(value: Column, divisor: int) -> Column:
    """Perform integer ceiling division."""
    return floor_div(value + (divisor - 1), divisor)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part / total`` in percent, rounded half-even to two decimals; null if total is 0."""
    unrounded = try_divide(
        (part * 100).cast("decimal(19,0)"), total.cast("decimal(19,0)")
    )
    return bround(unrounded, 2).cast("double")


def unsigned_integer(text: Column) -> Column:
    """Parse a digits-only string as a bigint."""
    return when(is_full_match(text, "[0-9]+"), text.try_cast("bigint"))


def plain_number(text: Column) -> Column:
    """Parse a spreadsheet number: digits with an optional minus sign, fraction and padding."""
    return when(
        is_full_match(trim(text), PLAIN_NUMBER_PATTERN), text.try_cast("double")
    )


def sensor_number(text: Column) -> Column:
    """Parse a finite sensor reading, which may also have a plus sign or an exponent."""
    number = when(
        is_full_match(trim(text), SENSOR_NUMBER_PATTERN), text.try_cast("double")
    )
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def split_number_and_unit(text: Column) -> tuple[Column, Column]:
    """Split ``47,78 °C`` into 47.78 and ``°C``; both are null if there is no leading number."""
    trimmed = trim(text)
    number_text = regexp_substr(trimmed, lit(LEADING_COMMA_DECIMAL_PATTERN))
    unit = trim(substr(trimmed, length(number_text) + 1))
    return translate(number_text, ",", ".").try_cast("double"), null_if_empty(unit)


def coordinate_text(text: Column) -> Column:
    """Format a coordinate to exactly three decimals, using decimal half-away-from-zero rounding."""
    return when(
        is_full_match(text, PLAIN_NUMBER_PATTERN),
        text.try_cast("decimal(38,3)").cast("string"),
    )


def seconds_to_micros(seconds: Column) -> Column:
    """Convert fractional seconds to integer microseconds; null on 64-bit overflow.

    The fractional part is scaled separately because multiplying a full epoch timestamp by a
    million exceeds double precision.
    """
    whole_seconds = seconds.try_cast("bigint")
    fraction_micros = rint((seconds - whole_seconds) * 1e6).try_cast("bigint")
    return try_add(try_multiply(whole_seconds, lit(1_000_000)), fraction_micros)


def format_six_decimals(seconds: Column) -> Column:
    """Format a number as fixed-point with six decimals, so epoch times sort lexicographically."""
    decimal_seconds = seconds_to_micros(seconds).cast("decimal(19,0)") * expr(
        "0.000001BD"
    )
    fallback = when(seconds.isNotNull(), format_string("%.6f", seconds))
    return coalesce(decimal_seconds.cast("string"), fallback)


def mask_bits(mask: Column) -> Column:
    """The one-bits of a dotted network mask: ``255.255.240.0`` gives 20."""
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    bit_count = aggregate(
        split(mask, r"\."),
        lit(0),
        lambda acc, octet: acc + F.bit_count(octet.try_cast("int")),
    )
    return when(
        is_full_match(mask, rf"{octet_pattern}(?:\.{octet_pattern}){{3}}"), bit_count
    )
