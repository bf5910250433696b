"""Test column expressions against expected values computed by hand or in plain Python."""

from __future__ import annotations

import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, date_add

from meterloom.functions import numbers, records, text, times
from tests.support import at, make_dataframe, collect_rows

TEXT_CASES = {
    text.camel_case: {
        "multi-state-input": "multiStateInput",
        "ANALOG VALUE": "analogValue",
        "binaryInput": "binaryinput",
        "a1b": "a1B",
        "o'neil": "oNeil",
        "3-état": "3État",
        "--": "",
    },
    text.drop_last_char: {"a;": "a", "é😀": "é", "": ""},
    text.namespace_of: {
        "https://a.example#x#y": "https://a.example#",
        "urn:a": "urn:a#",
    },
    text.ascii_upper: {"zß1é": "Zß1é"},
    numbers.plain_number: {
        " 7.5 ": 7.5,
        "-3": -3.0,
        "1e3": None,
        "1,5": None,
        "4\n": None,
    },
    numbers.sensor_number: {
        "+7": 7.0,
        "1e2": 100.0,
        ".5": 0.5,
        "1e999": None,
        "1d": None,
        "nan": None,
    },
    numbers.unsigned_integer: {"007": 7, "-1": None, " 1": None, "9" * 20: None},
    numbers.coordinate_text: {
        "41.5": "41.500",
        "-2.0005": "-2.001",
        "-0.0004": "0.000",
        "1,5": None,
    },
    numbers.mask_bits: {
        "255.255.240.0": 20,
        "0.0.0.0": 0,
        "256.0.0.0": None,
        "255.0.0": None,
    },
    times.parse_slash_date: {
        "2021/1/5": date(2021, 1, 5),
        "2021/02/29": None,
        "2021/01/05 ": None,
    },
    times.parse_utc_timestamp: {
        "2020-02-29 23:59:59": at("2020-02-29 23:59:59"),
        "2020-02-29": None,
    },
    times.parse_epoch: {
        "1.0000006": at("1970-01-01 00:00:01.000001"),
        "1e9": None,
        "9" * 30: None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, function):
    expected = TEXT_CASES[function] | {None: None}
    df = make_dataframe(spark, "text string", [(value,) for value in expected])
    assert dict(collect_rows(df.select("text", function(col("text"))))) == expected


def test_splits_controller_value_into_number_and_unit(spark):
    df = make_dataframe(
        spark, "text string", [("47,78 °C",), (" -3",), ("30,",), ("On",)]
    )
    split_df = df.select(*numbers.split_number_and_unit(col("text")))
    assert collect_rows(split_df) == [
        (None, None),
        (-3.0, None),
        (30.0, ","),
        (47.78, "°C"),
    ]


def test_percentage_rounds_half_to_even(spark):
    pairs = [
        (part, whole) for whole in (3, 32, 800, 4000) for part in range(min(whole, 200))
    ]
    counts_df = make_dataframe(spark, "part long, whole long", [*pairs, (0, 0)])
    rates_df = counts_df.withColumn(
        "rate", numbers.percentage(col("part"), col("whole"))
    )
    for part, whole, rate in collect_rows(rates_df):
        assert rate == (float(round(Fraction(100 * part, whole), 2)) if whole else None)


def test_format_six_decimals_matches_printf(spark):
    rng = random.Random(1)
    epochs = [rng.uniform(1.6e9, 1.7e9) for _ in range(5000)] + [
        0.0,
        -0.5,
        1649289600.0078125,
        1e15,
    ]
    df = make_dataframe(spark, "s double", [(epoch,) for epoch in epochs])
    for epoch, formatted in collect_rows(
        df.select("s", numbers.format_six_decimals(col("s")))
    ):
        assert formatted == f"{epoch:.6f}"


def test_row_key_keeps_separator_for_null_part(spark):
    df = make_dataframe(spark, "a string, b string, c long", [("a", None, 3)])
    assert collect_rows(df.select(records.row_key(*map(col, "abc")))) == [("a~~3",)]


def test_local_hours_between_handles_dst_transitions(spark):
    df = make_dataframe(
        spark,
        "day date",
        [(date(2021, 10, 31),), (date(2022, 3, 26),), (date(2022, 3, 27),)],
    )
    hours = times.local_hours_between(col("day"), date_add("day", 1))
    assert [n_hours for _, n_hours in collect_rows(df.select("day", hours))] == [
        25,
        24,
        23,
    ]


@pytest.mark.parametrize(
    "given", ["2022-4-1", "2022/04/01", "2022-02-30", "20220401", "", None]
)
def test_parse_day_rejects_invalid_dates(given):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        times.parse_day(given)
