"""Helpers for cleaning string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def drop_last_char(text: Column) -> Column:
    """Remove the last character; an empty string is returned unchanged."""
    return left(text, length(text) - 1)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that the length of a code never changes."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def camel_case(text: Column) -> Column:
    """Join the runs of letters and digits: ``multi-state-input`` gives ``multiStateInput``."""
    one, two = lit(1), lit(2)

    def format_token(token: Column, index: Column) -> Column:
        first_char = upper(left(token, one))
        first_char = when(index == 0, lower(first_char)).otherwise(first_char)
        return concat(first_char, lower(substr(token, two)))

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\p{Nd}+"), 0)
    return array_join(transform(tokens, format_token), "")


def file_name(path: Column) -> Column:
    """Return the last component of a slash-separated path."""
    return substring_index(path, "/", -1)


def namespace_of(uri: Column) -> Column:
    """Return the URI up to and including its first ``#``, appending one if it is missing."""
    return concat(substring_index(uri, "#", 1), lit("#"))
