"""Helpers for flat string records and their composite row keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    create_map,
    get,
    left,
    length,
    lit,
    split,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from meterloom.functions.numbers import nan_to_null
from meterloom.functions.times import format_utc_timestamp

KEY_SEPARATOR = "~"


def build_row_key(parts: Column) -> Column:
    """Join an array of strings into a row key, treating null parts as empty strings."""
    return array_join(parts, KEY_SEPARATOR, "")


def row_key(*parts: Column) -> Column:
    """Build a composite row key from the given columns."""
    return build_row_key(array(*(part.cast("string") for part in parts)))


def split_key_last(key: Column) -> tuple[Column, Column]:
    """Split a key at its last separator into (prefix, suffix); without one, prefix is null."""
    suffix = substring_index(key, KEY_SEPARATOR, -1)
    prefix = left(key, length(key) - length(suffix) - 1)
    return when(key.contains(KEY_SEPARATOR), prefix), suffix


def split_key_first(key: Column) -> tuple[Column, Column]:
    """Split a key at its first separator into (prefix, suffix); without one, suffix is null."""
    parts = split(key, KEY_SEPARATOR, 2)
    return get(parts, 0), get(parts, 1)


def build_map(entries: Mapping[str, object]) -> Column:
    """Build a map column with literal keys and column or literal values."""
    return create_map(*(lit(item) for entry in entries.items() for item in entry))


def build_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct column from a mapping of field names to columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that round-trips losslessly; NaN becomes null."""
    if isinstance(data_type, ArrayType | MapType | StructType):
        return to_json(value, {"timeZone": "UTC"})
    if isinstance(data_type, TimestampType):
        return format_utc_timestamp(value)
    if isinstance(data_type, DoubleType | FloatType):
        return nan_to_null(value).cast("string")
    return value.cast("string")


def stringify_fields(struct: Column, data_type: StructType) -> dict[str, Column]:
    """Return the fields of a struct as string columns, keyed by field name."""
    return {
        field.name: cast_to_string(struct[field.name], field.dataType)
        for field in data_type
    }


def to_string_map(fields: Column, data_type: StructType | MapType) -> Column:
    """Convert a struct to a ``map<string, string>``; a map column is returned unchanged."""
    return (
        build_map(stringify_fields(fields, data_type))
        if isinstance(data_type, StructType)
        else fields
    )


def stringify_columns(df: DataFrame) -> dict[str, Column]:
    """Return all columns of ``df`` as string columns, keyed by column name."""
    return {
        field.name: cast_to_string(col(field.name), field.dataType)
        for field in df.schema
    }
