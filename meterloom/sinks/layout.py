"""Mapping from DataFrame rows to records, shared by the raw store and messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import map_concat
from pyspark.sql.types import StructType

from meterloom.functions.records import (
    build_map,
    row_key,
    build_struct,
    to_string_map,
    stringify_fields,
)


@dataclass(frozen=True)
class RecordLayout:
    """The structure of a record, defined as column expressions.

    ``keys`` are the row key fields, in order. ``families`` maps each column family to its non-key
    fields: a struct if the schema is known in advance, otherwise a map of strings.
    ``order`` names the integer columns that determine which write to a cell is the latest.
    """

    keys: Mapping[str, Column]
    families: Mapping[str, Column]
    order: Sequence[str] = ()

    @property
    def row_key(self) -> Column:
        """The key fields concatenated into a single string."""
        return row_key(*self.keys.values())

    @property
    def cells(self) -> Column:
        """The struct of column families that the raw store saves under the row key."""
        return build_struct(self.families)

    def record(self, df: DataFrame) -> Column:
        """Build the message record for each row of ``df``: all fields, flattened, as strings."""
        fields = {name: value.cast("string") for name, value in self.keys.items()}
        cells_schema = df.select(self.cells).schema[0].dataType
        families = [
            (self.families[family.name], family.dataType) for family in cells_schema
        ]
        if not all(isinstance(data_type, StructType) for _, data_type in families):
            return map_concat(
                build_map(fields), *(to_string_map(*family) for family in families)
            )
        for family in families:
            fields |= stringify_fields(*family)
        return build_struct(fields)
