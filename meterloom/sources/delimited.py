"""Parse delimited text in landed files.

Spark's CSV reader applies one header to all files. These files come from many installers, each
with its own column order, so every file is parsed using its own header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from meterloom.functions.text import null_if_empty
from meterloom.operators.columns import with_column_computed_once
from meterloom.sources.bodies import (
    filter_files_by_kind,
    split_lines,
    decode_utf8,
    utf8_text_without_mark,
)

# The content of a double-quoted field, where embedded quotes are escaped by doubling.
QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


@dataclass(frozen=True)
class DelimitedFormat:
    """The format of a landed file with a header and one record per line.

    ``headers`` maps each output column to its header name in the file. Fields may be double-quoted,
    backslash is not an escape character, and empty lines are skipped.
    """

    kind: str
    headers: Mapping[str, str]
    separator: str = ","
    preamble_lines: int = 0
    decode: Callable[[Column], Column] = utf8_text_without_mark

    def records(self, landed_files: DataFrame) -> DataFrame:
        """Parse the records of all readable files, numbered from 1 per file. Empty fields are null."""
        building_cols = ["building_id", "building_name"]
        lines_df = (
            self._opened(landed_files)
            .filter("reason IS NULL")
            .select("file_id", *building_cols, "positions", posexplode("lines"))
            .filter("pos > 0")
        )
        fields_df = with_column_computed_once(
            lines_df, "fields", split_fields(col("col"), self.separator)
        )
        values = transform(
            "positions", lambda position: field_value(get("fields", position - 1))
        )
        value_exprs = (
            f"values[{index}] AS {name}" for index, name in enumerate(self.headers)
        )
        records_df = with_column_computed_once(fields_df, "values", values)
        return records_df.selectExpr(
            "file_id", "pos AS record_no", *building_cols, *value_exprs
        )

    def unreadable(self, landed_files: DataFrame) -> DataFrame:
        """Return the files that cannot be parsed, each with a ``reason``."""
        return (
            self._opened(landed_files)
            .filter("reason IS NOT NULL")
            .select("file_id", "reason")
        )

    def _opened(self, landed_files: DataFrame) -> DataFrame:
        """Add each file's ``lines``, its columns' ``positions``, and a ``reason`` if unreadable."""
        lines = F.filter(
            split_lines(self.decode(col("body"))),
            lambda line, index: (index >= self.preamble_lines) & (line != ""),
        )
        header = transform(split_fields(get("lines", 0), self.separator), field_value)
        positions = transform(
            lit(list(self.headers.values())),
            lambda name: array_position(header, name).cast("int"),
        )
        reason = (
            when(col("lines").isNull(), "wrong encoding")
            .when(size("lines") == 0, "no header")
            .when(array_contains("positions", 0), "header lacks a column")
        )
        files_df = with_column_computed_once(
            filter_files_by_kind(landed_files, self.kind), "lines", lines
        )
        return with_column_computed_once(files_df, "positions", positions).withColumn(
            "reason", reason
        )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving their quotes."""
    field_pattern = f'[{separator}]((?:"{QUOTED_CONTENT_PATTERN})?+[^{separator}]*+)'
    return regexp_extract_all(concat(lit(separator), line), lit(field_pattern), 1)


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if it is empty."""
    pattern = f'(?s)"({QUOTED_CONTENT_PATTERN})"?(.*)'
    quoted_content, suffix = (regexp_extract(field, pattern, group) for group in (1, 2))
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    value = when(field.startswith('"'), unquoted).otherwise(field)
    return when(~field.isin("", '"', '""'), value)


def parse_tsv(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the non-empty lines of headerless, unquoted TSV files, naming columns by position.

    ``line_no`` is 1-based and counts empty lines too. Empty and missing fields are null.
    """
    lines_df = files.select(
        "file_id", posexplode(split_lines(decode_utf8(col("body"))))
    )
    fields_df = lines_df.filter("col != ''").withColumn("fields", split("col", "\t"))
    columns = (
        null_if_empty(get("fields", index)).alias(name)
        for index, name in enumerate(column_names)
    )
    return fields_df.select("file_id", (col("pos") + 1).alias("line_no"), *columns)
