"""Shared test helpers."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.sources.tables import SCHEMAS

Rows = Iterable[dict | Sequence]


class Stop(Exception):
    """Simulates a process crash in the middle of a job."""


def stop(*_, **__) -> None:
    """Raise :class:`Stop`. Patch this over any job step to simulate a crash at that step."""
    raise Stop


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def with_sequential_ids(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def make_landed_file(file_id: int, kind: str, body: object, **columns) -> dict:
    """Build a ``landed_files`` row for user ``ana``, serializing a non-bytes body as JSON."""
    content = body if isinstance(body, bytes) else json.dumps(body).encode()
    return {
        "file_id": file_id,
        "kind": kind,
        "user_id": "ana",
        "body": content,
        **columns,
    }


def make_sheet_row(
    file_id: int, row_no: int, kind: str, cells: dict[int, str]
) -> tuple:
    """Build a ``sheet_rows`` row for user ``ana`` from cell values keyed by column index."""
    values = [cells.get(position) for position in range(max(cells) + 1)]
    return file_id, row_no, kind, f"sheet-{file_id}", "ana", values


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows, given a DDL schema or the name of an input table.

    Each row is a dict or a sequence of values in column order. Omitted columns are null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=False))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from a schema and rows, as accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def land(data_dir: str | Path, **tables: Rows | pa.Table) -> str:
    """Append one Parquet file to each named table and return the data directory.

    Each new file gets a later modification time than the table's existing files.
    """
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        path = table_dir / f"{file_index}.parquet"
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows), path
        )
        os.utime(path, (1_650_000_000 + file_index,) * 2)
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first, timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    """Collect a single column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names, actual.column_names
    actual_sorted = _sort_table(actual)
    expected_sorted = _sort_table(expected.cast(_make_nullable(actual.schema)))
    min_rows = min(actual_sorted.num_rows, expected_sorted.num_rows)
    is_equal = np.ones(min_rows, dtype=bool)
    for left, right in zip(
        actual_sorted[:min_rows].columns,
        expected_sorted[:min_rows].columns,
        strict=True,
    ):
        is_equal &= _compare_values(left, right)
    if not is_equal.all():
        mismatch_index = int(np.argmin(is_equal))
        raise AssertionError(
            f"{actual_sorted.slice(mismatch_index, 1).to_pylist()} instead of {expected_sorted.slice(mismatch_index, 1).to_pylist()}, "
            f"among {actual_sorted.num_rows} rows instead of {expected_sorted.num_rows}"
        )
    assert (
        actual_sorted.num_rows == min_rows
    ), f"extra rows, such as {actual_sorted.slice(min_rows, 1).to_pylist()}"
    assert (
        expected_sorted.num_rows == min_rows
    ), f"missing rows, such as {expected_sorted.slice(min_rows, 1).to_pylist()}"


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([field.with_nullable(True) for field in schema])


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last so rounding cannot change the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_values(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(left.type):
        is_close = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        return is_close & (left.is_null().to_numpy() == right.is_null().to_numpy())
    if left.equals(right):
        return np.ones(len(left), dtype=bool)
    return np.array([a == b for a, b in zip(left, right, strict=True)], dtype=bool)
