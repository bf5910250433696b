"""Map spreadsheet cells to caller-supplied column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def extract_sheet_columns(
    sheet_rows: DataFrame, kind: str, column_names: Sequence[str], first_row: int
) -> DataFrame:
    """Return the data rows for one kind of sheet, naming columns by position rather than by header.

    Missing trailing cells are null.
    """
    data_rows = sheet_rows.filter((col("kind") == kind) & (col("row_no") >= first_row))
    cell_exprs = (
        f"get(cells, {index}) AS {name}" for index, name in enumerate(column_names)
    )
    return data_rows.selectExpr(
        "file_id", "row_no", "user_id", "file_path", *cell_exprs
    )
