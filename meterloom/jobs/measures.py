"""Import energy efficiency measures from uploaded sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, struct

from meterloom.functions.numbers import plain_number
from meterloom.functions.records import row_key
from meterloom.functions.text import file_name
from meterloom.functions.times import parse_utc_timestamp
from meterloom.settings import DEFAULT_NAMESPACE
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.run import TO_RAW_STORE, Destination, Run
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.sheets import extract_sheet_columns
from meterloom.sources.tables import read_table

SOURCE = "measures"
COLLECTION = "eem"

# Sheet columns in positional order. A single header row precedes the data.
FIRST_DATA_ROW = 1
SHEET_COLUMNS = (
    "building_code",
    "improvement_type_level1",
    "improvement_type_level2",
    "improvement_type_level3",
    "improvement_type_level4",
    "description",
    "improvement_percentage",
    "date_start",
    "date_end",
    "investment_without_tax",
    "energy_type",
    "observations",
)
NUMERIC_COLUMNS = ("improvement_percentage", "investment_without_tax")
DATE_COLUMNS = ("date_start", "date_end")


def build_measure_records(sheet_rows: DataFrame) -> DataFrame:
    """Parse data rows into typed records, deriving ``id_`` from the file name hash and row index.

    Measures have no natural key. With this surrogate key, a corrected sheet uploaded under the same
    name overwrites the earlier one row by row.
    """
    column_exprs = {
        "id_": row_key(
            md5(file_name(col("file_path"))), col("row_no") - FIRST_DATA_ROW
        ),
        **{name: plain_number(col(name)) for name in NUMERIC_COLUMNS},
        **{name: parse_utc_timestamp(col(name)) for name in DATE_COLUMNS},
    }
    rows = extract_sheet_columns(sheet_rows, "measures", SHEET_COLUMNS, FIRST_DATA_ROW)
    return rows.withColumns(column_exprs).select(
        "file_id", "row_no", "user_id", "id_", *SHEET_COLUMNS
    )


def measures_import(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = DEFAULT_NAMESPACE,
    route: str = TO_RAW_STORE,
    warehouse: str | None = None,
) -> DataFrame:
    """Write all uploaded efficiency measures to the raw store or topics, keyed by a stable id."""
    records = build_measure_records(read_table(spark, data_dir, "sheet_rows"))
    layout = RecordLayout(
        keys={"id_": col("id_")},
        families={"info": struct(*SHEET_COLUMNS)},
        order=["file_id", "row_no"],
    )
    rows = records.withColumn("collection", lit(COLLECTION))
    destination = Destination(route, namespace=namespace)
    with Run(Warehouse(spark, warehouse), SOURCE) as run:
        run.log_counts(records, "read %d measures", "user_id", "file_id")
        run.deliver(rows, layout, destination, per=["file_id"], order=["row_no"])
    return records
