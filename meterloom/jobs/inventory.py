"""Import building inventory sheets.

Each sheet has one row per building and use type. The import outputs one cleaned record per building.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, split, struct, trim

from meterloom.functions.numbers import plain_number
from meterloom.functions.text import drop_last_char, null_if_empty
from meterloom.operators.dedupe import keep_latest, keep_latest_with_distinct_values
from meterloom.session import materialize
from meterloom.settings import DEFAULT_NAMESPACE
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.run import TO_RAW_STORE, Destination, Run
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.sheets import extract_sheet_columns
from meterloom.sources.tables import read_table

SOURCE = "inventory"
COLLECTION = "buildings"
KEY_COLUMN = "num_ens_inventari"

# Sheet columns in positional order. A header and eight preamble rows precede the data.
FIRST_DATA_ROW = 9
SHEET_COLUMNS = (
    "num_ens_inventari",
    "provincia",
    "municipi",
    "via",
    "num_via",
    "departament_assig_adscrip",
    "espai",
    "tipus_us",
    "sup_const_sobre_rasant",
    "sup_const_sota_rasant",
    "sup_const_total",
    "sup_terreny",
    "classificacio_sol",
    "qualificacio_urbanistica",
    "clau_qualificacio_urbanistica",
    "ref_cadastral",
)
AREA_COLUMNS = tuple(name for name in SHEET_COLUMNS if name.startswith("sup_"))

# Semicolon-delimited lists that end with a trailing semicolon.
TERMINATED_LIST_COLUMNS = (
    "departament_assig_adscrip",
    "classificacio_sol",
    "ref_cadastral",
)

# Non-key record fields. The postal code is extracted from the municipality column.
RECORD_FIELDS = (*SHEET_COLUMNS[1:3], "codi_postal", *SHEET_COLUMNS[3:])


def clean_inventory_rows(sheet_rows: DataFrame) -> DataFrame:
    """Clean the data rows: split ``Town (code)``, strip trailing delimiters and parse areas."""
    municipality_parts = split("municipi", r"\(")
    cleaned_columns = {
        "municipi": trim(get(municipality_parts, 0)),
        "codi_postal": drop_last_char(get(municipality_parts, 1)),
        **{
            name: drop_last_char(null_if_empty(col(name)))
            for name in TERMINATED_LIST_COLUMNS
        },
        **{name: plain_number(col(name)) for name in AREA_COLUMNS},
    }
    rows = extract_sheet_columns(sheet_rows, "inventory", SHEET_COLUMNS, FIRST_DATA_ROW)
    return rows.withColumns(cleaned_columns).select(
        "file_id", "row_no", "user_id", KEY_COLUMN, *RECORD_FIELDS
    )


def build_inventory_records(sheet_rows: DataFrame) -> DataFrame:
    """Keep the last row per file and building, collecting its distinct use types in ``tipus_us``."""
    return keep_latest_with_distinct_values(
        clean_inventory_rows(sheet_rows), ["file_id", KEY_COLUMN], "row_no", "tipus_us"
    )


def get_current_buildings(sheet_rows: DataFrame) -> DataFrame:
    """Return the latest record per ``building_code`` across all users, without ``tipus_us``."""
    rows = (
        clean_inventory_rows(sheet_rows)
        .withColumnRenamed(KEY_COLUMN, "building_code")
        .drop("tipus_us")
    )
    return keep_latest(
        rows.filter("building_code IS NOT NULL"), ["building_code"], "file_id", "row_no"
    )


def inventory_import(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = DEFAULT_NAMESPACE,
    route: str = TO_RAW_STORE,
    warehouse: str | None = None,
) -> DataFrame:
    """Write one cleaned record per upload and building to the raw store or topics."""
    with Run(Warehouse(spark, warehouse), SOURCE) as run:
        records = materialize(
            build_inventory_records(read_table(spark, data_dir, "sheet_rows")), SOURCE
        )
        run.log_counts(records, "read %d buildings", "user_id", "file_id")
        layout = RecordLayout(
            keys={KEY_COLUMN: col(KEY_COLUMN)},
            families={"info": struct(*RECORD_FIELDS)},
            order=["file_id", "row_no"],
        )
        rows = records.withColumn("collection", lit(COLLECTION))
        destination = Destination(route, namespace=namespace)
        run.deliver(rows, layout, destination, per=["file_id"], order=["row_no"])
    return records


def inventory_reimport_upsert(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Upsert uploads into each user's raw buildings table and return each cell with its source file.

    Later uploads overwrite individual cells, so a blank cell preserves the existing value.
    """
    target = Warehouse(spark, warehouse)
    inventory_import(spark, data_dir, warehouse=target.root)
    cells = target.raw.cells(SOURCE, COLLECTION)
    return cells.selectExpr(
        "user_id", "row_key", "qualifier", "cell_value", "write_seq[0] file_id"
    )
