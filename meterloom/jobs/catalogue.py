"""Load the device catalogue (the points on each building's controllers) from installer files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    regexp_extract,
    shiftrightunsigned,
    struct,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from meterloom.functions.numbers import split_number_and_unit, unsigned_integer
from meterloom.functions.records import build_map
from meterloom.functions.text import camel_case, null_if_empty
from meterloom.operators.columns import with_column_computed_once
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.bodies import filter_files_by_kind, utf16_text
from meterloom.sources.delimited import DelimitedFormat
from meterloom.sources.tables import SCHEMAS, read_table

POINT_LIST_FORMAT = DelimitedFormat(
    kind="point_list",
    headers={
        "point_name": "BACnet Name",
        "type_text": "BACnet Type",
        "id_text": "Object ID",
        "description": "Description",
    },
)

ENGINEERING_FILE_FORMAT = DelimitedFormat(
    kind="ede",
    headers={
        "point_name": "#keyname",
        "type_text": "object-type",
        "id_text": "object-instance",
        "description": "description",
    },
    separator=";",
    preamble_lines=7,
    decode=utf16_text,
)

CONTROLLER_EXPORT_FORMAT = DelimitedFormat(
    kind="controller_export",
    headers={
        "export_type": "TYPE",
        "point_name": "NAME",
        "descr": "DESCR",
        "raw_value": "Value",
    },
)

# Pollable BACnet object types, keyed by their standard type code.
OBJECT_TYPES = {
    "0": "analogInput",
    "1": "analogOutput",
    "2": "analogValue",
    "3": "binaryInput",
    "4": "binaryOutput",
    "5": "binaryValue",
    "13": "multiStateInput",
    "14": "multiStateOutput",
    "19": "multiStateValue",
}

# Object types that exist on every controller but are not data points.
NON_POINT_TYPES = ("file", "device")

CATALOGUE_TABLE = "device_catalogue"
CATALOGUE_COLUMNS = (
    "file_id",
    "record_no",
    "building_id",
    "building_name",
    "point_name",
    "object_type",
    "object_id",
    "description",
)


def is_point(object_type: Column) -> Column:
    """Return whether an object is a readable point; a null type is assumed to be readable."""
    return object_type.isNull() | ~object_type.isin(*NON_POINT_TYPES)


def validate_point_lists(landed_files: DataFrame) -> DataFrame:
    """Parse and normalize point list records, setting a rejection ``reason`` on invalid ones.

    An object ID may be formatted as ``37`` or ``(analog-input, 37)``.
    """
    id_text = trim("id_text")
    id_from_pair = regexp_extract(id_text, r"\A\([^,]*, *([0-9]+) *\)\z", 1)
    normalized = struct(
        null_if_empty(camel_case(col("type_text"))).alias("object_type"),
        coalesce(unsigned_integer(id_text), id_from_pair.try_cast("bigint")).alias(
            "object_id"
        ),
    )
    reason = when(isnull("object_id"), "no object id").when(
        isnull("object_type"), "no type"
    )
    records = with_column_computed_once(
        POINT_LIST_FORMAT.records(landed_files), "object", normalized
    )
    return records.select("*", "object.*").drop("object").withColumn("reason", reason)


def get_valid_listed_points(landed_files: DataFrame) -> DataFrame:
    """Return the point list records that pass validation."""
    return (
        validate_point_lists(landed_files)
        .filter("reason IS NULL")
        .select(*CATALOGUE_COLUMNS)
    )


def parse_engineering_points(landed_files: DataFrame) -> DataFrame:
    """Parse engineering (EDE) files, keeping only objects of a pollable type."""
    parsed_columns = {
        "object_type": try_element_at(build_map(OBJECT_TYPES), "type_text"),
        "object_id": unsigned_integer(col("id_text")),
    }
    records = ENGINEERING_FILE_FORMAT.records(landed_files).withColumns(parsed_columns)
    return records.filter("object_type IS NOT NULL").select(*CATALOGUE_COLUMNS)


def parse_controller_exports(landed_files: DataFrame) -> DataFrame:
    """Parse controller exports, splitting each value into number, unit and on/off state."""
    number, unit = split_number_and_unit(col("raw_value"))
    is_on = try_element_at(build_map({"On": True, "Off": False}), trim("raw_value"))
    records = CONTROLLER_EXPORT_FORMAT.records(landed_files).drop("building_name")
    return records.withColumns({"num_value": number, "unit": unit, "is_on": is_on})


def get_combined_catalogue(device_points: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Union the landed catalogue with points loaded from files, which get negative IDs."""
    schema = f"{SCHEMAS['device_points']}, file_id bigint, record_no bigint"
    loaded_points = warehouse.table(CATALOGUE_TABLE).read_or_empty(schema)
    point_id = -1 - shiftrightunsigned(xxhash64("file_id", "record_no"), 1)
    points_with_ids = loaded_points.withColumn("point_id", point_id).drop("record_no")
    return device_points.unionByName(points_with_ids, allowMissingColumns=True)


def _quarantine_files(
    files: DataFrame, file_format: DelimitedFormat, warehouse: Warehouse
) -> None:
    rejects = warehouse.rejects(f"{file_format.kind}_files", ["file_id"])
    rejects.upsert(file_format.unreadable(files))


def _append_to_catalogue(
    points: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append points from files not yet loaded and return the catalogue rows for ``files``."""
    catalogue = warehouse.table(CATALOGUE_TABLE)
    if not catalogue.exists():
        return catalogue.append(points)
    catalogue.append(
        points.join(catalogue.read().select("file_id").distinct(), "file_id", "anti")
    )
    return catalogue.read().join(files, "file_id", "left_semi")


def point_list_load(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load installer CSV point lists into the catalogue, quarantining invalid files and records."""
    target = Warehouse(spark, warehouse)
    files = filter_files_by_kind(
        read_table(spark, data_dir, "landed_files"), POINT_LIST_FORMAT.kind
    )
    _quarantine_files(files, POINT_LIST_FORMAT, target)
    rejected = validate_point_lists(files).filter("reason IS NOT NULL")
    target.rejects("point_list_records", ["file_id", "record_no"]).upsert(rejected)
    return _append_to_catalogue(get_valid_listed_points(files), files, target)


def ede_catalogue_load(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load pollable objects from UTF-16 engineering (EDE) files into the catalogue."""
    target = Warehouse(spark, warehouse)
    files = filter_files_by_kind(
        read_table(spark, data_dir, "landed_files"), ENGINEERING_FILE_FORMAT.kind
    )
    _quarantine_files(files, ENGINEERING_FILE_FORMAT, target)
    return _append_to_catalogue(parse_engineering_points(files), files, target)


def controller_export_parse(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Parse the values in controller exports, quarantining unreadable files."""
    files = read_table(spark, data_dir, "landed_files")
    _quarantine_files(files, CONTROLLER_EXPORT_FORMAT, Warehouse(spark, warehouse))
    return parse_controller_exports(files)
