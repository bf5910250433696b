"""Ingest user-uploaded files into the landing zone for the import jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    transform,
)

from meterloom.folder import HadoopDirectory
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, materialize
from meterloom.sinks.landing import LandingZone
from meterloom.sources.bodies import utf8_text_without_mark
from meterloom.sources.delimited import (
    QUOTED_CONTENT_PATTERN,
    field_value,
    split_fields,
)

# Matches one CSV row, up to the first line break outside quotes.
SHEET_ROW_PATTERN = rf'(?!\z)((?:[^"\r\n]++|"{QUOTED_CONTENT_PATTERN}"?)*+)\r?\n?'


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a path or glob pattern as ``file_path``, ``landed_at`` and ``body``."""
    directory, _, pattern = path.rstrip("/").rpartition("/")
    matched_paths = HadoopDirectory(spark, directory or ".").find(pattern)
    if not matched_paths:
        raise ValueError(f"there is no file at {path}")
    files = spark.read.format("binaryFile").load(matched_paths)
    return files.selectExpr(
        "path AS file_path", "modificationTime AS landed_at", "content AS body"
    )


def parse_sheet_rows(files: DataFrame, separator: str = ",") -> DataFrame:
    """Parse CSV sheets into rows of ``cells``. Blank rows count toward ``row_no``."""
    text = utf8_text_without_mark(col("body"))
    validated_text = coalesce(
        text, raise_error(concat("file_path", lit(" is not UTF-8")))
    )
    lines = posexplode(
        regexp_extract_all(validated_text, lit(SHEET_ROW_PATTERN), 1)
    ).alias("row_no", "line")
    cells = transform(split_fields(col("line"), separator), field_value)
    return files.select("*", lines).withColumn("cells", cells).drop("body", "line")


def land_files(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str,
    kind: str,
    user: str,
    building_id: str | None = None,
    building_name: str | None = None,
) -> DataFrame:
    """Ingest point lists, engineering files, exports or saved responses not already landed."""
    landing = LandingZone(spark, data_dir)
    existing_files = landing.read("landed_files")
    new_files = _read_files(spark, path).join(
        existing_files, ["file_path", "landed_at"], "left_anti"
    )
    building = {"building_id": building_id, "building_name": building_name}
    metadata = {"kind": kind, "user_id": user, **building}
    tagged_files = new_files.withColumns(
        {name: lit(value).cast("string") for name, value in metadata.items()}
    )
    sorted_files = tagged_files.orderBy("landed_at", "file_path")
    files = materialize(
        landing.with_ids(sorted_files, "landed_files", "file_id"),
        "files",
        LARGE_ROW_WRITE_OPTIONS,
    )
    landing.append(files, "landed_files")
    return files.drop("body")


def land_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str,
    kind: str,
    user: str,
    separator: str = ",",
) -> DataFrame:
    """Ingest inventory or measures sheets in UTF-8 CSV format as new uploads."""
    landing = LandingZone(spark, data_dir)
    sorted_files = _read_files(spark, path).orderBy("landed_at", "file_path")
    files = landing.with_ids(sorted_files, "sheet_rows", "file_id")
    tagged_files = files.withColumns({"kind": lit(kind), "user_id": lit(user)})
    rows = materialize(parse_sheet_rows(tagged_files, separator), "uploads")
    landing.append(rows, "sheet_rows")
    return rows.groupBy("file_id", "file_path").agg(count("*").alias("n_rows"))
