"""Assemble paginated energy certificate downloads into versioned snapshots.

A download is a batch of pages, each a JSON array of flat records with a variable schema. Every
batch becomes a full snapshot of its user's certificates, independent of the previous version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from meterloom.functions.records import row_key
from meterloom.operators.ordering import with_position
from meterloom.operators.pruning import build_period_filter
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, materialize
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.bodies import filter_files_by_kind, decode_utf8
from meterloom.sources.documents import with_parsed_records
from meterloom.sources.tables import read_table

KEY_FIELD = "num_cas"
BATCH_KEY = ["user_id", "batch_no"]
VERSION_KEY = ["user_id", "version_no"]
COUNT_COLUMNS = ["n_pages", "n_inserted", "n_certificates"]
METADATA_COLUMNS = [
    *VERSION_KEY,
    "batch_no",
    *COUNT_COLUMNS,
    "stop_reason",
    "imported_at",
]


def select_page_files(landed_files: DataFrame) -> DataFrame:
    """Return the landed certificate pages that have both a batch number and a page number."""
    return filter_files_by_kind(landed_files, "certificate_page").dropna(
        subset=["batch_no", "page_no"]
    )


def read_pages(landed_files: DataFrame) -> DataFrame:
    """Parse the latest file for each page into its ``records``, their ``keys`` and a ``status``."""
    files = select_page_files(landed_files)
    latest_file_ids = files.groupBy(*BATCH_KEY, "page_no").agg(
        F.max("file_id").alias("file_id")
    )
    parsed = with_parsed_records(
        files.join(latest_file_ids, "file_id", "semi"), decode_utf8(col("body"))
    )
    keys = transform("records", lambda record: coalesce(record[KEY_FIELD], lit("")))
    size = F.size("records")
    status = when(size == 0, "empty").when(size > 0, "filled").otherwise("unreadable")
    columns = (*BATCH_KEY, "page_no", "file_id", "landed_at", "records")
    return parsed.select(*columns, keys.alias("keys"), status.alias("status"))


def find_stop_pages(pages: DataFrame) -> DataFrame:
    """Return the ``stop_page`` and ``stop_reason`` for each batch.

    The stop page is the first empty, unreadable or missing page, counting from 0. It is either
    page 0 or directly follows a landed page, so it can be found without sorting.
    """
    candidates_expr = """inline(array(
        struct(bigint(page_no) AS stop_page, status),
        struct(page_no + 1L AS stop_page, NULL AS status),
        struct(0L AS stop_page, NULL AS status)))"""
    return (
        pages.selectExpr(*BATCH_KEY, candidates_expr)
        .groupBy(*BATCH_KEY, "stop_page")
        .agg(coalesce(F.max("status"), lit("missing")).alias("status"))
        .filter("stop_page >= 0 AND status != 'filled'")
        .groupBy(*BATCH_KEY)
        .agg(
            F.min("stop_page").alias("stop_page"),
            min_by("status", "stop_page").alias("stop_reason"),
        )
    )


def assign_version_numbers(
    batches: DataFrame, stored_versions: DataFrame | None = None
) -> DataFrame:
    """Assign each new batch its user's next version number; stored batches keep theirs."""
    if stored_versions is None:
        numbered = with_position(batches, ["user_id"], ["batch_no"], "version_no")
        return numbered.withColumn("version_no", (col("version_no") + 1).cast("int"))
    max_versions = stored_versions.groupBy("user_id").agg(
        F.max("version_no").alias("highest")
    )
    new_batches = assign_version_numbers(
        batches.join(stored_versions, BATCH_KEY, "anti")
    ).join(max_versions, "user_id", "left")
    new_versions = new_batches.withColumn(
        "version_no", expr("version_no + coalesce(highest, 0)")
    )
    existing_versions = batches.join(
        stored_versions.select(*BATCH_KEY, "version_no"), BATCH_KEY
    )
    return existing_versions.unionByName(new_versions.drop("highest"))


def select_pages_before_stop(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the pages that precede each version's stop page."""
    return pages.join(versions, BATCH_KEY).filter(
        "page_no >= 0 AND page_no < stop_page"
    )


def extract_page_records(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Explode each version's pages into records with their page number and position."""
    exploded_records = posexplode("records").alias("position", "record")
    records = select_pages_before_stop(pages, versions).select(
        *VERSION_KEY, "page_no", exploded_records
    )
    return records.withColumn(KEY_FIELD, row_key(col("record")[KEY_FIELD]))


def build_snapshot_cells(records: DataFrame) -> DataFrame:
    """Unpivot records into cells, keeping each certificate's last non-null values per version."""
    return (
        records.select("*", explode("record").alias("qualifier", "value"))
        .filter((col("qualifier") != KEY_FIELD) & col("value").isNotNull())
        .groupBy(*VERSION_KEY, KEY_FIELD, "qualifier")
        .agg(max_by("value", struct("page_no", "position")).alias("cell_value"))
    )


def build_pages_and_versions(
    landed_files: DataFrame, stored_versions: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed pages and their versions, with numbering continuing ``stored_versions``.

    Both results are materialized so that each page is parsed only once.
    """
    pages = materialize(
        read_pages(landed_files), "certificate-pages", LARGE_ROW_WRITE_OPTIONS
    )
    return pages, materialize(
        assign_version_numbers(find_stop_pages(pages), stored_versions),
        "certificate-versions",
    )


def describe_versions(versions: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the metadata for each version, including versions with no records."""
    records = select_pages_before_stop(pages, versions).withColumn(
        KEY_FIELD, explode("keys")
    )
    counts = records.groupBy(*VERSION_KEY).agg(
        (F.max("page_no").cast("bigint") + 1).alias("n_pages"),
        count("*").alias("n_inserted"),
        count_distinct(KEY_FIELD).alias("n_certificates"),
        F.max("landed_at").alias("imported_at"),
    )
    return (
        versions.join(counts, VERSION_KEY, "left")
        .fillna(0, COUNT_COLUMNS)
        .select(*METADATA_COLUMNS)
    )


def diff_versions(cells: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the certificates each version adds, removes or changes, with the affected fields."""
    old_and_new_expr = """inline(array(
        struct(version_no, NULL AS old, cell_value AS new),
        struct(version_no + 1 AS version_no, cell_value AS old, NULL AS new)))"""
    changed_qualifier = when(~col("old").eqNullSafe(col("new")), col("qualifier"))
    change_type = (
        when(count("old") == 0, "added")
        .when(count("new") == 0, "removed")
        .otherwise("changed")
    )
    return (
        cells.filter(col(KEY_FIELD) != "")
        .selectExpr("user_id", KEY_FIELD, "qualifier", old_and_new_expr)
        .groupBy(*VERSION_KEY, KEY_FIELD, "qualifier")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .groupBy(*VERSION_KEY, KEY_FIELD)
        .agg(
            change_type.alias("change_type"),
            sort_array(collect_list(changed_qualifier)).alias("qualifiers"),
        )
        .filter("version_no > 1 AND size(qualifiers) > 0")
        .join(versions, VERSION_KEY, "left_semi")
    )


class CertificateSnapshotStore:
    """Versioned certificate snapshots stored in a warehouse.

    A version is committed by writing its metadata after its cells. The metadata records the
    ``import_id`` that wrote them, so orphaned cells from an interrupted import are never read.
    """

    def __init__(self, warehouse: Warehouse):
        self._cells = warehouse.table("certificates/cells", partition_by=["version_no"])
        self._versions = warehouse.keyed("certificates/versions", VERSION_KEY)
        self._rejects = warehouse.rejects("certificate_pages", ["file_id"])

    def add(self, landed_files: DataFrame) -> None:
        """Import every batch with newly landed pages, quarantining unreadable pages.

        A previously imported batch is rebuilt under its existing version number.
        """
        batch_stats = (
            select_page_files(landed_files)
            .groupBy(*BATCH_KEY)
            .agg(F.max("file_id").alias("last_file_id"), count("*").alias("n_files"))
        )
        stored_versions = self._versions.read() if self._versions.exists() else None
        if stored_versions is not None:
            changed_batches = batch_stats.join(
                stored_versions, batch_stats.columns, "anti"
            )
            landed_files = landed_files.join(changed_batches, BATCH_KEY, "semi")
        pages, versions = build_pages_and_versions(landed_files, stored_versions)
        records = extract_page_records(pages, versions)
        import_id = lit(uuid.uuid4().hex)

        unreadable = pages.filter("status = 'unreadable'").select(
            "file_id", *BATCH_KEY, "page_no"
        )
        self._rejects.upsert(
            unreadable.withColumn("reason", lit("not a JSON array of objects"))
        )
        cells = build_snapshot_cells(records).withColumnRenamed(KEY_FIELD, "row_key")
        self._cells.append(
            cells.withColumns({"cf": lit("info"), "import_id": import_id})
        )
        metadata = describe_versions(versions, pages).join(batch_stats, BATCH_KEY)
        self._versions.upsert(metadata.withColumn("import_id", import_id))

    def versions(self) -> DataFrame:
        """Return the metadata for all versions, flagging each user's latest as ``is_current``."""
        versions = self._versions.read()
        max_versions = versions.groupBy("user_id").agg(
            F.max("version_no").alias("highest")
        )
        joined = versions.join(max_versions, "user_id")
        return joined.withColumn("is_current", expr("version_no = highest")).drop(
            "highest"
        )

    def cells(self, version_no: int | None = None) -> DataFrame:
        """Return the cells for ``version_no``, defaulting to each user's current version."""
        version_filter = (
            col("is_current") if version_no is None else col("version_no") == version_no
        )
        versions = self.versions().filter(version_filter)
        cells = self._cells.read().filter(build_period_filter(versions, "version_no"))
        cells = cells.join(versions, [*VERSION_KEY, "import_id"], "left_semi")
        return cells.select(
            *VERSION_KEY, col("row_key").alias(KEY_FIELD), "qualifier", "cell_value"
        )


def certificates_import(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Import each landed download as a version and return the cells of the current versions."""
    snapshots = CertificateSnapshotStore(Warehouse(spark, warehouse))
    snapshots.add(read_table(spark, data_dir, "landed_files"))
    return snapshots.cells()


def certificate_versions(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Import each landed download as a version and list all versions, showing any truncation."""
    snapshots = CertificateSnapshotStore(Warehouse(spark, warehouse))
    snapshots.add(read_table(spark, data_dir, "landed_files"))
    return snapshots.versions().select(*METADATA_COLUMNS, "is_current")


def certificate_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the certificates added, removed or changed between consecutive landed downloads."""
    pages, versions = build_pages_and_versions(
        read_table(spark, data_dir, "landed_files")
    )
    return diff_versions(
        build_snapshot_cells(extract_page_records(pages, versions)), versions
    )
