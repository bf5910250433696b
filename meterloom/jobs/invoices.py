"""Import invoices from the metering platform, storing each revision as a separate record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    map_filter,
    posexplode,
    size,
)

from meterloom.operators.dedupe import keep_latest
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.session import LARGE_ROW_WRITE_OPTIONS, materialize
from meterloom.settings import DEFAULT_NAMESPACE
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.run import TO_RAW_STORE, Destination, Run
from meterloom.sinks.topics import STORE_TOPIC
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.responses import read_responses
from meterloom.sources.tables import read_table

SOURCE = "platform"
COLLECTION = "invoices"

INVOICE_KEY = ["user_id", "invoice_id"]
CELL_KEY = [*INVOICE_KEY, "d_mod", "qualifier"]
LISTING_ORDER = ["response_id", "position"]


def invoice_listings(service_responses: DataFrame) -> DataFrame:
    """Return one row per invoice listing response, with its ``records`` or ``failure``."""
    listings = read_responses(service_responses, COLLECTION)
    return listings.selectExpr(
        "response_id", "entity_id AS user_id", "records", "failure"
    )


def parse_invoice_revisions(listings: DataFrame) -> DataFrame:
    """Explode listings into rows of ``invoice_id``, revision time ``d_mod`` and ``fields``."""
    record = col("record")
    fields = map_filter(
        record, lambda name, value: value.isNotNull() & ~name.isin("id", "d_mod")
    )
    return listings.select(
        "*", posexplode("records").alias("position", "record")
    ).select(
        "user_id",
        coalesce(record["id"], lit("")).alias("invoice_id"),
        coalesce(record["d_mod"], lit("")).alias("d_mod"),
        fields.alias("fields"),
        *LISTING_ORDER,
    )


def build_revision_cells(revisions: DataFrame) -> DataFrame:
    """Return the latest value of each field for each invoice revision."""
    cells = revisions.select("*", explode("fields").alias("qualifier", "cell_value"))
    return keep_latest(cells.drop("fields"), CELL_KEY, *LISTING_ORDER)


def flag_current_revision(cells: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for cells with their invoice's maximum ``d_mod``."""
    latest_revisions = prepare_for_skew_join(
        cells.groupBy(*INVOICE_KEY).agg(F.max("d_mod").alias("newest"))
    )
    return cells.join(latest_revisions, INVOICE_KEY).selectExpr(
        *CELL_KEY, "cell_value", "d_mod = newest is_current"
    )


def platform_invoices_import(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = DEFAULT_NAMESPACE,
    route: str = TO_RAW_STORE,
    warehouse: str | None = None,
) -> DataFrame:
    """Write all listed invoices, keyed by ``id~d_mod``, and return every invoice cell stored so far.

    Later listings upsert individual cells and never delete any. Failed listings are logged.
    """
    target = Warehouse(spark, warehouse)
    cell_table = target.keyed("invoice_cells", CELL_KEY, version=LISTING_ORDER)
    layout = RecordLayout(
        keys={"id": col("invoice_id"), "d_mod": col("d_mod")},
        families={"info": col("fields")},
        order=LISTING_ORDER,
    )
    with Run(target, SOURCE) as run:
        listings = invoice_listings(read_table(spark, data_dir, "service_responses"))
        listings = materialize(listings, "invoice-listings", LARGE_ROW_WRITE_OPTIONS)
        log_message = coalesce(
            concat(lit("failed listing "), "response_id", lit(": "), "failure"),
            format_string("obtained %d invoices", size("records")),
        )
        run.log_headers(listings.select("user_id"))
        run.log_each(
            listings.select("user_id", log_message.alias("message")), "user_id"
        )

        revisions = parse_invoice_revisions(listings)
        destination = Destination(route, namespace=namespace, topics=[STORE_TOPIC])
        run.deliver(
            revisions.withColumn("collection", lit(COLLECTION)), layout, destination
        )
        cell_table.upsert(build_revision_cells(revisions))
    return flag_current_revision(cell_table.read())
