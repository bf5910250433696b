"""Import the supply points that the distributor lists for each account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, when

from meterloom.functions.records import build_map, row_key
from meterloom.settings import DEFAULT_NAMESPACE, DEFAULT_USER
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.run import TO_RAW_STORE, Destination, Run
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.tables import read_table

SOURCE = "distributor"
COLLECTION = "supplies"

# Maps record fields to listing columns. An account is identified by its holder's tax ID.
FIELD_MAPPING = {
    "nif": "account",
    "distributor_code": "distributor_code",
    "point_type": "point_type",
    "valid_date_from": "valid_date_from",
    "valid_date_to": "valid_date_to",
    "address": "address",
    "postal_code": "postal_code",
}


def deliver_listings(run: Run, listings: DataFrame, destination: Destination) -> None:
    """Deliver listings to the destination and log the count per account."""
    layout = RecordLayout(
        keys={"cups": col("cups")},
        families={
            "info": build_map(
                {field: col(name) for field, name in FIELD_MAPPING.items()}
            )
        },
        order=["listing_id"],
    )
    run.log_counts(
        destination.address(listings), "obtained %d supplies", "user_id", "account"
    )
    run.deliver(
        listings.withColumn("collection", lit(COLLECTION)),
        layout,
        destination,
        per=["account"],
    )


def merge_listings(supplies: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per supply, as a raw table would store it."""
    latest_values = (
        max_by(name, when(col(name).isNotNull(), col("listing_id"))).alias(field)
        for field, name in FIELD_MAPPING.items()
    )
    by_key = supplies.groupBy(row_key(col("cups")).alias("row_key"))
    return by_key.agg(*latest_values, count("*").alias("n_listings"))


def supplies_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = DEFAULT_USER,
    namespace: str = DEFAULT_NAMESPACE,
    route: str = TO_RAW_STORE,
    warehouse: str | None = None,
) -> DataFrame:
    """Deliver all listed supply points, keyed by supply code, and return the merged records."""
    supplies = read_table(spark, data_dir, "supplies")
    with Run(Warehouse(spark, warehouse), SOURCE) as run:
        deliver_listings(run, supplies, Destination(route, user, namespace))
    return merge_listings(supplies)
