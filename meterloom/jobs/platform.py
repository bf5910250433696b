"""Read the metering platform's inventory from its raw cells and republish it.

The schema is not known in advance, so records are stored as maps and never pivoted into columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from meterloom.operators.cells import get_latest_fields, get_latest_records
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.session import materialize
from meterloom.settings import DEFAULT_NAMESPACE
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.run import TO_TOPICS, Destination, Run
from meterloom.sinks.topics import HARMONIZE_TOPIC, STORE_TOPIC
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.envelopes import parse_envelopes
from meterloom.sources.tables import read_table

SOURCE = "platform"
COLLECTIONS = ("entities", "buildings", "supplies", "solarpv")

# Foreign key from a supply to its building.
BUILDING_JOIN_KEY = "id_centres_consum"


def get_inventory_records(raw_cells: DataFrame) -> DataFrame:
    """Return the latest records of the four inventory collections."""
    return get_latest_records(raw_cells.filter(col("collection").isin(*COLLECTIONS)))


def check_user_collections(raw_cells: DataFrame) -> DataFrame:
    """Return one row per platform user; ``has_both`` flags those with buildings and supplies."""
    has_rows = {
        name: bool_or(col("collection") == name) for name in ("buildings", "supplies")
    }
    inventory = raw_cells.filter(col("collection").isin(*COLLECTIONS))
    return inventory.groupBy("user_id").agg(
        (has_rows["buildings"] & has_rows["supplies"]).alias("has_both")
    )


def join_supplies_to_buildings(raw_cells: DataFrame) -> DataFrame:
    """Left join each supply (``dev_gem_id``) to its building and combine their ``fields``.

    A field name that occurs in both of a user's collections is suffixed with its origin on all of
    that user's records. Users that lack either collection are excluded.
    """
    origin = when(col("collection") == "supplies", "supply").otherwise("building")
    fields = get_latest_fields(
        raw_cells.filter("collection IN ('supplies', 'buildings')")
    )
    name = col("field_name")
    shared_names = (
        fields.groupBy("user_id", "field_name")
        .agg((F.min("collection") != F.max("collection")).alias("is_shared"))
        .filter("is_shared")
    )
    field = struct(
        when(col("is_shared"), concat(name, origin))
        .otherwise(name)
        .alias("field_name"),
        origin.alias("origin"),
        "field_value",
    )
    records = materialize(
        fields.join(
            prepare_for_skew_join(shared_names), ["user_id", "field_name"], "left"
        )
        .groupBy("user_id", "collection", "row_key")
        .agg(
            collect_list(when(name != "id", field)).alias("fields"),
            F.max(when(name == BUILDING_JOIN_KEY, col("field_value"))).alias(
                "building"
            ),
        ),
        "platform-records",
    )
    buildings = records.filter("collection = 'buildings'").selectExpr(
        "user_id", "row_key AS building", "fields AS building_fields"
    )
    return (
        records.filter("collection = 'supplies'")
        .join(
            prepare_for_skew_join(buildings.select("user_id").distinct()),
            "user_id",
            "left_semi",
        )
        .join(buildings, ["user_id", "building"], "left")
        .selectExpr(
            "user_id",
            "row_key AS dev_gem_id",
            "sort_array(concat(fields, coalesce(building_fields, array()))) AS fields",
        )
    )


def _build_field_map(fields: Column) -> Column:
    """Convert sorted fields to a map, keeping one if a suffixed name collides with a stored one."""
    deduplicated = F.filter(
        fields,
        lambda field, i: ~field.field_name.eqNullSafe(get(fields, i + 1).field_name),
    )
    return map_from_arrays(deduplicated.field_name, deduplicated.field_value)


def platform_inventory_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = DEFAULT_NAMESPACE,
    route: str = TO_TOPICS,
    warehouse: str | None = None,
) -> DataFrame:
    """Deliver the platform's inventory to the store topic or raw store; return one row per field.

    ``message_part`` identifies the message a record was published in, and is null on other routes.
    """
    layout = RecordLayout(
        keys={"id": col("row_key")},
        families={"info": col("fields")},
        order=["write_seq"],
    )
    with Run(Warehouse(spark, warehouse), SOURCE) as run:
        records = materialize(
            get_inventory_records(read_table(spark, data_dir, "raw_cells")), SOURCE
        )
        run.log_counts(records, "obtained %d records", "user_id")
        destination = Destination(route, namespace=namespace, topics=[STORE_TOPIC])
        messages = run.deliver(records, layout, destination, order=["row_key"])
    if messages is None:
        message_part = lit(None).cast("string")
        delivered = records.withColumns(
            {"record": layout.record(records), "message_part": message_part}
        )
    else:
        delivered = parse_envelopes(messages).selectExpr(
            "user user_id",
            "collection_type collection",
            "message_part",
            "explode(data) record",
        )
    return delivered.select(
        "user_id",
        "collection",
        col("record")["id"].alias("row_key"),
        explode("record").alias("field_name", "field_value"),
        "message_part",
    )


def supply_building_harmonize(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = DEFAULT_NAMESPACE,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish each platform supply joined to its building; return one row per combined field."""
    raw_cells = read_table(spark, data_dir, "raw_cells")
    layout = RecordLayout(
        keys={"dev_gem_id": col("dev_gem_id")},
        families={"info": _build_field_map(col("fields"))},
    )
    with Run(Warehouse(spark, warehouse), SOURCE) as run:
        skipped_users = check_user_collections(raw_cells).filter("NOT has_both")
        message = lit("skipped: harmonizing needs both buildings and supplies")
        run.log_each(
            skipped_users.withColumn("message", message),
            "user_id",
            log_type="harmonize",
        )
        joined = join_supplies_to_buildings(raw_cells)
        rows = joined.withColumn("collection", lit(HARMONIZE_TOPIC))
        destination = Destination(
            TO_TOPICS, namespace=namespace, topics=[HARMONIZE_TOPIC]
        )
        run.deliver(rows, layout, destination, order=["dev_gem_id"])
    fields = joined.select("user_id", "dev_gem_id", inline("fields"))
    return fields.select("user_id", "dev_gem_id", "origin", "field_name", "field_value")
