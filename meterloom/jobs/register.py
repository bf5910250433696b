"""The building register: one record per building, merged from the raw tables of four sources.

It depends only on the raw store, so it can be rebuilt after any later import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from meterloom.functions.numbers import plain_number
from meterloom.functions.text import null_if_empty
from meterloom.jobs import inventory, measures, platform, supplies
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.reports.reconcile import supply_code
from meterloom.session import materialize
from meterloom.sinks.raw_store import ROW_KEY_COLUMNS, RawStore
from meterloom.sinks.run import TO_RAW_STORE, Run
from meterloom.sinks.warehouse import Warehouse

BUILDING_KEY = ["user_id", "building_code"]

IMPORT_JOBS = (
    inventory.inventory_import,
    measures.measures_import,
    supplies.supplies_snapshot,
    platform.platform_inventory_republish,
)


def building_records(store: RawStore) -> DataFrame:
    """Union the stored inventory and platform buildings, with ``building_code``, name and area."""
    inventory_fields = {"name": "info:espai", "area": "info:sup_const_total"}
    inventory_df = store.records(
        inventory_fields, inventory.SOURCE, inventory.COLLECTION
    ).withColumns({"code": col("row_key"), "area": col("area").try_cast("double")})
    platform_fields = {
        "name": "info:nom",
        "area": "info:superficie",
        "code": "info:codi",
    }
    platform_df = store.records(platform_fields, platform.SOURCE, "buildings")
    buildings = inventory_df.unionByName(
        platform_df.withColumn("area", plain_number(col("area")))
    )
    return buildings.withColumn("building_code", null_if_empty(trim("code"))).drop(
        "code"
    )


def build_building_links(buildings: DataFrame, store: RawStore) -> DataFrame:
    """Link each building to its own raw records and those of its supplies and measures.

    Supply rows include the normalized ``cups``, and ``is_listed`` if the distributor has that code.
    """
    supply_fields = {"cups": "info:cups", "place": f"info:{platform.BUILDING_JOIN_KEY}"}
    platform_buildings = buildings.filter(col("source") == platform.SOURCE).select(
        *BUILDING_KEY, "row_key"
    )
    distributor_supplies = store.writes(supplies.SOURCE, supplies.COLLECTION)
    distributor_codes = distributor_supplies.select(
        supply_code(col("row_key")), lit(True)
    ).distinct()
    supply_links = (
        store.records(supply_fields, platform.SOURCE, "supplies")
        .join(platform_buildings.toDF(*BUILDING_KEY, "place"), ["user_id", "place"])
        .select(
            *ROW_KEY_COLUMNS,
            "building_code",
            null_if_empty(supply_code(col("cups"))).alias("cups"),
        )
        .join(
            prepare_for_skew_join(distributor_codes.toDF("cups", "is_listed")),
            "cups",
            "left",
        )
    )
    measure_links = (
        store.records(
            {"code": "info:building_code"}, measures.SOURCE, measures.COLLECTION
        )
        .select(*ROW_KEY_COLUMNS, trim("code").alias("building_code"))
        .join(buildings, BUILDING_KEY, "left_semi")
    )
    links = buildings.unionByName(supply_links, allowMissingColumns=True)
    return links.unionByName(measure_links, allowMissingColumns=True)


def merge_buildings(links: DataFrame) -> DataFrame:
    """Merge to one row per building, preferring inventory to platform, then the highest row key."""
    is_inventory = col("source") == inventory.SOURCE
    is_platform_building = ~is_inventory & (col("collection") == "buildings")

    def pick_by_priority(col_name: str) -> Column:
        return max_by(
            col_name, when(col(col_name).isNotNull(), struct(is_inventory, "row_key"))
        )

    listed_codes = collect_set(when(col("is_listed"), col("cups")))
    return links.groupBy(*BUILDING_KEY).agg(
        count_if(is_inventory).alias("n_inventory"),
        count_if(is_platform_building).alias("n_platform"),
        pick_by_priority("name").alias("building_name"),
        pick_by_priority("area").alias("area_m2"),
        sort_array(collect_set("cups")).alias("cups"),
        size(listed_codes).cast("bigint").alias("n_listed"),
        count_if(col("source") == measures.SOURCE).alias("n_measures"),
    )


def rebuild_register(spark: SparkSession, *, warehouse: str) -> DataFrame:
    """Rebuild the register from a warehouse's raw store, quarantining buildings without a code."""
    target = Warehouse(spark, warehouse)
    with Run(target, "register") as run:
        records = materialize(building_records(target.raw), "building-records")
        run.log_headers(records.select("user_id"))
        rejected = records.filter("building_code IS NULL").selectExpr(
            *ROW_KEY_COLUMNS, "'no code' AS reason"
        )
        target.rejects("register_buildings", ROW_KEY_COLUMNS).replace(rejected)

        links = build_building_links(
            records.filter("building_code IS NOT NULL"), target.raw
        )
        links = target.table("register/links").replace(links)
        register = target.table("register/buildings").replace(merge_buildings(links))
        run.log_counts(register, "united %d buildings", "user_id", log_type="harmonize")
    return register


def building_register_replay(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Import inventory, measures, supplies and platform records, and merge them per building."""
    root = Warehouse(spark, warehouse).root
    for job in IMPORT_JOBS:
        job(spark, data_dir, route=TO_RAW_STORE, warehouse=root)
    return rebuild_register(spark, warehouse=root)
