"""Jobs that process gateway (agent) documents and listings from the gateway management service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, min_by, posexplode

from meterloom.functions.numbers import mask_bits
from meterloom.operators.dedupe import keep_latest
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.documents import parse_landed_documents
from meterloom.sources.tables import read_table

AGENT_SCHEMA = """struct<data: struct<
    publicId: string,
    description: string,
    deviceId: string,
    activeVpnSession: struct<vpnAddress: string>,
    config: struct<routerLan: struct<network: string, netMask: string>>,
    devices: array<struct<ipAddress: string, dataProtocol: struct<publicId: string>>>>>"""
AGENT_LIST_SCHEMA = "struct<data: array<struct<publicId: string, name: string>>>"
DISCOVERY_SCHEMA = "struct<links: array<struct<rel: string, href: string>>>"

POLLED_PROTOCOL = "bacnet-ip"

# Maximum number of concurrent gateway connections.
CONNECTION_SLOTS = 5


def parse_agent_documents(landed_files: DataFrame) -> DataFrame:
    """Parse landed gateway documents into columns. Malformed documents yield null fields."""
    return parse_landed_documents(landed_files, "agent", AGENT_SCHEMA).select(
        "file_id", "user_id", "doc.data.*"
    )


def get_pollable_agents(documents: DataFrame) -> DataFrame:
    """Return each gateway's latest network settings, dropping those missing a field needed to poll."""
    controllers = F.filter(
        "devices", lambda device: device.dataProtocol.publicId == POLLED_PROTOCOL
    )
    mask = col("config.routerLan.netMask")
    flattened = documents.filter("publicId IS NOT NULL").select(
        col("publicId").alias("agent_id"),
        "user_id",
        col("deviceId").alias("building_id"),
        "description",
        col("activeVpnSession.vpnAddress").alias("ip_vpn"),
        col("config.routerLan.network").alias("network"),
        mask.alias("network_mask"),
        mask_bits(mask).alias("mask_bits"),
        get(controllers, 0).ipAddress.alias("bacnet_device"),
        "file_id",
    )
    required_columns = [
        "building_id",
        "ip_vpn",
        "network",
        "network_mask",
        "bacnet_device",
    ]
    return (
        keep_latest(flattened, ["agent_id"], "file_id")
        .dropna(subset=required_columns)
        .drop("file_id")
    )


def parse_agent_listings(landed_files: DataFrame) -> DataFrame:
    """Explode gateway listings into one row per entry, with its index in ``position_no``."""
    listings = parse_landed_documents(landed_files, "agent_list", AGENT_LIST_SCHEMA)
    entries = listings.select("file_id", "user_id", posexplode("doc.data"))
    return entries.selectExpr(
        "file_id",
        "pos position_no",
        "user_id",
        "col.publicId agent_id",
        "col.name agent_name",
    )


def get_latest_agent_collections(entries: DataFrame) -> DataFrame:
    """Return the gateways in each user's latest non-empty listing, keeping the first duplicate."""
    valid_entries = entries.filter("agent_id IS NOT NULL")
    latest_files = valid_entries.groupBy("user_id").agg(
        F.max("file_id").alias("file_id")
    )
    return (
        valid_entries.join(latest_files, ["user_id", "file_id"], "left_semi")
        .groupBy("user_id", col("agent_id").alias("_id"), "file_id")
        .agg(min_by("agent_name", "position_no").alias("name"))
    )


def agent_network_config(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the network settings of pollable gateways and quarantine malformed documents."""
    documents = parse_agent_documents(read_table(spark, data_dir, "landed_files"))
    reason = lit("not a complete JSON object with data.publicId").alias("reason")
    malformed = documents.filter("publicId IS NULL").select("file_id", reason)
    Warehouse(spark, warehouse).rejects("agent_files", ["file_id"]).upsert(malformed)
    return get_pollable_agents(documents)


def agent_slot_assignment(
    spark: SparkSession, data_dir: str, *, slots: int = CONNECTION_SLOTS
) -> DataFrame:
    """Assign the gateways in each listing to connection slots in round-robin order."""
    entries = parse_agent_listings(read_table(spark, data_dir, "landed_files"))
    return entries.drop("agent_name").withColumn("slot_no", col("position_no") % slots)


def agent_collection_replace(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Replace each user's stored gateways with the latest non-empty listing.

    An empty or malformed listing usually indicates an outage, so it does not delete any gateways.
    """
    entries = parse_agent_listings(read_table(spark, data_dir, "landed_files"))
    gateway_table = Warehouse(spark, warehouse).grouped("gateways", ["user_id"])
    gateway_table.upsert(get_latest_agent_collections(entries))
    return gateway_table.read().selectExpr(
        "user_id", "_id AS doc_id", "name AS agent_name", "file_id"
    )


def api_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a link name to URL lookup per discovery response, keeping the last entry per name."""
    files = read_table(spark, data_dir, "landed_files")
    responses = parse_landed_documents(files, "discovery", DISCOVERY_SCHEMA)
    links = responses.select("file_id", "user_id", posexplode("doc.links"))
    valid_links = links.select("file_id", "user_id", "col.*", "pos").filter(
        "rel IS NOT NULL"
    )
    return keep_latest(valid_links, ["file_id", "user_id", "rel"], "pos").drop("pos")
