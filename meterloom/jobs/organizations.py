"""Resolve distributor accounts to the users that import them, using the organization graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat

from meterloom.functions.text import namespace_of
from meterloom.operators.graph import traverse_to_roots, linked, select_nodes
from meterloom.session import materialize
from meterloom.sinks.warehouse import Warehouse
from meterloom.sources.bodies import filter_files_by_kind
from meterloom.sources.delimited import parse_tsv
from meterloom.sources.tables import read_table

# Columns of an account work list. Passwords are never included.
ACCOUNT_FIELDS = ("username", "user_id", "namespace")


def get_parent_edges(graph: DataFrame) -> DataFrame:
    """Return the distinct ``(node, parent)`` edges between organizations."""
    edges = graph.filter("kind = 'hasSubOrganization'").selectExpr(
        "dst AS node", "src AS parent"
    )
    return (
        edges.distinct()
        .join(select_nodes(graph, "Organization", "parent"), "parent", "left_semi")
        .join(select_nodes(graph, "Organization", "node"), "node", "left_semi")
    )


def get_organization_sources(graph: DataFrame) -> DataFrame:
    """Return each smart-meter source with its ``username`` and owning organization ``node``."""
    sources = select_nodes(graph, "MeterSource", "source_id", "username")
    return linked(
        graph, "hasSource", sources, select_nodes(graph, "Organization", "node")
    )


def resolve_source_roots(graph: DataFrame, include_own: bool = False) -> DataFrame:
    """Pair each source with every root ancestor of its organization and the minimum ``hops`` to it.

    A source owned directly by a root has no such ancestor; ``include_own`` keeps it, with 0 hops.
    """
    ancestors = traverse_to_roots(get_parent_edges(graph))
    sources = get_organization_sources(graph)
    source_roots = sources.join(ancestors.filter("is_root"), "node").drop("is_root")
    if include_own:
        root_owned = sources.join(ancestors, "node", "left_anti")
        source_roots = source_roots.unionByName(
            root_owned.selectExpr("*", "node AS target", "0 AS hops")
        )
    roots = select_nodes(graph, "Organization", "root_id", "user_id", "uri")
    return (
        source_roots.join(roots, col("target") == col("root_id"))
        .withColumn("namespace", namespace_of(col("uri")))
        .groupBy("source_id", "root_id", *ACCOUNT_FIELDS)
        .agg(F.min("hops").alias("hops"))
    )


def get_import_accounts(resolved_sources: DataFrame) -> DataFrame:
    """Return one row per account and importing user, taking the minimum namespace if several."""
    accounts = resolved_sources.withColumnRenamed("username", "account").dropna(
        subset=["account", "user_id"]
    )
    return accounts.groupBy("account", "user_id").agg(
        F.min("namespace").alias("namespace")
    )


def source_root_resolution(
    spark: SparkSession,
    data_dir: str,
    *,
    include_own: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Find the user and namespace to import each source under, and write them as a work list."""
    graph = read_table(spark, data_dir, "graph_elements")
    resolved_sources = materialize(resolve_source_roots(graph, include_own), "sources")
    work_list = Warehouse(spark, warehouse).work_list("sources")
    work_list.replace(resolved_sources.select(*ACCOUNT_FIELDS).distinct())
    return resolved_sources


def work_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed TSV work lists of accounts, flagging the rows that have all three fields."""
    files = filter_files_by_kind(
        read_table(spark, data_dir, "landed_files"), "work_list"
    )
    is_complete = concat(*ACCOUNT_FIELDS).isNotNull()
    return parse_tsv(files, ACCOUNT_FIELDS).withColumn("is_complete", is_complete)
