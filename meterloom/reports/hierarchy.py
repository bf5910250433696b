"""Rollups and integrity checks for the organization hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterloom.jobs.organizations import get_organization_sources, get_parent_edges
from meterloom.operators.graph import (
    find_seed_ancestors,
    traverse_to_roots,
    select_nodes,
    find_cycle_nodes,
    compute_subtree_sums,
)
from meterloom.session import checkpoint, materialize
from meterloom.sources.tables import read_table

COUNT_COLUMNS = ("n_organizations", "n_accounts", "n_supplies")


def audit_hierarchy(graph: DataFrame) -> DataFrame:
    """Return each organization's parent count, root count, minimum depth and cycle flag."""
    parent_edges = checkpoint(get_parent_edges(graph))
    traversal = traverse_to_roots(parent_edges)
    roots_by_node = traversal.filter("is_root").groupBy("node")
    cycle_nodes = find_cycle_nodes(parent_edges, traversal).withColumn(
        "on_cycle", lit(True)
    )
    return (
        select_nodes(graph, "Organization", "node")
        .join(
            parent_edges.groupBy("node").agg(count("*").alias("n_parents")),
            "node",
            "left",
        )
        .join(
            roots_by_node.agg(count("*").alias("n_roots"), F.min("hops").alias("hops")),
            "node",
            "left",
        )
        .join(cycle_nodes, "node", "left")
        .selectExpr(
            "node AS organization_id",
            "coalesce(n_parents, 0) AS n_parents",
            "if(n_parents IS NULL, 1, coalesce(n_roots, 0)) AS n_roots",
            "if(n_parents IS NULL, 0, hops) AS min_depth",
            "on_cycle IS NOT NULL AS on_cycle",
        )
    )


def holdings(graph: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return each ``item`` owned directly by an organization ``node``, with the counts it adds.

    An item is either an account together with its exclusive supplies, or a supply listed by
    multiple accounts.
    """
    node_accounts = (
        get_organization_sources(graph)
        .selectExpr("node", "username AS account")
        .dropna()
        .distinct()
    )
    listings = supplies.select("account", "cups").dropna().distinct()
    accounts_per_supply = listings.groupBy("cups").agg(
        F.min("account").alias("account"), count("*").alias("n")
    )
    exclusive_counts = (
        accounts_per_supply.filter("n = 1")
        .groupBy("account")
        .agg(count("*").alias("n_sole"))
    )
    shared_supplies = listings.join(
        accounts_per_supply.filter("n > 1"), "cups", "left_semi"
    ).join(node_accounts, "account")
    account_items = node_accounts.join(exclusive_counts, "account", "left").selectExpr(
        "node", "'account ' || account", "0L", "1L", "coalesce(n_sole, 0)"
    )
    supply_items = shared_supplies.selectExpr(
        "node", "'supply ' || cups", "0L", "0L", "1L"
    )
    return (
        account_items.union(supply_items)
        .toDF("node", "item", *COUNT_COLUMNS)
        .distinct()
    )


def roll_up_supplies(graph: DataFrame, supplies: DataFrame) -> DataFrame:
    """Count distinct organizations, accounts and supplies at or below each organization.

    A junction is a node that has multiple parents or lies on a cycle. Removing the junctions'
    parent edges leaves a forest that can be summed directly. Only junction subtrees and items owned
    by multiple organizations are reachable by more than one path, so only these are expanded to
    their ancestors and counted once per ancestor.
    """
    parent_edges = checkpoint(get_parent_edges(graph))
    multi_parent_nodes = (
        parent_edges.groupBy("node").count().filter("count > 1").select("node")
    )
    junctions = checkpoint(
        multi_parent_nodes.union(
            find_cycle_nodes(parent_edges, traverse_to_roots(parent_edges))
        ).distinct()
    )
    items = materialize(holdings(graph, supplies), "holdings")
    shared_item_keys = items.groupBy("item").count().filter("count > 1")
    sum_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]

    organization_counts = select_nodes(graph, "Organization", "node").selectExpr(
        "node", "1L", "0L", "0L"
    )
    direct_counts = (
        items.join(shared_item_keys, "item", "left_anti")
        .select("node", *COUNT_COLUMNS)
        .union(organization_counts)
    )
    tree_edges = parent_edges.join(junctions, "node", "left_anti")
    subtree_sums = compute_subtree_sums(
        direct_counts.groupBy("node").agg(*sum_exprs).join(tree_edges, "node", "left")
    )

    shared_items = items.join(shared_item_keys, "item", "left_semi")
    ancestors = find_seed_ancestors(
        junctions.union(shared_items.select("node")), parent_edges
    )
    junction_sums = subtree_sums.join(junctions, "node").join(
        ancestors.filter("ancestor != node"), "node"
    )
    ancestor_items = (
        shared_items.join(ancestors, "node")
        .select("ancestor", *COUNT_COLUMNS, "item")
        .distinct()
    )
    return (
        subtree_sums.union(junction_sums.select("ancestor", *COUNT_COLUMNS))
        .union(ancestor_items.drop("item"))
        .groupBy(col("node").alias("organization_id"))
        .agg(*sum_exprs)
    )


def organization_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organizations with zero or multiple roots, whose sources are skipped or duplicated."""
    return audit_hierarchy(read_table(spark, data_dir, "graph_elements"))


def organization_supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organizations, accounts and supplies under every organization, at any depth."""
    graph = read_table(spark, data_dir, "graph_elements")
    return roll_up_supplies(graph, read_table(spark, data_dir, "supplies"))
