"""Traversals of a property graph whose nodes and edges are stored in a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from meterloom.operators.joins import prepare_for_skew_join
from meterloom.session import checkpoint


def select_nodes(
    graph: DataFrame, kind: str, id_col: str, *properties: str
) -> DataFrame:
    """Select the id, aliased to ``id_col``, and the given properties of all nodes of one kind."""
    nodes = graph.filter(col("kind") == kind)
    return nodes.select(col("element_id").alias(id_col), *properties)


def linked(graph: DataFrame, kind: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct left/right node pairs connected by a ``kind`` edge in either direction.

    Both sides come from :func:`select_nodes`, so their first column is the id.
    """
    left_id = left.columns[0]
    right_id = right.columns[0]
    directions = (
        struct(col(left_col).alias(left_id), col(right_col).alias(right_id))
        for left_col, right_col in (("src", "dst"), ("dst", "src"))
    )
    pairs = (
        graph.filter(col("kind") == kind).select(inline(array(*directions))).distinct()
    )
    return pairs.join(left, left_id).join(right, right_id)


def traverse_to_roots(parents: DataFrame) -> DataFrame:
    """Follow ``(node, parent)`` edges to the roots and return ``(node, target, hops, is_root)``.

    Rows with ``is_root`` give every root reachable from the node and the shortest distance to it.
    The other rows are paths that were still unresolved when no more roots could be found.

    Uses pointer jumping: each iteration replaces a target with that target's own targets, doubling
    the distance covered. A chain of 1,000 nodes takes ten iterations, and a node in a tree has one
    row throughout. The search stops when no new root is found, so cycles need no depth limit.
    """
    children = parents.selectExpr("node AS parent", "true AS has_parent").distinct()
    paths = checkpoint(
        parents.join(prepare_for_skew_join(children), "parent", "left").selectExpr(
            "node", "parent AS target", "1 AS hops", "has_parent IS NULL AS is_root"
        )
    )
    prev_n_resolved = 0
    while True:
        n_resolved, n_pending = paths.selectExpr(
            "count_if(is_root)", "count_if(NOT is_root)"
        ).first()
        if n_pending == 0 or n_resolved == prev_n_resolved:
            return paths
        prev_n_resolved = n_resolved
        extended = (
            paths.filter("NOT is_root")
            .selectExpr("node AS origin", "target AS node", "hops AS so_far")
            .join(paths, "node")
            .selectExpr("origin", "target", "so_far + hops", "is_root")
        )
        grouped = (
            paths.filter("is_root").union(extended).groupBy("node", "target", "is_root")
        )
        paths = checkpoint(
            grouped.agg(F.min("hops").alias("hops")).select(*paths.columns)
        )


def find_cycle_nodes(parents: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, given the ``paths`` from :func:`traverse_to_roots`.

    Such a node is both the source of an unresolved path and the target of one. Few nodes meet both
    conditions, so the transitive closure is computed only for those candidates.
    """
    unresolved = paths.filter("NOT is_root")
    candidates = unresolved.select("node").intersect(unresolved.select("target"))
    candidate_edges = parents.join(candidates, "node", "left_semi").join(
        candidates.toDF("parent"), "parent", "left_semi"
    )
    return find_all_ancestors(candidate_edges).filter("node = ancestor").select("node")


def find_all_ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(node, parent)`` edges as ``(node, ancestor, hops)``.

    ``hops`` is the shortest path length, at least one; a node on a cycle is its own ancestor. Each
    iteration extends the longest known shortest paths by all known paths, doubling the depth
    covered, so a chain of 1,000 nodes takes ten iterations. Only shortest paths are kept, so the
    loop terminates on cycles without a depth limit. The result has one row per node and ancestor.
    """
    paths = checkpoint(
        parents.selectExpr("node", "parent AS ancestor", "1 AS hops").distinct()
    )
    depth = 1
    while not (frontier := paths.filter(col("hops") == depth)).isEmpty():
        suffixes = paths.selectExpr(
            "node AS via", "ancestor", f"hops + {depth} AS hops"
        )
        extended = (
            frontier.selectExpr("node", "ancestor AS via")
            .join(suffixes, "via")
            .drop("via")
        )
        grouped = paths.unionByName(extended).groupBy("node", "ancestor")
        paths = checkpoint(grouped.agg(F.min("hops").alias("hops")))
        depth *= 2
    return paths


def find_seed_ancestors(seeds: DataFrame, parents: DataFrame) -> DataFrame:
    """Return ``(node, ancestor)`` for the nodes in ``seeds``, counting each as its own ancestor.

    Apart from the seeds' rows, the only state is a jump table whose distance doubles per iteration.
    """
    ancestors = checkpoint(seeds.selectExpr("node", "node AS ancestor").distinct())
    jumps = parents.select("node", "parent")
    prev_n_rows = 0
    while (n_rows := ancestors.count()) > prev_n_rows:
        prev_n_rows = n_rows
        next_jumps = jumps.toDF("via", "target")
        extended = ancestors.toDF("node", "via").join(next_jumps, "via").drop("via")
        ancestors = checkpoint(ancestors.union(extended).distinct())
        jumps = checkpoint(
            jumps.toDF("node", "via").join(next_jumps, "via").drop("via").distinct()
        )
    return ancestors


def compute_subtree_sums(forest: DataFrame) -> DataFrame:
    """Sum the value columns of ``(node, parent, ...)`` rows over each node and its descendants.

    Expects one row per node, with a null parent for roots. In each iteration a node adds its
    partial sums to the ancestor just above the levels already covered, doubling the depth covered.
    """
    value_cols = forest.drop("node", "parent").columns
    sums = checkpoint(forest.select("node", "parent", *value_cols))
    while not (pending := sums.filter("parent IS NOT NULL")).isEmpty():
        jumps = sums.selectExpr("node AS parent", "parent AS target")
        own_sums = sums.join(jumps, "parent", "left").selectExpr(
            "node", "target AS parent", *value_cols
        )
        grouped = own_sums.union(
            pending.selectExpr("parent", "NULL", *value_cols)
        ).groupBy("node")
        totals = (F.sum(name).alias(name) for name in value_cols)
        sums = checkpoint(grouped.agg(F.max("parent").alias("parent"), *totals))
    return sums.drop("parent")
