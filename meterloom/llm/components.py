"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from meterloom.llm.tables import stage_dataframe
from meterloom.operators.joins import prepare_for_skew_join


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked id to the smallest id in its component, omitting that root id itself.

    ``links`` is an edge list with two id columns. The result, ``doc_id`` and ``component_id``, is
    also an edge list, so it can be unioned with new edges and passed back in.

    In each iteration, every node picks its smallest neighbour as its parent. The edge to the parent
    is redirected to the grandparent, and every other edge to the parents of its endpoints. This
    halves path lengths and converges when every component is a star.
    """
    edges = stage_dataframe(
        _build_edges(links, *map(col, links.columns)).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        parents = prepare_for_skew_join(edges.groupBy("high").agg(F.min("low")))
        edges_with_parents = edges.join(
            parents.toDF("high", "high_parent"), "high"
        ).join(parents.toDF("low", "low_parent"), "low", "left")
        is_parent_edge = col("low") == col("high_parent")
        next_edges = _build_edges(
            edges_with_parents,
            when(is_parent_edge, col("high")).otherwise(col("high_parent")),
            coalesce("low_parent", "low"),
        )
        edges = stage_dataframe(next_edges.distinct(), "edges")
    return edges.toDF("doc_id", "component_id")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Look up ``component_id`` by ``doc_id``, defaulting to the document's own id."""
    joined = df.drop("component_id").join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    ).groupBy("node")
    return (
        by_node.agg(expr("any(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.filter("high != low")
