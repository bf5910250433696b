"""Test operators against brute-force reference implementations and on skewed keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from meterloom.operators import dedupe, graph, joins, ordering, series
from meterloom.operators.cells import scan
from tests.support import at, make_dataframe, collect_rows, collect_values


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def _make_skewed_keys(rng: random.Random, size: int) -> list[str | None]:
    return rng.choices(["hot", "a", "b", None], weights=[6, 1, 1, 1], k=size)


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_positions_are_zero_based_per_group(spark, rng, id_type):
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (10, 18, 42, 63)
        for _ in range(500)
    }
    ids = sorted(map(str, ids)) if id_type == "string" else sorted(ids)
    rows = list(zip(ids, _make_skewed_keys(rng, len(ids)), strict=True))
    group_sizes = Counter(key for _, key in rows)
    next_position = Counter()
    expected = []
    for row_id, key in rows:
        expected.append((row_id, key, next_position[key], group_sizes[key]))
        next_position[key] += 1

    df = make_dataframe(spark, f"id {id_type}, key string", rng.sample(rows, len(rows)))
    assert (
        collect_rows(ordering.with_position(df, ["key"], ["id"], "at", size="of"))
        == expected
    )


@pytest.mark.parametrize("order", ["id", "copy"])
def test_large_group_is_numbered_across_multiple_partitions(spark, order):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 1_000_000, 1, 16).selectExpr("id", "string(id < 0) AS copy")
    numbered = ordering.with_position(df, [], [order], "at")
    partition_stats = (
        numbered.groupBy(spark_partition_id()).agg(count("*"), F.sum("at")).collect()
    )
    assert max(row[1] for row in partition_stats) < 800_000
    assert sum(row[2] for row in partition_stats) == sum(range(1_000_000))


def test_exclusive_cumsum_respects_sort_order(spark, rng):
    weights = [rng.randrange(5) for _ in range(300)]
    df = make_dataframe(
        spark, "n long, weight int", list(enumerate(weights))
    ).repartition(4)
    summed = ordering.with_exclusive_cumsum(
        df, [], [desc("n")], col("weight"), "before"
    )
    assert collect_rows(summed, "n", "before") == [
        (n, sum(weights[n + 1 :])) for n in range(300)
    ]


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_top_n_per_group_below_and_above_window_threshold(spark, limit):
    df = spark.range(4000).selectExpr("id", "id % 2 AS key")
    top_n = ordering.top_n_per_group(df, ["key"], [desc("id")], limit, "rank")
    assert collect_rows(top_n, "id", "rank") == sorted(
        (3999 - n, n // 2 + 1) for n in range(2 * limit)
    )


def test_keep_latest_returns_entire_row_including_nulls(spark):
    df = make_dataframe(
        spark,
        "key string, n int, v string",
        [("a", 1, "x"), ("a", 2, None), (None, 1, "y")],
    )
    assert collect_rows(dedupe.keep_latest(df, ["key"], "n")) == [
        (None, 1, "y"),
        ("a", 2, None),
    ]


def test_distinct_values_are_ordered_by_first_occurrence(spark):
    rows = [("k", n, use) for n, use in enumerate(["B", None, "A", "B"])]
    df = make_dataframe(spark, "key string, n int, use string", rows)
    assert collect_rows(
        dedupe.keep_latest_with_distinct_values(df, ["key"], "n", "use")
    ) == [("k", 3, ["B", None, "A"])]


def test_row_duplicated_on_one_side_is_not_a_mismatch(spark):
    left = make_dataframe(
        spark, "name string", [("both",), ("twice",), ("twice",), (None,)]
    )
    right = make_dataframe(spark, "name string", [("both",), ("only",)])
    mismatches = dedupe.find_non_repeated_rows({"left": left, "right": right}, "side")
    assert collect_rows(mismatches) == [(None, "left"), ("only", "right")]


def test_range_joins_match_nested_loop_join(spark, rng):
    def random_date() -> date:
        return date(1969, 10, 1) + timedelta(days=rng.randrange(200))

    periods = [(n, rng.choice("abc"), random_date(), random_date()) for n in range(12)]
    days = [(n, rng.choice("abd"), random_date()) for n in range(400)]
    expected_pairs = [
        (p[0], d[0])
        for p in periods
        for d in days
        if p[1] == d[1] and p[2] <= d[2] <= p[3]
    ]

    left = make_dataframe(
        spark, "period int, key string, first date, last date", [*periods, (99, "a")]
    )
    right = make_dataframe(spark, "n int, key string, day date", days)
    joined = joins.attach_days(left, right, ["key"], ("first", "last"), "day")
    assert collect_rows(joined.filter("n IS NOT NULL"), "period", "n") == expected_pairs
    assert set(collect_values(joined, "period")) == {*range(12), 99}
    semi_joined = joins.range_semi_join(right, left, ["key"], ("first", "last"), "day")
    assert collect_values(semi_joined, "n") == sorted({n for _, n in expected_pairs})


@pytest.mark.parametrize("direction", [1, -1])
def test_salted_join_distributes_hot_key_and_keeps_all_matches(spark, direction):
    left = make_dataframe(
        spark, "key string, l int", [("hot", 1), ("hot", 2), (None, 3), ("absent", 4)]
    )
    right = spark.range(20_001).selectExpr("if(id > 0, 'hot', NULL) AS key", "id")
    joined = joins.salted_join(*(left, right)[::direction], ["key"])
    expected = [(n, row_id) for n in (1, 2) for row_id in range(1, 20_001)]
    assert collect_rows(joined, "l", "id") == [*expected, (3, 0)]
    assert (
        max(collect_values(joined.groupBy(spark_partition_id()).count(), "count"))
        < 25_000
    )


def _compute_ancestor_distances(
    edges: set[tuple[int, int]],
) -> dict[tuple[int, int], int]:
    """Return the minimum hop count from each node to each ancestor, using breadth-first search."""
    parents = defaultdict(set)
    for node, parent in edges:
        parents[node].add(parent)
    distances = {}
    for start in list(parents):
        frontier, hops = {start}, 0
        while frontier:
            hops += 1
            frontier = {
                ancestor
                for n in frontier
                for ancestor in parents[n]
                if (start, ancestor) not in distances
            }
            distances |= {(start, ancestor): hops for ancestor in frontier}
    return distances


def test_graph_traversals_match_breadth_first_search(spark, rng):
    edges = {(rng.randrange(150), rng.randrange(150)) for _ in range(190)}
    edges |= {(200 + n, 200 + (n + 1) % 9) for n in range(9)} | {(300, 300), (301, 200)}
    distances = _compute_ancestor_distances(edges)
    children = {node for node, _ in edges}

    parents = make_dataframe(spark, "node int, parent int", edges)
    assert collect_rows(graph.find_all_ancestors(parents)) == sorted(
        (*pair, n) for pair, n in distances.items()
    )
    traversal = graph.traverse_to_roots(parents)
    root_distances = sorted(
        (*pair, n) for pair, n in distances.items() if pair[1] not in children
    )
    assert (
        collect_rows(traversal.filter("is_root"), "node", "target", "hops")
        == root_distances
    )
    cycle_nodes = sorted(node for node, ancestor in distances if node == ancestor)
    assert (
        collect_values(graph.find_cycle_nodes(parents, traversal), "node")
        == cycle_nodes
    )


def test_deep_chain_traversal_returns_one_row_per_node(spark):
    traversal = graph.traverse_to_roots(
        spark.range(3000).selectExpr("id + 1 AS node", "id AS parent")
    )
    assert collect_rows(traversal) == [(n, 0, n, True) for n in range(1, 3001)]


def test_finds_gaps_within_and_across_bitmap_words(spark, rng):
    slots = sorted({*rng.sample(range(-200, 200), 300), 255, 256, 319, 384, 10**9})
    df = make_dataframe(
        spark,
        "key string, slot long",
        [("k", slot) for slot in slots * 2] + [("one", 5)],
    )
    gaps = [
        ("k", prev_slot + 1, next_slot)
        for prev_slot, next_slot in pairwise(slots)
        if next_slot > prev_slot + 1
    ]
    assert collect_rows(series.find_slot_gaps(df, ["key"], "slot")) == gaps


def test_fills_missing_slots_with_nulls(spark):
    df = make_dataframe(
        spark,
        "key string, slot long, v int",
        [("a", 1, 10), ("a", 3, 30), ("b", 9, 90)],
    )
    filled = series.fill_missing_slots(df, ["key"], "slot")
    assert collect_rows(filled) == [
        ("a", 1, 10),
        ("a", 2, None),
        ("a", 3, 30),
        ("b", 9, 90),
    ]


def test_counts_value_changes_across_blocks(spark, rng):
    ids = sorted(rng.sample(range(2**23), 600))
    rows = [
        (f"k{rng.randrange(20)}", n, rng.choice([5.0, 5.0, 5.0, 6.0, None]), 1)
        for n in ids
    ]
    expected = []
    for key in sorted({row[0] for row in rows}):
        key_rows = [row for row in rows if row[0] == key]
        writes = [next(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        expected.append((*writes[-1][:3], len(writes)))

    df = make_dataframe(spark, "key string, id long, value double, n_writes long", rows)
    assert (
        collect_rows(series.collapse_unchanged_writes(df, ["key"], "id", "value"))
        == expected
    )


def test_scan_includes_keys_prefixed_by_another_key(spark):
    keys = ["a", "a1", "a10", "a2", "b"]
    writes = [
        (n, "u", "c", key, "info", "q", key, at("2022-01-01"))
        for n, key in enumerate(keys)
    ]
    history = make_dataframe(spark, "raw_cells", writes)
    assert (
        collect_values(
            scan(history, start="a1", stop="a2", columns=["info"]), "row_key"
        )
        == keys[1:3]
    )
    last_two = scan(history, prefix="a", limit=2, reverse=True)
    assert collect_rows(last_two, "scan_no", "row_key") == [(1, "a2"), (2, "a10")]
