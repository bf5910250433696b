"""Test that results stay complete and intermediates stay small as documents, graphs and logs grow."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, struct

from meterloom.jobs.gateways import parse_agent_listings
from meterloom.jobs.run_logs import build_document_parts, merge_document_parts
from meterloom.models import point_names
from meterloom.operators import graph
from meterloom.reports.data_quality import estimate_active_points
from meterloom.reports.hierarchy import roll_up_supplies
from meterloom.session import checkpoint
from meterloom.sinks.run import LOG_SCHEMA
from meterloom.sources.documents import explode_listing_entries
from tests.support import (
    make_dataframe,
    make_landed_file,
    with_sequential_ids,
    collect_rows,
    collect_values,
)


def make_organization_graph(num_nodes: int, edges, node_accounts=()) -> list:
    """Build graph elements for ``num_nodes`` organizations, numbered from 0.

    ``edges`` holds (parent, child) pairs and ``node_accounts`` holds (organization, account) pairs.
    """
    return [
        *((str(node), "Organization") for node in range(num_nodes)),
        *(
            (f"e{i}", "hasSubOrganization", *map(str, edge))
            for i, edge in enumerate(edges)
        ),
        *(
            (f"h{i}", "hasSource", str(node), f"s{i}")
            for i, (node, _) in enumerate(node_accounts)
        ),
        *(
            {"element_id": f"s{i}", "kind": "MeterSource", "username": account}
            for i, (_, account) in enumerate(node_accounts)
        ),
    ]


def test_parses_large_document_and_skips_truncated_one(spark):
    body = json.dumps(
        {"unused": "x" * 20_000_001, "data": [{"publicId": "g"}]}
    ).encode()
    files = [
        make_landed_file(1, "agent_list", body),
        make_landed_file(2, "agent_list", body[:-1]),
    ]
    agents = parse_agent_listings(make_dataframe(spark, "landed_files", files))
    assert collect_rows(agents, "file_id", "agent_id") == [(1, "g")]


def test_parses_duplicate_json_keys_when_session_disallows_them(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    files = [
        make_landed_file(
            1, "subnets", b'{"x":1,"x":2,"data":[{"id":"first","id":"last"}]}'
        )
    ]
    entries = explode_listing_entries(
        make_dataframe(session, "landed_files", files), "subnets"
    )
    assert collect_values(entries, "entry.id") == ["last"]


def test_active_point_estimate_ignores_duplicate_rows(spark):
    readings = spark.range(9000).selectExpr(
        "'b' AS building_id",
        "string(id) AS point_name",
        "'1' AS raw_value",
        "timestamp(id % 3 * 3600) AS round_at",
    )
    baseline, with_duplicates = (
        collect_rows(
            estimate_active_points(df), "grain", "period_start", "approx_points"
        )
        for df in (readings.coalesce(1), readings.union(readings).repartition(7))
    )
    assert baseline == with_duplicates
    assert [row[-1] for row in baseline] == pytest.approx(
        [9000, 9000, 3000, 3000, 3000], rel=0.05
    )


def test_splits_long_log_into_bounded_parts(spark):
    lines = [
        ("run", f"{n:03}", "gather", "m")
        for n in random.Random(0).sample(range(25), 25)
    ]
    parts = build_document_parts(
        make_dataframe(spark, LOG_SCHEMA, lines).repartition(3), size=10
    )
    assert collect_rows(parts, "part_no", "size(entries)") == [(0, 10), (1, 10), (2, 5)]
    assert collect_values(merge_document_parts(parts), "gather_log") == [
        [f"{n:03}: m" for n in range(25)]
    ]


def test_candidate_count_stays_bounded_with_many_labels(spark):
    names = [
        f"{n:03}".translate(str.maketrans("0123456789", "abcdefghij"))
        for n in range(1000)
    ]
    rows = [
        (5 * n + 1, "b", "B", name, "input", n, None, name)
        for n, name in enumerate(names)
    ]
    points = point_names.with_split_and_features(
        make_dataframe(spark, "device_points", rows)
    )
    weights = checkpoint(point_names.fit_weights(points))
    assert (
        point_names.score_candidates(points.select("features"), weights).count() <= 3000
    )
    predicted = point_names.predict_names(points, weights)
    assert predicted.filter("predicted_name = standard_name").count() == 1000


def test_candidates_include_top_scoring_label(spark, sample_dir):
    points = point_names.with_split_and_features(
        spark.read.parquet(f"{sample_dir}/device_points.parquet")
    )
    weights = checkpoint(point_names.fit_weights(points.filter("row_role = 'train'")))
    weighted_features = points.withColumn("feature", explode("features")).join(
        weights, "feature"
    )
    scores = weighted_features.groupBy("point_id", "label").agg(
        F.sum("weight").alias("score")
    )
    top_labels = scores.groupBy("point_id").agg(F.max(struct("score", "label")).label)
    predicted = point_names.predict_names(points, weights)
    assert collect_rows(predicted, "point_id", "predicted_name") == collect_rows(
        top_labels
    )


def test_deep_chain_rollup_uses_linear_space(spark, monkeypatch):
    row_counts = []

    def checkpoint_and_count(df):
        row_counts.append((checkpointed := checkpoint(df)).count())
        return checkpointed

    monkeypatch.setattr(graph, "checkpoint", checkpoint_and_count)
    chain = make_organization_graph(
        2000, ((n, n + 1) for n in range(1999)), [(999, "A"), (1499, "A")]
    )
    supplies = make_dataframe(spark, "supplies", [(1, "A", "S"), (2, "A", "T")])
    counts = collect_rows(
        roll_up_supplies(make_dataframe(spark, "graph_elements", chain), supplies)
    )
    assert counts == sorted(
        (str(n), 2000 - n, int(n < 1500), 2 * (n < 1500)) for n in range(2000)
    )
    assert max(row_counts) <= 2500


def test_cyclic_hierarchy_rollup_matches_breadth_first_search(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(65)] + [
        (60, 61),
        (61, 60),
    ]
    node_accounts = [(rng.randrange(62), f"A{rng.randrange(25)}") for _ in range(30)]
    listings = [(f"A{rng.randrange(25)}", f"S{rng.randrange(80)}") for _ in range(70)]

    def compute_expected_row(node: int) -> tuple:
        reachable = {node}
        while (
            frontier := {child for parent, child in edges if parent in reachable}
            - reachable
        ):
            reachable |= frontier
        accounts = {account for owner, account in node_accounts if owner in reachable}
        return (
            str(node),
            len(reachable),
            len(accounts),
            len({s for a, s in listings if a in accounts}),
        )

    elements = make_dataframe(
        spark, "graph_elements", make_organization_graph(62, edges, node_accounts)
    )
    counts = roll_up_supplies(
        elements, make_dataframe(spark, "supplies", with_sequential_ids(listings))
    )
    assert collect_rows(counts) == sorted(map(compute_expected_row, range(62)))
