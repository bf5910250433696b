"""Tests for weighted-tree shard placement: row distribution, rebalancing and slot assignment."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from meterloom.llm import queries
from meterloom.llm.sharding import (
    Node,
    assign_shards,
    build_balanced_tree,
    place,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    has_python_operator,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_rows

N_ROWS = 60_000


def shards(spark, tree) -> list[int]:
    sharded_df = place(spark.range(N_ROWS).toDF("doc_id"), tree)
    return sharded_df.orderBy("doc_id").toArrow()["shard"].to_pylist()


def make_unbalanced_tree(rack_weight: float = 1) -> list[Node]:
    east_racks = [
        Node("a", rack_weight, [Node(0, 3), Node(1)]),
        Node("b", 1, [Node(2), Node(3, 0)]),
    ]
    return [Node("east", 4, east_racks), Node("west", 1, [Node("c", 1, [Node(4)])])]


def test_shard_fractions_match_products_of_normalized_weights(spark):
    fractions = {
        shard: n / N_ROWS
        for shard, n in Counter(shards(spark, make_unbalanced_tree())).items()
    }
    assert fractions == pytest.approx({0: 0.3, 1: 0.1, 2: 0.4, 4: 0.2}, abs=0.01)
    sizes = Counter(shards(spark, build_balanced_tree(40)))
    assert sizes == pytest.approx(dict.fromkeys(range(40), N_ROWS / 40), rel=0.1)


def test_increasing_rack_weight_moves_rows_only_within_region(spark):
    pairs = zip(
        shards(spark, make_unbalanced_tree()),
        shards(spark, make_unbalanced_tree(3)),
        strict=True,
    )
    assert {(old, new) for old, new in pairs if old != new} == {(2, 0), (2, 1)}


@pytest.mark.parametrize("n_shards", [1, 2, 3, 4, 40])
def test_adding_shard_moves_rows_only_to_new_shard(spark, n_shards):
    pairs = zip(
        *(shards(spark, build_balanced_tree(n)) for n in (n_shards, n_shards + 1)),
        strict=True,
    )
    assert {new for old, new in pairs if old != new} == {n_shards}


def test_rejects_branch_without_positive_weight_child(spark):
    for tree in ([], [Node("east", 1, [Node("a", 1, [Node(0, 0)])])]):
        with pytest.raises(ValueError, match="every branch needs"):
            place(make_corpus(spark, []), tree)


def test_edge_case_rows_get_contiguous_slots_and_round_trip_through_parquet(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "one"),
        (-9, ""),
        (2**62, "far"),
    ]
    documents = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )
    write_shards(
        assign_shards(documents, build_balanced_tree(3)), str(tmp_path / "shards")
    )
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(stored, "doc_id", "text", "size") == collect_rows(
        documents, "doc_id", "text", "size"
    )
    assignments = collect_rows(stored, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert assign_shards(make_corpus(spark, []), build_balanced_tree(3)).isEmpty()


def test_slots_for_duplicate_ids_are_independent_of_row_order(spark):
    rows = [
        (doc_id, text, {"tag": "x"}) for doc_id in (None, 1) for text in EDGE_CASE_TEXTS
    ]
    schema = "doc_id bigint, text string, tags map<string, string>"
    forward_result, reversed_result = (
        collect_rows(
            assign_shards(
                make_dataframe(spark, schema, input_rows), build_balanced_tree(1)
            ),
            "slot",
            "doc_id",
            "text",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert [row[:2] for row in forward_result] == [
        (slot, row[0]) for slot, row in enumerate(rows)
    ]


def test_manifest_lists_every_sample_document(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert collect_rows(manifest, "doc_id", "size", "text_crc32") == expected
    assert manifest.filter("grown_shard NOT IN (shard, 40)").isEmpty()
    assert not has_python_operator(manifest)
