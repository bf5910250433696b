"""Tests for warehouse tables, the raw store, message envelopes and the run log."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, struct

from meterloom.folder import HadoopDirectory
from meterloom.jobs.raw_tables import compact_raw_store, compact_table, raw_store_upsert
from meterloom.jobs.run_logs import run_documents
from meterloom.operators.cells import scan
from meterloom.session import materialize, scratch_scope, get_shared_dir
from meterloom.sinks import tables
from meterloom.sinks.envelopes import batch_into_messages
from meterloom.sinks.layout import RecordLayout
from meterloom.sinks.run import Run
from meterloom.sources.tables import read_table
from tests.support import Stop, at, make_dataframe, collect_rows, stop, collect_values

KEY_VALUE_SCHEMA = "key string, value int"


def test_uncommitted_write_is_not_visible(spark, warehouse, monkeypatch):
    table = warehouse.table("t")
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(tables.Load, "marker", property(stop))
        table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [("lost", 0)]), "second")
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2)]), "second")
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_racing_writers_get_distinct_load_numbers(spark, warehouse, monkeypatch):
    def find_without_load_dirs(directory: HadoopDirectory, pattern: str) -> list[str]:
        return (
            []
            if pattern == f"{tables.LOAD_NO}=*"
            else original_find(directory, pattern)
        )

    original_find = HadoopDirectory.find
    table = warehouse.table("t")
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch:
        # Simulate a race: the second writer listed the directory before the first one started.
        patch.setattr(HadoopDirectory, "find", find_without_load_dirs)
        assert collect_rows(
            table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
        ) == [("b", 2)]
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_concurrent_appends_are_all_committed(spark, warehouse):
    barrier = Barrier(8, timeout=120)

    def append_row(row_id: int) -> None:
        table = warehouse.table("t")
        row_df = spark.range(row_id, row_id + 1, 1, 1)
        barrier.wait()
        table.append(row_df)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(append_row, range(24)))
    assert collect_values(warehouse.table("t").read(), "id") == list(range(24))


def test_append_is_idempotent_per_load_id(spark, warehouse):
    table = warehouse.table("t")
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "run: 1/é.x")
    retry_df = table.append(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 2)]), "run: 1/é.x"
    )
    assert collect_rows(retry_df) == collect_rows(table.read()) == [("a", 1)]


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    table = warehouse.table("t", partition_by=["key"])
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [("007", 1)]))
    snapshot_df = table.read()
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, []))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == ([("007", 1)], [])


def test_upserts_are_append_only_until_compaction(spark, warehouse):
    table = warehouse.keyed("t", ["key"])
    filler_df = make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)])
    final_dfs = [
        make_dataframe(spark, KEY_VALUE_SCHEMA, [row])
        for row in (("a", None), (None, 3))
    ]
    for i, df in enumerate([filler_df.coalesce(1)] * 68 + final_dfs):
        table.upsert(df, f"load-{i}")
    assert len(table.live_folders()) == 70
    assert collect_rows(compact_table(spark, name="t", warehouse=warehouse.root)) == [
        ("t", 70)
    ]
    assert collect_rows(table.read()) == [(None, 3), ("a", None), ("b", 1)]
    assert len(table.live_folders()) == 1
    assert table.has_load("load-0")


@pytest.mark.parametrize(("write", "others"), [("upsert", [("c", 1)]), ("replace", [])])
def test_in_flight_write_survives_concurrent_compaction(
    spark, warehouse, monkeypatch, write, others
):
    def write_files_then_upsert_and_compact(df, load) -> None:
        tables.Table._write_files(slow_writer, df, load)
        table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", 3)]))
        table.compact()

    table, slow_writer = (warehouse.keyed("t", ["key"]) for _ in "ab")
    table.upsert(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("c", 1)])
    )
    monkeypatch.setattr(
        slow_writer, "_write_files", write_files_then_upsert_and_compact
    )
    getattr(slow_writer, write)(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)])
    )
    assert collect_rows(table.read()) == [("a", 2), ("b", 3), *others]


def test_compaction_skips_unchanged_partitions(spark, warehouse):
    table = warehouse.keyed("t", ["key"], partition_by=["key"])
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a/é", 1), ("b", 1)]))
    for value in (2, 3):
        table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a/é", value)]))
        assert [table.compact(), table.compact()] == [2, 0]
    assert table.live_folders()[0].endswith("load_no=1/key=b")
    assert collect_rows(table.read()) == [("a/é", 3), ("b", 1)]


def test_grouped_upsert_replaces_entire_group(spark, warehouse):
    table = warehouse.grouped("t", ["key"])
    table.upsert(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 1)])
    )
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", 3)]))
    assert collect_rows(table.read()) == [("a", 3), ("b", 1)]


def test_work_list_is_written_as_unquoted_tsv(spark, warehouse):
    work_list = warehouse.work_list("w")
    work_list.replace(
        make_dataframe(spark, "a string, b string, c string", [(" x", None, 'y"\\')])
    )
    (load_dir,) = work_list.live_folders()
    assert (
        "".join(path.read_text() for path in Path(load_dir).glob("*.csv"))
        == ' x\t\ty"\\\n'
    )


def test_raw_cells_merge_in_sequence_order_not_load_order(spark, warehouse):
    def upsert_rows(*rows):
        df = make_dataframe(
            spark, "collection string, id string, seq long, a string, b string", rows
        )
        layout = RecordLayout({"id": col("id")}, {"info": struct("a", "b")}, ["seq"])
        warehouse.raw.upsert(df, "source", layout, "ana")

    upsert_rows(("c", "k", 2, "new", None), ("c2", None, 1, "", None))
    upsert_rows(("c", "k", 1, "old", "kept"))
    initial_cells = collect_rows(warehouse.raw.cells())
    upsert_rows(("c", "k", 1, "old", "kept"))
    warehouse.raw.compact()
    assert collect_rows(warehouse.raw.cells()) == initial_cells
    assert warehouse.raw.writes().count() == 3

    columns = {"a": "info:a", "b": "info:b", "id": "info:id"}
    records_df = warehouse.raw.records(columns, "source", "c", "ana")
    assert collect_rows(records_df, "row_key", *columns) == [("k", "new", "kept", None)]
    assert collect_rows(
        warehouse.raw.cells("source", "c2"), "row_key", "cell_value"
    ) == [("", "")]


def test_compaction_preserves_history_for_point_in_time_scans(
    spark, odd_dir, warehouse
):
    for _ in range(2):
        raw_store_upsert(spark, odd_dir, warehouse=warehouse.root)
    source_df = read_table(spark, odd_dir, "raw_cells")
    row_counts = collect_values(
        compact_raw_store(spark, warehouse=warehouse.root), "count"
    )
    assert sum(row_counts) == source_df.count()
    actual_df, expected_df = (
        scan(df, before=at("2022-01-01")) for df in (warehouse.raw.history(), source_df)
    )
    cell_columns = source_df.drop("write_seq").columns
    assert collect_rows(actual_df, *cell_columns) == collect_rows(
        expected_df, *cell_columns
    )


def test_message_batching_preserves_all_records_in_order(spark):
    record_counts = {"one": 1, "full": 1000, "over": 1001, "many": 2500}
    rows = [
        (send_key, n * 97)
        for send_key, count in record_counts.items()
        for n in range(count)
    ]
    df = make_dataframe(spark, "send string, id long", rows).repartition(4)
    messages_df = batch_into_messages(
        df, ["send"], ["id"], struct("id"), {"part": col("message_part")}
    )
    parsed_messages = [
        (send_key, json.loads(payload))
        for send_key, _, payload in collect_rows(messages_df)
    ]
    assert [
        (send_key, body["part"], len(body["data"]))
        for send_key, body in parsed_messages
    ] == [
        ("full", "1/1", 1000),
        ("many", "1/3", 1000),
        ("many", "2/3", 1000),
        ("many", "3/3", 500),
        ("one", "1/1", 1),
        ("over", "1/2", 1000),
        ("over", "2/2", 1),
    ]
    assert [
        (send_key, record["id"])
        for send_key, body in parsed_messages
        for record in body["data"]
    ] == sorted(rows)


def test_empty_input_produces_no_messages(spark):
    df = make_dataframe(spark, "send string, id long", [])
    assert batch_into_messages(
        df, ["send"], ["id"], struct("id"), {"send": col("send")}
    ).isEmpty()


def test_failed_run_still_writes_its_log(warehouse):
    with pytest.raises(Stop), Run(warehouse, "source", "run-1") as run:
        run.log("saving", "store")
        raise Stop
    (document,) = run_documents(warehouse.run_log.read()).collect()
    assert [line[21:] for line in document.gather_log] == ["start", "failed: Stop()"]
    assert [line[21:] for line in document.store_log] == ["saving"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(materialize(spark.range(1), "before"))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(1), "inside"))
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
