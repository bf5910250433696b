"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from meterloom.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, junk, prose, with_conflicting_columns
from tests.support import (
    Stop,
    make_arrow_table,
    make_dataframe,
    land,
    collect_rows,
    stop,
    collect_values,
)

ITEM, PASSAGE = prose(900, 14), prose(901, 60)


def write_input_tables(
    tmp_path, texts: list[str | None], n_clean: int = 0, n_bad: int = 0
) -> str:
    rows_by_table = {
        "documents": [
            (doc_id, text, "en", "test", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, int(doc_id < n_clean)) for doc_id in range(n_clean + n_bad)
        ],
        "benchmark": [(0, ITEM)],
    }
    return land(
        tmp_path,
        **{
            name: make_arrow_table(SCHEMAS[name], rows_by_table[name])
            for name in rows_by_table
        },
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [
        *(prose(seed, 200) for seed in range(99)),
        f"{prose(200, 150)} ({PASSAGE})",
    ]
    injected_texts = [
        f"{prose(201, 150)} [{PASSAGE}]",
        junk(202, 200),
        clean_texts[1],
        f"{clean_texts[2]} and more",
        f"{prose(203, 100)} {ITEM} {prose(204, 100)}",
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *clean_texts,
        *(junk(seed, 200) for seed in range(300, 312)),
        *injected_texts,
    ]
    tokens = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, texts, n_clean=100, n_bad=12)
    )
    expected_documents = [*enumerate(clean_texts), (112, f"{prose(201, 150)} []")]
    assert collect_rows(tokens, "doc_id", "decoded_sha256") == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_documents
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_on_edge_case_rows(spark, tmp_path, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 80)),
        *[(50, prose(2, 80))] * 2,
    ]
    documents = with_conflicting_columns(
        make_dataframe(spark, SCHEMAS["documents"], rows)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents, write_input_tables(tmp_path, [])
    )
    assert result_df.dtypes == documents.dtypes
    assert collect_values(
        result_df.filter("doc_id = 50 AND kept = 'extra'"), "text"
    ) == [prose(2, 80)]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition: str):
        return lambda spark, documents, data_dir: documents.filter(condition)

    def run_pipeline(**stages) -> list[list[str]]:
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
        corpus_pipeline.main(
            ["--data-dir", data_dir, "--output", str(tmp_path / "output")]
        )
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    data_dir = write_input_tables(tmp_path, ["a", "b", "c", None])
    with pytest.raises(Stop):
        run_pipeline(texts=make_filter_stage("text IS NOT NULL"), later=stop)
    first, last = run_pipeline(texts=stop, later=make_filter_stage("doc_id > 0"))
    assert first[:2] == ["texts", "3"] and last[:2] == ["later", "2"]
    assert collect_values(spark.read.parquet(last[2]), "text") == ["b", "c"]
    assert run_pipeline(later=make_filter_stage("doc_id > 0"))[0][:2] == ["later", "3"]


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [])).isEmpty()
