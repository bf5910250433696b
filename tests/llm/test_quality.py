"""Tests for text statistics, isolation forest quality rules and the rule ensemble."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from meterloom.definitions import load_sql_definition
from meterloom.llm import queries
from meterloom.llm.isolation_forest import fit_forest
from meterloom.llm.quality_classifier import score_quality
from meterloom.llm.quality_rules import apply_quality_rules, calibrate_threshold
from meterloom.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from meterloom.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    junk,
    prose,
    read_sample_rows,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    land,
    collect_rows,
    collect_values,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_labeled_texts(n: int) -> tuple[list[str], list[int]]:
    quality = [int(seed % 10 > 0) for seed in range(n)]
    return [
        (prose if is_clean else junk)(seed, 150)
        for seed, is_clean in enumerate(quality)
    ], quality


def test_counts_match_sql_definition(spark, sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    documents = make_corpus(spark, [*EDGE_CASE_TEXTS, prose(0, 60_000), *texts])
    with duckdb.connect() as connection:
        connection.register("documents", documents.select("doc_id", "text").toArrow())
        expected = pa.table(connection.sql(load_sql_definition("rule_counts")))
    result_df = apply_quality_rules(documents, make_dataframe(spark, LABEL_SCHEMA, []))
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
    assert result_df.filter("kept = base_failed OR anomaly_score IS NOT NULL").isEmpty()


def test_counts_match_hand_computed_values(spark):
    documents = make_corpus(spark, ["a b é#\na b é#\n \n \nd"])
    result_df = apply_quality_rules(documents, make_dataframe(spark, LABEL_SCHEMA, []))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_rows(result_df, *count_columns) == [(7, 9, 2, 1, 6)]


def test_isolation_forest_detects_outlier_and_handles_identical_rows():
    points = np.vstack([np.random.default_rng(0).normal(size=(300, 2)), [[9, 9]]])
    assert fit_forest(points, 100, 64, 0).scores(points).argmax() == 300
    identical_points = np.ones((5, 2))
    assert fit_forest(identical_points, 10, 64, 0).scores(
        identical_points
    ) == pytest.approx(0.5)


def test_threshold_uses_midpoint_and_respects_clean_class_weight(spark):
    def compute_threshold(rows, clean_weight):
        return calibrate_threshold(
            make_dataframe(spark, "anomaly_score double, label int", rows), clean_weight
        )

    assert compute_threshold([(0.4, 1), (0.8, 0)], 1) == pytest.approx(0.6, abs=0.002)
    overlapping = [(0.4, 1), (0.6, 0), (0.6, 0), (0.7, 1)]
    assert (
        compute_threshold(overlapping, 1)
        < 0.6
        < 0.7
        < compute_threshold(overlapping, 3)
    )


def test_rules_generalize_to_unlabeled_documents(spark):
    texts, quality = make_labeled_texts(600)
    labels = make_dataframe(
        spark, LABEL_SCHEMA, [*list(enumerate(quality))[:300], (400, None), (None, 1)]
    )
    result_df = apply_quality_rules(make_corpus(spark, texts), labels)
    predictions = [is_kept for _, is_kept in collect_rows(result_df, "doc_id", "kept")]
    assert np.mean(np.equal(predictions, quality)[300:]) >= 0.99


def test_rules_agree_with_sample_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    predictions = dict(collect_rows(result_df, "doc_id", "kept"))
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels])
        >= 0.98
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(500, bool), rng.random((500, 12)) < 0.5])
    labels = (rng.random(500) < np.where(design[:, 1], 0.9, 0.2)).astype(float)
    weights = fit_lasso_logistic(design, labels, 0.03)
    gradient = design.T @ (1 / (1 + np.exp(-(design @ weights))) - labels) / 500
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([0, -0.03], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.03


def test_compiled_rules_recover_conjunction(spark):
    x, y, noise = np.random.default_rng(0).random((3, 2000))
    labels = ((x > 0.5) & (y < 0.3)).astype(float)
    model = fit_rule_ensemble({"x": x, "y": y, "noise": noise}, labels, 20, 2, 0.003, 0)
    assert 0 < len(model.weights) <= 10 and "noise" not in str(model)
    corners = make_dataframe(
        spark, "x double, y double", [(0.1, 0.1), (0.1, 0.9), (0.9, 0.1), (0.9, 0.9)]
    )
    scored = collect_rows(corners.withColumn("p", model.probability()))
    assert [round(p) for *_, p in scored] == [0, 0, 1, 0]


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = collect_rows(queries.quality_scores(spark, sample_dir))
    predictions = {doc_id: label for doc_id, held_out, _, label in scores if held_out}
    labels = read_sample_rows(sample_dir, "labels")
    is_correct = [
        predictions[r["doc_id"]] == r["quality"]
        for r in labels
        if r["doc_id"] in predictions
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [
        (r["doc_id"], r["quality"] ^ (r["doc_id"] in predictions)) for r in labels
    ]
    documents = make_arrow_table(
        SCHEMAS["documents"], read_sample_rows(sample_dir, "documents")
    )
    flipped_dir = land(
        tmp_path,
        labels=make_arrow_table(SCHEMAS["labels"], flipped_labels),
        documents=documents,
    )
    assert collect_rows(queries.quality_scores(spark, flipped_dir)) == scores


def test_scores_are_defined_for_edge_case_rows_and_missing_labels(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    documents = make_dataframe(spark, "doc_id bigint, text string", rows)
    unlabeled_df = score_quality(documents, make_dataframe(spark, LABEL_SCHEMA, []))
    assert collect_values(unlabeled_df, "score") == [0.5] * len(rows)
    single_class_scores = collect_values(
        score_quality(documents, make_dataframe(spark, LABEL_SCHEMA, [(1, 1), (1, 1)])),
        "score",
    )
    assert all(0.5 < score < 1 for score in single_class_scores)


def test_empty_input_produces_no_rows(spark):
    labels = make_dataframe(spark, LABEL_SCHEMA, [(0, 1)])
    assert score_quality(make_corpus(spark, []), labels).isEmpty()
    assert apply_quality_rules(make_corpus(spark, []), labels).isEmpty()
