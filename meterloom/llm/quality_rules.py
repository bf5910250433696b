"""Quality filtering with two fixed thresholds followed by an isolation forest over text statistics.

The forest is unsupervised. Label values are used only to calibrate the anomaly score threshold at
which a document is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit

from meterloom.llm.isolation_forest import IsolationForest, fit_forest
from meterloom.llm.labels import collect_training_sample, with_label
from meterloom.llm.tables import stage_dataframe
from meterloom.llm.text_statistics import compute_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Digit and line-length features are excluded: their high variance in clean text masks anomalies.
RULE_STATISTICS = (
    "mean_word_length",
    "symbol_share",
    "letter_share",
    "capital_share",
    "dup_line_share",
    "repeat_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
)

SCORE_STEPS = 1000


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    n_trees: int = 300,
    rows_per_tree: int = 32,
    max_training_rows: int = 20_000,
    clean_weight: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's text statistics with ``base_failed``, ``anomaly_score`` and a ``kept`` flag.

    The forest is fitted on up to ``max_training_rows`` labelled documents that pass the fixed
    thresholds. Each tree uses a small subsample, so any one type of low-quality text is rare in it
    and is isolated early. The score threshold is calibrated on all labelled documents that pass;
    rejecting a clean document costs ``clean_weight`` times as much as keeping a bad one.

    Null and empty texts fail the minimum word count. Returns one row per input row, including null
    and duplicate ids; other columns are ignored. With fewer than two labelled documents, the score
    is null and only the fixed thresholds apply.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    statistics = stage_dataframe(
        compute_text_statistics(documents).withColumn("base_failed", base_failed),
        "measured",
    )
    labelled = with_label(statistics.filter("NOT base_failed"), labels)

    sample = collect_training_sample(labelled, RULE_STATISTICS, max_training_rows)
    if len(sample) < 2:
        unscored = statistics.withColumn("anomaly_score", lit(None).cast("double"))
        return unscored.withColumn("kept", ~col("base_failed"))

    score = anomaly_score(fit_forest(sample, n_trees, rows_per_tree, seed))
    threshold = calibrate_threshold(
        labelled.withColumn("anomaly_score", score), clean_weight
    )
    passes_rules = ~col("base_failed") & (col("anomaly_score") < threshold)
    return statistics.withColumn("anomaly_score", score).withColumn(
        "kept", passes_rules
    )


def anomaly_score(forest: IsolationForest) -> Column:
    """Return a column that scores the ``RULE_STATISTICS`` features with the isolation forest."""

    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.scores(np.column_stack([c.to_numpy() for c in columns])))

    return arrow_udf(score, "double")(*RULE_STATISTICS)


def calibrate_threshold(scored: DataFrame, clean_weight: float) -> float:
    """Return the ``anomaly_score`` rejection threshold that minimises weighted error on ``label``.

    Ties are broken by taking the middle threshold, which leaves a margin on both sides.
    """
    score_bin = floor(col("anomaly_score") * SCORE_STEPS)
    counts = np.zeros((2, SCORE_STEPS + 2))
    for label, bin_index, count in scored.groupBy("label", score_bin).count().collect():
        counts[label, bin_index + 1] = count
    bad_below, clean_below = counts.cumsum(axis=1)
    cost = bad_below + clean_weight * (clean_below[-1] - clean_below)
    best_bins = np.flatnonzero(cost == cost.min())
    return float(best_bins[len(best_bins) // 2] / SCORE_STEPS)
