"""An interpretable quality classifier built from a sparse rule ensemble over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterloom.llm.labels import collect_training_sample, with_label
from meterloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from meterloom.llm.tables import stage_dataframe
from meterloom.llm.text_statistics import RATIO_COLUMNS, compute_text_statistics

FEATURES = ("n_words", *RATIO_COLUMNS)


def fit_quality_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 30,
    depth: int = 3,
    penalty: float = 2e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a ``quality`` classifier on up to ``max_training_rows`` labelled rows of text statistics.

    Each rule has at most ``depth`` conditions. A higher L1 ``penalty`` selects fewer rules.
    """
    labelled = with_label(statistics, labels)
    targets, *feature_values = collect_training_sample(
        labelled, ("label", *FEATURES), max_training_rows
    ).T
    features = dict(zip(FEATURES, feature_values, strict=True))
    return fit_rule_ensemble(features, targets, n_trees, depth, penalty, seed)


def score_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of quality 1, for every row.

    The score depends only on the text. Null text is treated as empty, and other columns are
    ignored. With no labels, every score is 0.5. ``options`` are passed to
    :func:`fit_quality_classifier`.
    """
    statistics = stage_dataframe(
        compute_text_statistics(documents).select("doc_id", *FEATURES), "measured"
    )
    model = fit_quality_classifier(statistics, labels, **options)
    return statistics.select("doc_id", model.probability().alias("score"))
