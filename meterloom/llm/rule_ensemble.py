"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) and its training routines.

Shallow boosted trees generate candidate rules, each a conjunction of threshold conditions, and
lasso regularisation selects a small subset of them.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

SPLITS_PER_FEATURE = 128
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.3
LASSO_TOLERANCE = 1e-6

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold condition: ``feature > cut`` if ``above``, otherwise ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def test(self, values):
        """Evaluate the condition on a NumPy array or Spark column."""
        return values > self.cut if self.above else values <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model: the log odds of label 1 are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as a Spark expression over the feature columns."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            matches = reduce(
                operator.and_,
                (condition.test(col(condition.feature)) for condition in rule),
            )
            terms.append(when(matches, weight).otherwise(0.0))
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        lines = [
            f"{w:+.3f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> RuleEnsemble:
    """Fit on 0/1 labels. If either class is missing, the model predicts the smoothed class prior."""
    prior = float(np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.25)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _boosted_tree_paths(features, labels, prior, n_trees, depth, seed), key=len
    ):
        matches = _evaluate_rule(rule, features)
        rules_by_mask.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_mask.values())
    design_matrix = np.column_stack(
        [np.ones(len(labels), bool), *(_evaluate_rule(r, features) for r in rules)]
    )
    intercept, *weights = fit_lasso_logistic(design_matrix, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights, strict=True) if w}
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for binary columns by accelerated proximal gradient; the first is not penalised."""
    packed_patterns, pattern_indices = np.unique(
        np.packbits(design_matrix, axis=1), axis=0, return_inverse=True
    )
    patterns = np.unpackbits(
        packed_patterns, axis=1, count=design_matrix.shape[1]
    ).astype(float)
    pattern_freqs = np.bincount(pattern_indices.ravel()) / len(labels)
    positive_freqs = np.bincount(pattern_indices.ravel(), labels) / len(labels)
    step_size = 4 / np.linalg.norm(patterns * np.sqrt(pattern_freqs)[:, None], 2) ** 2
    shrinkage = np.r_[0, np.full(design_matrix.shape[1] - 1, step_size * penalty)]

    weights = lookahead = np.zeros(design_matrix.shape[1])
    momentum_steps = 0
    while True:
        new_weights = lookahead - step_size * patterns.T @ (
            pattern_freqs * _sigmoid(patterns @ lookahead) - positive_freqs
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - shrinkage, 0
        )
        if np.abs(new_weights - lookahead).max() < step_size * LASSO_TOLERANCE:
            return new_weights
        should_restart = (lookahead - new_weights) @ (new_weights - weights) > 0
        momentum_steps = 0 if should_restart else momentum_steps + 1
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)


def _boosted_tree_paths(
    features: Features,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield the path to each non-root node of each tree. Each tree samples half of the features."""
    rng = np.random.default_rng(seed)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        sampled_features = rng.permutation(list(features))[
            : len(features) // 2 + 1
        ].tolist()
        probabilities = _sigmoid(log_odds)
        stack: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            residuals = labels[rows] - probabilities[rows]
            splits = (
                (*_best_split(bins[name][rows], residuals), name)
                for name in sampled_features
            )
            gain, split_bin, name = max(splits) if len(path) < depth else (0, 0, "")
            if gain <= 1e-9:
                hessian = probabilities[rows] @ (1 - probabilities[rows])
                log_odds[rows] += LEARNING_RATE * residuals.sum() / (hessian + 1)
                continue
            values, is_above = features[name][rows], bins[name][rows] > split_bin
            midpoint = float(values[~is_above].max() + values[is_above].min()) / 2
            for above in (False, True):
                child_path = (*path, Condition(name, above, midpoint))
                stack.append((child_path, rows[is_above == above]))
                yield child_path


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    return np.unique(
        np.quantile(values, np.linspace(0, 1, SPLITS_PER_FEATURE), method="lower")
    )


def _best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """Return the largest reduction in squared error and the last bin on the left of that split."""
    n_left = np.bincount(bins).cumsum()
    sum_left = np.bincount(bins, residuals).cumsum()
    n_right = len(bins) - n_left
    centred_sum_left = sum_left - n_left * residuals.mean()
    gains = centred_sum_left**2 * len(bins) / np.maximum(n_left * n_right, 1)
    gains[np.minimum(n_left, n_right) < MIN_LEAF_ROWS] = 0
    return gains.max(), gains.argmax()


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.test(features[condition.feature]) for condition in rule]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree, since hundreds of chained additions are too deep for Spark's analyzer."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
