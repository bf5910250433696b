"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest of complete binary trees, stored one per row of each array.

    Node ``i`` has children ``2i`` and ``2i + 1``. A branch that terminates early routes all samples
    left, down to a leaf that stores its path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where 0.5 corresponds to the average path length."""
        row_indices = np.arange(len(points))
        n_leaves = self.path_lengths.shape[1]
        total_path_length = np.zeros(len(points))
        trees = zip(self.features, self.cuts, self.path_lengths, strict=True)
        for features, thresholds, path_lengths in trees:
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** -(
            total_path_length / len(self.cuts) / mean_path_length(self.rows_per_tree)
        )


def mean_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))


def fit_forest(
    points: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on its own random subsample of ``points``, which needs at least two rows."""
    rng = np.random.default_rng(seed)
    rows_per_tree = min(rows_per_tree, len(points))
    max_depth = math.ceil(math.log2(rows_per_tree))
    shape = (n_trees, 1 << max_depth)
    forest = IsolationForest(
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros(shape),
        rows_per_tree,
    )

    def build_subtree(tree: int, node: int, rows: np.ndarray) -> None:
        depth = node.bit_length() - 1
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            leaf = (node << (max_depth - depth)) - (1 << max_depth)
            forest.path_lengths[tree, leaf] = depth + mean_path_length(len(rows))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
        right_mask = rows[:, feature] > threshold
        build_subtree(tree, 2 * node, rows[~right_mask])
        build_subtree(tree, 2 * node + 1, rows[right_mask])

    for tree in range(n_trees):
        build_subtree(
            tree, 1, points[rng.choice(len(points), rows_per_tree, replace=False)]
        )
    return forest
