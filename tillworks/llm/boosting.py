"""Gradient-boosted trees with isotonic calibration, for a dense feature matrix of bounded size.

This implementation fits roughly ten thousand samples in about a second. Spark ML's trainer would
run a job for every level of every tree of every fold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import sigmoid

_TREES, _DEPTH, _BINS, _FOLDS = 40, 3, 64, 4
_LEARNING_RATE, _RIDGE, _MIN_GAIN = 0.25, 1.0, 1.0
_FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row. Node i has children 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.leaves))
        node_ids = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(_DEPTH):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return self.leaves[tree_ids, node_ids - self.features.shape[1]].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """One forest per fold, plus an isotonic curve that maps their mean margin to a probability."""

    forests: list[Forest]
    margins: np.ndarray
    frequencies: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        mean_margins = np.zeros(len(samples))
        for forest in self.forests:
            mean_margins += forest.margins(samples) / len(self.forests)
        return np.interp(mean_margins, self.margins, self.frequencies)


def fit_calibrated(samples: np.ndarray, labels: np.ndarray) -> CalibratedTrees:
    """Fit one forest per fold, then fit the calibration curve on the out-of-fold margins.

    With fewer than two classes, the model predicts a constant: the only label, or 0 for empty input.
    """
    if len(np.unique(labels)) < 2:
        return CalibratedTrees([], np.zeros(1), np.full(1, float(labels.any())))
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    forests, margins = [], np.empty(len(labels))
    for fold in range(_FOLDS):
        is_holdout = fold_ids == fold
        forests.append(fit_forest(samples[~is_holdout], labels[~is_holdout], seed=fold))
        margins[is_holdout] = forests[-1].margins(samples[is_holdout])
    return CalibratedTrees(forests, *fit_isotonic(margins, labels))


def fit_forest(samples: np.ndarray, labels: np.ndarray, seed: int = 0) -> Forest:
    """Fit trees by Newton boosting on log loss, subsampling the binned features for each tree."""
    rng = np.random.default_rng(seed)
    num_features = samples.shape[1]
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins, trees = np.zeros(len(labels)), []
    for _ in range(_TREES):
        feature_subset = rng.permutation(num_features)[
            : int(np.ceil(_FEATURE_FRACTION * num_features))
        ]
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        split_features, split_bins, leaf_ids = _grow_tree(
            bins[feature_subset], residuals, hessians
        )
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, x, 1 << _DEPTH) for x in (residuals, hessians)
        )
        leaves = _LEARNING_RATE * residual_sums / (hessian_sums + _RIDGE)
        margins += leaves[leaf_ids]
        trees.append(
            (
                feature_subset[split_features],
                bin_edges[feature_subset[split_features], split_bins],
                leaves,
            )
        )
    return Forest(*map(np.stack, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values; the last edge is infinity."""
    values = np.unique(column)
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree and return each node's split feature and split bin, and each sample's leaf index.

    Bins up to and including the split bin go to the left child. A node whose best gain is below
    ``_MIN_GAIN`` sends all of its samples left.
    """
    split_features, split_bins = [], []
    node_ids = np.zeros(len(residuals), np.intp)
    for level in range(_DEPTH):
        hist_indices, num_nodes = node_ids * _BINS + bins, 1 << level
        cum_resid, cum_hess = (
            _compute_cumulative_histograms(hist_indices, x, num_nodes)
            for x in (residuals, hessians)
        )
        left_scores = cum_resid**2 / (cum_hess + _RIDGE)
        right_scores = (cum_resid[..., -1:] - cum_resid) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _RIDGE
        )
        gains = (left_scores + right_scores - left_scores[..., -1:]).reshape(
            num_nodes, -1
        )
        best_feature, best_bin = np.divmod(gains.argmax(axis=1), _BINS)
        best_bin[gains.max(axis=1) < _MIN_GAIN] = _BINS - 1
        node_ids = 2 * node_ids + (
            bins[best_feature[node_ids], np.arange(len(node_ids))] > best_bin[node_ids]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids


def _compute_cumulative_histograms(
    hist_indices: np.ndarray, values: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return cumulative sums of ``values`` over the bins, indexed by (node, feature, bin)."""
    histograms = [
        np.bincount(indices, values, num_nodes * _BINS).reshape(num_nodes, _BINS)
        for indices in hist_indices
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its breakpoints."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for max_margin, label_sum, count in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        min_margin = max_margin
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            min_margin, _, prev_label_sum, prev_count = pools.pop()
            label_sum = label_sum + prev_label_sum
            count = count + prev_count
        pools.append((min_margin, max_margin, label_sum, count))
    pool_stats = np.array(pools)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
