"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_REGULARISATION = 1.0
_MIN_HESSIAN = 0.5


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees of equal depth, with one array row per tree.

    Node ``n`` sends a sample to node ``2n + 2`` if its feature exceeds the threshold, and otherwise to
    ``2n + 1``. A node that does not split has an infinite threshold. Leaves hold log-odds.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, traversing all trees together one level at a time."""
        tree_indices = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _logistic(
            self.prior + self.leaves[tree_indices, nodes - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> GradientBoostedTrees:
    """Fit a model by minimising the logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    edges = np.stack([_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    n_internal = (1 << depth) - 1
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = GradientBoostedTrees(
        prior,
        np.zeros((trees, n_internal), np.int64),
        np.zeros((trees, n_internal)),
        np.zeros((trees, n_internal + 1)),
    )
    log_odds = np.full(len(labels), prior)
    sample_indices = np.arange(len(labels))
    for tree in range(trees):
        probabilities = _logistic(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for width in (1 << level for level in range(depth)):
            split_features, split_bins = _find_best_splits(
                bins, nodes, width, residuals, hessians
            )
            model.features[tree, width - 1 : 2 * width - 1] = split_features
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[split_features[nodes], sample_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _L2_REGULARISATION)
        )
        log_odds += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges, the last of which is infinite.

    Half of the edges are quantiles. The others are evenly spaced, so that a wide gap between two clusters
    of values contains an edge, even if one cluster is small.
    """
    if not len(values):
        return np.full(_BINS, np.inf)
    fractions = np.arange(1, _BINS // 2 + 1) / (_BINS // 2)
    uniform_edges = values.min() + np.ptp(values) * fractions[:-1]
    return np.sort(
        np.concatenate([np.quantile(values, fractions), uniform_edges, [np.inf]])
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as (feature, last bin of the left child)."""
    node_bins = nodes * _BINS + bins

    def sum_per_child(weights: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, weights, width * _BINS).reshape(width, _BINS)
                for indices in node_bins
            ],
            1,
        )
        left = histograms.cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    residual_sums = sum_per_child(residuals)
    hessian_sums = sum_per_child(hessians)
    scores = (residual_sums**2 / (hessian_sums + _L2_REGULARISATION)).sum(axis=0)
    gains = np.where(
        hessian_sums.min(axis=0) >= _MIN_HESSIAN, scores - scores[:, :, -1:], 0
    )
    # Break ties by splitting in the middle of the widest gap, which leaves the largest margin for unseen samples.
    best_gains = gains.max(axis=(1, 2))
    is_best = gains >= best_gains[:, None, None] * (1 - 1e-9)
    features = is_best.sum(axis=2).argmax(axis=1)
    cumulative_ties = is_best[np.arange(width), features].cumsum(axis=1)
    return features, np.where(
        best_gains > 1e-9,
        (2 * cumulative_ties > cumulative_ties[:, -1:]).argmax(axis=1),
        _BINS - 1,
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
