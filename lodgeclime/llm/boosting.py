"""Gradient-boosted binary classification and isotonic calibration on an in-memory sample."""

import math
from dataclasses import dataclass

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.2
NUM_BINS = 64
L2_REGULARIZATION = 1.0
MIN_GAIN = 0.2
# Fraction of features sampled per tree, so that the model doesn't rely on a single feature.
FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n goes to 2n + 2 above its threshold, else 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    prior: float

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        tree_idx = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(tree_idx)), np.int64)
        for _ in range(self.cuts.shape[1].bit_length()):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_idx, nodes])
        return self.prior + self.leaves[tree_idx, nodes - self.cuts.shape[1]].sum(
            axis=1
        )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise-linear map from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities).clip(0, 1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> BoostedTrees:
    """Minimise the logistic loss by Newton steps, choosing splits from histograms."""
    bin_edges = np.stack([_compute_split_thresholds(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds, trees = np.full(len(labels), prior), []
    rng = np.random.default_rng(0)
    num_features = samples.shape[1]
    for _ in range(num_trees):
        feature_subset = rng.permutation(num_features)[
            : math.ceil(FEATURE_FRACTION * num_features)
        ]
        probabilities = 1 / (1 + np.exp(-log_odds))
        grad_hess = labels - probabilities, probabilities * (1 - probabilities)
        nodes, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(depth):
            subset_idx, split_bin = _find_best_splits(
                bins[:, feature_subset], nodes, 1 << level, grad_hess
            )
            feature = feature_subset[subset_idx]
            nodes = 2 * nodes + (
                bins[np.arange(len(nodes)), feature[nodes]] > split_bin[nodes]
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
        gradient, hessian = (np.bincount(nodes, stat, 1 << depth) for stat in grad_hess)
        leaves = LEARNING_RATE * gradient / (hessian + L2_REGULARIZATION)
        log_odds += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)), prior)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Empty input gives a constant zero."""
    values, inverse, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools = []
    for value, positives, count in zip(values, np.bincount(inverse, labels), counts):
        low = value
        while pools and pools[-1][2] / pools[-1][3] >= positives / count:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, value, positives, count))
    pools = np.array(pools or [(0.0, 0.0, 0, 1)])
    return Calibration(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))


def _compute_split_thresholds(column: np.ndarray) -> np.ndarray:
    """Return `NUM_BINS` thresholds midway between adjacent values. The last is inf (no split)."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin index of the highest-gain split for each node in a level."""
    num_features = bins.shape[1]
    flat_idx = (
        (nodes[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
    ).ravel()
    histograms = [
        np.bincount(
            flat_idx, stat.repeat(num_features), num_nodes * num_features * NUM_BINS
        )
        for stat in grad_hess
    ]
    left = np.reshape(histograms, (2, num_nodes, num_features, NUM_BINS)).cumsum(axis=3)
    parent = left[..., -1:]

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + L2_REGULARIZATION)

    gains = score_node(left) + score_node(parent - left) - score_node(parent)
    gains[..., -1] = MIN_GAIN
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)
