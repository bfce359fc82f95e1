"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``. A node with no
useful split sends all rows left. Inference therefore takes one vectorised step per level across all rows and trees.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. Each tree samples a ``feature_share`` fraction of the features so none dominates."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 255
    l2: float = 0.1
    min_leaf_rows: int = 2
    feature_share: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """A fitted ensemble: each tree's split features and thresholds, and the log-odds its leaves add to ``base``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of the feature matrix."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - num_internal].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> GradientBoostedTrees:
    """Minimise logistic loss with one Newton step per tree. With no training rows, the model always predicts 0.5."""
    num_internal = 2**config.depth - 1
    num_features = samples.shape[1]
    model = GradientBoostedTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, num_internal), np.int64),
        thresholds=np.full((config.trees, num_internal), np.inf),
        leaves=np.zeros((config.trees, num_internal + 1)),
    )
    edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ],
        np.int16,
    )
    log_odds = np.full(len(samples), model.base)
    row_indices = np.arange(len(samples))
    rng = np.random.default_rng(config.seed)

    for tree in range(config.trees):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(num_features)[
            : max(1, round(num_features * config.feature_share))
        ]
        nodes = np.zeros(len(samples), np.int64)
        for level in range(config.depth):
            num_nodes = 2**level
            gains = np.hstack(
                [
                    _split_gains(
                        nodes, num_nodes, binned[feature], residuals, hessians, config
                    )
                    for feature in sampled_features
                ]
            )
            best_indices, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
            features = sampled_features[best_indices]
            split_bins = np.where(gains.max(axis=1) > 1e-9, split_bins, config.bins - 1)
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], row_indices] > split_bins[nodes]
            )
        newton_steps = np.bincount(nodes, residuals, num_internal + 1) / (
            np.bincount(nodes, hessians, num_internal + 1) + config.l2
        )
        model.leaves[tree] = config.learning_rate * newton_steps
        log_odds += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints between adjacent observed values near each quantile, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= num_bins:
        quantile_indices = np.searchsorted(
            np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
        )
        midpoints = midpoints[
            np.unique(np.minimum(quantile_indices, len(midpoints) - 1))
        ]
    return np.concatenate([midpoints, np.full(num_bins - len(midpoints), np.inf)])


def _split_gains(
    nodes: np.ndarray,
    num_nodes: int,
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Return the gain from splitting after each bin of one feature, for each of a level's ``num_nodes`` nodes."""
    flat_indices = nodes * config.bins + bins
    histograms = [
        np.bincount(flat_indices, weights, num_nodes * config.bins)
        for weights in (residuals, hessians, None)
    ]
    left = np.cumsum(np.reshape(histograms, (3, num_nodes, config.bins)), axis=2)
    parent = left[:, :, -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    return np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0.0
    )
