"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``l2`` regularizes leaf values, and ``bins`` caps the histogram bins per feature."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 3
    l2: float = 1.0
    bins: int = 64


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. A row moves to node ``left``, or ``left + 1`` if its ``feature`` exceeds ``threshold``.
    Leaves point to themselves and have an infinite threshold, so every traversal takes ``depth`` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``, vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit an ensemble to boolean ``labels``.

    ``constraints`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    thresholds = [_compute_bin_thresholds(column, config.bins) for column in features.T]
    binned = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T, strict=True)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    margins = np.full(len(labels), bias)
    nodes = []
    roots = []
    for _ in range(config.trees):
        probabilities = _sigmoid(margins)
        grad_stats = np.stack(
            [
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < config.depth and _find_best_split(
                binned[rows], grad_stats[:, rows], constraints, bounds, config
            )
            if not split:
                value = (
                    config.learning_rate
                    * _leaf_value_and_gain(
                        grad_stats[:, rows].sum(axis=1), bounds, config
                    )[0]
                )
                nodes[node] = (0, np.inf, node, value)
                margins[rows] += value
                continue
            feature, split_bin, midpoint = split
            # To preserve monotonicity, bound the leaf values in each subtree of a constrained split by the midpoint.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            left_bounds, right_bounds = {
                0: (bounds, bounds),
                1: (lower, upper),
                -1: (upper, lower),
            }[constraints[feature]]
            left_mask = binned[rows, feature] <= split_bin
            child = len(nodes)
            nodes[node] = (feature, thresholds[feature][split_bin], child, 0.0)
            nodes += [None, None]
            stack += [
                (child, rows[left_mask], depth + 1, left_bounds),
                (child + 1, rows[~left_mask], depth + 1, right_bounds),
            ]
    return Forest(
        bias, config.depth, np.array(roots), *map(np.array, zip(*nodes, strict=True))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return fewer than ``max_bins`` thresholds midway between adjacent values, at quantiles and in the widest gaps."""
    values = np.unique(column)
    if len(values) < 2:
        return np.empty(0)
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[: max_bins // 4]
    quantiles = np.quantile(
        column, np.linspace(0, 1, max_bins - 1 - max_bins // 4), method="lower"
    )
    lower_indices = np.union1d(
        widest_gaps, np.searchsorted(values, quantiles).clip(max=len(values) - 2)
    )
    return (values[lower_indices] + values[lower_indices + 1]) / 2


def _leaf_value_and_gain(
    sums: np.ndarray, bounds: tuple[float, float], config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the optimal leaf value within ``bounds`` and its gain from the negative gradient and Hessian sums."""
    value = np.clip(sums[0] / (sums[1] + config.l2), *bounds)
    return value, value * (2 * sums[0] - (sums[1] + config.l2) * value)


def _find_best_split(
    binned: np.ndarray,
    grad_stats: np.ndarray,
    constraints: Sequence[int],
    bounds: tuple[float, float],
    config: BoostingConfig,
) -> tuple[int, int, float] | None:
    """Return the best valid split as (feature, last left bin, midpoint of child values), or None if none has a gain."""
    histograms = np.array(
        [
            [np.bincount(bins, weights, config.bins) for bins in binned.T]
            for weights in grad_stats
        ]
    )
    left_sums = histograms.cumsum(axis=2)
    right_sums = left_sums[:, :, -1:] - left_sums
    (left_value, left_gain), (right_value, right_gain) = _leaf_value_and_gain(
        left_sums, bounds, config
    ), _leaf_value_and_gain(right_sums, bounds, config)
    is_valid = np.minimum(left_sums[2], right_sums[2]) >= config.min_leaf_rows
    is_valid &= np.array(constraints)[:, None] * (right_value - left_value) >= 0
    gain = np.where(
        is_valid,
        left_gain
        + right_gain
        - _leaf_value_and_gain(grad_stats.sum(axis=1), bounds, config)[1],
        0,
    )
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-6
        else None
    )
