"""Gradient-boosted trees for binary classification, stored as flat node arrays.

Every tree is complete and stored in level order, so node ``n`` has children ``2n + 1`` and
``2n + 2``. Inference is vectorized across all rows and trees, with one step per level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 128


@dataclass(frozen=True)
class Forest:
    """A tree ensemble: split ``features``, ``thresholds`` and ``leaves``, with one row per tree.

    A sample goes right if its feature exceeds the threshold. Unused nodes have infinite thresholds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return _sigmoid(
            self.intercept + self.leaves[tree_idx, nodes - n_internal].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    l2_reg: float = 1.0,
) -> Forest:
    """Fit ``n_trees`` boosted trees on logistic loss, using histogram splits over quantile bins.

    In ``monotone_constraints``, 1 makes the probability non-decreasing in a feature and -1 makes it
    non-increasing. With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges = np.array([_bin_edges(col) for col in rows.T])
    binned = np.array(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, rows.T)]
    )
    margins, trees = np.full(len(rows), intercept), []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        features, bins, leaves, leaf_idx = _grow_tree(
            binned, residuals, hessians, np.array(monotone_constraints), depth, l2_reg
        )
        margins += learning_rate * leaves[leaf_idx]
        trees.append((features, edges[features, bins], learning_rate * leaves))
    return Forest(*map(np.array, zip(*trees)), intercept)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    quantiles = (
        np.unique(np.quantile(values, np.arange(1, BINS) / BINS)) if len(values) else []
    )
    return np.concatenate([quantiles, np.full(BINS - len(quantiles), np.inf)])


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    depth: int,
    l2_reg: float,
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return its split features, split bins, leaf values and per-row leaf indices.

    A split on a constrained feature must have monotonic child values, whose midpoint then bounds
    the values in both subtrees. Splitting at the last bin sends every row left, meaning no split.
    """
    features, bins = [], []
    row_idx = np.arange(len(residuals))
    nodes = np.zeros(len(residuals), np.intp)
    lower_bounds = np.array([-np.inf])
    upper_bounds = np.array([np.inf])
    for level in range(depth):
        n_nodes, hist_idx = 1 << level, nodes * BINS + binned

        def sum_by_side(weights: np.ndarray) -> np.ndarray:
            """Return sums of ``weights`` indexed by split side, node, feature and split bin."""
            histograms = np.array(
                [np.bincount(idx, weights, n_nodes * BINS) for idx in hist_idx]
            )
            left = (
                histograms.reshape(len(hist_idx), n_nodes, BINS)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )
            return np.array([left, left[..., -1:] - left])

        neg_grad = sum_by_side(residuals)
        hess = sum_by_side(hessians) + l2_reg
        values = np.clip(
            neg_grad / hess, lower_bounds[:, None, None], upper_bounds[:, None, None]
        )
        gains = (values * (neg_grad - values * hess / 2)).sum(axis=0)
        is_invalid = (constraints[:, None] * (values[1] - values[0]) < 0) | (
            hess == l2_reg
        ).any(0)
        gains[is_invalid], gains[..., -1] = -np.inf, np.finfo(float).min
        feature, split = np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), BINS)

        child_values = values[:, np.arange(n_nodes), feature, split].T
        midpoint = child_values.mean(axis=1, keepdims=True)
        upper_side = (constraints[feature] * (split < BINS - 1))[:, None] * [-1, 1]
        lower_bounds = np.where(upper_side > 0, midpoint, lower_bounds[:, None]).ravel()
        upper_bounds = np.where(upper_side < 0, midpoint, upper_bounds[:, None]).ravel()
        nodes = 2 * nodes + (binned[feature[nodes], row_idx] > split[nodes])
        features.append(feature)
        bins.append(split)
    return np.concatenate(features), np.concatenate(bins), child_values.ravel(), nodes
