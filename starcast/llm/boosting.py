"""Gradient-boosted trees small enough to be serialized with a task and evaluated inline during a scan."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starcast.llm.calibration import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node i goes to 2i + 1 if its feature exceeds its threshold, else to 2i."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimize log loss with Newton boosting and histogram-based split finding (Chen and Guestrin 2016)."""
        n_features = samples.shape[1]
        n_leaves = 1 << depth
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
        )
        flat_bins = bins + _NUM_BINS * np.arange(n_features)
        trees = cls(
            np.zeros((n_trees, n_leaves), int), *np.zeros((2, n_trees, n_leaves))
        )
        scores = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            trees.features, trees.cuts, trees.leaves
        ):
            probs, node = sigmoid(scores), np.ones(len(samples), int)
            residuals, hessians = labels - probs, probs * (1 - probs)
            for width in 1 << np.arange(depth):
                feature, split_bin = _find_best_splits(
                    flat_bins, node - width, width, residuals, hessians
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    feature,
                    edges[feature, split_bin],
                )
                node = 2 * node + (
                    samples[row_indices, features[node]] > thresholds[node]
                )
            residual_sums, hessian_sums = (
                np.bincount(node - n_leaves, stat, n_leaves)
                for stat in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            scores += leaves[node - n_leaves]
        return trees

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds of each sample."""
        (n_trees, n_leaves), row_indices = (
            self.leaves.shape,
            np.arange(len(samples))[:, None],
        )
        tree = np.arange(n_trees)
        node = np.ones((len(samples), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                samples[row_indices, self.features[tree, node]] > self.cuts[tree, node]
            )
        return self.leaves[tree, node - n_leaves].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges. The last is infinite, so splitting on it sends every sample to the left child."""
    return np.append(
        np.quantile(
            np.unique(values), np.linspace(0, 1, _NUM_BINS - 1), method="lower"
        ),
        np.inf,
    )


def _find_best_splits(
    flat_bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and the last left-child bin of the highest-gain split for each node in a level."""
    n_features = flat_bins.shape[1]
    hist_indices = (flat_bins + (node * n_features * _NUM_BINS)[:, None]).ravel()
    shape = (n_nodes, n_features, _NUM_BINS)
    cum_residual, cum_hessian = (
        np.bincount(hist_indices, np.repeat(stat, n_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + _L2_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
    )
