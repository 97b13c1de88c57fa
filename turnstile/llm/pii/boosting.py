"""Gradient-boosted binary classifier, trained on a bounded sample and applied on executors.

MLlib's trees only score DataFrame rows, so regrouping the candidates by document would need a
shuffle. This model is a few small arrays, which lets a task score each document locally.
"""

from typing import NamedTuple

import numpy as np

from turnstile.llm.calibration import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree. Node n routes to 2n + 2 above its threshold, else to 2n + 1."""

    feature: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``features``."""
        node = np.zeros(len(features), np.int64)
        row_indices = np.arange(len(features))
        for _ in range(len(self.cut).bit_length()):
            node = (
                2 * node
                + 1
                + (features[row_indices, self.feature[node]] > self.cut[node])
            )
        return self.leaves[node - len(self.cut)]


def _grow_tree(
    binned: np.ndarray,
    bin_edges: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level by level, choosing the highest-gain splits from gradients and Hessians."""
    n_rows, n_features = binned.shape
    node, split_features, split_bins = np.zeros(n_rows, np.int64), [], []
    for level in range(depth):
        hist_indices = (
            (node[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + binned
        ).ravel()
        grad_sums, hess_sums = (
            np.bincount(
                hist_indices,
                np.repeat(values, n_features),
                2**level * n_features * _NUM_BINS,
            )
            .reshape(2**level, n_features, _NUM_BINS)
            .cumsum(axis=2)
            for values in (grad, hess)
        )
        left_gain = grad_sums**2 / (hess_sums + _L2_PENALTY)
        right_gain = (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + _L2_PENALTY
        )
        feature, split_bin = np.divmod(
            (left_gain + right_gain).reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        split_features.append(feature)
        split_bins.append(split_bin)
        node = 2 * node + (binned[np.arange(n_rows), feature[node]] > split_bin[node])
    grad_sums, hess_sums = (
        np.bincount(node, values, 2**depth) for values in (grad, hess)
    )
    leaves = -grad_sums / (hess_sums + _L2_PENALTY)
    feature = np.concatenate(split_features)
    return Tree(feature, bin_edges[feature, np.concatenate(split_bins)], leaves)


class BoostedTrees(NamedTuple):
    """A tree ensemble whose predictions sum to the log odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit ``n_trees`` trees by gradient boosting on the logistic loss."""
        bin_edges = np.quantile(
            features, np.arange(_NUM_BINS) / _NUM_BINS, axis=0, method="lower"
        ).T
        bin_edges[:, -1] = np.inf
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
        )
        trees, margins = [], np.zeros(len(features))
        for _ in range(n_trees):
            probs = sigmoid(margins)
            tree = _grow_tree(
                binned, bin_edges, probs - labels, probs * (1 - probs), depth
            )
            trees.append(tree._replace(leaves=learning_rate * tree.leaves))
            margins += trees[-1].predict(features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row of ``features``."""
        return sum(tree.predict(features) for tree in self.trees)
