"""Gradient-boosted trees for a yes-or-no label, fitted on a bounded sample and applied inside tasks."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log odds as probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees, one per row. Node n sends a row to 2n + 1 if its feature exceeds the limit, else to 2n."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of each row."""
        total = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        n_leaves = self.leaves.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (rows[everyone, features[nodes]] > limits[nodes])
            total += leaves[nodes - n_leaves]
        return total


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
) -> BoostedTrees:
    """Newton boosting of the logistic loss. Trees grow level by level, from histograms of binned features."""
    n_rows, n_features = rows.shape
    edges = np.stack(
        [
            np.quantile(np.unique(column), np.linspace(0, 1, _NUM_BINS))
            for column in rows.T
        ]
    )
    edges[:, -1] = np.inf
    bins = np.column_stack(
        [np.searchsorted(limits, column) for limits, column in zip(edges, rows.T)]
    )
    cells = bins + _NUM_BINS * np.arange(n_features)
    shape = (n_trees, 2**depth)
    model = BoostedTrees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
    margins = np.zeros(n_rows)

    for tree in range(n_trees):
        chances = sigmoid(margins)
        residuals, curvatures, nodes = (
            labels - chances,
            chances * (1 - chances),
            np.zeros(n_rows, np.int64),
        )
        for width in (2**level for level in range(depth)):
            places, size = (
                cells + nodes[:, None] * n_features * _NUM_BINS
            ).ravel(), width * n_features * _NUM_BINS
            pull, mass = (
                np.bincount(places, np.repeat(values, n_features), size)
                .reshape(width, n_features, _NUM_BINS)
                .cumsum(2)
                for values in (residuals, curvatures)
            )
            gains = pull**2 / (mass + _L2_PENALTY) + (pull[..., -1:] - pull) ** 2 / (
                mass[..., -1:] - mass + _L2_PENALTY
            )
            feature, last_bin = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), _NUM_BINS
            )
            model.features[tree, width : 2 * width] = feature
            model.limits[tree, width : 2 * width] = edges[feature, last_bin]
            nodes = 2 * nodes + (
                bins[np.arange(n_rows), feature[nodes]] > last_bin[nodes]
            )
        pull, mass = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, curvatures)
        )
        model.leaves[tree] = rate * pull / (mass + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Platt scaling: the slope and intercept that turn held-out margins into the log odds of their labels."""
    n_yes, n_no = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_yes + 1) / (n_yes + 2), 1 / (n_no + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    step = np.ones(2)
    # A quarter bounds the logistic curvature, so each of these steps lowers the loss.
    inverse = np.linalg.pinv(inputs.T @ inputs / 4)
    while np.abs(step).max() > 1e-6:
        step = inverse @ (inputs.T @ (targets - sigmoid(inputs @ weights)))
        weights += step
    return weights
