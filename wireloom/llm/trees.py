"""Histogram-based decision trees stored as flat arrays: gradient boosting and random forests."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wireloom.llm.arrays import lengths_to_offsets

BINS = 64


@dataclass(frozen=True)
class Trees:
    """The nodes of a tree ensemble. Rows above a node's threshold go to its right child, at ``left + 1``.

    A leaf is its own left child and has an infinite threshold, so all rows can take the same number of steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def joined(cls, trees: Sequence["Trees"]) -> "Trees":
        roots = lengths_to_offsets([len(tree.left) for tree in trees])[:-1]
        nodes = [
            (tree.feature, tree.threshold, tree.left + root, tree.value)
            for tree, root in zip(trees, roots)
        ]
        return cls(
            roots, *map(np.concatenate, zip(*nodes)), max(tree.depth for tree in trees)
        )

    def leaf_values(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each row."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            node = self.left[node] + (
                np.take_along_axis(features, self.feature[node], 1)
                > self.threshold[node]
            )
        return self.value[node]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees whose leaf values sum to log odds."""

    prior: float
    trees: Trees

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        max_depth: int,
        learning_rate: float,
        seed: int,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking a Newton step on the logistic loss of the current ensemble."""
        builder = _HistogramTreeBuilder(
            features, max_depth, feature_share=0.5, smoothing=1.0, seed=seed
        )
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        log_odds, trees = np.full(len(labels), prior), []
        for _ in range(n_trees):
            probs = _sigmoid(log_odds)
            trees.append(
                builder.grow(learning_rate * (labels - probs), probs * (1 - probs))
            )
            log_odds += trees[-1].leaf_values(features)[:, 0]
        return cls(prior, Trees.joined(trees))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.prior + self.trees.leaf_values(features).sum(axis=1))


@dataclass(frozen=True)
class RandomForest:
    """A random forest whose leaf values are fractions of positive examples."""

    trees: Trees

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        max_depth: int,
        seed: int,
    ) -> "RandomForest":
        """Fit each tree on a bootstrap sample, considering a random third of the features at each node."""
        builder = _HistogramTreeBuilder(
            features, max_depth, feature_share=1 / 3, smoothing=1e-9, seed=seed
        )
        bootstrap_weights = (
            builder.random.poisson(1.0, len(labels)) for _ in range(n_trees)
        )
        return cls(
            Trees.joined(
                [
                    builder.grow(weights * labels, weights)
                    for weights in bootstrap_weights
                ]
            )
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self.trees.leaf_values(features).mean(axis=1)


class _HistogramTreeBuilder:
    """Bins the features once, and grows trees level by level from the per-bin sums."""

    def __init__(
        self,
        features: np.ndarray,
        max_depth: int,
        feature_share: float,
        smoothing: float,
        seed: int,
    ):
        self.random = np.random.default_rng(seed)
        self._depth = max_depth
        self._smoothing = smoothing
        self._n_offered = max(1, round(feature_share * features.shape[1]))
        self._edges = np.array([_bin_edges(column) for column in features.T])
        self._bins = np.column_stack(
            list(map(np.searchsorted, self._edges, features.T))
        ).astype(np.uint8)

    def grow(self, targets: np.ndarray, weights: np.ndarray) -> Trees:
        """Grow a tree in which each leaf value is the sum of its rows' targets divided by the sum of their weights."""
        rows = np.flatnonzero(weights)
        row_nodes = np.zeros(len(rows), np.int64)
        level_offset = 0
        n_nodes = 1
        levels = []
        while n_nodes:
            value, gain, feature, split_bin = self._best_splits(
                rows, row_nodes, n_nodes, targets[rows], weights[rows]
            )
            should_split = (gain > 1e-9) & (len(levels) < self._depth)
            child_offset = 2 * (np.cumsum(should_split) - 1)
            left = level_offset + np.where(
                should_split, n_nodes + child_offset, np.arange(n_nodes)
            )
            levels.append(
                (
                    feature,
                    np.where(should_split, self._edges[feature, split_bin], np.inf),
                    left,
                    value,
                )
            )
            rows = rows[should_split[row_nodes]]
            row_nodes = row_nodes[should_split[row_nodes]]
            row_nodes = child_offset[row_nodes] + (
                self._bins[rows, feature[row_nodes]] > split_bin[row_nodes]
            )
            level_offset = level_offset + n_nodes
            n_nodes = 2 * should_split.sum()
        return Trees(
            np.zeros(1, np.int64), *map(np.concatenate, zip(*levels)), len(levels) - 1
        )

    def _best_splits(
        self,
        rows: np.ndarray,
        row_nodes: np.ndarray,
        n_nodes: int,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the leaf value of each node in a level, and the gain, feature and bin index of its best split."""
        n_candidates = self._n_offered
        nodes = np.arange(n_nodes)
        candidate_features = self.random.random((n_nodes, len(self._edges))).argsort(
            axis=1
        )[:, :n_candidates]
        histogram_indices = (
            row_nodes[:, None] * n_candidates + np.arange(n_candidates)
        ) * BINS + self._bins[rows[:, None], candidate_features[row_nodes]]
        cum_target, cum_weight = (
            np.bincount(
                histogram_indices.ravel(),
                np.repeat(values, n_candidates),
                n_nodes * n_candidates * BINS,
            )
            .reshape(n_nodes, n_candidates, BINS)
            .cumsum(axis=2)
            for values in (targets, weights)
        )
        left_score = cum_target**2 / (cum_weight + self._smoothing)
        right_score = (cum_target[..., -1:] - cum_target) ** 2 / (
            cum_weight[..., -1:] - cum_weight + self._smoothing
        )
        gains = (left_score + right_score - left_score[..., -1:])[..., :-1].reshape(
            n_nodes, -1
        )
        best_candidate, split_bin = np.divmod(gains.argmax(axis=1), BINS - 1)
        value = cum_target[:, 0, -1] / (cum_weight[:, 0, -1] + self._smoothing)
        return (
            value,
            gains.max(axis=1),
            candidate_features[nodes, best_candidate],
            split_bin,
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges: half are quantiles, and the rest are evenly spaced to cover gaps in the data."""
    if not values.size:
        return np.zeros(BINS - 1)
    quantiles = np.quantile(values, np.linspace(0, 1, BINS // 2 + 1)[1:-1])
    return np.sort(
        np.concatenate(
            [quantiles, np.linspace(values.min(), values.max(), BINS // 2 + 2)[1:-1]]
        )
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
