"""An isolation forest (Liu, Ting and Zhou, "Isolation Forest", 2008) with vectorized scoring.

Each tree splits its sample on random features at random thresholds, so anomalies are isolated in few splits.
The training sample may contain only inliers, so path lengths also account for the probability that a row
outside a node's range would be isolated at that node by a random split on its most out-of-range feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, indexed by tree and node. The children of node n are 2n + 1 and 2n + 2.

    Attributes:
        low, high: per-feature minimum and maximum of the samples at each node.
        sizes: the number of samples at each node.
        feature, split: the split feature (-1 for leaves) and threshold. Rows above the threshold go right.
    """

    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    feature: np.ndarray
    split: np.ndarray

    @staticmethod
    def fit(
        rows: np.ndarray, n_trees: int = 100, max_samples: int = 256, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of up to ``max_samples`` rows. Requires at least two rows."""
        rng = np.random.default_rng(seed)
        max_samples = min(max_samples, len(rows))
        n_nodes = (2 << (max_samples - 1).bit_length()) - 1
        low, high = np.zeros((2, n_trees, n_nodes, rows.shape[1]), np.float32)
        sizes = np.zeros((n_trees, n_nodes))
        feature = np.full((n_trees, n_nodes), -1)
        split = np.zeros((n_trees, n_nodes))
        for tree in range(n_trees):
            stack = [
                (0, rng.choice(rows, max_samples, replace=False).astype(np.float32))
            ]
            while stack:
                node, samples = stack.pop()
                idx = (tree, node)
                low[idx], high[idx], sizes[idx] = (
                    samples.min(axis=0),
                    samples.max(axis=0),
                    len(samples),
                )
                candidate_features = np.flatnonzero(low[idx] < high[idx])
                if len(candidate_features) and 2 * node + 1 < n_nodes:
                    feature[idx] = split_feature = rng.choice(candidate_features)
                    split[idx] = rng.uniform(
                        low[idx][split_feature], high[idx][split_feature]
                    )
                    right_mask = samples[:, split_feature] > split[idx]
                    stack += [
                        (2 * node + 1, samples[~right_mask]),
                        (2 * node + 2, samples[right_mask]),
                    ]
        return IsolationForest(
            low.transpose(2, 0, 1).copy(),
            high.transpose(2, 0, 1).copy(),
            sizes,
            feature,
            split,
        )

    def score(self, rows: np.ndarray, min_range: float) -> np.ndarray:
        """Return anomaly scores, from about 0.5 or less for inliers up to 1 for immediately isolated rows.

        Args:
            min_range: lower bound on each feature's range, so that a tiny deviation in a feature that is
                constant in the training sample does not isolate a row.
        """
        feature_ranges = np.maximum(self.high[:, :, 0] - self.low[:, :, 0], min_range)
        batches = np.array_split(
            rows.astype(np.float32), len(rows) // _ROWS_PER_BATCH + 1
        )
        path_lengths = np.concatenate(
            [
                self._path_lengths(batch, feature_ranges).mean(axis=1)
                for batch in batches
            ]
        )
        return 2 ** (-path_lengths / _average_path_length(self.sizes[0, 0]))

    def _path_lengths(self, rows: np.ndarray, feature_ranges: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each row in each tree."""
        roots = np.arange(0, self.sizes.size, self.sizes.shape[1])
        row_idx = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(roots)), np.int64)
        remaining_depth = _average_path_length(self.sizes)
        path_lengths = np.zeros(node.shape)
        p_reach = np.ones(node.shape)
        while p_reach.any():
            idx, p_isolated = roots + node, 0
            for low, high, values, feature_range in zip(
                self.low, self.high, rows.T[:, :, None], feature_ranges
            ):
                distance = np.maximum(
                    np.maximum(low.take(idx) - values, values - high.take(idx)), 0
                )
                p_isolated = np.maximum(
                    p_isolated, distance / (distance + feature_range)
                )
            feature = self.feature.take(idx)
            is_leaf = feature < 0
            path_lengths += p_reach * np.where(
                is_leaf, remaining_depth.take(idx) * (1 - p_isolated) + p_isolated, 1
            )
            p_reach *= (1 - p_isolated) * ~is_leaf
            node = np.where(
                is_leaf,
                node,
                2 * node + 1 + (rows[row_idx, feature] > self.split.take(idx)),
            )
        return path_lengths


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the mean leaf depth of a random binary tree built on ``n_samples`` rows."""
    harmonic = np.concatenate([[1], np.cumsum(1 / np.arange(1, np.max(n_samples) + 1))])
    return 2 * (harmonic[n_samples.astype(np.int64)] - 1)
