"""Gradient-boosted trees with monotonic constraints, as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class TreeEnsemble:
    """Complete binary trees of one depth; node ``n`` has children ``2n + 1`` and ``2n + 2``.

    ``feature`` and ``threshold`` are (trees x inner nodes), ``value`` is
    (trees x leaves).  A row goes right where its feature exceeds the threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.base)
        each, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    smoothing: float = 5.0,
) -> TreeEnsemble:
    """Fit trees to 0/1 ``labels`` by the logistic loss.

    ``monotone`` holds -1, 0 or 1 per feature: with -1 the probability never
    rises as that feature grows.  A split on such a feature is allowed only if
    its leaves keep that order, and both sides are then held to their side of
    the middle, so later splits cannot break it.
    """
    inner, leaves = 2**depth - 1, 2**depth
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    values = np.zeros((trees, leaves))

    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        members = {0: np.arange(len(rows))}
        bounds = {0: (-np.inf, np.inf)}
        for node in range(inner):
            here, (low, high) = members.pop(node), bounds.pop(node)
            best, best_gain, middle = None, 1e-6, 0.0
            total_g, total_w = gradient[here].sum(), weight[here].sum()
            for f in range(rows.shape[1]) if len(here) else ():
                size = len(cuts[f]) + 1
                g = np.cumsum(np.bincount(binned[here, f], gradient[here], size))[:-1]
                w = np.cumsum(np.bincount(binned[here, f], weight[here], size))[:-1]
                left = np.clip(g / (w + smoothing), low, high)
                right = np.clip((total_g - g) / (total_w - w + smoothing), low, high)
                gain = g * left + (total_g - g) * right - total_g**2 / (total_w + smoothing)
                gain[(right - left) * monotone[f] < 0] = -np.inf
                if len(gain) and gain.max() > best_gain:
                    k = int(gain.argmax())
                    best, best_gain, middle = (f, k), float(gain[k]), float(left[k] + right[k]) / 2
            left_bounds = right_bounds = (low, high)
            goes_right = np.zeros(len(here), dtype=bool)
            if best:
                f, k = best
                features[tree, node], thresholds[tree, node] = f, cuts[f][k]
                goes_right = binned[here, f] > k
                if monotone[f] < 0:
                    left_bounds, right_bounds = (middle, high), (low, middle)
                elif monotone[f] > 0:
                    left_bounds, right_bounds = (low, middle), (middle, high)
            members[2 * node + 1], bounds[2 * node + 1] = here[~goes_right], left_bounds
            members[2 * node + 2], bounds[2 * node + 2] = here[goes_right], right_bounds
        for node, here in members.items():
            step = gradient[here].sum() / (weight[here].sum() + smoothing)
            values[tree, node - inner] = rate * np.clip(step, *bounds[node])
            score[here] += values[tree, node - inner]
    return TreeEnsemble(features, thresholds, values, base)
