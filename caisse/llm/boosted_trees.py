"""Gradient-boosted decision trees in numpy, with monotonic constraints.

Trees are complete binary trees of a fixed depth.  The nodes of all trees lie in
flat arrays, so scoring walks every tree for every row at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Node ``i`` of a tree has the children ``2i + 1`` (value at most ``threshold``) and ``2i + 2``."""

    feature: np.ndarray    # [trees, inner nodes]
    threshold: np.ndarray  # [trees, inner nodes]
    leaf: np.ndarray       # [trees, leaves]
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        out = np.full(len(rows), self.base)
        depth = self.leaf.shape[1].bit_length() - 1
        trees = np.arange(len(self.leaf))
        for low in range(0, len(rows), 4096):
            part = rows[low:low + 4096]
            line = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(depth):
                right = part[line, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            out[low:low + 4096] += self.leaf[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _best_splits(bins, node, nodes, gradient, weight, signs, low, high, ridge):
    """Best (feature, bin) of each node of a level, and the value each side would get."""
    width = bins.shape[1]
    best = np.full(nodes, 1e-6)
    choice = np.zeros((nodes, 2), np.int64)
    choice[:, 1] = BINS  # no split: everything goes left
    for f in range(width):
        cell = node * BINS + bins[:, f]
        g = np.bincount(cell, gradient, nodes * BINS).reshape(nodes, BINS).cumsum(1)
        w = np.bincount(cell, weight, nodes * BINS).reshape(nodes, BINS).cumsum(1)
        rest_g, rest_w = g[:, -1:] - g, w[:, -1:] - w
        left = np.clip(g / (w + ridge), low[:, None], high[:, None])
        right = np.clip(rest_g / (rest_w + ridge), low[:, None], high[:, None])
        whole = np.clip(g[:, -1:] / (w[:, -1:] + ridge), low[:, None], high[:, None])
        gain = (2 * g * left - (w + ridge) * left ** 2 + 2 * rest_g * right - (rest_w + ridge) * right ** 2
                - 2 * g[:, -1:] * whole + (w[:, -1:] + ridge) * whole ** 2)
        gain[(w < 1) | (rest_w < 1) | (signs[f] * (right - left) < 0)] = 0
        at = gain.argmax(1)
        better = gain[np.arange(nodes), at] > best
        best[better] = gain[np.arange(nodes), at][better]
        choice[better] = np.column_stack([np.full(nodes, f), at])[better]
    return choice


def fit_trees(rows: np.ndarray, labels: np.ndarray, signs: list[int], trees: int = 60, depth: int = 4,
              rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Fit boosted trees with logistic loss.

    ``signs`` has one entry per feature: -1 (the probability never rises with
    the feature), 1 (never falls) or 0.  An inner value that both children must
    keep to is passed down, so the constraint holds across whole trees.
    """
    inner = 2 ** depth - 1
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.empty(0)
             for c in rows.T]
    bins = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T)])
    share = np.clip(labels.mean() if len(labels) else 0.95, 0.01, 0.99)
    fitted = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                   np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not len(labels):
        return fitted
    signs = np.asarray(signs)
    raw = np.full(len(rows), fitted.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        low, high = np.full(1, -4.0), np.full(1, 4.0)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            choice = _best_splits(bins, node, nodes, gradient, weight, signs, low, high, ridge)
            right = bins[np.arange(len(rows)), choice[node, 0]] > choice[node, 1]
            child = 2 * node + right
            g = np.bincount(child, gradient, 2 * nodes)
            w = np.bincount(child, weight, 2 * nodes)
            value = np.clip(g / (w + ridge), np.repeat(low, 2), np.repeat(high, 2))
            middle = (value[::2] + value[1::2]) / 2
            low, high = np.repeat(low, 2), np.repeat(high, 2)
            for n, (f, b) in enumerate(choice):
                if b < BINS:
                    fitted.feature[t, first + n] = f
                    fitted.threshold[t, first + n] = edges[f][b] if b < len(edges[f]) else np.inf
                    if signs[f]:
                        (high if signs[f] > 0 else low)[2 * n] = middle[n]
                        (low if signs[f] > 0 else high)[2 * n + 1] = middle[n]
            node = child
        fitted.leaf[t] = rate * np.clip(np.bincount(node, gradient, inner + 1)
                                        / (np.bincount(node, weight, inner + 1) + ridge), low, high)
        raw += fitted.leaf[t][node]
    return fitted
