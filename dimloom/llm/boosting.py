"""Gradient-boosted decision trees for a yes-or-no label, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
_SMOOTHING = 1.0


@dataclass
class Tree:
    """A binary tree as arrays; a leaf points to itself."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        every = np.arange(len(rows))
        for _ in range(self.depth):
            at = np.where(rows[every, self.feature[at]] <= self.limit[at], self.left[at], self.right[at])
        return self.value[at]


def _grow(rows: np.ndarray, binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray,
          curve: np.ndarray, depth: int, rate: float) -> Tree:
    nodes: list[list[float]] = []

    def add(own: np.ndarray, levels: int) -> int:
        me, total, weight = len(nodes), slope[own].sum(), curve[own].sum()
        nodes.append([0, np.inf, me, me, rate * total / (weight + _SMOOTHING)])
        best, gain = None, 1e-6
        for f in range(binned.shape[1]) if levels and len(own) > 1 else ():
            sums = np.bincount(binned[own, f], slope[own], len(edges[f]) + 1)[:-1].cumsum()
            sizes = np.bincount(binned[own, f], curve[own], len(edges[f]) + 1)[:-1].cumsum()
            gains = (
                sums ** 2 / (sizes + _SMOOTHING) + (total - sums) ** 2 / (weight - sizes + _SMOOTHING)
                - total ** 2 / (weight + _SMOOTHING)
            )
            if len(gains) and gains.max() > gain:
                best, gain = (f, int(gains.argmax())), gains.max()
        if best:
            f, cut = best
            low = binned[own, f] <= cut
            if 0 < low.sum() < len(own):
                nodes[me][:2] = f, edges[f][cut]
                nodes[me][2] = add(own[low], levels - 1)
                nodes[me][3] = add(own[~low], levels - 1)
        return me

    add(np.arange(len(rows)), depth)
    feature, limit, left, right, value = map(np.array, zip(*nodes))
    return Tree(feature.astype(np.int64), limit, left.astype(np.int64), right.astype(np.int64), value, depth)


@dataclass
class Forest:
    """The log-odds of label 1 as a sum over trees."""

    start: float
    trees: list[Tree]

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        odds = np.full(len(rows), self.start)
        for tree in self.trees:
            odds += tree(rows)
        return 1 / (1 + np.exp(-odds))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3) -> Forest:
    """Fit trees one after another to what is left of the logistic loss."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    forest = Forest(float(np.log(share / (1 - share))), [])
    if not len(labels):
        return forest
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.column_stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)])
    odds = np.full(len(rows), forest.start)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        tree = _grow(rows, binned, edges, labels - chance, chance * (1 - chance), depth, rate)
        forest.trees.append(tree)
        odds += tree(rows)
    return forest
