"""A small random forest for yes-or-no questions on numeric features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Nodes as arrays: a leaf has feature -1 and its share of yes answers as value."""
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray


def best_split(rows: np.ndarray, answers: np.ndarray, features: np.ndarray) -> tuple[float, int, float]:
    """The least weighted impurity, and the feature and threshold that reach it."""
    best = (np.inf, -1, 0.0)
    total, yes = len(answers), answers.sum()
    for feature in features.tolist():
        order = np.argsort(rows[:, feature], kind="stable")
        values = rows[order, feature]
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        if len(cuts):
            below = np.cumsum(answers[order])[cuts - 1]
            impurity = below * (1 - below / cuts) + (yes - below) * (1 - (yes - below) / (total - cuts))
            at = int(np.argmin(impurity))
            if impurity[at] < best[0]:
                best = (float(impurity[at]), feature, float(values[cuts[at] - 1] + values[cuts[at]]) / 2)
    return best


def grow(rows: np.ndarray, answers: np.ndarray, depth: int, tried: int, draw: np.random.Generator) -> Tree:
    """A tree that tries a few random features at each split."""
    nodes: list[list[float]] = []

    def add(at: np.ndarray, left_depth: int) -> int:
        number, share = len(nodes), float(answers[at].mean())
        nodes.append([-1, share, 0, 0])
        if left_depth and 0 < share < 1:
            _, feature, cut = best_split(rows[at], answers[at], draw.permutation(rows.shape[1])[:tried])
            if feature >= 0:
                below = rows[at, feature] <= cut
                nodes[number] = [feature, cut, add(at[below], left_depth - 1), add(at[~below], left_depth - 1)]
        return number

    add(np.arange(len(answers)), depth)
    feature, value, left, right = np.array(nodes).T
    return Tree(feature.astype(int), value, left.astype(int), right.astype(int))


def train(rows: np.ndarray, answers: np.ndarray, trees: int = 40, depth: int = 10, seed: int = 1) -> list[Tree]:
    """Grow ``trees`` trees, each on rows drawn with replacement."""
    draw = np.random.default_rng(seed)
    tried = max(1, round(rows.shape[1] ** 0.5) + 1)
    samples = (draw.integers(0, len(rows), len(rows)) for _ in range(trees))
    return [grow(rows[at], answers[at].astype(float), depth, tried, draw) for at in samples]


def chance(forest: list[Tree], rows: np.ndarray) -> np.ndarray:
    """The mean share of yes answers that the trees give each row."""
    total = np.zeros(len(rows))
    for tree in forest:
        at = np.zeros(len(rows), int)
        while (inner := tree.feature[at] >= 0).any():
            below = rows[np.arange(len(rows)), tree.feature[at]] <= tree.value[at]
            at = np.where(inner, np.where(below, tree.left[at], tree.right[at]), at)
        total += tree.value[at]
    return total / len(forest)
