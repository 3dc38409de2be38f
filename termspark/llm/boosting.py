"""Gradient-boosted trees in numpy for small samples of examples.

All nodes of a level share one split, so a tree is a short list of questions
and a table of answers, and scoring many rows needs no branching.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Log odds that a row belongs to the class it was trained to find."""

    rounds: int = 80
    depth: int = 4
    rate: float = 0.2
    shrink: float = 2.0
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray, cuts: int = 32) -> BoostedTrees:
        """Learn from a matrix of numbers and labels of 0 or 1."""
        steps = np.linspace(0, 1, cuts + 1)[:-1]
        edges = [np.unique(np.quantile(np.unique(column), steps)) for column in rows.T]
        bins = [np.searchsorted(edge, column, "left") for edge, column in zip(edges, rows.T)]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        score = np.full(len(rows), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            slopes, curves = labels - chance, chance * (1 - chance)
            leaf, columns, limits = np.zeros(len(rows), np.int64), [], []
            for level in range(self.depth):
                best = (-1.0, 0, 0)
                for column, (edge, place) in enumerate(zip(edges, bins)):
                    size = len(edge) + 1
                    slope, curve = (
                        np.bincount(leaf * size + place, x, size << level).reshape(-1, size).cumsum(1)
                        for x in (slopes, curves)
                    )
                    above, above_curve = slope[:, -1:] - slope, curve[:, -1:] - curve
                    gain = slope**2 / (curve + self.shrink) + above**2 / (above_curve + self.shrink)
                    at = int(gain.sum(0)[:-1].argmax())
                    best = max(best, (float(gain[:, at].sum()), column, at))
                _, column, at = best
                columns.append(column)
                limits.append(edges[column][at])
                leaf = 2 * leaf + (bins[column] > at)
            slope, curve = (np.bincount(leaf, x, 1 << self.depth) for x in (slopes, curves))
            values = self.rate * slope / (curve + self.shrink)
            self.trees.append((np.array(columns), np.array(limits), values))
            score += values[leaf]
        return self

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        places = 1 << np.arange(self.depth)[::-1]
        for columns, limits, values in self.trees:
            total += values[(rows[:, columns] > limits) @ places]
        return total
