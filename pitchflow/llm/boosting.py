"""Gradient-boosted trees over yes/no features, fitted on counts and applied as a Spark expression."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Tree:
    """Two questions; ``leaves[2 * a + b]`` is the value for the answers ``a`` and ``b``."""

    first: int
    second: int
    leaves: tuple[float, float, float, float]


def fit(rows: list[tuple[tuple[bool, ...], int, int]], trees: int = 40, rate: float = 0.3, ridge: float = 1.0) -> list[Tree]:
    """Fit trees to rows of features, negative count and positive count.

    Each tree takes the two features, and the Newton steps in their four leaves, that lower the
    logistic loss most.
    """
    if not rows:
        return []
    scores, out = [0.0] * len(rows), []
    for _ in range(trees):
        slopes = []
        for (_, no, yes), s in zip(rows, scores, strict=True):
            p = 1 / (1 + math.exp(-s))
            slopes.append((yes * (1 - p) - no * p, (no + yes) * p * (1 - p)))
        best, tree = -1.0, None
        for a, b in itertools.combinations(range(len(rows[0][0])), 2):
            g, h = [0.0] * 4, [ridge] * 4
            for (x, _, _), (slope, bend) in zip(rows, slopes, strict=True):
                leaf = 2 * x[a] + x[b]
                g[leaf] += slope
                h[leaf] += bend
            gain = sum(u * u / v for u, v in zip(g, h, strict=True))
            if gain > best:
                best, tree = gain, Tree(a, b, tuple(rate * u / v for u, v in zip(g, h, strict=True)))
        out.append(tree)
        scores = [s + tree.leaves[2 * x[tree.first] + x[tree.second]] for (x, _, _), s in zip(rows, scores, strict=True)]
    return out


def score(trees: list[Tree], x: tuple[bool, ...]) -> float:
    return sum(t.leaves[2 * x[t.first] + x[t.second]] for t in trees)


def expression(trees: list[Tree], features: list[Column]) -> Column:
    """The trees' summed log odds; trees that ask the same questions are merged."""
    merged: dict[tuple[int, int], list[float]] = {}
    for t in trees:
        leaves = merged.setdefault((t.first, t.second), [0.0] * 4)
        merged[t.first, t.second] = [u + v for u, v in zip(leaves, t.leaves, strict=True)]
    total = F.lit(0.0)
    for (a, b), (neither, second, first, both) in merged.items():
        total = total + F.when(features[a], F.when(features[b], both).otherwise(first)).otherwise(F.when(features[b], second).otherwise(neither))
    return total
