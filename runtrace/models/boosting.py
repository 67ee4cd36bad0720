"""Gradient-boosted regression trees over binned features, for squared error.

Features are cut into bins at their quantiles; bin 0 holds missing values, and every
split learns on which side these go.  Splits and leaves are penalised by `reg_lambda`:
a leaf's value is the sum of its residuals over its number of rows plus the penalty.

The functions here work on the rows of one task; `trees` deals rows and models to tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32
#: Residuals are rounded to this many steps, so that one exact sum holds them and the row count.
STEPS, ONE = 1 << 15, float(1 << 35)


class Forest(NamedTuple):
    """Complete trees of one depth, one row each; level by level, children of node i of a
    level are nodes 2i and 2i + 1 of the next.  A node without a split sends all rows left."""
    base: float
    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray


def bin_values(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value (rows by features); NaN is missing."""
    out = np.zeros(values.shape, np.uint8)
    for i, own in enumerate(edges):
        column = values[:, i]
        out[:, i] = np.where(np.isfinite(column), 1 + np.searchsorted(own, column), 0)
    return out


def _roots(rows: int, depth: int) -> np.ndarray:
    """Every row at the root of a tree, in numbers that hold the nodes of that depth."""
    return np.zeros(rows, np.uint8 if depth < 8 else np.int64)


def descend(forest: Forest, tree: int, level: int, node: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The node below that each row goes to from its node of that level; `lines` holds the
    bins of all rows feature by feature, so that each is read in one go."""
    right = np.zeros(len(node), bool)
    for own in range(1 << level):
        at = own + (1 << level) - 1
        value = lines[forest.feature[tree, at]]
        there = value > int(forest.cut[tree, at])
        if not forest.missing_left[tree, at]:
            there |= value == 0
        right |= there & (node == own)
    return 2 * node + right


def predict(forest: Forest, bins: np.ndarray) -> np.ndarray:
    depth = forest.leaf.shape[1].bit_length() - 1
    out, lines = np.full(len(bins), forest.base), np.ascontiguousarray(bins.T)
    for tree in range(len(forest.leaf)):
        node = _roots(len(bins), depth)
        for level in range(depth):
            node = descend(forest, tree, level, node, lines)
        out += forest.leaf[tree].take(node)
    return out


def grow(bins: np.ndarray, target: np.ndarray, known: np.ndarray, draw: np.ndarray, params,
         seed: int) -> tuple[Forest, np.ndarray]:
    """Fit on the rows marked `known`; returns the forest and its values for all rows.

    `draw` is a random 64-bit number per row, from which each tree's sample of rows follows.
    """
    depth, count, width = params.max_depth, params.n_estimators, bins.shape[1]
    inner = (1 << depth) - 1
    forest = Forest(float(target[known].mean()), np.zeros((count, inner), np.int32),
                    np.full((count, inner), BINS, np.int32), np.ones((count, inner), bool),
                    np.zeros((count, inner)), np.zeros((count, inner + 1)))
    value, random = np.full(len(bins), forest.base), np.random.default_rng(seed)
    columns, lines = max(1, round(params.colsample_bytree * width)), np.ascontiguousarray(bins.T)
    for tree in range(count):
        chosen = np.sort(random.permutation(width)[:columns])
        mixed = (draw ^ random.integers(1 << 63, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        rows = np.flatnonzero(known & ((mixed >> np.uint64(11)) < params.subsample * (1 << 53)))
        if len(rows) == 0:
            continue
        residual = target[rows] - value[rows]
        scale = STEPS / max(np.abs(residual).max(), 1e-100)
        weight = np.rint(residual * scale) + ONE
        pairs, reached = _pairs(lines[chosen].T).take(rows, axis=1), _roots(len(bins), depth)
        sums = _histogram(pairs, weight, np.zeros(len(rows), np.int64), 1, columns)
        for level in range(depth):
            at = slice((1 << level) - 1, (2 << level) - 1)
            best, fewer_left = _best_splits(*_parts(sums), scale, params)
            forest.feature[tree, at], forest.cut[tree, at] = chosen[best[0]], best[1]
            forest.missing_left[tree, at], forest.gain[tree, at] = best[2], best[3]
            reached = descend(forest, tree, level, reached, lines)
            node = reached.take(rows).astype(np.int64)
            if level + 1 < depth:  # count the smaller child, take the other from the parent
                small = np.flatnonzero(node & 1 != fewer_left[node >> 1])
                part = _histogram(pairs.take(small, axis=1), weight[small], node[small] >> 1, 1 << level, columns)
                rest, first = sums - part, fewer_left[:, None, None]
                sums = np.stack([np.where(first, part, rest), np.where(first, rest, part)], axis=1)
                sums = sums.reshape(2 << level, columns, BINS)
        total, n = np.bincount(node, weight - ONE, inner + 1) / scale, np.bincount(node, minlength=inner + 1)
        forest.leaf[tree] = params.learning_rate * total / np.maximum(n + params.reg_lambda, 1e-12)
        value += forest.leaf[tree].take(reached)
    return forest, value


def _pairs(bins: np.ndarray) -> np.ndarray:
    """One line per two features that holds both their bins of every row."""
    wide = np.zeros((bins.shape[1] + bins.shape[1] % 2, len(bins)), np.uint16)
    wide[:bins.shape[1]] = bins.T
    return wide[::2] * np.uint16(BINS) + wide[1::2]


def _histogram(pairs: np.ndarray, weight: np.ndarray, node: np.ndarray, nodes: int, width: int) -> np.ndarray:
    """Sums of the weights per node, feature and bin.  Two features are counted at once; the
    sums are exact, so each one's own follow from theirs."""
    out, first = np.empty((nodes, len(pairs), 2, BINS)), node * BINS ** 2
    for i, pair in enumerate(pairs):
        both = np.bincount(first + pair, weight, nodes * BINS ** 2).reshape(nodes, BINS, BINS)
        out[:, i, 0], out[:, i, 1] = both.sum(axis=2), both.sum(axis=1)
    return out.reshape(nodes, -1, BINS)[:, :width]


def _parts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The residuals and row counts that the sums of weights hold."""
    n = np.rint(sums / ONE)
    return sums - n * ONE, n


def _best_splits(total: np.ndarray, n: np.ndarray, scale: float, params):
    """Per node the feature, cut, side of missing values and gain of the best split, and
    whether fewer rows go left.  Without a gain above zero all rows go left."""
    nodes, width, _ = total.shape
    total = total / scale
    all_g, all_n = total[:, :1].sum(axis=2, keepdims=True), n[:, :1].sum(axis=2, keepdims=True)
    found = []
    for missing_left in (True, False):
        g, k = np.cumsum(total[:, :, 1:], axis=2), np.cumsum(n[:, :, 1:], axis=2)
        if missing_left:
            g, k = g + total[:, :, :1], k + n[:, :, :1]
        gain = g * g / (k + params.reg_lambda + 1e-12) + (all_g - g) ** 2 / (all_n - k + params.reg_lambda + 1e-12)
        least = max(1, params.min_child_weight)
        gain = np.where((k >= least) & (all_n - k >= least), gain, -np.inf).reshape(nodes, -1)
        at = gain.argmax(axis=1)
        found.append((gain[np.arange(nodes), at], at, k.reshape(nodes, -1)[np.arange(nodes), at]))
    left = found[0][0] >= found[1][0]
    best, at, k = (np.where(left, a, b) for a, b in zip(*found, strict=True))
    all_g, all_n = all_g[:, 0, 0], all_n[:, 0, 0]
    best = best - all_g ** 2 / (all_n + params.reg_lambda + 1e-12)
    real = best > 0
    split = (np.where(real, at // (BINS - 1), 0), np.where(real, at % (BINS - 1) + 1, BINS),
             np.where(real, left, True), np.where(real, best, 0.0))
    return split, real & (2 * k <= all_n)
