"""Random forests for small training tables: Spark deals out the trees.

A table with one row per day is tiny, however many requests lie behind it, and growing a
forest on it level by level over the cluster costs thousands of jobs that each do next to
nothing.  Here every group of trees gets a copy of the rows through one shuffle and grows
in a task of its own, so a whole search over leaf sizes is a single job.

Each tree draws its own bootstrap.  With ``balanced``, it also weighs the classes of that
bootstrap equally, so a rare class counts as much as the common one in every tree.  Splits
are exact.  Every node keeps its mean, and the random choices at a node depend on its tree
and place only, so a forest cut off at some depth is the forest grown to that depth:
shallow candidates need no fits of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.models import SearchResult
from demandlens.session import ship_library

TREES_PER_TASK = 25
DEEPEST = 64
_TREE = "leaf int, tree int, feature array<int>, threshold array<double>, left array<int>, value array<double>, gain array<double>"


def bootstrap_weights(labels: np.ndarray, rng: np.random.Generator, balanced: bool) -> np.ndarray:
    """How often each row is drawn; ``balanced`` scales the drawn rows so that both classes weigh the same."""
    drawn = np.bincount(rng.integers(0, len(labels), len(labels)), minlength=len(labels)).astype(float)
    if balanced:
        for c in (0.0, 1.0):
            total = drawn[labels == c].sum()
            if total:
                drawn[labels == c] *= len(labels) / (2 * total)
    return drawn


def _best_splits(x: np.ndarray, order: np.ndarray, node: np.ndarray, nodes: int, w: np.ndarray, wy: np.ndarray, leaf: int):
    """Per feature and node: the greatest sum of squares over weight that a split leaves, and its threshold."""
    best = np.full((x.shape[1], nodes), -np.inf)
    cut = np.zeros((x.shape[1], nodes))
    counts = np.bincount(node, minlength=nodes)
    first = np.cumsum(counts) - counts
    end = first + counts
    for f in range(x.shape[1]):
        rows = order[f][np.argsort(node[order[f]], kind="stable")]  # by node, then by value
        own = node[rows]
        sums = np.concatenate([[0.0], np.cumsum(w[rows])]), np.concatenate([[0.0], np.cumsum(wy[rows])])
        place = np.arange(1, len(rows) + 1)
        lw, ly = (s[1:] - s[first[own]] for s in sums)
        rw, ry = (s[end[own]] - s[1:] for s in sums)
        values = x[rows, f]
        allowed = (place - first[own] >= leaf) & (end[own] - place >= leaf)
        allowed[:-1] &= values[1:] > values[:-1]
        at = np.flatnonzero(allowed)
        if not len(at):
            continue
        score = ly[at] ** 2 / lw[at] + ry[at] ** 2 / rw[at]
        ranked = at[np.lexsort([at, -score, own[at]])]
        new = np.append(True, own[ranked][1:] != own[ranked][:-1])
        top = ranked[new]
        best[f, own[top]] = ly[top] ** 2 / lw[top] + ry[top] ** 2 / rw[top]
        middle = (values[top] + values[top + 1]) / 2
        cut[f, own[top]] = np.where(middle < values[top + 1], middle, values[top])  # neighbouring floats have no middle
    return best, cut


def grow_tree(x: np.ndarray, y: np.ndarray, weights: np.ndarray, leaf: int, tried: int, seed: Sequence[int],
              depth: int = DEEPEST) -> dict[str, np.ndarray]:
    """One tree as arrays over its nodes, breadth first; the right child follows the left one.

    A node tries the first ``tried`` features, in random order, that can be split with
    ``leaf`` drawn rows on each side.  ``left`` is 0 in a leaf.
    """
    used = weights > 0
    x, y, w = x[used], y[used], weights[used]
    wy = w * y
    order = np.argsort(x, axis=0, kind="stable").T
    node, live = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    parts: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "value", "gain")}
    nodes, total = 1, 1
    for level in range(depth + 1):
        sw, sy = np.bincount(node, w[live], nodes), np.bincount(node, wy[live], nodes)
        spread = np.bincount(node, wy[live] * y[live], nodes) - sy ** 2 / sw
        feature, threshold, gain = np.zeros(nodes, np.int64), np.zeros(nodes), np.zeros(nodes)
        split = np.zeros(nodes, dtype=bool)
        if level < depth:
            within = np.full(len(x), -1)
            within[live] = np.arange(len(live))
            local = [within[o][within[o] >= 0] for o in order]
            best, cut = _best_splits(x[live], local, node, nodes, w[live], wy[live], leaf)
            turn = np.random.default_rng([*seed, level]).random(best.shape)
            turn[np.isinf(best)] = 2.0
            best[np.argsort(np.argsort(turn, axis=0), axis=0) >= tried] = -np.inf
            feature = best.argmax(axis=0)
            at = feature, np.arange(nodes)
            split = np.isfinite(best[at]) & (spread > 1e-9 * np.maximum(sw, 1.0))
            threshold, gain = cut[at], np.where(split, np.maximum(best[at] - sy ** 2 / sw, 0.0), 0.0)
        left = np.where(split, total + 2 * (np.cumsum(split) - 1), 0)
        for key, values in (("feature", feature), ("threshold", threshold), ("left", left), ("value", sy / sw), ("gain", gain)):
            parts[key].append(values)
        if not split.any():
            break
        on = split[node]
        live, node = live[on], node[on]
        right = x[live, feature[node]] > threshold[node]
        node = left[node] + right - total
        nodes = 2 * int(split.sum())
        total += nodes
    return {k: np.concatenate(v) for k, v in parts.items()}


@dataclass(frozen=True)
class Forest:
    """Trees of one leaf size, laid end to end; ``depth`` cuts them off."""

    features: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int = DEEPEST

    @classmethod
    def join(cls, features: Sequence[str], trees: Sequence) -> Forest:
        sizes = np.array([len(t.left) for t in trees])
        roots = np.cumsum(sizes) - sizes
        left = [np.where(np.array(t.left) > 0, np.array(t.left) + root, 0) for t, root in zip(trees, roots, strict=True)]
        flat = lambda name: np.concatenate([np.array(getattr(t, name)) for t in trees])
        return cls(tuple(features), roots, flat("feature"), flat("threshold"), np.concatenate(left), flat("value"), flat("gain"))

    def predict(self, x: np.ndarray, depths: Sequence[int] | None = None) -> np.ndarray:
        """Mean over the trees for each row and each of the ascending ``depths`` (by default the forest's own)."""
        depths = [self.depth] if depths is None else depths
        at = np.repeat(self.roots[None, :], len(x), axis=0)
        rows, out = np.arange(len(x))[:, None], []
        for level in range(max(depths) + 1):
            out += [self.value[at].mean(axis=1)] * sum(d == level for d in depths)
            left = self.left[at]
            if not left.any():
                out += [self.value[at].mean(axis=1)] * sum(d > level for d in depths)
                break
            at = np.where(left > 0, left + (x[rows, self.feature[at]] > self.threshold[at]), at)
        return np.stack(out, axis=1)

    def score(self, values: Column, depths: Sequence[int] | None = None) -> Column:
        """Predictions for an array column of feature values, one per depth."""
        def run(batch: pd.Series) -> pd.Series:
            parts = [self.predict(np.stack(batch[k:k + 512].to_numpy()), depths) for k in range(0, len(batch), 512)]
            return pd.Series([row.tolist() for part in parts for row in part])

        run.__annotations__ = {"batch": pd.Series, "return": pd.Series}
        return F.pandas_udf(run, "array<double>")(values)

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``prediction``: the mean label, for classes the probability of 1."""
        return df.withColumn("prediction", self.score(F.array(*[F.col(prefix + f).cast("double") for f in self.features]))[0])

    def importances(self) -> np.ndarray:
        """Share of each feature in the impurity that splits remove: per tree, then averaged."""
        level = np.zeros(len(self.left), dtype=np.int64)
        for k in np.flatnonzero(self.left):
            level[self.left[k]:self.left[k] + 2] = level[k] + 1
        tree = np.searchsorted(self.roots, np.arange(len(self.left)), side="right") - 1
        gains = np.zeros((len(self.roots), len(self.features)))
        np.add.at(gains, (tree, self.feature), np.where(level < self.depth, self.gain, 0.0))
        total = gains.sum(axis=1, keepdims=True)
        mean = np.divide(gains, total, out=np.zeros_like(gains), where=total > 0).mean(axis=0)
        return mean / (mean.sum() or 1.0)


def fit_forests(train: DataFrame, features: Sequence[str], label: str, leaves: Sequence[int], *, trees: int, tried: int,
                seed: int, balanced: bool = False, prefix: str = "") -> dict[int, Forest]:
    """One forest per leaf size, all grown in one job.

    ``train`` must fit into a task; it is copied once per ``TREES_PER_TASK`` trees.
    """
    ship_library(train.sparkSession)
    names = list(features)

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*names, "_label"])  # the same forest however the rows arrive
        x, y = rows[names].to_numpy(float), rows["_label"].to_numpy(float)
        leaf, first = int(rows["_leaf"].iloc[0]), int(rows["_first"].iloc[0])
        out = []
        for tree in range(first, min(first + TREES_PER_TASK, trees)):
            drawn = bootstrap_weights(y, np.random.default_rng([seed, tree]), balanced)
            out.append({"leaf": leaf, "tree": tree, **grow_tree(x, y, drawn, leaf, tried, [seed, tree])})
        return pd.DataFrame(out)

    groups = F.explode(F.array(*[F.struct(F.lit(leaf).alias("_leaf"), F.lit(first).alias("_first"))
                                 for leaf in leaves for first in range(0, trees, TREES_PER_TASK)])).alias("g")
    rows = train.select(*[F.col(prefix + f).cast("double").alias(f) for f in names], F.col(label).cast("double").alias("_label"), groups)
    dealt = rows.select(*names, "_label", "g.*").repartition(len(leaves) * -(-trees // TREES_PER_TASK), "_leaf", "_first")
    grown = dealt.groupBy("_leaf", "_first").applyInPandas(grow, _TREE).collect()  # bounded by the number of trees
    return {leaf: Forest.join(features, sorted((t for t in grown if t.leaf == leaf), key=lambda t: t.tree)) for leaf in leaves}


def search_forests(forests: dict[int, Forest], grid: Sequence[tuple[int | None, int]], validation: DataFrame, prefix: str,
                   measure: Callable[[DataFrame], DataFrame], higher_is_better: bool) -> SearchResult:
    """Score every (depth, leaf size) on ``validation`` in one pass; the first listed wins ties.

    ``measure`` takes rows with ``candidate`` and ``prediction`` and returns ``candidate`` and its score.
    """
    depth = lambda d: DEEPEST if d is None else d
    scored = []
    for leaf, forest in forests.items():
        own = sorted((depth(d), k) for k, (d, size) in enumerate(grid) if size == leaf)
        values = forest.score(F.array(*[F.col(prefix + f).cast("double") for f in forest.features]), [d for d, _ in own])
        scored += [(values, k, place) for place, (_, k) in enumerate(own)]
    columns = {id(v): v for v, _, _ in scored}
    names = {key: f"_forest_{n}" for n, key in enumerate(columns)}
    wide = validation.select("*", *[v.alias(names[key]) for key, v in columns.items()])
    candidates = F.array(*[F.struct(F.lit(k).alias("candidate"), F.col(names[id(v)])[place].alias("prediction")) for v, k, place in scored])
    long = wide.withColumn("_c", F.explode(candidates)).select(*validation.columns, "_c.*")
    found = {r[0]: r[1] for r in measure(long).collect()}
    scores = [found.get(k) for k in range(len(grid))]
    known = [k for k, s in enumerate(scores) if s is not None]
    best = (max if higher_is_better else min)(known, key=lambda k: scores[k]) if known else 0
    d, leaf = grid[best]
    return SearchResult(best, {"max_depth": d, "min_samples_leaf": leaf}, replace(forests[leaf], depth=depth(d)), scores)
