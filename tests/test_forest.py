"""Forests grown tree by tree in tasks, on planted data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import forest as fo
from demandlens.operators import metrics as mt

NAMES = ("a", "b", "c")


def planted(n: int = 500, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """A step in ``a``, a slope in ``b``, and ``c`` without meaning."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.random((n, 3)), 2)
    return x, 10.0 * (x[:, 0] > 0.4) + 3 * x[:, 1] + rng.normal(0, 0.1, n)


def frame(spark, x, y):
    return spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y, strict=True)], "a double, b double, c double, y double")


@pytest.mark.parametrize("leaf", [1, 5])
def test_first_split_is_the_best_of_all(leaf):
    x, y = planted(60)
    w = np.random.default_rng(1).integers(0, 4, 60).astype(float)
    tree = fo.grow_tree(x, y, w, leaf, 3, [0])
    used = w > 0
    losses = {}
    for f in range(3):
        values = np.unique(x[used, f])
        for cut in (values[1:] + values[:-1]) / 2:
            sides = [used & (x[:, f] <= cut), used & (x[:, f] > cut)]
            if min(s.sum() for s in sides) >= leaf:
                losses[f, round(cut, 6)] = sum((w[s] * (y[s] - np.average(y[s], weights=w[s])) ** 2).sum() for s in sides)
    assert (tree["feature"][0], round(tree["threshold"][0], 6)) == min(losses, key=losses.get)
    assert tree["value"][0] == pytest.approx(np.average(y, weights=w))


def test_neighbouring_floats_are_told_apart():
    x = np.array([[0.3], [0.1 + 0.2]] * 10)
    tree = fo.grow_tree(x, np.array([0.0, 1.0] * 10), np.ones(20), 1, 1, [0])
    assert tree["value"].tolist() == [0.5, 0.0, 1.0]


def test_cut_off_forest_equals_a_shallow_one():
    x, y = planted(200)
    trees = {depth: [fo.grow_tree(x, y, fo.bootstrap_weights(y, np.random.default_rng(t), False), 3, 1, [7, t], depth) for t in range(6)]
             for depth in (2, 5, fo.DEEPEST)}
    joined = {d: fo.Forest.join(NAMES, [type("Tree", (), t) for t in own]) for d, own in trees.items()}
    cut = joined[fo.DEEPEST].predict(x, [2, 5, fo.DEEPEST])
    for k, depth in enumerate((2, 5, fo.DEEPEST)):
        assert np.allclose(cut[:, k], joined[depth].predict(x)[:, 0])
    assert not np.allclose(cut[:, 0], cut[:, 1])


def test_every_tree_balances_its_own_classes():
    y = (np.arange(400) % 20 == 0).astype(float)
    shares = set()
    for tree in range(30):
        w = fo.bootstrap_weights(y, np.random.default_rng([5, tree]), True)
        assert w[y == 1].sum() == pytest.approx(w[y == 0].sum()) == pytest.approx(200)
        shares.add(round(w[y == 1].max(), 6))
    assert len(shares) > 5  # the weight of the rare class follows each bootstrap


def test_search_on_planted_data(spark):
    x, y = planted()
    train, validation = frame(spark, x[:350], y[:350]).repartition(3), frame(spark, x[350:], y[350:])
    forests = fo.fit_forests(train, NAMES, "y", (3, 120), trees=30, tried=3, seed=1)
    grid = [(1, 3), (None, 3), (1, 120), (None, 120)]
    result = fo.search_forests(forests, grid, validation, "", lambda rows: rows.groupBy("candidate").agg(
        F.avg(F.abs(F.col("y") - F.col("prediction")))), False)
    assert result.index == 1 and result.scores[1] < 0.25 < result.scores[0]
    direct = np.abs(y[350:] - result.model.predict(x[350:])[:, 0]).mean()
    assert result.scores[1] == pytest.approx(direct)
    assert np.argsort(result.model.importances()).tolist() == [2, 1, 0] and result.model.importances().sum() == pytest.approx(1)
    again = fo.fit_forests(train.repartition(5), NAMES, "y", (3,), trees=30, tried=3, seed=1)[3]
    assert np.array_equal(again.value, forests[3].value)


def test_average_precision_by_group(spark):
    rows = spark.createDataFrame([(g, float(k % 3 == 0), (k * 7 % 11) / 10) for g in "ab" for k in range(20 if g == "a" else 9)], "g string, y double, s double")
    got = {r.g: r.pr_auc for r in mt.average_precision(rows, "y", "s", by=["g"]).collect()}
    assert got == pytest.approx({g: mt.average_precision(rows.filter(F.col("g") == g), "y", "s").first()[0] for g in "ab"})
