"""Fitted models minimise the objectives they state (gradient near zero)."""

from __future__ import annotations

import numpy as np

from demandlens.plans import closure, demand


def test_closure_logistic_gradient(spark, sf_small):
    models = closure.closure_models(spark, sf_small)
    rows = models.train.select("features", "target_slow", "balanced_weight").collect()
    x = np.array([r[0].toArray() for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    w = np.array([r[2] for r in rows], dtype=float)
    theta = models.logistic.coefficients.toArray()
    p = 1.0 / (1.0 + np.exp(-(x @ theta)))
    data_grad = closure.CLOSURE_C * (x.T @ (w * (p - y)))
    grad = data_grad + theta
    scale = max(1.0, np.abs(closure.CLOSURE_C * (x.T @ (w * y))).max())
    assert np.abs(grad).max() / scale < 1e-4
    # the constant column is the intercept, and it is penalised like every coefficient
    assert len(models.feature_names) == len(theta) - 1


def test_odds_ratios_are_exponentials(spark, sf_small):
    rows = closure.closure_odds_ratios(spark, sf_small).collect()
    coefs = [r["coefficient_for_slow"] for r in rows]
    assert coefs == sorted(coefs, reverse=True)
    assert all(abs(np.exp(r["coefficient_for_slow"]) - r["odds_ratio"]) < 1e-9 for r in rows)
    assert len({r["feature"] for r in rows}) == len(rows)


def test_poisson_gradient(spark, sf_small):
    result = demand.forecast(spark, sf_small)
    alpha = result.poisson.params["alpha"]
    train = demand.with_features(demand.splits(spark, sf_small).train, demand.FULL)
    rows = train.select("features", "label").collect()
    x = np.array([r[0].toArray() for r in rows])
    y = np.array([r[1] for r in rows])
    beta = result.poisson.model.coefficients.toArray()
    mu = np.exp(x @ beta + result.poisson.model.intercept)
    grad = x.T @ (mu - y) / len(y) + alpha * beta
    assert np.abs(grad).max() < 1e-6
    assert abs((mu - y).mean()) < 1e-6


def test_permutation_importance_is_scored_once(spark, sf_small):
    first, again = [demand.permutation_importance(spark, sf_small, repeats=2) for _ in range(2)]
    assert first.inputFiles() == again.inputFiles() != []  # later uses read the written table
    found = [r.importance_mae for r in again.collect()]
    assert len(found) == len(demand.FULL) and found == sorted(found, reverse=True)
