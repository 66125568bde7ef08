"""Models behind the reports."""

from __future__ import annotations

import threading

from demandlens.plans import closure, demand, report


def test_models_of_the_metrics_table_are_fitted_at_the_same_time(spark, monkeypatch, tmp_path):
    together = threading.Barrier(3)
    monkeypatch.setattr(demand, "splits", lambda *_: None)
    for module, name in ((demand, "forecast"), (demand, "classifiers"), (closure, "closure_models")):
        monkeypatch.setattr(module, name, lambda *_: together.wait(timeout=20))
    one = spark.createDataFrame([("a", 1.0)], "model string, mae double")
    two = spark.createDataFrame(
        [("b",) + (0.5,) * 9 + (3, 10)],
        "model string, roc_auc double, pr_auc double, brier double, precision double, recall double, f1 double, "
        "balanced_accuracy double, threshold double, C double, max_depth int, min_samples_leaf int")
    rest = spark.createDataFrame([], "model string, rmse double, r2 double, poisson_deviance double, alpha double")
    monkeypatch.setattr(demand, "demand_forecast", lambda *_: one.unionByName(rest, allowMissingColumns=True))
    monkeypatch.setattr(demand, "high_demand_classification", lambda *_: two)
    monkeypatch.setattr(closure, "closure_analysis", lambda *_: two)
    assert [(r.question, r.model) for r in report.metrics_table(spark, str(tmp_path)).collect()] == [
        ("daily_demand", "a"), ("high_demand", "b"), ("closure", "b")]
