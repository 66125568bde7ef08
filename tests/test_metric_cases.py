"""Hand-computed cases for the metrics, ranks, silhouette and adjusted Rand index."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandlens.operators import geometry as geo
from demandlens.operators import metrics as mt
from demandlens.operators.ordering import average_rank, cumulative_by_value


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0)], ["request_count", "prediction"])
    r = one(mt.regression_metrics(df))
    assert r["mae"] == pytest.approx(1.0)
    assert r["rmse"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(0.0)
    assert r["poisson_deviance"] == pytest.approx(1.386294, abs=1e-6)


def test_constant_target_has_no_r2(spark):
    df = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], ["request_count", "prediction"])
    assert one(mt.regression_metrics(df))["r2"] is None


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(
        [(0, 0.1, 1.0), (0, 0.4, 1.0), (1, 0.35, 1.0), (1, 0.8, 1.0)], ["y", "s", "w"])


def test_ranking_metrics(scored):
    assert one(mt.roc_auc(scored, "y", "s", "w"))["roc_auc"] == pytest.approx(0.75)
    assert one(mt.average_precision(scored, "y", "s", "w"))["pr_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert one(mt.brier_score(scored, "y", "s", "w"))["brier"] == pytest.approx(0.158125)


def test_threshold_metrics(scored):
    r = one(mt.threshold_metrics(scored, "y", "s", 0.4, "w"))
    for name in ("precision", "recall", "f1", "balanced_accuracy"):
        assert r[name] == pytest.approx(0.5)


def test_weights_equal_replicated_rows(spark):
    weighted = spark.createDataFrame([(0, 0.2, 3.0), (1, 0.2, 1.0), (1, 0.7, 2.0)], ["y", "s", "w"])
    replicated = spark.createDataFrame(
        [(0, 0.2)] * 3 + [(1, 0.2)] + [(1, 0.7)] * 2, ["y", "s"])
    for fn in (mt.roc_auc, mt.average_precision, mt.brier_score):
        a = one(fn(weighted, "y", "s", "w"))[0]
        b = one(fn(replicated, "y", "s"))[0]
        assert a == pytest.approx(b)


def test_one_class_has_no_auc(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], ["y", "s"])
    assert one(mt.roc_auc(df, "y", "s"))["roc_auc"] is None


def test_best_threshold_prefers_lowest_on_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.9), (1, 0.95), (0, 0.05)], ["y", "s"])
    r = one(mt.best_threshold(df, "y", "s"))
    assert r["f1"] == pytest.approx(1.0)
    rows = df.collect()
    best = r["threshold"]
    assert all((row["s"] >= best) == (row["y"] == 1) for row in rows)


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30)], ["id", "v"])
    ranks = {r["id"]: r["rank"] for r in average_rank(df, "v").collect()}
    assert ranks == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0}


def test_running_totals_over_ranges(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        df = spark.range(1, 101).select((F.col("id") % 37).alias("k"), F.lit(1).alias("c"))
        rows = cumulative_by_value(df, "k", ["c"]).orderBy("k").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    running = 0
    for r in rows:
        running += r["c"]
        assert r["cum_c"] == running
    assert running == 100


def test_silhouette_two_clusters(spark):
    pts = spark.createDataFrame(
        [("a", [0.0], [1]), ("b", [1.0], [1]), ("c", [4.0], [2]), ("d", [6.0], [2])],
        ["comm_code", "features", "labels"])
    r = one(geo.silhouette_by_labeling(pts, 1))
    assert r["silhouette"] == pytest.approx(0.653734, abs=1e-6)


def test_silhouette_small_blocks_agree(spark):
    rows = [(f"p{i:03d}", [float(i % 7), float(i // 7)], [i % 3, i % 2]) for i in range(40)]
    pts = spark.createDataFrame(rows, ["comm_code", "features", "labels"])
    whole = {r["labeling"]: r["silhouette"] for r in geo.silhouette_by_labeling(pts, 2).collect()}
    blocked = {r["labeling"]: r["silhouette"]
               for r in geo.silhouette_by_labeling(pts, 2, block_size=7).collect()}
    assert whole.keys() == blocked.keys()
    for k in whole:
        assert whole[k] == pytest.approx(blocked[k])


def test_adjusted_rand_index(spark):
    a = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (1, 0)], ["x", "y"])
    assert one(mt.adjusted_rand_index(a, "x", "y"))["ari"] == pytest.approx(1.0)
    b = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], ["x", "y"])
    assert one(mt.adjusted_rand_index(b, "x", "y"))["ari"] == pytest.approx(-0.5)
    trivial = spark.createDataFrame([(0, 5), (0, 5), (0, 5)], ["x", "y"])
    assert one(mt.adjusted_rand_index(trivial, "x", "y"))["ari"] == pytest.approx(1.0)
