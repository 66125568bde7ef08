"""Range look-up, running totals and exact quantiles with few and many ranges."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import metrics as mt
from demandlens.operators.ordering import count_up_to, cumulative_by_value, exact_quantiles


@pytest.fixture(params=[8, 200, 2000])
def ranges(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = [(rng.choice(["a", "b", None]), rng.choice([None, 0.0, rng.gauss(0, 5), float(rng.randint(-3, 3))]), rng.random() < 0.3)
            for _ in range(3000)] + [("one", 4.5, True), ("empty", None, True)]
    return spark.createDataFrame(data, "g string, v double, y boolean").repartition(5).cache()


def test_count_up_to(spark):
    bounds = [-2.0, 0.0, 0.5, 7.0, 9.0]
    values = [-3.0, -2.0, -1.0, 0.0, 0.2, 6.9, 7.0, 9.0, 10.0]
    for size in range(len(bounds) + 1):
        got = spark.createDataFrame([(v,) for v in values], "v double").select(
            "v", count_up_to(bounds[:size], F.col("v")).alias("a"), count_up_to(bounds[:size], F.col("v"), inclusive=False).alias("b")).collect()
        for r in got:
            assert (r.a, r.b) == (np.searchsorted(bounds[:size], r.v, "right"), np.searchsorted(bounds[:size], r.v, "left"))


def test_quantiles_equal_percentile(rows, ranges):
    levels = [0.98, 0.0, 0.25, 0.5, 0.5, 1.0, *mt.quantile_levels(30)]
    percentile = F.percentile("v", F.array(*[F.lit(q) for q in levels])).alias("q")
    assert exact_quantiles(rows, "v", levels).collect()[0].quantiles == pytest.approx(rows.agg(percentile).first().q, abs=1e-12)
    want = {r.g: r.q for r in rows.groupBy("g").agg(percentile).filter("q IS NOT NULL").collect()}
    got = {r.g: r.quantiles for r in exact_quantiles(rows, "v", levels, ["g"]).collect()}
    assert got.keys() == want.keys() and None in got
    for g in want:
        assert got[g] == pytest.approx(want[g], abs=1e-12)


def test_ranking_metrics_do_not_depend_on_ranges(rows, ranges):
    data = [(r.v, float(r.y)) for r in rows.filter("v IS NOT NULL").collect()]
    up, down = [v for v, y in data if y], [v for v, y in data if not y]
    want = np.mean([(a > np.array(down)).mean() + (a == np.array(down)).mean() / 2 for a in up])
    assert mt.roc_auc(rows.filter("v IS NOT NULL").withColumn("y", F.col("y").cast("int")), "y", "v").first()[0] == pytest.approx(want)


def test_plan_does_not_grow_with_ranges(spark, rows):
    sizes = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for parts in (8, 2000):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        plan = cumulative_by_value(rows.withColumn("n", F.lit(1)), "v", ["n"])._jdf.queryExecution().analyzed().numberedTreeString()
        sizes.append(len(plan.splitlines()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes[0] == sizes[1]


def test_no_values_have_no_quantiles(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, "v", [0.5]).count() == 0
    assert mt.best_threshold(empty.withColumn("y", F.lit(1)), "y", "v").count() == 0
