"""Hand-computed cases for lags, rolling sums, freeze-thaw, weekdays and the daily join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandlens.functions.calendar import calendar_columns, freeze_thaw
from demandlens.plans import demand, jobs
from demandlens.operators import timeseries as ts


def test_lags_and_rolling_sums_follow_rows_not_days(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5), dt.date(2024, 1, 6)]
    df = spark.createDataFrame([(d, float(v)) for d, v in zip(days, [1, 2, 3, 4])], "date date, v double")
    out = ts.rolling_sums(ts.lag_features(df, ["v"], [1]), {"v_3": "v"}).orderBy("date").collect()
    assert [r["v_lag1"] for r in out] == [None, 1.0, 2.0, 3.0]
    assert [r["v_3"] for r in out] == [1.0, 3.0, 6.0, 9.0]


def test_freeze_thaw_is_strict_and_null_safe(spark):
    df = spark.createDataFrame([(-1.0, 1.0), (0.0, 1.0), (-1.0, 0.0), (None, 1.0)], "lo double, hi double")
    got = [r[0] for r in df.select(freeze_thaw(F.col("lo"), F.col("hi"))).collect()]
    assert got == [1, 0, 0, 0]


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),)], "date date")
    daily = df.select(calendar_columns(F.col("date"))["day_of_week"].alias("d")).first()["d"]
    closure = df.select((F.dayofweek("date") - 1).alias("d")).first()["d"]
    assert (daily, closure) == (6, 0)


def test_daily_join_keeps_the_spine(spark):
    spine = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3)], "date date")
    counts = spark.createDataFrame([(dt.date(2024, 1, 2), 5), (dt.date(2024, 1, 4), 7)],
                                   "date date, request_count long")
    out = {r["date"].day: r["request_count"] for r in ts.join_daily_covariates(spine, counts).collect()}
    assert out == {1: 0, 2: 5, 3: 0}


def test_high_demand_summary_counts_test_days(spark, sf_small):
    days = [r for r in jobs.high_demand_label(spark, sf_small).collect() if r.date.year == 2025]
    row = demand.high_demand_summary(spark, sf_small).first()
    assert row.threshold == jobs.high_demand_threshold(spark, sf_small).first().threshold
    assert (row.test_days, row.positive_test_days) == (len(days), sum(r.high_demand for r in days))
    assert row.prevalence == row.positive_test_days / row.test_days
