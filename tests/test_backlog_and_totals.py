"""The open backlog against reference SQL, and running totals without exchange reuse."""

from __future__ import annotations

from pyspark.sql import functions as F

from demandlens.operators import requests as rq
from demandlens.operators.ordering import cumulative_by_value
from demandlens.plans import jobs
from tests.oracle import assert_same


def test_open_backlog(spark, sf_tiny):
    assert_same(jobs.open_backlog(spark, sf_tiny), sf_tiny, rq.OPEN_BACKLOG_SQL)


def test_running_totals_without_exchange_reuse(spark):
    rows = spark.range(20_000).select((F.xxhash64("id") / 1e9).alias("score"), F.lit(1).alias("n"))
    try:
        spark.conf.set("spark.sql.exchange.reuse", "false")
        for descending in (False, True):
            got = cumulative_by_value(rows, "score", ["n"], descending=descending).collect()
            got.sort(key=lambda r: r.score, reverse=descending)
            assert [r.cum_n for r in got] == list(range(1, 20_001))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
