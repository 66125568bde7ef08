"""Derived tables and streams follow a folder whose files change."""

from __future__ import annotations

import shutil

import pytest

from demandlens.operators import metrics


@pytest.fixture
def landing(spark, sf_tiny, tmp_path):
    """The tables with the requests as a folder of part files; half of the requests land later."""
    for name in ("weather_payloads", "service_groups", "request_pages"):
        shutil.copy(f"{sf_tiny}/{name}.parquet", tmp_path)
    early, late = spark.read.parquet(f"{sf_tiny}/service_requests.parquet").randomSplit([0.5, 0.5], 1)
    early.repartition(3).write.parquet(f"{tmp_path}/service_requests.parquet")
    return str(tmp_path), late


def test_agreement_of_one_member_is_complete(spark):
    one = spark.createDataFrame([(1, 2)], "a int, b int")
    assert metrics.adjusted_rand_index(one, "a", "b").first()["ari"] == 1.0
