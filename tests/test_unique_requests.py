"""The shared request table and the extracts that follow it as files land."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from demandlens.operators import requests as rq
from demandlens.plans.context import AnalysisData
from demandlens.sources import unique_requests as ur
from tests.oracle import assert_same

EXTRACTS = {
    "snow_counts": rq.SNOW_COUNTS_SQL,
    "closure_outcomes": rq.CLOSURE_OUTCOMES_SQL,
    "community_service_counts": rq.COMMUNITY_SERVICE_COUNTS_SQL,
    "community_agency_counts": rq.COMMUNITY_AGENCY_COUNTS_SQL,
}


@pytest.fixture
def landing(spark, sf_tiny, tmp_path):
    """Requests in three files that share rows, the last of them kept back."""
    shutil.copy(f"{sf_tiny}/service_groups.parquet", tmp_path)
    rows = spark.read.parquet(f"{sf_tiny}/service_requests.parquet")
    part = F.pmod(F.xxhash64("service_request_id"), F.lit(10))
    files = [rows.filter(part < 6).toPandas(), rows.filter((part >= 4) & (part < 8)).toPandas(), rows.filter(part >= 7).toPandas()]
    (tmp_path / "service_requests.parquet").mkdir()

    def land(k: int) -> None:
        files[k].to_parquet(f"{tmp_path}/service_requests.parquet/part-{k}.parquet", coerce_timestamps="us")

    land(0)
    land(1)
    return str(tmp_path), land


def test_added_files_cost_their_own_pass_only(spark, landing, monkeypatch):
    folder, land = landing
    read, counted = [], []
    real_read, real_rows = ur._read_files, ur.UniqueRequests.rows
    monkeypatch.setattr(ur, "_read_files", lambda s, d, files, landed: read.append(len(files)) or real_read(s, d, files, landed))
    monkeypatch.setattr(ur.UniqueRequests, "rows", lambda self, first=0: counted.append(first) or real_rows(self, first))

    def check() -> None:
        data = AnalysisData(spark, folder)
        for name, sql in EXTRACTS.items():
            assert_same(getattr(data, name), folder, sql.replace("FROM service_requests", f"FROM read_parquet('{folder}/service_requests.parquet/*')"))
        rows = data.unique_requests.rows()
        assert rows.count() == rows.select("service_request_id").distinct().count()

    check()
    assert read == [2]  # one pass over both files for four extracts
    counted.clear()
    check()
    assert read == [2] and counted == [0]  # nothing is counted again
    counted.clear()
    land(2)
    check()
    assert read == [2, 1] and counted == [0, 1, 1, 1, 1, 0]  # ids of the years at hand, four differences, this test


def test_replaced_file_starts_anew(spark, landing):
    folder, land = landing
    before = AnalysisData(spark, folder).unique_requests
    rows = spark.read.parquet(f"{folder}/service_requests.parquet/part-0.parquet").limit(20).toPandas()
    rows.to_parquet(f"{folder}/service_requests.parquet/part-1.parquet", coerce_timestamps="us")
    after = AnalysisData(spark, folder).unique_requests
    want = spark.read.parquet(f"{folder}/service_requests.parquet").select("service_request_id").distinct().count()
    assert len(after.batches) == 1 and after.rows().count() == want != before.rows().count()


def test_one_scan_and_one_shuffle(spark, sf_tiny):
    plan = ur._new_rows(ur.service_requests(spark, sf_tiny), ur.UniqueRequests(spark, sf_tiny, ()))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning(service_request_id") == plan.count("Exchange") == 1
    assert "address" not in plan.split("ReadSchema")[1]


def test_more_bytes_make_more_tasks(spark, landing, monkeypatch):
    folder, _ = landing
    monkeypatch.setattr(ur, "TASK_BYTES", 4096)
    given, real = [], ur._new_rows
    monkeypatch.setattr(ur, "_new_rows", lambda landed, earlier, tasks: given.append((tasks, real(landed, earlier, tasks))) or given[-1][1])
    AnalysisData(spark, folder).unique_requests
    size = sum(f.stat().st_size for f in Path(folder, "service_requests.parquet").iterdir())
    (tasks, rows), = given
    assert tasks == -(-size // 4096) > int(spark.conf.get("spark.sql.shuffle.partitions")) and rows.rdd.getNumPartitions() == tasks
