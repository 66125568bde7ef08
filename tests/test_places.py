"""Repeated requests and recovered communities against reference SQL and planted places."""

from __future__ import annotations

import math
import random

import pytest

from demandlens.operators import places
from demandlens.plans import jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("name,sql", [("repeat_requests", places.REPEAT_REQUESTS_SQL), ("recover_communities", places.RECOVER_COMMUNITIES_SQL)])
def test_matches_reference_sql(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)


def test_a_follower_must_be_near_and_soon(spark):
    north = 250 / 111_194.93  # 250 metres in degrees
    row = "{} AS service_request_id, 'Closed' AS status_description, '{}' AS service_name, TIMESTAMP_NTZ '{}' AS requested_date, {} AS closed_date, {} AS longitude, {} AS latitude"
    closed = "TIMESTAMP_NTZ '2024-01-05 10:00:00'"
    cases = {
        "soon": ("2024-02-04 10:00:00", "179.9999", "10.0"), "late": ("2024-02-04 10:00:01", "179.9999", "10.0"),
        "same time": ("2024-01-05 10:00:00", "179.9999", "10.0"), "near": ("2024-01-06 00:00:00", "-179.9999", str(10 + north * 0.99)),
        "far": ("2024-01-06 00:00:00", "179.9999", str(10 + north * 1.01)), "nowhere": ("2024-01-06 00:00:00", "double('nan')", "10.0"),
    }
    rows = [row.format(2 * k, name, "2024-01-01 00:00:00", closed, "179.9999", "10.0") for k, name in enumerate(cases)]
    rows += [row.format(2 * k + 1, name, time, "CAST(NULL AS TIMESTAMP_NTZ)", lon, lat) for k, (name, (time, lon, lat)) in enumerate(cases.items())]
    rows.append(row.format(99, "end", "2024-06-01 00:00:00", "CAST(NULL AS TIMESTAMP_NTZ)", "0.0", "0.0"))
    got = places.repeat_requests(spark.sql(" UNION ALL ".join(f"SELECT {r}" for r in rows))).collect()
    assert {r.service_name: (r.closed, r.followed) for r in got} == {n: (1, int(n in ("soon", "near"))) for n in cases}


def test_nearest_centre_anywhere_on_the_globe(spark):
    rng = random.Random(8)
    place = lambda: (rng.uniform(-180, 180), rng.choice([rng.uniform(-90, 90), 89.9, 51.0]))
    points = [(k, *place()) for k in range(60)]
    centres = [(f"c{k:02d}", *place()) for k in range(25)] + [("a same", 10.0, 20.0), ("b same", 10.0, 20.0)]
    points.append((60, 10.01, 20.0))

    def metres(a, b):
        (x, y), (u, v) = (map(math.radians, p[1:]) for p in (a, b))
        return math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2

    got = places.nearest(spark.createDataFrame(points, "id long, longitude double, latitude double"),
                         spark.createDataFrame(centres, "code string, longitude double, latitude double"), "id", "code").collect()
    assert {r.id: r.code for r in got} == {p[0]: min(centres, key=lambda c: (metres(p, c), c[0]))[0] for p in points}
    assert len(got) == len(points)


def test_only_later_requests_are_copied_for_the_search(spark, sf_tiny):
    plan = places.repeat_requests(spark.read.parquet(f"{sf_tiny}/service_requests.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    (copied,) = [line for line in plan.splitlines() if "Generate explode" in line]
    assert "service_request_id" not in copied and "closed_date" not in copied
