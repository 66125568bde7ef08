"""Calibrated scores against the smallest squared error found by pooling neighbours by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.plans import calibration


def pooled(points: list[tuple[float, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Scores and fitted values: neighbours that fall are joined until none does."""
    blocks: list[list] = []
    for score, y, w in sorted(points):
        blocks.append([[score], y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([b[0] for b in blocks]), np.concatenate([[b[1] / b[2]] * len(b[0]) for b in blocks])


def test_calibration_of_planted_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(2024 + k % 2, k % 3 + 1, round(float(rng.random()), 2), int(rng.integers(1, 9)), k) for k in range(900)]
    scored = spark.createDataFrame(rows, "year int, month int, score double, weight long, k long").withColumn(
        "target_slow", (F.col("k") * 37 % 100 < 30 * F.col("score")).cast("int"))
    past, now = scored.filter("year = 2024"), scored.filter("year = 2025")
    model = calibration.fit_calibration(past)
    sums: dict[float, list] = {}
    for r in past.collect():
        entry = sums.setdefault(r.score, [0, 0])
        entry[0] += r.weight * r.target_slow
        entry[1] += r.weight
    scores, fitted = pooled([(s, a / b, b) for s, (a, b) in sums.items()])
    want = {m: 0.0 for m in (1, 2, 3)}
    for r in now.collect():
        want[r.month] += r.weight * np.interp(r.score, scores, fitted)
    got = {r.month: r for r in calibration.expected_by_month(now, model).collect()}
    assert {m: r.expected_calibrated for m, r in got.items()} == pytest.approx(want)
    total = calibration.expected_by_month(past.withColumn("month", F.lit(1)), model).first()
    assert total.expected_calibrated == pytest.approx(total.slow) and total.expected_raw > total.slow
    points = calibration.calibration_points(spark, model).collect()
    assert points == sorted(points) and len(points) > 2


def test_no_rows_to_calibrate_on(spark):
    rows = spark.createDataFrame([(1, 0.5, 3, 1)], "month int, score double, weight long, target_slow int")
    assert calibration.fit_calibration(rows.filter("false")) is None
    got = calibration.expected_by_month(rows, None).first()
    assert (got.requests, got.slow, got.expected_raw, got.expected_calibrated) == (3, 3, 1.5, None)
    assert calibration.calibration_points(spark, None).count() == 0
