"""Reconciliation, drift and survival against reference SQL, and a planted mismatch."""

from __future__ import annotations

import pytest

from demandlens.plans import monitoring
from demandlens.plans.context import analysis_data
from tests.oracle import assert_same

CASES = [
    ("extract_reconciliation", monitoring.EXTRACT_RECONCILIATION_SQL),
    ("category_drift", monitoring.CATEGORY_DRIFT_SQL),
    ("closure_survival", monitoring.CLOSURE_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(monitoring, name)(spark, data_dir), data_dir, sql)


def test_missing_rows_in_an_extract_are_reported(spark, sf_tiny, monkeypatch):
    data = analysis_data(spark, sf_tiny)
    monkeypatch.setitem(data.__dict__, "closure_outcomes", data.closure_outcomes.limit(5))
    with pytest.raises(monitoring.ReconciliationError, match="extract_closure_outcomes"):
        monitoring.extract_reconciliation(spark, sf_tiny)


def test_distance_of_equal_and_of_disjoint_mixes(spark):
    rows = [(2022, 1, "a", 3), (2022, 1, "b", 1), (2024, 1, "a", 6), (2024, 1, "b", 2), (2025, 1, "c", 4), (2025, 2, "a", 1)]
    groups = spark.createDataFrame([(y, m, v, v, v, v, n) for y, m, v, n in rows],
                                   "year int, month int, source string, service_name string, agency_responsible string, location_type string, n long")
    got = {(r["year"], r["month"]): (r["distance"], r["unseen_share"]) for r in monitoring.mix_drift(groups).collect()}
    assert got == {(2024, 1): (0.0, 0.0), (2025, 1): (1.0, 1.0), (2025, 2): (None, 0.0)}
