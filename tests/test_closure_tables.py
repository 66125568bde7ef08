"""Closure tables and the weighted metrics against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from demandlens.plans import closure
from tests.oracle import assert_same

CASES = [
    ("fill_missing_categories", closure.FILL_MISSING_SQL),
    ("closure_measures", closure.CLOSURE_MEASURES_SQL),
    ("chronological_split", closure.CHRONOLOGICAL_SPLIT_SQL),
    ("collapse_categories", closure.COLLAPSE_SQL),
    ("expand_grouped", closure.EXPAND_SQL),
    ("balanced_weights", closure.BALANCED_WEIGHTS_SQL),
    ("split_summary", closure.SPLIT_SUMMARY_SQL),
    ("slow_rate_by_service", closure.SLOW_RATE_BY_SERVICE_SQL),
    ("slow_rate_by_agency", closure.SLOW_RATE_BY_AGENCY_SQL),
    ("slow_rate_by_source", closure.SLOW_RATE_BY_SOURCE_SQL),
    ("ranked_extremes", closure.RANKED_EXTREMES_SQL),
    ("roc_auc", closure.ROC_AUC_SQL),
    ("average_precision", closure.AVERAGE_PRECISION_SQL),
    ("brier_score", closure.BRIER_SQL),
    ("threshold_metrics", closure.THRESHOLD_METRICS_SQL),
    ("best_threshold", closure.BEST_THRESHOLD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(closure, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(closure, name)(spark, odd), odd, sql)


def test_one_hot_matches_reference_sql(spark, sf_tiny):
    # the long form has one row per group and level, so the small folder keeps the check quick
    assert_same(closure.one_hot(spark, sf_tiny), sf_tiny, closure.ONE_HOT_SQL)
