"""Request extracts and the daily series against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from demandlens.operators import requests as rq
from demandlens.operators import timeseries as ts
from demandlens.plans import jobs
from demandlens.sources import weather
from tests.oracle import assert_same

CASES = [
    ("valid_requests", rq.VALID_REQUESTS_SQL),
    ("requests_in_scope", rq.REQUESTS_IN_SCOPE_SQL),
    ("extract_snow_counts", rq.SNOW_COUNTS_SQL),
    ("extract_closure_outcomes", rq.CLOSURE_OUTCOMES_SQL),
    ("extract_community_service_counts", rq.COMMUNITY_SERVICE_COUNTS_SQL),
    ("extract_community_agency_counts", rq.COMMUNITY_AGENCY_COUNTS_SQL),
    ("flatten_weather_payloads", weather.FLATTEN_WEATHER_SQL),
    ("daily_weather", weather.DAILY_WEATHER_SQL),
    ("calendar_features", ts.CALENDAR_FEATURES_SQL),
    ("daily_counts", ts.DAILY_COUNTS_SQL),
    ("daily_feature_table", ts.DAILY_FEATURE_TABLE_SQL),
    ("season_filter", ts.SEASON_FILTER_SQL),
    ("average_rank", ts.AVERAGE_RANK_SQL),
    ("monthly_totals", ts.MONTHLY_TOTALS_SQL),
    ("spearman_correlations", ts.SPEARMAN_SQL),
    ("high_demand_threshold", ts.HIGH_DEMAND_THRESHOLD_SQL),
    ("high_demand_label", ts.HIGH_DEMAND_LABEL_SQL),
    ("seasonal_baseline", ts.SEASONAL_BASELINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)
