"""Community tables against reference SQL in DuckDB, plus the share law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandlens.plans import community
from tests.oracle import assert_same

CASES = [
    ("normalize_entity_names", community.NORMALIZE_NAMES_SQL),
    ("annual_entity_stats", community.ANNUAL_ENTITY_STATS_SQL),
    ("eligible_entities", community.ELIGIBLE_ENTITIES_SQL),
    ("restrict_to_eligible", community.RESTRICT_TO_ELIGIBLE_SQL),
    ("top_categories", community.TOP_CATEGORIES_SQL),
    ("share_profile", community.SHARE_PROFILE_SQL),
    ("recent_log_ratio", community.RECENT_LOG_RATIO_SQL),
    ("intensity_features", community.INTENSITY_FEATURES_SQL),
    ("entity_features", community.ENTITY_FEATURES_SQL),
    ("common_entities", community.COMMON_ENTITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(community, name)(spark, data_dir), data_dir, sql)


def test_shares_sum_to_one(spark, sf_small):
    shares = community.share_profile(spark, sf_small)
    sums = shares.groupBy("comm_code", "dimension").agg(F.sum("share").alias("s")).collect()
    assert sums
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
