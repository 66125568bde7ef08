"""Risk of a slow closure for requests that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import categories as cat
from demandlens.operators import requests as rq
from demandlens.plans import closure, incremental
from demandlens.plans.context import analysis_data
from demandlens.sources.materialize import overwrite_table

FIRST_DAY = "2026-01-01"


def open_requests(requests: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """Valid requests made on ``first_day`` or later and not closed, with what was known when they were made."""
    requested = F.col("requested_date")
    return rq.valid_requests(requests).filter(
        (requested >= F.lit(first_day).cast("timestamp_ntz")) & F.col("closed_date").isNull()
    ).select("service_request_id", F.month(requested).alias("month"),
             (F.dayofweek(requested) - 1).alias("day_of_week"), *cat.CATEGORY_COLUMNS)


def score_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each open request stays open for more than seven days.

    The requests come from the merged table, so later pages count; the model is the
    closure logistic model, fitted on the request table alone.
    """
    models = closure.closure_models(spark, data_dir)
    fresh = cat.fill_missing_categories(open_requests(incremental.merge_request_pages(spark, data_dir)))
    known = cat.collapse_categories(fresh, cat.training_rows(closure.filled(spark, data_dir)))
    scored = models.score_logistic(known).select(
        "service_request_id", F.col("score").alias("probability_slow"),
        (F.col("score") >= models.thresholds["logistic"]).alias("predicted_slow"))
    return overwrite_table(spark, scored, analysis_data(spark, data_dir).path("scored_requests"))
