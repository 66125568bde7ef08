"""Published queries: one ``(spark, data_dir) -> DataFrame`` function each.

``data_dir`` is a folder holding the landed tables.  Extracts and daily tables
are built once per folder (see ``plans.context``) and shared by the queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import places
from demandlens.operators import requests as rq
from demandlens.operators import timeseries as ts
from demandlens.operators.ordering import average_rank as _average_rank
from demandlens.plans.context import analysis_data
from demandlens.sources import weather
from demandlens.functions.calendar import calendar_columns, cyclic_columns
from demandlens.functions.calendar import freeze_thaw as _freeze_thaw

TRAIN_LAST_YEAR = 2023
VALIDATION_YEAR = 2024
TEST_YEAR = 2025


# request extracts ------------------------------------------------------------
def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.open_backlog(analysis_data(spark, data_dir).requests)


def repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a closed request is soon followed by another one nearby, per service."""
    return places.repeat_requests(analysis_data(spark, data_dir).unique_requests.rows())


def recover_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely community of each request that lacks a community code."""
    return places.recover_communities(analysis_data(spark, data_dir).unique_requests.rows())


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    data = analysis_data(spark, data_dir)
    return rq.valid_requests(data.requests).select(
        "service_request_id", "requested_date", "status_description", "service_name")


def requests_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    data = analysis_data(spark, data_dir)
    return rq.requests_in_scope(data.requests, services=data.snow_services()).select(
        "service_request_id", "requested_date", "service_name")


def extract_snow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).snow_counts


def extract_closure_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).closure_outcomes


def extract_community_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).community_service_counts


def extract_community_agency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).community_agency_counts


# weather ---------------------------------------------------------------------
def flatten_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.flatten_weather_payloads(analysis_data(spark, data_dir).payloads)


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).weather_days


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    days = analysis_data(spark, data_dir).weather_days.select("date")
    days = days.withColumns(calendar_columns(F.col("date")))
    return days.withColumns(cyclic_columns(F.col("month"), F.col("day_of_year")))


def freeze_thaw(spark: SparkSession, data_dir: str) -> DataFrame:
    days = analysis_data(spark, data_dir).weather_days
    return days.select("date", _freeze_thaw(F.col("temperature_2m_min"),
                                            F.col("temperature_2m_max")).alias("freeze_thaw"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    days = analysis_data(spark, data_dir).weather_days
    lagged = ts.lag_features(days)
    return lagged.select("date", *[f"{c}_lag{k}" for c in ts.LAGGED for k in (1, 2, 3)])


def rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    days = analysis_data(spark, data_dir).weather_days
    return ts.rolling_sums(days).select("date", *ts.ROLLED)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    days = analysis_data(spark, data_dir).weather_days
    return ts.complete_cases(days).select("date", "weather_code", "temperature_2m_mean",
                                          "snowfall_sum", "precipitation_sum")


# daily demand series -----------------------------------------------------------
def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_counts(analysis_data(spark, data_dir).snow_counts)


def join_daily_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    data = analysis_data(spark, data_dir)
    joined = ts.join_daily_covariates(data.weather_days, ts.daily_counts(data.snow_counts))
    return joined.select("date", "request_count", "snowfall_sum")


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).daily_features


def season_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).season_days().select("date", "request_count", "month")


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = analysis_data(spark, data_dir).daily_features.select("date", "request_count")
    return _average_rank(daily, "request_count", "rank").select("date", "request_count", "rank")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.monthly_totals(analysis_data(spark, data_dir).daily_features)


def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.spearman_correlations(analysis_data(spark, data_dir).season_days())


def _training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_data(spark, data_dir).season_days().filter(F.col("year") <= TRAIN_LAST_YEAR)


def high_demand_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.high_demand_threshold(_training_days(spark, data_dir))


def approx_high_demand_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.high_demand_threshold(_training_days(spark, data_dir), exact=False)


def high_demand_label(spark: SparkSession, data_dir: str) -> DataFrame:
    days = analysis_data(spark, data_dir).season_days()
    labelled = ts.high_demand_label(days, ts.high_demand_threshold(_training_days(spark, data_dir)))
    return labelled.select("date", "request_count", "high_demand")


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    days = analysis_data(spark, data_dir).season_days()
    out = ts.seasonal_baseline(days, _training_days(spark, data_dir))
    return out.select("date", "request_count", "prediction")
