"""Shared, materialised inputs of the analyses.

``AnalysisData`` wraps one data folder.  The request extracts and the daily
tables are written once under the session's workspace (with a ``_SUCCESS``
marker) and read back, so every later query starts from a small table with no
lineage back to the request scan, and a restarted job reuses finished work.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import requests as rq
from demandlens.operators import timeseries as ts
from demandlens.session import input_state, lasting_path, table_path
from demandlens.sources import tables, weather
from demandlens.sources.materialize import materialize
from demandlens.sources.unique_requests import UniqueRequests, maintain_counts, unique_requests

SNOW_GROUP = "snow_ice"


class AnalysisData:
    """Lazily built, written-once tables derived from one folder of landed inputs."""

    def __init__(self, spark: SparkSession, data_dir: str, snow_group: str = SNOW_GROUP):
        self.spark = spark
        self.data_dir = data_dir
        self.snow_group = snow_group
        self.state = input_state(spark, data_dir)
        self.memo: dict[str, object] = {}

    def path(self, name: str, *params: object) -> str:
        """Folder of a table derived from the input files as they are now."""
        return table_path(self.spark, self.data_dir, name, self.state, *params)

    def lasting_path(self, name: str) -> str:
        """Folder that stays the same as input files are added, for streams that resume."""
        return lasting_path(self.spark, self.data_dir, name)

    # raw inputs -----------------------------------------------------------
    @property
    def requests(self) -> DataFrame:
        return tables.service_requests(self.spark, self.data_dir)

    @property
    def groups(self) -> DataFrame:
        return tables.service_groups(self.spark, self.data_dir)

    @property
    def payloads(self) -> DataFrame:
        return tables.weather_payloads(self.spark, self.data_dir)

    @property
    def pages(self) -> DataFrame:
        return tables.request_pages(self.spark, self.data_dir)

    def snow_services(self) -> DataFrame:
        return rq.group_services(self.groups, self.snow_group)

    # extracts -------------------------------------------------------------
    @cached_property
    def unique_requests(self) -> UniqueRequests:
        """Each request once, for all jobs that count requests."""
        return unique_requests(self.spark, self.data_dir, self.lasting_path("unique_requests"))

    def _extract(self, name: str, params: tuple, count, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
        root = table_path(self.spark, self.data_dir, name, *params)
        return maintain_counts(self.unique_requests, root, count, keys, measures)

    @cached_property
    def snow_counts(self) -> DataFrame:
        services = self.snow_services()
        groups = input_state(self.spark, tables.table_location(self.data_dir, "service_groups"))
        return self._extract("snow_counts", (self.snow_group, groups, rq.SNOW_WINDOW),
                             lambda rows: rq.snow_counts(rows, services, unique=True),
                             ("requested_date", "service_name"), ("request_count",))

    @cached_property
    def closure_outcomes(self) -> DataFrame:
        return self._extract("closure_outcomes", (rq.CLOSURE_WINDOW, rq.QUICK_DAYS),
                             lambda rows: rq.closure_outcomes(rows, unique=True), rq.CLOSURE_KEYS, ("n", "quick"))

    def _community_counts(self, dimension: str) -> DataFrame:
        return self._extract("community_counts", (dimension, rq.COMMUNITY_YEARS),
                             lambda rows: rq.community_counts(rows, dimension, unique=True),
                             ("year", "comm_code", "comm_name", dimension), ("n",))

    @cached_property
    def community_service_counts(self) -> DataFrame:
        return self._community_counts("service_name")

    @cached_property
    def community_agency_counts(self) -> DataFrame:
        return self._community_counts("agency_responsible")

    # daily tables ---------------------------------------------------------
    @cached_property
    def weather_days(self) -> DataFrame:
        flat = weather.flatten_weather_payloads(self.payloads)
        return materialize(self.spark, weather.daily_weather(flat), self.path("daily_weather"))

    @cached_property
    def daily_features(self) -> DataFrame:
        df = ts.daily_feature_table(self.weather_days, self.snow_counts)
        return materialize(self.spark, df, self.path("daily_features", self.snow_group))

    def season_days(self) -> DataFrame:
        return ts.season_filter(self.daily_features)


_CACHE: dict[tuple[int, str], AnalysisData] = {}


def analysis_data(spark: SparkSession, data_dir: str) -> AnalysisData:
    """One ``AnalysisData`` per session and folder, so queries share built tables until the files change."""
    key = (id(spark.sparkContext), data_dir.rstrip("/"))
    if key not in _CACHE or _CACHE[key].state != input_state(spark, data_dir):
        _CACHE[key] = AnalysisData(spark, data_dir)
    return _CACHE[key]
