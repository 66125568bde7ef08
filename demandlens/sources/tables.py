"""Readers for the landed input tables.

Each input is a Parquet dataset named after its table inside one data folder:
``service_requests`` (request facts, the large input), ``weather_payloads``
(one daily-weather archive response per row), ``service_groups`` (named lists
of services) and ``request_pages`` (raw JSON pages of a later incremental pull).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REQUEST_COLUMNS = (
    "service_request_id",
    "requested_date",
    "updated_date",
    "closed_date",
    "status_description",
    "source",
    "service_name",
    "agency_responsible",
    "address",
    "comm_code",
    "comm_name",
    "location_type",
    "longitude",
    "latitude",
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("service_request_id", T.StringType()),
        T.StructField("requested_date", T.TimestampNTZType()),
        T.StructField("updated_date", T.TimestampNTZType()),
        T.StructField("closed_date", T.TimestampNTZType()),
        T.StructField("status_description", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("agency_responsible", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("comm_code", T.StringType()),
        T.StructField("comm_name", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_location(data_dir, name))


def service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_payloads")


def service_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_groups")


def request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_pages")
