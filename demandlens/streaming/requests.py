"""Structured Streaming versions of the request extracts.

The request table is read as a file stream, so new files landing in its folder
are picked up incrementally.  Each stream drops repeated request ids with a
stateful ``dropDuplicates`` (no watermark: a late copy of an old request must
still be recognised, so the id state is kept, in RocksDB when the session uses
it) and then keeps a running aggregate.  No row is dropped for arriving late.

Output mode ``update`` emits only the groups a micro-batch changed.  Each batch
is written under its own ``batch_id`` folder, overwriting that folder on a
replay, so a restart from the checkpoint never double-counts; the current
result is the newest value of every group across the batch folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.requests import (
    CLOSURE_WINDOW,
    QUICK_DAYS,
    SNOW_WINDOW,
    in_window,
    is_valid_status,
)
from demandlens.session import path_exists
from demandlens.sources.tables import REQUEST_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamPaths:
    checkpoint: str
    output: str


def request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The request table, one file or a folder of part files, as a stream with the declared schema."""
    return (spark.readStream.schema(REQUEST_SCHEMA)
            .option("maxFilesPerTrigger", 64)
            .parquet(f"{folder}/service_requests.parquet*"))


def _prefer_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_to_log(aggregated: DataFrame, keys: Sequence[str], paths: StreamPaths) -> None:
    """Process everything available, writing each batch's updated groups to its own folder."""
    spark = aggregated.sparkSession
    _prefer_rocksdb(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{paths.output}/batch_id={batch_id}")

    query = (aggregated.writeStream.outputMode("update")
             .option("checkpointLocation", paths.checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_result(spark: SparkSession, paths: StreamPaths, keys: Sequence[str],
                   values: Sequence[str], schema: str) -> DataFrame:
    """Newest value per group across all written batches."""
    if not path_exists(spark, paths.output):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(paths.output)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def snow_counts_stream(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Snow and ice requests by exact time and service, repeated ids counted once."""
    scoped = requests.filter(in_window(*SNOW_WINDOW)).join(services, "service_name", "left_semi")
    unique = scoped.select("service_request_id", "requested_date", "service_name").dropDuplicates(
        ["service_request_id"])
    return unique.groupBy("requested_date", "service_name").agg(F.count(F.lit(1)).alias("request_count"))


def closure_outcomes_stream(requests: DataFrame) -> DataFrame:
    """Valid requests by calendar parts and categories with all and quick-closing counts."""
    rows = requests.filter(is_valid_status(F.col("status_description")) & in_window(*CLOSURE_WINDOW))
    unique = rows.select("service_request_id", "requested_date", "closed_date", "source", "service_name",
                         "agency_responsible", "location_type").dropDuplicates(["service_request_id"])
    lag_days = F.datediff(F.to_date("closed_date"), F.to_date("requested_date"))
    quick = F.col("closed_date").isNotNull() & (lag_days <= QUICK_DAYS)
    return unique.groupBy(
        F.year("requested_date").alias("year"), F.month("requested_date").alias("month"),
        (F.dayofweek("requested_date") - 1).alias("day_of_week"),
        "source", "service_name", "agency_responsible", "location_type",
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(quick).alias("quick"))


def daily_requests_stream(requests: DataFrame) -> DataFrame:
    """Valid requests per local date and agency, each request id counted once."""
    rows = requests.filter(is_valid_status(F.col("status_description")))
    unique = rows.select("service_request_id", "requested_date", "agency_responsible").dropDuplicates(
        ["service_request_id"])
    return unique.groupBy(F.to_date("requested_date").alias("date"), "agency_responsible").agg(
        F.count(F.lit(1)).alias("requests"))


def maintain(spark: SparkSession, build: Callable[[DataFrame], DataFrame], folder: str,
             paths: StreamPaths, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """Advance the stream over everything available, then return the current result."""
    run_to_log(build(request_stream(spark, folder)), keys, paths)
    return current_result(spark, paths, keys, values, schema)
