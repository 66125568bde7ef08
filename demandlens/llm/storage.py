"""Working tables in the folder that all executors share.

A step whose result is read more than once is written as Parquet and read back.
Lost executors then cost a re-read, never a recomputation of the whole lineage.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from demandlens.session import delete_path, workspace_root


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing was written to yet."""
    return f"{workspace_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder of its own; return the written table and its path."""
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete working tables that :func:`store` wrote and nothing reads any more."""
    for path in paths:
        delete_path(spark, path)


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished jobs now.

    Spark deletes them once the driver has collected the objects behind them, which
    an idle driver may put off for half an hour.  Jobs that make several passes over
    a large table call this between passes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
