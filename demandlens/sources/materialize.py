"""Write-once tables with a completion marker.

An extract is expensive (it scans the whole request table), so it is written
once and reused.  ``_SUCCESS`` is the completion marker.  It is written after every
task has committed and, for tables that must hold rows, after a look at them: a
folder without it is a partial or empty write and is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.session import delete_path, path_exists, write_marker


class EmptyExtractError(RuntimeError):
    """Raised when an extract that must hold rows comes out empty."""


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def materialize(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    *,
    require_rows: bool = False,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Return the table at ``path``, writing ``df`` there first unless a complete copy exists.

    The source plan is not evaluated when a complete copy is found.  A missing
    or partial folder is overwritten.  With ``require_rows`` an empty result
    raises and leaves no completion marker behind.
    """
    if not is_complete(spark, path):
        writer = df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if require_rows and spark.read.schema(df.schema).parquet(path).isEmpty():
            delete_path(spark, path)
            raise EmptyExtractError(f"extract at {path} has no rows")
        write_marker(spark, f"{path}/_SUCCESS")
    return spark.read.parquet(path)


_WRITTEN: dict[int, set[str]] = {}


def overwrite_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier run's copy) and return the written table.

    Within one session a path is written once: later calls read it back, so a
    DataFrame already reading the files is never invalidated.  Reading back
    the written files also cuts the lineage for later steps.
    """
    done = _WRITTEN.setdefault(id(spark.sparkContext), set())
    if path not in done:
        df.write.mode("overwrite").parquet(path)
        done.add(path)
    return spark.read.parquet(path)
