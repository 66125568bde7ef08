"""The request table with each request once, kept up to date as files land.

Nearly every job counts requests once, and the landed files hold repeats.  Removing
them is the only step that moves the whole table between machines, so it is done here,
once, for all jobs.  The result is a folder of batches, each partitioned by the year of
the request.  When files are added, one more batch is made from those files alone: their
rows are compared by id with the years they fall into.  A file that was replaced or taken
away makes the table start anew.

A log entry per batch names its landed files and is written after the batch, so a batch
from a lost job is never read.  Two jobs that add the same batch at once write the same
log entry; the second one fails there and reads the first one's batch.

Grouped counts follow the batches in the same way, see :func:`maintain_counts`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.session import child_names, list_files, path_exists, read_text, write_text
from demandlens.sources.materialize import is_complete, materialize
from demandlens.sources.tables import REQUEST_SCHEMA, service_requests, table_location

#: Columns that jobs over requests use; the long addresses stay in the landed files.
COLUMNS = tuple(c for c in REQUEST_SCHEMA.names if c not in ("address", "updated_date"))
UNKNOWN_YEAR = 0
#: Landed bytes for each task that removes repeats: it holds its rows in memory, some ten times as much.
TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class Batch:
    """The requests that one group of landed files added."""

    path: str
    files: frozenset[str]


@dataclass(frozen=True)
class UniqueRequests:
    """The batches that hold each request once."""

    spark: SparkSession
    root: str
    batches: tuple[Batch, ...]

    def rows(self, first: int = 0) -> DataFrame:
        """Requests of the batches from ``first`` on, with their ``year``."""
        schema = ", ".join(f"{c} {REQUEST_SCHEMA[c].dataType.simpleString()}" for c in COLUMNS)
        read = self.spark.read.schema(f"{schema}, batch string, year int").option("basePath", self.root)
        return read.parquet(*[b.path for b in self.batches[first:]]).drop("batch")


def _logged(spark: SparkSession, root: str) -> list[dict]:
    return [json.loads(read_text(spark, f"{root}/log/{name}"))
            for name in sorted(child_names(spark, f"{root}/log")) if name.endswith(".json")]


def _current(entries: list[dict]) -> list[Batch]:
    start = max((k for k, e in enumerate(entries) if e["restart"]), default=0)
    return [Batch(e["path"], frozenset(e["files"])) for e in entries[start:]]


def _read_files(spark: SparkSession, data_dir: str, files: frozenset[str], landed: dict[str, str]) -> DataFrame:
    if len(files) == len(landed):
        return service_requests(spark, data_dir)
    return spark.read.parquet(*sorted(landed[f] for f in files))


def _tasks(spark: SparkSession, size: int) -> int:
    """Tasks that remove repeats from ``size`` landed bytes: more bytes make more tasks, not larger ones."""
    return max(1, -(-size // TASK_BYTES), min(spark.sparkContext.defaultParallelism, size >> 20))


def _new_rows(landed: DataFrame, earlier: UniqueRequests, tasks: int | None = None) -> DataFrame:
    """Requests of ``landed`` once each, without those of earlier batches: one pass and one shuffle on the id."""
    rows = landed.select(*COLUMNS, F.coalesce(F.year("requested_date"), F.lit(UNKNOWN_YEAR)).alias("year"))
    once = rows.repartition(*[tasks] * (tasks is not None), "service_request_id").distinct()
    if not earlier.batches:
        return once
    years = [r.year for r in rows.select("year").distinct().collect()]
    known = earlier.rows().filter(F.col("year").isin(years)).select("service_request_id")
    return once.join(known, "service_request_id", "left_anti").select(once.columns)


def unique_requests(spark: SparkSession, data_dir: str, root: str) -> UniqueRequests:
    """Bring the table under ``root`` up to date with the landed files and return it."""
    landed, sizes = {}, {}
    for path, size, changed in list_files(spark, table_location(data_dir, "service_requests")):
        landed[key := f"{path} {size} {changed}"], sizes[key] = path, size
    while True:
        entries = _logged(spark, root)
        batches = _current(entries)
        seen = frozenset().union(*[b.files for b in batches])
        restart = not batches or not seen <= landed.keys()
        fresh = frozenset(landed) if restart else landed.keys() - seen
        if not fresh and not restart:
            return UniqueRequests(spark, root, tuple(batches))
        earlier = UniqueRequests(spark, root, () if restart else tuple(batches))
        path = f"{root}/batch={uuid.uuid4().hex}"
        tasks = _tasks(spark, sum(sizes[f] for f in fresh))
        _new_rows(_read_files(spark, data_dir, fresh, landed), earlier, tasks).write.partitionBy("year").parquet(path)
        entry = f"{root}/log/{len(entries) + 1:06d}.json"
        if not path_exists(spark, entry):
            write_text(spark, entry, json.dumps({"path": path, "files": sorted(fresh), "restart": restart}))


def maintain_counts(table: UniqueRequests, root: str, count: Callable[[DataFrame], DataFrame],
                    keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``count`` of all requests, written under ``root`` and brought up to date by the difference.

    ``count`` groups requests by ``keys`` and gives sums or counts named ``measures``.  Only
    batches added since the last written counts are read; their counts are added to those.
    Raises if there is nothing to count at all.
    """
    spark, batches = table.spark, table.batches
    start = batches[0].path.rsplit("=", 1)[1]
    paths = [f"{root}/{start}-{k:06d}" for k in range(1, len(batches) + 1)]
    done = next((k for k in range(len(paths), 0, -1) if is_complete(spark, paths[k - 1])), 0)
    if done == len(paths):
        return spark.read.parquet(paths[-1])
    counts = count(table.rows(done))
    if done:
        both = spark.read.parquet(paths[done - 1]).unionByName(counts)
        counts = both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    return materialize(spark, counts, paths[-1], require_rows=True)
