"""Requests from headed CSV files, with everything that does not fit set aside.

Columns are found by the names in each file's header, so files may order them as they
like.  Files with the same header are read together.  A file without one of the columns
is quarantined as a whole; a record with too few or too many fields, or with a value that
is not of its column's type, is quarantined with the name of its file.

A field left empty is null and ``""`` is an empty text.  Quotes inside a quoted value are
doubled; line breaks, blanks and backslashes in it are kept.  Timestamps are wall-clock
times without a zone.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.session import first_line, list_files
from demandlens.sources.tables import REQUEST_SCHEMA

TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
BROKEN = "_broken"
#: Stands for an empty field while a file is parsed, so that it differs from an empty text.
_NOTHING = "\x00nothing\x00"


@dataclass
class ImportedCsv:
    rows: DataFrame
    bad_files: DataFrame
    bad_records: DataFrame


def _typed(name: str, kind: T.DataType) -> Column:
    text = F.col(f"`{name}`")
    if isinstance(kind, T.TimestampNTZType):
        return F.when(text.rlike(TIMESTAMP), text.try_cast(kind))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def _read_layout(spark: SparkSession, header: tuple[str, ...], line_end: str, files: list[str], schema: T.StructType) -> DataFrame:
    """Typed columns, the file, the record as read and what is wrong with it."""
    names = [name if name in schema.names else f"_other_{k}" for k, name in enumerate(header)]
    text = T.StructType([T.StructField(n, T.StringType()) for n in [*names, BROKEN]])
    read = spark.read.schema(text).csv(
        files, header=True, multiLine=True, quote='"', escape='"', nullValue=_NOTHING, emptyValue="", lineSep=line_end,
        mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN, enforceSchema=True, encoding="UTF-8")
    typed = {f.name: _typed(f.name, f.dataType) for f in schema.fields}
    wrong = [F.when(F.col(n).isNotNull() & v.isNull(), F.lit(f"{n} is not a {schema[n].dataType.simpleString()}")) for n, v in typed.items()]
    problem = F.when(F.col(BROKEN).isNotNull(), F.lit("wrong number of fields")).otherwise(
        F.nullif(F.array_join(F.array(*wrong), "; "), F.lit("")))
    record = F.coalesce(BROKEN, F.to_json(F.struct(*schema.names)))
    return read.select(*[v.alias(n) for n, v in typed.items()], F.col("_metadata.file_path").alias("_file"),
                       problem.alias("_problem"), F.when(problem.isNotNull(), record).alias("_record"))


def import_csv(spark: SparkSession, folder: str, schema: T.StructType = REQUEST_SCHEMA) -> ImportedCsv:
    """Read all CSV files at or below ``folder`` into the columns of ``schema``."""
    files = [path for path, size, _ in list_files(spark, folder) if size]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: first_line(spark, path), files))
    layouts: dict[tuple, list[str]] = defaultdict(list)
    refused = []
    for path, (line, line_end) in zip(files, headers, strict=True):
        header = tuple(next(csv.reader([line.removeprefix("﻿")]), []))
        missing = [n for n in schema.names if n not in header]
        repeated = [n for n in schema.names if header.count(n) > 1]
        if missing or repeated:
            refused.append((path, f"lacks {', '.join(missing)}" if missing else f"repeats {', '.join(repeated)}"))
        else:
            layouts[header, line_end].append(path)
    parts = [_read_layout(spark, header, line_end, own, schema) for (header, line_end), own in layouts.items()]
    columns = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in ("_file", "_problem", "_record")]])
    read = spark.createDataFrame([], columns)
    for part in parts:
        read = read.unionByName(part)
    return ImportedCsv(
        read.filter("_problem IS NULL").select(*schema.names),
        spark.createDataFrame(refused, "file string, reason string"),
        read.filter("_problem IS NOT NULL").select(F.col("_file").alias("file"), F.col("_record").alias("record"), F.col("_problem").alias("reason")))
