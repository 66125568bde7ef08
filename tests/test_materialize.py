"""Write-once tables: reuse a complete copy, rebuild a partial one, refuse an empty extract."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandlens.sources.materialize import EmptyExtractError, materialize


def test_complete_copy_is_reused_without_evaluating_the_source(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="materialize-"), "t")
    first = materialize(spark, spark.range(5), path)
    assert first.count() == 5
    # a source that fails when evaluated proves the complete copy is read instead
    failing = spark.range(1).select(F.raise_error(F.lit("source evaluated")).alias("id"))
    assert sorted(r["id"] for r in materialize(spark, failing, path).collect()) == list(range(5))


def test_partial_copy_is_rebuilt(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="materialize-"), "t")
    spark.range(3).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    assert materialize(spark, spark.range(7), path).count() == 7
    assert os.path.exists(os.path.join(path, "_SUCCESS"))


def test_empty_extract_fails_and_leaves_no_marker(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="materialize-"), "t")
    with pytest.raises(EmptyExtractError):
        materialize(spark, spark.range(0), path, require_rows=True)
    assert not os.path.exists(os.path.join(path, "_SUCCESS"))
