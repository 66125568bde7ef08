"""Pipeline stages on rows with repeated and missing ids and with columns of their own."""

from __future__ import annotations

from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, source string, _row string, _times int, size string"
TEXT = "one two three four five six seven eight nine ten "


def documents(spark):
    rows = [(1, TEXT), (1, TEXT), (2, "a b c d e f g"), (2, "h i j k l m"), (None, "n o p q r"), (None, "s t u v"), (3, TEXT), (4, None), (5, "")]
    return spark.createDataFrame([(k, t, "s", "own", n, "x") for n, (k, t) in enumerate(rows)], SCHEMA)


def test_mixing_keeps_every_row_apart(spark):
    docs = documents(spark)
    got = corpus_pipeline.mix(spark, docs, "")
    assert got.columns == docs.columns
    counts = Counter(r._times for r in got.collect())
    words = {r._times: len((r.text or "").split()) for r in docs.collect()}
    assert set(counts) <= set(words) and max(counts.values()) <= 2
    total = sum(words.values())
    assert sum(n * words[k] for k, n in counts.items()) == pytest.approx(1.5 * total, abs=6)
    assert corpus_pipeline.mix(spark, docs.filter("false"), "").count() == 0


def test_near_copies_leave_one_row(spark):
    docs = documents(spark)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "2", "4", "5", "None", "None"]
    assert got[0].__fields__ == docs.columns
