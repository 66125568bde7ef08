"""CSV import: awkward values come through, damaged files and records are set aside."""

from __future__ import annotations

from pyspark.sql import types as T

from demandlens.sources.csv_requests import import_csv

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("made", T.TimestampNTZType()), T.StructField("size", T.DoubleType())])


def test_values_and_quarantine(spark, tmp_path):
    # All of these files are made up for the test.
    (tmp_path / "a.csv").write_bytes(
        'id,made,size\n"a,""b""\\ \n c ",2024-03-10 02:30:00.123456,1.5\n"",,\n,2024-01-01,-0.25\nN/A,2024-01-01T05:00:00,\n'
        'null,,007\nshort,\nlong,,1,2\nday,yesterday,1\nnumber,,much\n'.encode())
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "b.csv").write_bytes('﻿size,extra,id,made\r\n2,x," é\r\n",2024-01-02 00:00\r\n'.encode())
    (tmp_path / "c.csv").write_text("id,size\nx,1\n")
    (tmp_path / "d.csv").write_text("id,id,made,size\nx,y,,1\n")
    (tmp_path / "empty.csv").write_text("")
    found = import_csv(spark, str(tmp_path), SCHEMA)
    assert sorted(((r.id, str(r.made), r.size) for r in found.rows.collect()), key=str) == sorted([
        ('a,"b"\\ \n c ', "2024-03-10 02:30:00.123456", 1.5), ("", "None", None), (None, "2024-01-01 00:00:00", -0.25),
        ("N/A", "2024-01-01 05:00:00", None), ("null", "None", 7.0), (" é\r\n", "2024-01-02 00:00:00", 2.0)], key=str)
    assert {(r.file.rsplit("/", 1)[1], r.reason) for r in found.bad_files.collect()} == {("c.csv", "lacks made"), ("d.csv", "repeats id")}
    bad = found.bad_records.collect()
    assert {r.file.rsplit("/", 1)[1] for r in bad} == {"a.csv"} and all(r.record for r in bad)
    assert sorted(r.reason for r in bad) == ["made is not a timestamp_ntz", "size is not a double", "wrong number of fields", "wrong number of fields"]


def test_folder_without_files(spark, tmp_path):
    assert import_csv(spark, str(tmp_path), SCHEMA).rows.count() == 0
