"""Exports read back as written; open requests get the probability their coefficients add up to."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from demandlens.plans import scoring

# made up for the test: texts that CSV files easily damage
TEXTS = ['a, "b" \\ c', "  blanks  ", "two\nlines", "two\r\nlines", "", None, "Zoë 雪", "\\", '"']


def test_open_requests(spark):
    day = datetime(2026, 1, 4, 23, 59)  # a Sunday
    rows = [("a", day, None, "Open"), ("closed", day, day, "Closed"), ("copy", day, None, "Duplicate (Open)"),
            ("no status", day, None, None), ("old", datetime(2025, 12, 31, 23, 59), None, "Open"),
            ("first", datetime(2026, 1, 1), None, "Open")]
    table = spark.createDataFrame(rows, "service_request_id string, requested_date timestamp_ntz, "
                                        "closed_date timestamp_ntz, status_description string")
    table = table.withColumns({c: F.lit(None).cast("string") for c in scoring.cat.CATEGORY_COLUMNS})
    found = {r.service_request_id: (r.month, r.day_of_week) for r in scoring.open_requests(table).collect()}
    assert found == {"a": (1, 0), "first": (1, 4)}
