"""Calendar and weather-derived column expressions.

All are plain Spark SQL expressions, so they compile into whole-stage codegen
with the scan that feeds them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TREND_BASE_YEAR = 2018
SNOW_SEASON_MONTHS = (10, 11, 12, 1, 2, 3, 4)


def local_date(value: Column) -> Column:
    """Floor a zone-less timestamp (or ISO text) to its calendar day, with no zone shift."""
    return F.to_date(value)


def calendar_columns(date: Column, base_year: int = TREND_BASE_YEAR) -> dict[str, Column]:
    """year, month, day_of_week (Monday 0), day_of_year, weekend and trend."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day_of_week": F.weekday(date),
        "day_of_year": F.dayofyear(date),
        "weekend": F.when(F.weekday(date) >= 5, 1).otherwise(0),
        "trend": F.year(date) - F.lit(base_year),
    }


def cyclic_columns(month: Column, day_of_year: Column) -> dict[str, Column]:
    """Sine and cosine of the month (period 12) and of the day of year (period 365.25)."""
    month_angle = month.cast("double") * F.lit(2.0 * math.pi / 12.0)
    doy_angle = day_of_year.cast("double") * F.lit(2.0 * math.pi / 365.25)
    return {
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
        "doy_sin": F.sin(doy_angle),
        "doy_cos": F.cos(doy_angle),
    }


def freeze_thaw(minimum: Column, maximum: Column) -> Column:
    """1 when the minimum is below and the maximum above zero (both strict); null gives 0."""
    return F.when((minimum < 0) & (maximum > 0), 1).otherwise(0)


def in_snow_season(month: Column, months: tuple[int, ...] = SNOW_SEASON_MONTHS) -> Column:
    return month.isin(list(months))
