"""Daily weather from archived API responses.

A response holds parallel arrays under ``daily``: position ``i`` of every array
describes day ``time[i]``.  Flattening zips the arrays and keeps positions below
the shortest array, so a response with truncated arrays loses only its tail.
Overlapping responses (re-fetched years) are resolved per date by the newest
fetch, which is one grouped ``max_by`` rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEATHER_VALUES = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_min",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
)
DAILY_ARRAYS = ("time", "weather_code") + WEATHER_VALUES
WEATHER_COLUMNS = ("weather_code",) + WEATHER_VALUES


def flatten_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response and day, for positions below the shortest daily array."""
    arrays = [F.col(f"daily.{name}") for name in DAILY_ARRAYS]
    shortest = F.least(*[F.coalesce(F.size(a), F.lit(0)) for a in arrays])
    zipped = F.arrays_zip(*[a.alias(name) for a, name in zip(arrays, DAILY_ARRAYS)])
    days = payloads.select(
        "fetch_id",
        "fetched_at",
        F.inline(F.slice(zipped, 1, F.greatest(shortest, F.lit(0)))),
    )
    return days.select(
        "fetch_id",
        "fetched_at",
        F.try_to_date(F.col("time"), "yyyy-MM-dd").alias("date"),
        F.col("weather_code").cast("int").alias("weather_code"),
        *[F.col(c).cast("double").alias(c) for c in WEATHER_VALUES],
    )


def daily_weather(flat: DataFrame) -> DataFrame:
    """One row per date; the response with the latest ``fetched_at`` (then larger id) wins.

    The winning response's values are taken whole, nulls included.
    """
    values = F.struct(*[F.col(c) for c in WEATHER_COLUMNS])
    newest = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    picked = flat.filter(F.col("date").isNotNull()).groupBy("date").agg(
        F.max_by(values, newest).alias("v")
    )
    return picked.select("date", *[F.col(f"v.{c}").alias(c) for c in WEATHER_COLUMNS])


# Reference SQL (DuckDB) over the landed tables, used by the tests.
FLATTEN_WEATHER_SQL = """
WITH p AS (
  SELECT fetch_id, fetched_at, daily,
         least(len(daily.time), len(daily.weather_code), len(daily.temperature_2m_mean),
               len(daily.temperature_2m_max), len(daily.temperature_2m_min),
               len(daily.apparent_temperature_min), len(daily.precipitation_sum),
               len(daily.rain_sum), len(daily.snowfall_sum), len(daily.precipitation_hours),
               len(daily.wind_speed_10m_max), len(daily.wind_gusts_10m_max)) AS m
  FROM weather_payloads
)
SELECT fetch_id, fetched_at, CAST(daily.time[i] AS DATE) AS date,
       daily.weather_code[i]::INT AS weather_code,
       daily.temperature_2m_mean[i] AS temperature_2m_mean,
       daily.temperature_2m_max[i] AS temperature_2m_max,
       daily.temperature_2m_min[i] AS temperature_2m_min,
       daily.apparent_temperature_min[i] AS apparent_temperature_min,
       daily.precipitation_sum[i] AS precipitation_sum,
       daily.rain_sum[i] AS rain_sum,
       daily.snowfall_sum[i] AS snowfall_sum,
       daily.precipitation_hours[i] AS precipitation_hours,
       daily.wind_speed_10m_max[i] AS wind_speed_10m_max,
       daily.wind_gusts_10m_max[i] AS wind_gusts_10m_max
FROM p, range(1, m + 1) AS t(i)
"""

DAILY_WEATHER_SQL = f"""
WITH f AS ({FLATTEN_WEATHER_SQL})
SELECT date, weather_code, temperature_2m_mean, temperature_2m_max, temperature_2m_min,
       apparent_temperature_min, precipitation_sum, rain_sum, snowfall_sum,
       precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max
FROM f
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
