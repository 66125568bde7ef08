"""Daily series: counts on a weather spine, calendar parts, lags and rolling sums.

Requests are aggregated to days before they meet the weather spine, so every
window here runs over one row per series and date.  A single city series is
bounded by the calendar (a few thousand days), which is why the lag and rolling
windows may order a whole series inside one task; pass ``series_keys`` to run
many series (cities, service groups) in parallel partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.calendar import (
    TREND_BASE_YEAR,
    calendar_columns,
    cyclic_columns,
    freeze_thaw,
    in_snow_season,
    local_date,
)
from demandlens.operators.ordering import average_rank
from demandlens.operators.requests import SNOW_COUNTS_SQL as _SNOW_COUNTS_SQL
from demandlens.sources.weather import DAILY_WEATHER_SQL as _DAILY_WEATHER_SQL
from demandlens.sources.weather import WEATHER_COLUMNS, WEATHER_VALUES

LAGGED = ("snowfall_sum", "precipitation_sum", "temperature_2m_mean")
ROLLED = {"snowfall_3day": "snowfall_sum", "precipitation_3day": "precipitation_sum"}

WEATHER_FEATURES = WEATHER_VALUES + (
    "freeze_thaw",
    "snowfall_sum_lag1",
    "snowfall_sum_lag2",
    "snowfall_sum_lag3",
    "precipitation_sum_lag1",
    "temperature_2m_mean_lag1",
    "snowfall_3day",
    "precipitation_3day",
)
CALENDAR_FEATURES = ("month_sin", "month_cos", "doy_sin", "doy_cos", "weekend", "trend")
MODEL_FEATURES = WEATHER_FEATURES + CALENDAR_FEATURES


def daily_counts(counts: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Sum request counts over services and times of day into local dates."""
    return counts.groupBy(*series_keys, local_date(F.col("requested_date")).alias("date")).agg(
        F.sum("request_count").cast("bigint").alias("request_count")
    )


def join_daily_covariates(spine: DataFrame, counts: DataFrame,
                          series_keys: Sequence[str] = ()) -> DataFrame:
    """Left join counts onto the date spine; missing days count 0, dates off the spine vanish."""
    joined = spine.join(counts, [*series_keys, "date"], "left")
    return joined.withColumn("request_count", F.coalesce(F.col("request_count"), F.lit(0).cast("bigint")))


def with_calendar(df: DataFrame, base_year: int = TREND_BASE_YEAR) -> DataFrame:
    cal = calendar_columns(F.col("date"), base_year)
    df = df.withColumns(cal)
    return df.withColumns(cyclic_columns(F.col("month"), F.col("day_of_year")))


def _series_window(series_keys: Sequence[str]) -> Window:
    return Window.partitionBy(*series_keys).orderBy("date") if series_keys else Window.orderBy("date")


def lag_features(df: DataFrame, columns: Sequence[str] = LAGGED, lags: Sequence[int] = (1, 2, 3),
                 series_keys: Sequence[str] = ()) -> DataFrame:
    """``<col>_lag<k>``: the value k rows earlier in date order (not k days)."""
    w = _series_window(series_keys)
    return df.withColumns(
        {f"{c}_lag{k}": F.lag(c, k).over(w) for c in columns for k in lags}
    )


def rolling_sums(df: DataFrame, columns: dict[str, str] | None = None, width: int = 3,
                 series_keys: Sequence[str] = ()) -> DataFrame:
    """Trailing sums of the current and ``width - 1`` earlier rows; nulls skipped."""
    columns = ROLLED if columns is None else columns
    w = _series_window(series_keys).rowsBetween(-(width - 1), 0)
    return df.withColumns({out: F.sum(src).over(w) for out, src in columns.items()})


def complete_cases(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, used or not."""
    return df.na.drop(how="any")


def season_filter(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("snow_season"))


DAILY_FEATURE_COLUMNS = (
    ("date",) + WEATHER_COLUMNS
    + ("request_count", "year", "month", "day_of_week", "day_of_year", "weekend", "trend",
       "snow_season", "freeze_thaw", "month_sin", "month_cos", "doy_sin", "doy_cos")
    + tuple(f"{c}_lag{k}" for c in LAGGED for k in (1, 2, 3))
    + tuple(ROLLED)
)


def daily_feature_table(weather: DataFrame, counts: DataFrame,
                        base_year: int = TREND_BASE_YEAR) -> DataFrame:
    """Counts on the weather spine with calendar, season, lag and rolling columns; complete rows only.

    Lags and rolling sums are taken over every spine row before incomplete
    days are dropped, so the first days of the spine lose their lagged values.
    """
    daily = join_daily_covariates(weather, daily_counts(counts))
    daily = with_calendar(daily, base_year)
    daily = daily.withColumns({
        "snow_season": in_snow_season(F.col("month")),
        "freeze_thaw": freeze_thaw(F.col("temperature_2m_min"), F.col("temperature_2m_max")),
    })
    daily = rolling_sums(lag_features(daily))
    return complete_cases(daily.select(*DAILY_FEATURE_COLUMNS))


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Month-start sums of requests and snowfall; months without rows inside the span give 0."""
    by_month = daily.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum("request_count").cast("bigint").alias("requests"),
        F.sum("snowfall_sum").alias("snowfall"),
    )
    span = daily.agg(
        F.trunc(F.min("date"), "month").alias("lo"), F.trunc(F.max("date"), "month").alias("hi")
    )
    # one row per month of the span: bounded by the calendar, not by the data
    months = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.join(by_month, "month", "left").select(
        "month",
        F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests"),
        F.coalesce("snowfall", F.lit(0.0)).alias("snowfall"),
    )


def spearman_correlations(daily: DataFrame, features: Sequence[str] = WEATHER_FEATURES,
                          target: str = "request_count") -> DataFrame:
    """Pearson correlation of average ranks for each feature against the target.

    Features are unpivoted into long form and ranked per feature, so all of
    them are scored in one job.  A constant feature or target gives null.
    """
    long = daily.select(
        "date", F.col(target).cast("double").alias("_y"),
        *[F.col(c).cast("double").alias(c) for c in features],
    ).unpivot(["date", "_y"], list(features), "feature", "_x").filter(F.col("_x").isNotNull())
    ranked = average_rank(long, "_x", "_rx", ["feature"])
    ranked = average_rank(ranked, "_y", "_ry", ["feature"])
    stats = ranked.groupBy("feature").agg(
        F.covar_samp("_rx", "_ry").alias("cov"),
        F.stddev_samp("_rx").alias("sx"),
        F.stddev_samp("_ry").alias("sy"),
    )
    rho = F.when((F.col("sx") > 0) & (F.col("sy") > 0),
                 F.col("cov") / (F.col("sx") * F.col("sy")))
    return stats.select("feature", rho.alias("spearman_rho"))


def high_demand_threshold(train: DataFrame, q: float = 0.95, exact: bool = True,
                          accuracy: int = 10000) -> DataFrame:
    """Ceiling of the ``q`` quantile of training counts.

    ``exact`` uses the linearly interpolated quantile, which keeps one entry
    per distinct count in memory (counts per day are few distinct integers).
    Otherwise ``percentile_approx`` gives a value whose rank is within
    ``1 / accuracy`` of ``q`` with bounded memory, for very long series.
    """
    if exact:
        value = F.percentile(F.col("request_count").cast("double"), F.lit(q))
        name = "quantile"
    else:
        value = F.percentile_approx(F.col("request_count").cast("double"), F.lit(q), F.lit(accuracy))
        name = "quantile_estimate"
    return train.agg(value.alias(name)).select(name, F.ceil(name).cast("bigint").alias("threshold"))


def high_demand_label(days: DataFrame, threshold: DataFrame) -> DataFrame:
    """1 when the day's count reaches the training threshold, in every split."""
    cut = threshold.select("threshold").scalar()
    return days.withColumn("high_demand", F.when(F.col("request_count") >= cut, 1).otherwise(0))


def seasonal_baseline(days: DataFrame, train: DataFrame) -> DataFrame:
    """Training mean of the same month, or the overall training mean for an unseen month."""
    by_month = train.groupBy("month").agg(F.avg("request_count").alias("_month_mean"))
    overall = train.agg(F.avg("request_count")).scalar()
    # at most twelve months
    out = days.join(F.broadcast(by_month), "month", "left")
    return out.withColumn("prediction", F.coalesce(F.col("_month_mean"), overall)).drop("_month_mean")


# Reference SQL (DuckDB) over the landed tables, used by the tests.
def _daily_sql() -> str:
    lags = ",\n    ".join(
        f"lag({c}, {k}) OVER (ORDER BY date) AS {c}_lag{k}" for c in LAGGED for k in (1, 2, 3)
    )
    return f"""
WITH w AS ({_DAILY_WEATHER_SQL}),
c AS (
  SELECT requested_date::DATE AS date, sum(request_count)::BIGINT AS request_count
  FROM ({_SNOW_COUNTS_SQL}) GROUP BY 1
),
j AS (
  SELECT w.*, coalesce(c.request_count, 0)::BIGINT AS request_count
  FROM w LEFT JOIN c USING (date)
),
f AS (
  SELECT j.*,
    year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week,
    dayofyear(date)::INT AS day_of_year,
    CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS weekend,
    (year(date) - 2018)::INT AS trend,
    month(date) IN (10, 11, 12, 1, 2, 3, 4) AS snow_season,
    CASE WHEN temperature_2m_min < 0 AND temperature_2m_max > 0 THEN 1 ELSE 0 END AS freeze_thaw,
    sin(2 * pi() * month(date) / 12) AS month_sin,
    cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
    cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos,
    {lags},
    sum(snowfall_sum) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS snowfall_3day,
    sum(precipitation_sum) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
      AS precipitation_3day
  FROM j
)
SELECT {", ".join(DAILY_FEATURE_COLUMNS)} FROM f WHERE COLUMNS(*) IS NOT NULL
"""


DAILY_FEATURE_TABLE_SQL = _daily_sql()

DAILY_COUNTS_SQL = f"""
SELECT requested_date::DATE AS date, sum(request_count)::BIGINT AS request_count
FROM ({_SNOW_COUNTS_SQL})
GROUP BY 1
"""

SEASON_DAYS_SQL = f"SELECT * FROM ({DAILY_FEATURE_TABLE_SQL}) WHERE snow_season"

SEASON_FILTER_SQL = f"SELECT date, request_count, month FROM ({SEASON_DAYS_SQL})"

AVERAGE_RANK_SQL = f"""
SELECT date, request_count,
       (rank() OVER (ORDER BY request_count)
        + (count(*) OVER (PARTITION BY request_count) - 1) / 2.0)::DOUBLE AS rank
FROM ({DAILY_FEATURE_TABLE_SQL})
"""

MONTHLY_TOTALS_SQL = f"""
WITH d AS ({DAILY_FEATURE_TABLE_SQL}),
m AS (
  SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                INTERVAL 1 MONTH))::DATE AS month FROM d
),
s AS (
  SELECT date_trunc('month', date)::DATE AS month, sum(request_count)::BIGINT AS requests,
         sum(snowfall_sum) AS snowfall
  FROM d GROUP BY 1
)
SELECT m.month, coalesce(s.requests, 0)::BIGINT AS requests, coalesce(s.snowfall, 0.0) AS snowfall
FROM m LEFT JOIN s USING (month)
"""

SPEARMAN_SQL = f"""
WITH d AS ({SEASON_DAYS_SQL}),
l AS (
  UNPIVOT (SELECT date, request_count::DOUBLE AS y,
                  {", ".join(f"{c}::DOUBLE AS {c}" for c in WEATHER_FEATURES)} FROM d)
  ON {", ".join(WEATHER_FEATURES)} INTO NAME feature VALUE x
),
r AS (
  SELECT feature,
    rank() OVER (PARTITION BY feature ORDER BY x)
      + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY feature ORDER BY y)
      + (count(*) OVER (PARTITION BY feature, y) - 1) / 2.0 AS ry
  FROM l
)
SELECT feature,
  CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
       THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman_rho
FROM r GROUP BY feature
"""

HIGH_DEMAND_THRESHOLD_SQL = f"""
SELECT quantile_cont(request_count::DOUBLE, 0.95) AS quantile,
       ceil(quantile_cont(request_count::DOUBLE, 0.95))::BIGINT AS threshold
FROM ({SEASON_DAYS_SQL}) WHERE year <= 2023
"""

HIGH_DEMAND_LABEL_SQL = f"""
SELECT date, request_count,
       CASE WHEN request_count >= (SELECT threshold FROM ({HIGH_DEMAND_THRESHOLD_SQL})) THEN 1 ELSE 0 END
         AS high_demand
FROM ({SEASON_DAYS_SQL})
"""

SEASONAL_BASELINE_SQL = f"""
WITH d AS ({SEASON_DAYS_SQL}),
t AS (SELECT * FROM d WHERE year <= 2023),
m AS (SELECT month, avg(request_count) AS mm FROM t GROUP BY month)
SELECT d.date, d.request_count, coalesce(m.mm, (SELECT avg(request_count) FROM t)) AS prediction
FROM d LEFT JOIN m USING (month)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT date, year(date)::INT AS year, month(date)::INT AS month,
  (isodow(date) - 1)::INT AS day_of_week, dayofyear(date)::INT AS day_of_year,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS weekend, (year(date) - 2018)::INT AS trend,
  sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
  sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
FROM ({_DAILY_WEATHER_SQL})
"""
