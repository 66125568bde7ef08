"""Request-level filters and the grouped extracts built from them.

These are the jobs that touch the request fact table, so they carry the data
volume.  Each one is written filter-first: the status test, the time window and
the service list reach the Parquet scan, only the needed columns are read, and
repeated request ids are removed after that pruning.  Because rows sharing a
``service_request_id`` are exact copies, filtering before de-duplication gives
the same rows as the other way round and shuffles far less.

Every aggregate is planned by Spark as a partial (map-side) aggregate, a hash
shuffle on the group keys and a final aggregate, so a hot service such as the
missed-cart collections is combined inside each task before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNOW_WINDOW = ("2018-01-01 00:00:00", "2025-12-31 00:00:00")
CLOSURE_WINDOW = ("2021-01-01 00:00:00", "2025-12-31 00:00:00")
COMMUNITY_YEARS = (2021, 2025)
QUICK_DAYS = 7

CLOSURE_KEYS = (
    "year",
    "month",
    "day_of_week",
    "source",
    "service_name",
    "agency_responsible",
    "location_type",
)


def is_valid_status(status: Column) -> Column:
    """Neither a duplicate nor a deleted request; a null status is not valid."""
    return (
        status.isNotNull()
        & ~status.startswith("Duplicate")
        & (status != F.lit("TO BE DELETED"))
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests whose status marks them as neither duplicates nor deleted."""
    return requests.filter(is_valid_status(F.col("status_description")))


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def in_window(start: str, end: str, column: str = "requested_date") -> Column:
    return (F.col(column) >= _ts(start)) & (F.col(column) <= _ts(end))


def requests_in_scope(
    requests: DataFrame,
    start: str = SNOW_WINDOW[0],
    end: str = SNOW_WINDOW[1],
    services: DataFrame | Iterable[str] | None = None,
) -> DataFrame:
    """Inclusive time window plus an optional exact allow-list of service names.

    ``services`` may be a one-column DataFrame of names (a semi join that AQE
    turns into a broadcast when the list is small) or a short Python list (an
    ``IN`` filter that reaches the Parquet scan).
    """
    scoped = requests.filter(in_window(start, end))
    if services is None:
        return scoped
    if isinstance(services, DataFrame):
        names = services.select(F.col(services.columns[0]).alias("service_name"))
        return scoped.join(names.distinct(), "service_name", "left_semi")
    return scoped.filter(F.col("service_name").isin(list(services)))


def group_services(groups: DataFrame, group: str) -> DataFrame:
    """Names of the services in one named group of ``service_groups``."""
    return groups.filter(F.col("service_group") == group).select("service_name")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``service_request_id``.

    Rows that share an id are exact copies, so the distinct projected rows are
    one per id.  ``distinct`` plans as a hash aggregate on the row with no
    buffers, combined inside each task before the shuffle; de-duplicating on
    the id alone would carry the other columns in ``first()`` buffers, which
    forces a sort-based aggregate.
    """
    return requests.distinct()


def snow_counts(requests: DataFrame, services: DataFrame | Iterable[str],
                start: str = SNOW_WINDOW[0], end: str = SNOW_WINDOW[1], *, unique: bool = False) -> DataFrame:
    """Requests by exact request time and service for an allow-list; no status filter.

    ``unique`` says that the table holds each request once, which saves a shuffle.
    """
    scoped = requests_in_scope(requests, start, end, services)
    rows = scoped.select("service_request_id", "requested_date", "service_name")
    rows = rows if unique else distinct_requests(rows)
    return rows.groupBy("requested_date", "service_name").agg(F.count(F.lit(1)).alias("request_count"))


def closure_outcomes(requests: DataFrame, start: str = CLOSURE_WINDOW[0],
                     end: str = CLOSURE_WINDOW[1], days: int = QUICK_DAYS, *, unique: bool = False) -> DataFrame:
    """Valid requests grouped by calendar parts and four categories.

    ``n`` counts requests and ``quick`` those closed within ``days`` calendar
    days (a closing date before the request date counts as quick).  The
    weekday is numbered from Sunday = 0.  ``unique`` as in :func:`snow_counts`.
    """
    rows = valid_requests(requests).filter(in_window(start, end)).select(
        "service_request_id", "requested_date", "closed_date", "source",
        "service_name", "agency_responsible", "location_type")
    rows = rows if unique else distinct_requests(rows)
    requested = F.col("requested_date")
    lag_days = F.datediff(F.to_date("closed_date"), F.to_date("requested_date"))
    quick = F.col("closed_date").isNotNull() & (lag_days <= days)
    return (
        rows.groupBy(
            F.year(requested).alias("year"),
            F.month(requested).alias("month"),
            (F.dayofweek(requested) - 1).alias("day_of_week"),
            "source",
            "service_name",
            "agency_responsible",
            "location_type",
        )
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(quick).alias("quick"))
    )


def community_counts(requests: DataFrame, dimension: str,
                     years: tuple[int, int] = COMMUNITY_YEARS, *, unique: bool = False) -> DataFrame:
    """Valid requests with a community code, counted by year, code, name and one dimension.

    All years are one grouped aggregate over the whole window; names are kept
    exactly as given and null names or dimension values form their own groups.
    ``unique`` as in :func:`snow_counts`.
    """
    start = f"{years[0]}-01-01 00:00:00"
    end = f"{years[1]}-12-31 23:59:59"
    rows = valid_requests(requests).filter(F.col("comm_code").isNotNull() & in_window(start, end)).select(
        "service_request_id", "requested_date", "comm_code", "comm_name", dimension)
    rows = rows if unique else distinct_requests(rows)
    return rows.groupBy(
        F.year("requested_date").alias("year"), "comm_code", "comm_name", dimension
    ).agg(F.count(F.lit(1)).alias("n"))


def open_backlog(requests: DataFrame, first: str = "2018-01-01", last: str = "2025-12-31") -> DataFrame:
    """Valid requests opened, closed and still open per agency and day, quiet days included.

    A request that closes before it opens closes on its opening date.  Requests are
    summed per agency and day before any ordering, so the running totals go over a
    table bounded by agencies and calendar days.
    """
    rows = distinct_requests(valid_requests(requests).select(
        "service_request_id", "requested_date", "closed_date",
        F.coalesce("agency_responsible", F.lit("MISSING")).alias("agency_responsible")))
    opened = F.to_date("requested_date")
    closed = F.when(F.col("closed_date").isNotNull(), F.greatest(F.to_date("closed_date"), opened))

    def event(day: Column, is_opening: int) -> Column:
        return F.struct(day.alias("date"), F.lit(is_opening).alias("opened"), F.lit(1 - is_opening).alias("closed"))

    events = rows.select("agency_responsible", F.explode(F.array(event(opened, 1), event(closed, 0))).alias("e")).select(
        "agency_responsible", "e.*").filter("date IS NOT NULL")
    daily = events.groupBy("agency_responsible", "date").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    quiet = daily.select("agency_responsible").distinct().select(
        "agency_responsible", days.alias("date"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    daily = daily.unionByName(quiet).groupBy("agency_responsible", "date").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("agency_responsible").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date", "agency_responsible", "opened", "closed",
                        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end")).filter(
        F.col("date").between(first, last))


# Reference SQL (DuckDB) over the landed tables, used by the tests.
OPEN_BACKLOG_SQL = """
WITH r AS (
  SELECT DISTINCT service_request_id, coalesce(agency_responsible, 'MISSING') AS agency_responsible,
         requested_date::DATE AS opens,
         CASE WHEN closed_date IS NOT NULL THEN greatest(closed_date::DATE, requested_date::DATE) END AS closes
  FROM service_requests
  WHERE status_description IS NOT NULL
    AND NOT starts_with(status_description, 'Duplicate')
    AND status_description <> 'TO BE DELETED'
), d AS (
  SELECT unnest(generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date
), a AS (SELECT DISTINCT agency_responsible FROM r)
SELECT d.date, a.agency_responsible,
       count(*) FILTER (WHERE r.opens = d.date)::BIGINT AS opened,
       count(*) FILTER (WHERE r.closes = d.date)::BIGINT AS closed,
       count(r.opens) FILTER (WHERE r.closes IS NULL OR r.closes > d.date)::BIGINT AS open_at_end
FROM d CROSS JOIN a
LEFT JOIN r ON r.agency_responsible = a.agency_responsible AND r.opens <= d.date
GROUP BY ALL
"""

VALID_REQUESTS_SQL = """
SELECT service_request_id, requested_date, status_description, service_name
FROM service_requests
WHERE status_description IS NOT NULL
  AND NOT starts_with(status_description, 'Duplicate')
  AND status_description <> 'TO BE DELETED'
"""

REQUESTS_IN_SCOPE_SQL = """
SELECT service_request_id, requested_date, service_name
FROM service_requests
WHERE requested_date BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
  AND service_name IN (SELECT service_name FROM service_groups WHERE service_group = 'snow_ice')
"""

SNOW_COUNTS_SQL = """
SELECT requested_date, service_name, count(*)::BIGINT AS request_count
FROM (
  SELECT DISTINCT service_request_id, requested_date, service_name
  FROM service_requests
  WHERE requested_date BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
    AND service_name IN (SELECT service_name FROM service_groups WHERE service_group = 'snow_ice')
)
GROUP BY requested_date, service_name
"""

CLOSURE_OUTCOMES_SQL = """
WITH r AS (
  SELECT DISTINCT service_request_id, requested_date, closed_date, source, service_name,
         agency_responsible, location_type
  FROM service_requests
  WHERE status_description IS NOT NULL
    AND NOT starts_with(status_description, 'Duplicate')
    AND status_description <> 'TO BE DELETED'
    AND requested_date BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
)
SELECT year(requested_date)::INT AS year, month(requested_date)::INT AS month,
       dayofweek(requested_date)::INT AS day_of_week,
       source, service_name, agency_responsible, location_type,
       count(*)::BIGINT AS n,
       count(*) FILTER (WHERE closed_date IS NOT NULL
                          AND closed_date::DATE - requested_date::DATE <= 7)::BIGINT AS quick
FROM r
GROUP BY ALL
"""

_COMMUNITY_SQL = """
SELECT year(requested_date)::INT AS year, comm_code, comm_name, {dim}, count(*)::BIGINT AS n
FROM (
  SELECT DISTINCT service_request_id, requested_date, comm_code, comm_name, {dim}
  FROM service_requests
  WHERE status_description IS NOT NULL
    AND NOT starts_with(status_description, 'Duplicate')
    AND status_description <> 'TO BE DELETED'
    AND comm_code IS NOT NULL
    AND requested_date BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
)
GROUP BY ALL
"""

COMMUNITY_SERVICE_COUNTS_SQL = _COMMUNITY_SQL.format(dim="service_name")
COMMUNITY_AGENCY_COUNTS_SQL = _COMMUNITY_SQL.format(dim="agency_responsible")

DAILY_VALID_REQUESTS_SQL = """
SELECT requested_date::DATE AS date, agency_responsible, count(DISTINCT service_request_id)::BIGINT AS requests
FROM service_requests
WHERE status_description IS NOT NULL
  AND NOT starts_with(status_description, 'Duplicate')
  AND status_description <> 'TO BE DELETED'
GROUP BY ALL
"""
