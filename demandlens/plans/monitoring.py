"""Checks on the request data: lost rows, a changing request mix and how long requests stay open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.operators import categories as cat
from demandlens.operators import requests as rq
from demandlens.plans import closure
from demandlens.plans.context import analysis_data
from demandlens.sources.materialize import materialize

_COMMUNITY_WINDOW = (f"{rq.COMMUNITY_YEARS[0]}-01-01 00:00:00", f"{rq.COMMUNITY_YEARS[1]}-12-31 23:59:59")
_STATUS_OUTCOMES = ("no_status", "duplicate", "deleted")
OUTCOMES = {
    "extract_snow_counts": ("repeated", "outside_window", "other_service", "kept"),
    "extract_closure_outcomes": ("repeated", "outside_window", *_STATUS_OUTCOMES, "kept"),
    "extract_community_service_counts": ("repeated", "outside_window", *_STATUS_OUTCOMES, "no_community", "kept"),
}


class ReconciliationError(RuntimeError):
    """Raised when an extract's total differs from the rows that should be in it."""


def row_outcomes(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Landed rows per extract and outcome; per extract, the counts sum to all landed rows.

    One shuffle finds repeats; everything after it works on a small table of row kinds.
    """
    status = F.col("status_description")
    refused = (F.when(status.isNull(), "no_status").when(status.startswith("Duplicate"), "duplicate")
               .when(status == "TO BE DELETED", "deleted"))
    kinds = requests.select(
        "service_request_id", "service_name", refused.alias("refused"), F.col("comm_code").isNull().alias("nowhere"),
        rq.in_window(*rq.SNOW_WINDOW).alias("in_snow"), rq.in_window(*rq.CLOSURE_WINDOW).alias("in_closure"),
        rq.in_window(*_COMMUNITY_WINDOW).alias("in_community"))
    kind = [c for c in kinds.columns if c != "service_request_id"]
    counted = kinds.groupBy(*kinds.columns).agg(F.count(F.lit(1)).alias("copies")).groupBy(*kind).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("copies").alias("rows"))
    wanted = services.select("service_name").distinct().withColumn("listed", F.lit(True))
    counted = counted.join(wanted, "service_name", "left")

    def outcome(inside: str, *others: Column) -> Column:
        return F.coalesce(F.when(~F.col(inside), "outside_window"), *others, F.lit("kept"))

    first = {
        "extract_snow_counts": outcome("in_snow", F.when(F.col("listed").isNull(), "other_service")),
        "extract_closure_outcomes": outcome("in_closure", F.col("refused")),
        "extract_community_service_counts": outcome("in_community", F.col("refused"), F.when(F.col("nowhere"), "no_community")),
    }

    def entry(name: str, what: Column, count: Column) -> Column:
        return F.struct(F.lit(name).alias("extract_name"), what.alias("outcome"), count.cast("bigint").alias("row_count"))

    entries = [e for name, what in first.items() for e in (
        entry(name, what, F.col("requests")), entry(name, F.lit("repeated"), F.col("rows") - F.col("requests")))]
    none = requests.sparkSession.createDataFrame(
        [(name, what, 0) for name, all_ in OUTCOMES.items() for what in all_], "extract_name string, outcome string, row_count bigint")
    return counted.select(F.inline(F.array(*entries))).unionByName(none).groupBy("extract_name", "outcome").agg(
        F.sum("row_count").alias("row_count"))


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landed row in each extract; raises if a written extract holds another total."""
    data = analysis_data(spark, data_dir)
    table = materialize(spark, row_outcomes(data.requests, data.snow_services()),
                        data.path("extract_reconciliation", data.snow_group))
    written = {
        "extract_snow_counts": data.snow_counts.agg(F.sum("request_count")),
        "extract_closure_outcomes": data.closure_outcomes.agg(F.sum("n")),
        "extract_community_service_counts": data.community_service_counts.agg(F.sum("n")),
    }
    kept = {r["extract_name"]: r["row_count"] for r in table.filter("outcome = 'kept'").collect()}
    wrong = {name: (kept[name], total) for name, df in written.items() if (total := df.first()[0]) != kept[name]}
    if wrong:
        raise ReconciliationError(f"rows to keep and rows in the extract differ: {wrong}")
    return table


def mix_drift(groups: DataFrame, last_reference_year: int = cat.TRAIN_LAST_YEAR) -> DataFrame:
    """Distance of each later month's category shares from the same calendar month of the reference years.

    The distance is the total variation: one minus the overlap of both share distributions.
    Without requests in that calendar month of the reference years it is null.
    """
    columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cat.CATEGORY_COLUMNS]
    counts = groups.select("year", "month", "n", F.inline(F.array(*columns))).groupBy(
        "year", "month", "column_name", "value").agg(F.sum("n").alias("n"))
    before, after = counts.filter(F.col("year") <= last_reference_year), counts.filter(F.col("year") > last_reference_year)
    usual = before.groupBy("month", "column_name", "value").agg(F.sum("n").alias("usual"))
    usual_total = usual.groupBy("month", "column_name").agg(F.sum("usual").alias("usual_total"))
    known = before.select("column_name", "value").distinct().withColumn("known", F.lit(True))
    total = after.groupBy("year", "month", "column_name").agg(F.sum("n").alias("requests"))
    shares = (after.join(total, ["year", "month", "column_name"])
              .join(usual_total, ["month", "column_name"], "left")
              .join(usual, ["month", "column_name", "value"], "left")
              .join(known, ["column_name", "value"], "left"))
    overlap = F.least(F.col("n") / F.col("requests"), F.coalesce("usual", F.lit(0)) / F.col("usual_total"))
    return shares.groupBy("year", "month", "column_name", "requests").agg(
        (F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)) / F.col("requests")).alias("unseen_share"),
        F.when(F.max("usual_total").isNotNull(), F.greatest(F.lit(0.0), 1 - F.sum(overlap))).alias("distance"))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the request mix of each month after the training years has moved."""
    return mix_drift(closure.filled(spark, data_dir))


def open_share_by_duration(requests: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per service of the share of requests still open after so many days.

    Open requests count as unfinished on the latest day the table was updated.  Requests are
    summed per service and day first, so the running totals go over services times calendar days.
    """
    snapshot = requests.agg(F.max(F.to_date("updated_date"))).scalar()
    rows = rq.distinct_requests(rq.valid_requests(requests).filter(rq.in_window(*rq.CLOSURE_WINDOW)).select(
        "service_request_id", "requested_date", "closed_date",
        F.coalesce("service_name", F.lit(cat.MISSING)).alias("service_name")))
    end = F.coalesce(F.to_date("closed_date"), F.col("snapshot"))
    lasting = rows.withColumn("snapshot", snapshot).select(
        "service_name", F.greatest(F.lit(0), F.datediff(end, F.to_date("requested_date"))).alias("days"), "closed_date")
    daily = lasting.groupBy("service_name", "days").agg(F.count("closed_date").alias("closed"), F.count(F.lit(1)).alias("ended"))
    by_days = Window.partitionBy("service_name").orderBy("days")
    from_here = by_days.rowsBetween(0, Window.unboundedFollowing)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, 0)
    at_risk = daily.withColumn("at_risk", F.sum("ended").over(from_here))
    return at_risk.withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)).filter(
        "closed > 0").select("service_name", "days", "at_risk", "closed", "open_share")


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long requests of each service stay open, unfinished ones included."""
    return open_share_by_duration(analysis_data(spark, data_dir).requests)


# Reference SQL (DuckDB) over the landed tables, used by the tests.
_IN_WINDOW = "requested_date BETWEEN TIMESTAMP '{}' AND TIMESTAMP '{}'"
_REFUSED = """WHEN status_description IS NULL THEN 'no_status' WHEN status_description LIKE 'Duplicate%' THEN 'duplicate'
  WHEN status_description = 'TO BE DELETED' THEN 'deleted'"""


def _outcome_sql(name: str, window: tuple[str, str], cases: str) -> str:
    possible = ", ".join(f"('{o}')" for o in OUTCOMES[name])
    return f"""
SELECT '{name}' AS extract_name, p.outcome, count(r.outcome)::BIGINT AS row_count
FROM (VALUES {possible}) p(outcome) LEFT JOIN (
  SELECT CASE WHEN copy > 1 THEN 'repeated' WHEN NOT {_IN_WINDOW.format(*window)} THEN 'outside_window' {cases} ELSE 'kept' END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY service_request_id) AS copy FROM service_requests)) r USING (outcome)
GROUP BY p.outcome"""


EXTRACT_RECONCILIATION_SQL = " UNION ALL ".join([
    _outcome_sql("extract_snow_counts", rq.SNOW_WINDOW, """WHEN service_name IS NULL OR service_name NOT IN
      (SELECT service_name FROM service_groups WHERE service_group = 'snow_ice') THEN 'other_service'"""),
    _outcome_sql("extract_closure_outcomes", rq.CLOSURE_WINDOW, _REFUSED),
    _outcome_sql("extract_community_service_counts", _COMMUNITY_WINDOW, _REFUSED + " WHEN comm_code IS NULL THEN 'no_community'"),
])

CATEGORY_DRIFT_SQL = f"""
WITH l AS (UNPIVOT (SELECT year, month, n, {", ".join(cat.CATEGORY_COLUMNS)} FROM ({closure.FILL_MISSING_SQL}))
           ON {", ".join(cat.CATEGORY_COLUMNS)} INTO NAME column_name VALUE value),
m AS (SELECT year, month, column_name, sum(n) AS requests FROM l WHERE year > 2023 GROUP BY ALL),
h AS (SELECT month, column_name, sum(n) AS total FROM l WHERE year <= 2023 GROUP BY ALL),
v AS (SELECT DISTINCT column_name, value FROM l),
s AS (SELECT m.year, m.month, m.column_name, m.requests, v.value, h.total,
        coalesce((SELECT sum(n) FROM l WHERE l.year = m.year AND l.month = m.month AND l.column_name = m.column_name AND l.value = v.value), 0) AS now,
        coalesce((SELECT sum(n) FROM l WHERE l.year <= 2023 AND l.month = m.month AND l.column_name = m.column_name AND l.value = v.value), 0) AS usual,
        coalesce((SELECT sum(n) FROM l WHERE l.year <= 2023 AND l.column_name = m.column_name AND l.value = v.value), 0) AS ever
      FROM m JOIN v USING (column_name) LEFT JOIN h USING (month, column_name))
SELECT year, month, column_name, requests::BIGINT AS requests, sum(CASE WHEN ever = 0 THEN now ELSE 0 END) / requests AS unseen_share,
       sum(abs(now / requests - usual / total)) / 2 AS distance
FROM s GROUP BY year, month, column_name, requests
"""

CLOSURE_SURVIVAL_SQL = f"""
WITH r AS (
  SELECT DISTINCT service_request_id, coalesce(service_name, 'MISSING') AS service_name, closed_date IS NOT NULL AS done,
    greatest(0, coalesce(closed_date::DATE, (SELECT max(updated_date)::DATE FROM service_requests)) - requested_date::DATE)::INT AS days
  FROM service_requests
  WHERE {_IN_WINDOW.format(*rq.CLOSURE_WINDOW)} AND status_description IS NOT NULL
    AND NOT starts_with(status_description, 'Duplicate') AND status_description <> 'TO BE DELETED'),
c AS (SELECT service_name, days, count(*) AS closed FROM r WHERE done GROUP BY ALL),
k AS (SELECT service_name, days, closed, (SELECT count(*) FROM r WHERE r.service_name = c.service_name AND r.days >= c.days) AS at_risk FROM c)
SELECT service_name, days, at_risk::BIGINT AS at_risk, closed::BIGINT AS closed,
       product(1 - closed / at_risk) OVER (PARTITION BY service_name ORDER BY days) AS open_share
FROM k
"""
