"""Community request-mix analysis: features, eligibility and stand-in partitions.

Communities are profiled from the community-by-service and community-by-agency
extracts.  The category vocabulary (top services and agencies) is fitted once
on all 2021-2025 rows and shared by every window, so features of different
windows line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.operators import geometry as geo
from demandlens.operators import kmeans as kmn
from demandlens.operators import ward
from demandlens.operators import metrics as mt
from demandlens.operators import profiles as pf
from demandlens.operators.ordering import exact_quantiles
from demandlens.operators.requests import (
    COMMUNITY_AGENCY_COUNTS_SQL,
    COMMUNITY_SERVICE_COUNTS_SQL,
    COMMUNITY_YEARS,
    in_window,
    valid_requests,
)
from demandlens.plans.context import analysis_data
from demandlens.sources.materialize import is_complete, materialize, overwrite_table


def _counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    data = analysis_data(spark, data_dir)
    return data.community_service_counts, data.community_agency_counts


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    services, agencies = _counts(spark, data_dir)
    return pf.top_categories(services, agencies)


def fitted_vocabulary(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    return pf.vocabulary(categories(spark, data_dir))


def features(spark: SparkSession, data_dir: str, window: tuple[int, int] = pf.FULL_WINDOW,
             min_total: int = pf.MIN_TOTAL) -> DataFrame:
    """Long-form entity features of one window, written once per folder and parameters."""
    vocab = _memo(spark, data_dir, "community_vocabulary", lambda: fitted_vocabulary(spark, data_dir))
    path = analysis_data(spark, data_dir).path("entity_features", window, min_total,
                                               sorted(vocab.items()))
    if is_complete(spark, path):
        return spark.read.parquet(path)
    services, agencies = _counts(spark, data_dir)
    return materialize(spark, pf.entity_features(services, agencies, vocab, window, min_total), path)


def scaled_points(long: DataFrame) -> DataFrame:
    """(comm_code, features) with every feature z-scored over the communities given."""
    return geo.to_vectors(geo.standardize_long(long))


def _eligible(spark: SparkSession, data_dir: str, window=pf.FULL_WINDOW) -> DataFrame:
    services, _ = _counts(spark, data_dir)
    return pf.eligible_entities(pf.annual_entity_stats(services, window), window)


def _shares(spark: SparkSession, data_dir: str) -> DataFrame:
    services, agencies = _counts(spark, data_dir)
    eligible = _eligible(spark, data_dir)
    restricted = {
        "service_name": pf.restrict_to_eligible(pf.in_years(services, pf.FULL_WINDOW), eligible),
        "agency_responsible": pf.restrict_to_eligible(pf.in_years(agencies, pf.FULL_WINDOW), eligible),
    }
    return pf.share_profile(restricted, fitted_vocabulary(spark, data_dir))


def _label_ids(labels: DataFrame) -> DataFrame:
    """Replace text labels by integers 1..m (m is bounded by the category list)."""
    distinct = labels.select("label").distinct()
    ids = distinct.withColumn("label_id", F.row_number().over(Window.orderBy("label")))
    return labels.join(F.broadcast(ids), "label").select("comm_code", "label_id")


# queries -----------------------------------------------------------------------
def normalize_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    services, _ = _counts(spark, data_dir)
    return pf.normalize_entity_names(services)


def annual_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    services, _ = _counts(spark, data_dir)
    return pf.annual_entity_stats(services)


def eligible_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _eligible(spark, data_dir).select("comm_code", "comm_name", "total_requests", "active_years")


def restrict_to_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    services, _ = _counts(spark, data_dir)
    return pf.restrict_to_eligible(pf.in_years(services, pf.FULL_WINDOW), _eligible(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories(spark, data_dir)


def share_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shares(spark, data_dir)


def recent_log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    services, _ = _counts(spark, data_dir)
    return pf.recent_log_ratio(services, _eligible(spark, data_dir))


def intensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.intensity_features(_eligible(spark, data_dir))


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def common_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    services, _ = _counts(spark, data_dir)
    return pf.common_entities(services)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of eligible communities labelled by their dominant agency category."""
    points = scaled_points(features(spark, data_dir))
    labels = _label_ids(pf.dominant_category(_shares(spark, data_dir), "agency_responsible"))
    labelled = points.join(labels, "comm_code").select(
        "comm_code", "features", F.array(F.col("label_id")).alias("labels"))
    return geo.silhouette_by_labeling(labelled, 1).agg(F.max("silhouette").alias("silhouette"))


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the dominant-service and dominant-agency partitions."""
    shares = _shares(spark, data_dir)
    by_service = pf.dominant_category(shares, "service_name").withColumnRenamed("label", "service")
    by_agency = pf.dominant_category(shares, "agency_responsible").withColumnRenamed("label", "agency")
    return mt.adjusted_rand_index(by_service.join(by_agency, "comm_code"), "service", "agency")


def approx_community_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct communities per year and service (HyperLogLog++, 2% target error).

    Repeated requests do not change the sketch, so the landed rows need no de-duplication.
    """
    first, last = COMMUNITY_YEARS
    rows = valid_requests(analysis_data(spark, data_dir).requests).filter(
        F.col("comm_code").isNotNull() & in_window(f"{first}-01-01 00:00:00", f"{last}-12-31 23:59:59"))
    return rows.groupBy(F.year("requested_date").alias("year"), "service_name").agg(
        F.approx_count_distinct("comm_code", rsd=0.02).cast("bigint").alias("communities"))


# clustering ------------------------------------------------------------------------
SEED = 20260831
K_RANGE = tuple(range(2, 9))
RESTARTS = 80
DEFAULT_K = 3
MIN_CLUSTER = 8
SAMPLE_POINTS = 2000
SHARE_PREFIXES = ("service_share__", "agency_share__")


def _memo(spark: SparkSession, data_dir: str, key: str, build):
    data = analysis_data(spark, data_dir)
    if key not in data.memo:
        data.memo[key] = build()
    return data.memo[key]


def _labels_wide(labels: DataFrame, ks: list[int]) -> DataFrame:
    """(comm_code, labels) with one label per k, in the order of ``ks``."""
    pairs = F.array_sort(F.collect_list(F.struct("k", "cluster")))
    return labels.groupBy("comm_code").agg(F.transform(pairs, lambda p: p["cluster"]).alias("labels"))


class Sweep:
    """k-means labels for every usable k, with the k table and the chosen k.

    With fewer than three communities no k can be compared: the k table is empty and all
    communities form cluster 1.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        data = analysis_data(spark, data_dir)
        self.points = materialize(spark, scaled_points(features(spark, data_dir)),
                                  data.path("community_points", pf.FULL_WINDOW))
        self.n = self.points.count()
        self.ks = kmn.usable_ks(K_RANGE, self.n)
        fitted = self.ks or [1]
        labels = kmn.kmeans(self.points, fitted, RESTARTS, SEED)
        self.labels = materialize(spark, labels, data.path("community_labels", self.ks, RESTARTS, SEED))
        wide = self.points.join(_labels_wide(self.labels, self.ks), "comm_code")
        sil = geo.silhouette_by_labeling(wide, len(fitted))
        ks_frame = spark.createDataFrame([(i, k) for i, k in enumerate(self.ks)], "labeling int, k int")
        smallest = self.labels.groupBy("k", "cluster").count().groupBy("k").agg(
            F.min("count").alias("smallest_cluster"))
        table = sil.join(ks_frame, "labeling").join(smallest, "k").select(
            F.col("k").cast("int").alias("k"), "silhouette", F.col("smallest_cluster").cast("bigint"))
        self.k_table = materialize(spark, table, data.path("community_k_table", self.ks, RESTARTS, SEED))
        best = self.k_table.orderBy(
            F.desc(F.col("smallest_cluster") >= MIN_CLUSTER), F.desc_nulls_last("silhouette"),
            F.desc("smallest_cluster"), F.asc("k")).first()
        self.chosen = best["k"] if best is not None else 1

    def assignments(self, k: int | None = None) -> DataFrame:
        k = self.chosen if k is None else k
        return self.labels.filter(F.col("k") == k).select("comm_code", "cluster")


def sweep(spark: SparkSession, data_dir: str) -> Sweep:
    return _memo(spark, data_dir, "community_sweep", lambda: Sweep(spark, data_dir))


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen-k assignments with names, totals and the intensity statistics."""
    sw = sweep(spark, data_dir)
    long = features(spark, data_dir)
    names = long.select("comm_code", "comm_name", "total_requests").distinct()
    stats = annual_entity_stats(spark, data_dir).select("comm_code", "mean_annual_requests")
    cv = long.filter(F.col("feature") == "annual_cv").select("comm_code", F.col("value").alias("annual_cv"))
    return sw.assignments().join(names, "comm_code").join(stats, "comm_code").join(cv, "comm_code")


def kmeans_assignments(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    sw = sweep(spark, data_dir)
    if k in sw.ks:
        return sw.assignments(k)
    return kmn.kmeans(sw.points, [k], RESTARTS, SEED).select("comm_code", "cluster")


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep(spark, data_dir).k_table


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    sw = sweep(spark, data_dir)
    return sw.k_table.filter(F.col("k") == F.lit(sw.chosen))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep(spark, data_dir).assignments().groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("size"))


def cluster_top_dimensions(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Per cluster, the ``n`` share features whose cluster mean most exceeds the overall mean."""
    long = features(spark, data_dir).filter(
        F.col("feature").startswith(SHARE_PREFIXES[0]) | F.col("feature").startswith(SHARE_PREFIXES[1]))
    overall = long.groupBy("feature").agg(F.avg("value").alias("_overall"))
    by_cluster = long.join(sweep(spark, data_dir).assignments(), "comm_code").groupBy(
        "cluster", "feature").agg(F.avg("value").alias("_mean"))
    lifts = by_cluster.join(overall, "feature").withColumn("lift", F.col("_mean") - F.col("_overall"))
    # one row per cluster and feature: bounded by k times the feature count
    w = Window.partitionBy("cluster").orderBy(F.desc("lift"), F.asc("feature"))
    return lifts.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n).select(
        "cluster", "position", "feature", "lift")


def cluster_examples(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Names of each cluster's ``n`` largest communities by total requests, joined with ', '."""
    members = _members(spark, data_dir)
    w = Window.partitionBy("cluster").orderBy(F.desc("total_requests"), F.asc("comm_code"))
    top = members.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n)
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "comm_name")))
    return top.groupBy("cluster").agg(
        F.array_join(F.transform(ordered, lambda s: s["comm_name"]), ", ").alias("examples"))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, median yearly requests and variation, a text profile and examples per cluster; written once."""
    return _memo(spark, data_dir, "cluster_profiles", lambda: overwrite_table(
        spark, _profiles(spark, data_dir), analysis_data(spark, data_dir).path("community_profiles")))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _members(spark, data_dir)
    measures = ["mean_annual_requests", "annual_cv"]
    long = members.select("cluster", *[F.col(m).cast("double").alias(m) for m in measures]).unpivot("cluster", measures, "measure", "value")
    middle = exact_quantiles(long, "value", [0.5], ["cluster", "measure"])
    medians = middle.groupBy("cluster").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("quantiles")[0])).alias(f"median_{m.removeprefix('mean_')}") for m in measures])
    stats = members.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("communities")).join(medians, "cluster", "left")
    tops = cluster_top_dimensions(spark, data_dir)
    label = F.concat(
        F.expr("substr(feature, instr(feature, '__') + 2)"),
        F.lit(" (+"), F.format_string("%.1f", F.round(F.col("lift") * 100, 1)), F.lit("%)"))
    texts = tops.groupBy("cluster").agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("position", label.alias("t")))), lambda s: s["t"]),
        "; ").alias("profile"))
    return stats.join(texts, "cluster", "left").join(cluster_examples(spark, data_dir), "cluster", "left").select(
        "cluster", "communities", "median_annual_requests", "median_annual_cv", "profile", "examples")


def _share_points(long: DataFrame) -> DataFrame:
    shares = long.filter(
        F.col("feature").startswith(SHARE_PREFIXES[0]) | F.col("feature").startswith(SHARE_PREFIXES[1]))
    return scaled_points(shares)


def _ari_against(a: DataFrame, b: DataFrame) -> float:
    joined = a.withColumnRenamed("cluster", "x").join(b.withColumnRenamed("cluster", "y"), "comm_code")
    return mt.adjusted_rand_index(joined, "x", "y").first()["ari"]


def _reclustered(spark: SparkSession, data_dir: str, name: str, points: DataFrame, k: int) -> DataFrame:
    """k-means labels of other points than the main ones.

    Points and labels are read several times each, so both are written first.
    """
    data = analysis_data(spark, data_dir)
    points = materialize(spark, points, data.path(f"{name}_points", k))
    labels = kmn.kmeans(points, [k], RESTARTS, SEED).select("comm_code", "cluster")
    return materialize(spark, labels, data.path(f"{name}_labels", k, RESTARTS, SEED))


def composition_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster on share features alone at the chosen k and compare with the main labels."""
    def build():
        sw = sweep(spark, data_dir)
        labels = _reclustered(spark, data_dir, "composition", _share_points(features(spark, data_dir)), sw.chosen)
        return spark.createDataFrame(
            [(sw.chosen, _ari_against(sw.assignments(), labels))],
            "k int, composition_ari double")

    return _memo(spark, data_dir, "composition_stability", build)


def temporal_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the early and late windows separately on the common communities and compare."""
    def build():
        sw = sweep(spark, data_dir)
        common = common_entities(spark, data_dir)
        early = features(spark, data_dir, pf.EARLY_WINDOW).join(common, "comm_code", "left_semi")
        late = features(spark, data_dir, pf.LATE_WINDOW).join(common, "comm_code", "left_semi")
        shared = early.select("feature").distinct().intersect(late.select("feature").distinct())
        early = early.join(shared, "feature", "left_semi")
        late = late.join(shared, "feature", "left_semi")
        n = common.count()
        if n <= sw.chosen:
            return spark.createDataFrame([(sw.chosen, None)], "k int, temporal_ari double")
        a = _reclustered(spark, data_dir, "early", scaled_points(early), sw.chosen)
        b = _reclustered(spark, data_dir, "late", scaled_points(late), sw.chosen)
        return spark.createDataFrame([(sw.chosen, _ari_against(a, b))], "k int, temporal_ari double")

    return _memo(spark, data_dir, "temporal_stability", build)


def sampled_silhouette(spark: SparkSession, data_dir: str, points: int = SAMPLE_POINTS) -> DataFrame:
    """Silhouette of the chosen clustering estimated on a seeded sample of about ``points`` communities."""
    sw = sweep(spark, data_dir)
    fraction = min(1.0, points / max(sw.n, 1))
    sample = sw.points.sample(fraction=fraction, seed=SEED).join(
        sw.assignments().select("comm_code", F.array("cluster").alias("labels")), "comm_code")
    sil = geo.silhouette_by_labeling(sample, 1)
    return sil.agg(F.max("silhouette").alias("silhouette")).select(
        F.lit(sw.chosen).cast("int").alias("k"), F.lit(fraction).alias("sample_fraction"), "silhouette")


def community_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments at the chosen k; also writes the k table, profiles and a summary row."""
    def build():
        data = analysis_data(spark, data_dir)
        assignments = _members(spark, data_dir).select("comm_code", "comm_name", "total_requests", "cluster")
        written = overwrite_table(spark, assignments, data.path("community_assignments"))
        cluster_profiles(spark, data_dir)
        overwrite_table(spark, community_summary(spark, data_dir), data.path("community_summary"))
        return written

    return _memo(spark, data_dir, "community_analysis", build)


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        sw = sweep(spark, data_dir)
        chosen = select_k(spark, data_dir).first()
        return spark.createDataFrame([(
            sw.n, sw.chosen, chosen["silhouette"] if chosen else None,
            ward_agreement(spark, data_dir).first()["ward_ari"],
            composition_stability(spark, data_dir).first()["composition_ari"],
            temporal_stability(spark, data_dir).first()["temporal_ari"],
        )], "communities long, k int, silhouette double, ward_ari double, composition_ari double, "
            "temporal_ari double")

    return _memo(spark, data_dir, "community_summary", build)


def ward_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index of Ward clusters against the k-means clusters at the chosen k."""
    def build():
        sw = sweep(spark, data_dir)
        labels = ward.ward_labels(sw.points, sw.chosen)
        return spark.createDataFrame([(sw.chosen, _ari_against(sw.assignments(), labels))],
                                     "k int, ward_ari double")

    return _memo(spark, data_dir, "ward_agreement", build)


# Reference SQL (DuckDB) over the landed tables, used by the tests.
_SERVICE = COMMUNITY_SERVICE_COUNTS_SQL
_AGENCY = COMMUNITY_AGENCY_COUNTS_SQL

NORMALIZE_NAMES_SQL = f"""
SELECT year, comm_code, coalesce(comm_name, comm_code) AS comm_name, service_name, n FROM ({_SERVICE})
"""


def _stats_sql(start: int, end: int) -> str:
    return f"""
WITH r AS (SELECT * FROM ({_SERVICE}) WHERE year BETWEEN {start} AND {end}),
y AS (SELECT comm_code, year, sum(n) AS req FROM r GROUP BY 1, 2),
s AS (SELECT comm_code, sum(req)::BIGINT AS total_requests, count(*)::INT AS active_years,
             avg(req) AS mean_annual_requests, stddev_samp(req) AS sd_annual_requests
      FROM y GROUP BY 1),
nm AS (SELECT comm_code, comm_name, sum(n) AS k FROM r WHERE comm_name IS NOT NULL GROUP BY 1, 2),
pick AS (SELECT comm_code, comm_name FROM nm
         QUALIFY row_number() OVER (PARTITION BY comm_code ORDER BY k DESC, comm_name) = 1)
SELECT s.comm_code, coalesce(pick.comm_name, s.comm_code) AS comm_name, total_requests, active_years,
       mean_annual_requests, sd_annual_requests
FROM s LEFT JOIN pick USING (comm_code)
"""


def _eligible_sql(start: int, end: int, min_total: int = pf.MIN_TOTAL) -> str:
    return f"""
SELECT * FROM ({_stats_sql(start, end)})
WHERE total_requests >= {min_total} AND active_years >= {max(3, end - start)}
"""


ANNUAL_ENTITY_STATS_SQL = _stats_sql(2021, 2025)

ELIGIBLE_ENTITIES_SQL = f"""
SELECT comm_code, comm_name, total_requests, active_years FROM ({_eligible_sql(2021, 2025)})
"""

RESTRICT_TO_ELIGIBLE_SQL = f"""
SELECT * FROM ({_SERVICE}) WHERE year BETWEEN 2021 AND 2025
  AND comm_code IN (SELECT comm_code FROM ({_eligible_sql(2021, 2025)}))
"""

TOP_CATEGORIES_SQL = f"""
SELECT * FROM (
  SELECT 'service_name' AS dimension, service_name AS value, sum(n)::BIGINT AS total,
         row_number() OVER (ORDER BY sum(n) DESC, service_name)::INT AS rank
  FROM ({_SERVICE}) WHERE service_name IS NOT NULL GROUP BY service_name
) WHERE rank <= 15
UNION ALL
SELECT * FROM (
  SELECT 'agency_responsible', agency_responsible, sum(n)::BIGINT,
         row_number() OVER (ORDER BY sum(n) DESC, agency_responsible)::INT AS rank
  FROM ({_AGENCY}) WHERE agency_responsible IS NOT NULL GROUP BY agency_responsible
) WHERE rank <= 8
"""


def _share_sql(extract: str, dimension: str, other: str) -> str:
    return f"""
SELECT e.comm_code, '{dimension}' AS dimension, cats.value AS category,
  coalesce((SELECT sum(n) FROM r WHERE r.comm_code = e.comm_code AND
             CASE WHEN r.{dimension} IN (SELECT value FROM tc WHERE dimension = '{dimension}')
                  THEN r.{dimension} ELSE '{other}' END = cats.value), 0)::DOUBLE
   / (SELECT sum(n) FROM r WHERE r.comm_code = e.comm_code) AS share
FROM (SELECT DISTINCT comm_code FROM r) e,
     (SELECT value FROM tc WHERE dimension = '{dimension}' UNION ALL SELECT '{other}') cats
"""


SHARE_PROFILE_SQL = f"""
WITH tc AS ({TOP_CATEGORIES_SQL}),
el AS (SELECT comm_code FROM ({_eligible_sql(2021, 2025)})),
rs AS (SELECT * FROM ({_SERVICE}) WHERE year BETWEEN 2021 AND 2025 AND comm_code IN (SELECT * FROM el)),
ra AS (SELECT * FROM ({_AGENCY}) WHERE year BETWEEN 2021 AND 2025 AND comm_code IN (SELECT * FROM el))
SELECT * FROM (WITH r AS (SELECT * FROM rs) {_share_sql("rs", "service_name", "Other services")})
UNION ALL
SELECT * FROM (WITH r AS (SELECT * FROM ra) {_share_sql("ra", "agency_responsible", "Other agencies")})
"""

RECENT_LOG_RATIO_SQL = f"""
WITH r AS (SELECT * FROM ({_SERVICE}) WHERE year BETWEEN 2021 AND 2025),
yrs AS (SELECT DISTINCT year FROM r),
f AS (SELECT year FROM yrs ORDER BY year LIMIT 2),
l AS (SELECT year FROM yrs ORDER BY year DESC LIMIT 2),
el AS (SELECT comm_code FROM ({_eligible_sql(2021, 2025)}))
SELECT comm_code,
  ln(1 + sum(CASE WHEN year IN (SELECT year FROM l) THEN n ELSE 0 END) / (SELECT count(*) FROM l))
  - ln(1 + sum(CASE WHEN year IN (SELECT year FROM f) THEN n ELSE 0 END) / (SELECT count(*) FROM f))
    AS recent_log_ratio
FROM r WHERE comm_code IN (SELECT * FROM el) GROUP BY comm_code
"""

INTENSITY_FEATURES_SQL = f"""
SELECT comm_code, ln(1 + mean_annual_requests) AS log_mean_annual_requests,
       coalesce(sd_annual_requests, 0) / greatest(mean_annual_requests, 1) AS annual_cv
FROM ({_eligible_sql(2021, 2025)})
"""

COMMON_ENTITIES_SQL = f"""
SELECT comm_code FROM ({_eligible_sql(2021, 2025)})
INTERSECT SELECT comm_code FROM ({_eligible_sql(2021, 2024)})
INTERSECT SELECT comm_code FROM ({_eligible_sql(2022, 2025)})
"""

ENTITY_FEATURES_SQL = f"""
WITH sp AS ({SHARE_PROFILE_SQL}),
el AS ({_eligible_sql(2021, 2025)}),
it AS ({INTENSITY_FEATURES_SQL}),
rl AS ({RECENT_LOG_RATIO_SQL}),
lf AS (
  SELECT comm_code, CASE WHEN dimension = 'service_name' THEN 'service_share__' ELSE 'agency_share__' END
         || category AS feature, share AS value FROM sp
  UNION ALL SELECT comm_code, 'log_mean_annual_requests', log_mean_annual_requests FROM it
  UNION ALL SELECT comm_code, 'annual_cv', annual_cv FROM it
  UNION ALL SELECT comm_code, 'recent_log_ratio', recent_log_ratio FROM rl
)
SELECT lf.comm_code, el.comm_name, el.total_requests, lf.feature, lf.value
FROM lf JOIN el USING (comm_code)
WHERE comm_code IN (SELECT comm_code FROM sp) AND comm_code IN (SELECT comm_code FROM it)
  AND comm_code IN (SELECT comm_code FROM rl)
"""
