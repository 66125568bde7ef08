"""Closure-time analysis: which requests stay open for more than a week.

Built on the grouped closure extract (one row per seven keys with ``n`` and
``quick``).  Nulls become ``MISSING``, categories outside the training top lists
are collapsed, each group becomes weighted quick/slow rows, and the tables and
models read those weights.  The stand-in score used by the metric queries is the
training slow share of the row's service, a simple score whose metrics can be
checked exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import categories as cat
from demandlens.operators import logistic as lg
from demandlens.operators import metrics as mt
from demandlens.operators import models as md
from demandlens.operators.requests import CLOSURE_KEYS, CLOSURE_OUTCOMES_SQL
from demandlens.plans.context import analysis_data
from demandlens.sources.materialize import is_complete, materialize, overwrite_table

SERVICE_MIN_N = 600
AGENCY_MIN_N = 1500
SOURCE_MIN_N = 1
STAND_IN_THRESHOLD = 0.2


def filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.fill_missing_categories(analysis_data(spark, data_dir).closure_outcomes)


def collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled and collapsed closure groups, written once per data folder."""
    data = analysis_data(spark, data_dir)
    path = data.path("closure_collapsed", cat.TOP_SERVICES, cat.TOP_AGENCIES, cat.TRAIN_LAST_YEAR)
    if is_complete(spark, path):
        return spark.read.parquet(path)
    rows = filled(spark, data_dir)
    out = cat.collapse_categories(rows, cat.training_rows(rows)).select(*cat.EXTRACT_COLUMNS)
    return materialize(spark, out, path)


def weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded quick/slow rows with their split and balanced weights."""
    rows = cat.chronological_split(cat.expand_grouped(collapsed(spark, data_dir)))
    return cat.balanced_weights(rows)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded rows carrying the stand-in score (training slow share of their service)."""
    groups = collapsed(spark, data_dir)
    scored = cat.service_slow_share_score(groups, cat.training_rows(groups))
    rows = cat.chronological_split(cat.expand_grouped(scored))
    return materialize(spark, rows, analysis_data(spark, data_dir).path("closure_stand_in_scores"))


# queries -----------------------------------------------------------------------
def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled(spark, data_dir).select(*cat.EXTRACT_COLUMNS)


def closure_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.closure_measures(analysis_data(spark, data_dir).closure_outcomes)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.chronological_split(analysis_data(spark, data_dir).closure_outcomes)


def collapse_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapsed(spark, data_dir)


def expand_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.expand_grouped(collapsed(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_rows(spark, data_dir).select("year", "target_slow", "weight", "balanced_weight")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.split_summary(cat.chronological_split(collapsed(spark, data_dir)))


def slow_rates(spark: SparkSession, data_dir: str, column: str, min_n: int) -> DataFrame:
    """Slow-closure rate per collapsed category of ``column`` in the test year, ``n >= min_n``."""
    return cat.slow_rate_table(collapsed(spark, data_dir), column, min_n)


def slow_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.slow_rate_table(collapsed(spark, data_dir), "service_name", SERVICE_MIN_N)


def slow_rate_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.slow_rate_table(collapsed(spark, data_dir), "agency_responsible", AGENCY_MIN_N)


def slow_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.slow_rate_table(collapsed(spark, data_dir), "source", SOURCE_MIN_N)


def ranked_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.ranked_extremes(slow_rate_by_service(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = collapsed(spark, data_dir)
    # the fitted vocabulary: bounded by the category top lists
    levels = [(r["column"], r["level"]) for r in cat.training_levels(cat.training_rows(rows)).collect()]
    levels.sort()
    return cat.one_hot_long(rows, levels, ["year", "month", "day_of_week"])


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(spark, data_dir).filter(F.col("split") == "test")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_auc(_test_rows(spark, data_dir), "target_slow", "score", "weight")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.average_precision(_test_rows(spark, data_dir), "target_slow", "score", "weight")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.brier_score(_test_rows(spark, data_dir), "target_slow", "score", "weight")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.threshold_metrics(_test_rows(spark, data_dir), "target_slow", "score",
                                STAND_IN_THRESHOLD, "weight")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    validation = scored_rows(spark, data_dir).filter(F.col("split") == "validation")
    return mt.best_threshold(validation, "target_slow", "score", "weight")


# Reference SQL (DuckDB) over the landed tables, used by the tests.
_KEYS = ", ".join(CLOSURE_KEYS)
_LEVELS = "[" + ", ".join(repr(q) for q in mt.quantile_levels()) + "]::DOUBLE[]"

FILL_MISSING_SQL = f"""
SELECT year, month, day_of_week,
  coalesce(source, 'MISSING') AS source, coalesce(service_name, 'MISSING') AS service_name,
  coalesce(agency_responsible, 'MISSING') AS agency_responsible,
  coalesce(location_type, 'MISSING') AS location_type, n, quick
FROM ({CLOSURE_OUTCOMES_SQL})
"""

CLOSURE_MEASURES_SQL = f"""
SELECT *, n - quick AS slow, CASE WHEN n <> 0 THEN quick / n END AS quick_rate
FROM ({CLOSURE_OUTCOMES_SQL})
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT *, CASE WHEN year <= 2023 THEN 'train' WHEN year = 2024 THEN 'validation'
               WHEN year = 2025 THEN 'test' END AS split
FROM ({CLOSURE_OUTCOMES_SQL})
"""

COLLAPSE_SQL = f"""
WITH f AS ({FILL_MISSING_SQL}),
vs AS (SELECT service_name FROM f WHERE year <= 2023 GROUP BY 1
       ORDER BY sum(n) DESC, service_name LIMIT 180),
va AS (SELECT agency_responsible FROM f WHERE year <= 2023 GROUP BY 1
       ORDER BY sum(n) DESC, agency_responsible LIMIT 70)
SELECT year, month, day_of_week, source,
  CASE WHEN service_name IN (SELECT service_name FROM vs) THEN service_name ELSE 'OTHER_SERVICE' END
    AS service_name,
  CASE WHEN agency_responsible IN (SELECT agency_responsible FROM va) THEN agency_responsible
       ELSE 'OTHER_AGENCY' END AS agency_responsible,
  location_type, n, quick
FROM f
"""

EXPAND_SQL = f"""
WITH c AS ({COLLAPSE_SQL})
SELECT {_KEYS}, 0 AS target_slow, quick AS weight FROM c WHERE quick > 0
UNION ALL
SELECT {_KEYS}, 1 AS target_slow, n - quick AS weight FROM c WHERE n - quick > 0
"""

BALANCED_WEIGHTS_SQL = f"""
WITH e AS ({EXPAND_SQL}),
t AS (SELECT sum(weight)::DOUBLE AS w FROM e WHERE year <= 2023),
k AS (SELECT target_slow, sum(weight)::DOUBLE AS wc FROM e WHERE year <= 2023 GROUP BY 1)
SELECT e.year, e.target_slow, e.weight, e.weight * (SELECT w FROM t) / (2 * k.wc) AS balanced_weight
FROM e LEFT JOIN k USING (target_slow)
"""

SPLIT_SUMMARY_SQL = f"""
WITH c AS ({COLLAPSE_SQL})
SELECT split, sum(n)::BIGINT AS requests, sum(n - quick)::BIGINT AS slow,
       CASE WHEN sum(n) > 0 THEN sum(n - quick) / sum(n) END AS prevalence
FROM (SELECT *, CASE WHEN year <= 2023 THEN 'train' WHEN year = 2024 THEN 'validation'
                     WHEN year = 2025 THEN 'test' END AS split FROM c)
WHERE split IS NOT NULL GROUP BY split
"""


def _rate_sql(column: str, min_n: int) -> str:
    return f"""
SELECT {column}, sum(n)::BIGINT AS n, sum(n - quick)::BIGINT AS slow, sum(n - quick) / sum(n) AS slow_rate
FROM ({COLLAPSE_SQL}) WHERE year = 2025 GROUP BY 1 HAVING sum(n) >= {min_n}
"""


SLOW_RATE_BY_SERVICE_SQL = _rate_sql("service_name", SERVICE_MIN_N)
SLOW_RATE_BY_AGENCY_SQL = _rate_sql("agency_responsible", AGENCY_MIN_N)
SLOW_RATE_BY_SOURCE_SQL = _rate_sql("source", SOURCE_MIN_N)

RANKED_EXTREMES_SQL = f"""
WITH r AS ({SLOW_RATE_BY_SERVICE_SQL})
SELECT * FROM (
  SELECT 'slowest' AS "end", row_number() OVER (ORDER BY slow_rate DESC, service_name) AS position,
         service_name, slow_rate FROM r
  UNION ALL
  SELECT 'fastest', row_number() OVER (ORDER BY slow_rate, service_name), service_name, slow_rate FROM r
) WHERE position <= 10
"""

ONE_HOT_SQL = f"""
WITH c AS ({COLLAPSE_SQL}),
lv AS (
  SELECT DISTINCT 'source' AS col, source AS level FROM c WHERE year <= 2023
  UNION SELECT DISTINCT 'service_name', service_name FROM c WHERE year <= 2023
  UNION SELECT DISTINCT 'agency_responsible', agency_responsible FROM c WHERE year <= 2023
  UNION SELECT DISTINCT 'location_type', location_type FROM c WHERE year <= 2023
)
SELECT c.year, c.month, c.day_of_week, lv.col AS "column", lv.level,
  CASE WHEN (lv.col = 'source' AND c.source = lv.level)
         OR (lv.col = 'service_name' AND c.service_name = lv.level)
         OR (lv.col = 'agency_responsible' AND c.agency_responsible = lv.level)
         OR (lv.col = 'location_type' AND c.location_type = lv.level) THEN 1 ELSE 0 END AS indicator
FROM c, lv
"""

SCORED_SQL = f"""
WITH c AS ({COLLAPSE_SQL}),
s AS (SELECT service_name, sum(n - quick) / sum(n) AS share FROM c WHERE year <= 2023 GROUP BY 1),
o AS (SELECT sum(n - quick) / sum(n) AS share FROM c WHERE year <= 2023),
g AS (SELECT c.*, coalesce(s.share, (SELECT share FROM o)) AS score
      FROM c LEFT JOIN s USING (service_name))
SELECT year, score, 0 AS y, quick::DOUBLE AS w FROM g WHERE quick > 0
UNION ALL
SELECT year, score, 1 AS y, (n - quick)::DOUBLE AS w FROM g WHERE n - quick > 0
"""

ROC_AUC_SQL = f"""
WITH t AS (SELECT * FROM ({SCORED_SQL}) WHERE year = 2025),
p AS (SELECT score, w FROM t WHERE y = 1),
q AS (SELECT score, w FROM t WHERE y = 0)
SELECT CASE WHEN (SELECT sum(w) FROM p) > 0 AND (SELECT sum(w) FROM q) > 0 THEN
  (SELECT sum(p.w * q.w * CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END)
   FROM p, q) / ((SELECT sum(w) FROM p) * (SELECT sum(w) FROM q)) END AS roc_auc
"""

AVERAGE_PRECISION_SQL = f"""
WITH t AS (SELECT * FROM ({SCORED_SQL}) WHERE year = 2025),
g AS (SELECT score, sum(w * y) AS pos, sum(w * (1 - y)) AS neg FROM t GROUP BY score),
c AS (SELECT pos, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g)
SELECT sum(pos * tp / (tp + fp)) / sum(pos) AS pr_auc FROM c
"""

BRIER_SQL = f"""
SELECT sum(w * (score - y) * (score - y)) / sum(w) AS brier FROM ({SCORED_SQL}) WHERE year = 2025
"""


def _confusion_sql(rows: str, threshold: str) -> str:
    return f"""
  sum(CASE WHEN score >= {threshold} THEN w * y ELSE 0 END) AS tp,
  sum(CASE WHEN score >= {threshold} THEN w * (1 - y) ELSE 0 END) AS fp,
  sum(CASE WHEN score < {threshold} THEN w * y ELSE 0 END) AS fn,
  sum(CASE WHEN score < {threshold} THEN w * (1 - y) ELSE 0 END) AS tn
  FROM {rows}"""


THRESHOLD_METRICS_SQL = f"""
WITH t AS (SELECT * FROM ({SCORED_SQL}) WHERE year = 2025),
m AS (SELECT {_confusion_sql("t", "0.2")})
SELECT 0.2::DOUBLE AS threshold,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
  (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy
FROM m
"""

BEST_THRESHOLD_SQL = f"""
WITH v AS (SELECT * FROM ({SCORED_SQL}) WHERE year = 2024),
cand AS (SELECT DISTINCT unnest(quantile_cont(score, {_LEVELS})) AS threshold FROM v),
m AS (
  SELECT threshold,
    sum(CASE WHEN score >= threshold THEN w * y ELSE 0 END) AS tp,
    sum(CASE WHEN score >= threshold THEN w * (1 - y) ELSE 0 END) AS fp,
    sum(CASE WHEN score < threshold THEN w * y ELSE 0 END) AS fn
  FROM cand, v GROUP BY threshold
)
SELECT threshold, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM m ORDER BY f1 DESC, threshold LIMIT 1
"""


# models --------------------------------------------------------------------------
SEED = 20260831
CLOSURE_C = 0.5
TREE_DEPTHS = (6, 10, 14)
MIN_LEAF_WEIGHT_FRACTION = 0.0004
NUMERIC = ("month", "day_of_week")


@dataclass
class ClosureModels:
    scaler: md.Standardizer
    design: PipelineModel
    feature_names: list[str]
    logistic: lg.LogisticModel
    tree: md.SearchResult
    metrics: DataFrame
    thresholds: dict[str, float]
    train: DataFrame

    def score_logistic(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the logistic model's probability of a slow closure, to filled and collapsed rows."""
        encoded = self.design.transform(_with_numeric(rows, self.scaler))
        return encoded.withColumn("score", self.logistic.probability())


def _design_pipeline(train: DataFrame) -> tuple[PipelineModel, list[str]]:
    """One-hot categories (training levels, unseen all zero), scaled month and weekday, a constant.

    The indexer sends an unseen level to one extra index after the training
    levels; dropping the encoder's last slot drops exactly that index, so an
    unseen level encodes as all zeros.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in cat.CATEGORY_COLUMNS]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in cat.CATEGORY_COLUMNS],
                            outputCols=[f"_{c}_vec" for c in cat.CATEGORY_COLUMNS],
                            handleInvalid="error", dropLast=True)
    assembler = VectorAssembler(
        inputCols=[f"_{c}_vec" for c in cat.CATEGORY_COLUMNS] + [f"_z_{c}" for c in NUMERIC] + ["_one"],
        outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler]).fit(train)
    names = []
    for c, indexer in zip(cat.CATEGORY_COLUMNS, model.stages[:len(cat.CATEGORY_COLUMNS)]):
        names += [f"cat__{c}_{level}" for level in indexer.labels]
    names += [f"num__{c}" for c in NUMERIC]
    return model, names


def _with_numeric(df: DataFrame, scaler: md.Standardizer) -> DataFrame:
    z = scaler.columns()
    return df.withColumns({f"_z_{c}": z[c] for c in NUMERIC}).withColumn("_one", F.lit(1.0))


def _request_ap(df: DataFrame) -> float:
    return mt.average_precision(md.positive_probability(df), "target_slow", "score", "weight").first()[0]


def closure_models(spark: SparkSession, data_dir: str) -> ClosureModels:
    data = analysis_data(spark, data_dir)
    if "closure_models" in data.memo:
        return data.memo["closure_models"]
    rows = weighted_rows(spark, data_dir)
    train_raw = rows.filter(F.col("split") == "train")
    scaler = md.fit_standardizer(train_raw, NUMERIC)
    # training years differ in nothing the models see, so equal rows of theirs become one
    merged = train_raw.groupBy(*cat.CATEGORY_COLUMNS, *NUMERIC, "target_slow").agg(
        *[F.sum(c).alias(c) for c in ("weight", "balanced_weight")])
    merged = merged.repartition(spark.sparkContext.defaultParallelism).cache()  # every pass over them keeps all cores busy
    design, names = _design_pipeline(_with_numeric(merged, scaler))
    levels = {f"_{c}_idx": len(indexer.labels) for c, indexer in zip(cat.CATEGORY_COLUMNS, design.stages)}
    numbers = (*[f"_z_{c}" for c in NUMERIC], "_one")
    train, validation, test = [design.transform(_with_numeric(part, scaler)).select(
        "target_slow", "weight", "balanced_weight", "features", *levels, *numbers).cache()
        for part in (merged, *[rows.filter(F.col("split") == s) for s in ("validation", "test")])]
    logistic_model = lg.fit_logistic(train, levels, numbers, "target_slow", "balanced_weight", 1.0 / CLOSURE_C)
    tree = DecisionTreeClassifier(labelCol="target_slow", weightCol="balanced_weight", impurity="gini",
                                  minWeightFractionPerNode=MIN_LEAF_WEIGHT_FRACTION, seed=SEED, maxBins=64)
    tree = tree.setMaxMemoryInMB(md.TREE_MEMORY_MB)
    tree_search = md.holdout_search(tree, [{"maxDepth": d} for d in TREE_DEPTHS], train, validation,
                                    _request_ap, True,
                                    md.tree_fit_parallelism(spark, train.rdd.getNumPartitions()))
    merged.unpersist()
    thresholds = {}
    frames = []
    for name, score, c_value, depth in (
        ("logistic", lambda df: df.withColumn("score", logistic_model.probability()), CLOSURE_C, None),
        ("decision_tree", lambda df: md.positive_probability(tree_search.model.transform(df)), None,
         TREE_DEPTHS[tree_search.index]),
    ):
        val_scored = score(validation)
        threshold = mt.best_threshold(val_scored, "target_slow", "score", "weight").first()["threshold"]
        thresholds[name] = threshold
        scored = score(test)
        row = {}
        for part in (mt.roc_auc(scored, "target_slow", "score", "weight"),
                     mt.average_precision(scored, "target_slow", "score", "weight"),
                     mt.brier_score(scored, "target_slow", "score", "weight"),
                     mt.threshold_metrics(scored, "target_slow", "score", threshold, "weight")):
            row.update(part.first().asDict())
        frames.append((name, row["roc_auc"], row["pr_auc"], row["brier"], row["precision"], row["recall"],
                       row["f1"], row["balanced_accuracy"], threshold, c_value, depth))
    schema = ("model string, roc_auc double, pr_auc double, brier double, precision double, recall double, "
              "f1 double, balanced_accuracy double, threshold double, C double, max_depth int")
    metrics = spark.createDataFrame(frames, schema)
    result = ClosureModels(scaler, design, names, logistic_model, tree_search, metrics, thresholds, train)
    data.memo["closure_models"] = result
    return result


def closure_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the closure logistic model (the intercept is the constant column, not listed)."""
    models = closure_models(spark, data_dir)
    coef = models.logistic.coefficients.toArray()
    rows = [(name, float(v)) for name, v in zip(models.feature_names, coef)]
    table = spark.createDataFrame(rows, "feature string, coefficient_for_slow double")
    return table.withColumn("odds_ratio", F.exp("coefficient_for_slow"))


def closure_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    written = overwrite_table(spark, closure_logistic(spark, data_dir),
                              analysis_data(spark, data_dir).path("closure_odds_ratios"))
    return written.orderBy(F.desc("coefficient_for_slow"), "feature")


def closure_intercept(spark: SparkSession, data_dir: str) -> float:
    return float(closure_models(spark, data_dir).logistic.coefficients.toArray()[-1])


def closure_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-weighted validation average precision of each tree depth, the chosen one flagged."""
    search = closure_models(spark, data_dir).tree
    rows = [(d, float(s) if s is not None else None, i == search.index)
            for i, (d, s) in enumerate(zip(TREE_DEPTHS, search.scores))]
    return spark.createDataFrame(rows, "max_depth int, validation_pr_auc double, chosen boolean")


def closure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of both closure models; writes odds ratios, rate tables and the split summary."""
    data = analysis_data(spark, data_dir)
    models = closure_models(spark, data_dir)
    closure_odds_ratios(spark, data_dir)
    for name, table in (("closure_rates_service", slow_rate_by_service(spark, data_dir)),
                        ("closure_rates_agency", slow_rate_by_agency(spark, data_dir)),
                        ("closure_rates_source", slow_rate_by_source(spark, data_dir)),
                        ("closure_split_summary", split_summary(spark, data_dir))):
        overwrite_table(spark, table, data.path(name))
    return models.metrics
