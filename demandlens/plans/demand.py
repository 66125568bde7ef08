"""Daily snow and ice demand: forecasting counts and classifying busy days.

The modelling table is the in-season part of the daily feature table, one row
per day, so its size is bounded by the calendar however many requests feed it;
the expensive part at scale is the request extract behind it.  Training years
are up to 2023, 2024 validates hyperparameters and thresholds, 2025 is the
test year.  Scalers, thresholds and class weights are fitted on training rows
only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.operators import forest as fo
from demandlens.operators import metrics as mt
from demandlens.operators import models as md
from demandlens.operators import timeseries as ts
from demandlens.plans.context import analysis_data
from demandlens.sources.materialize import overwrite_table

SEED = 20260831
TRAIN_LAST_YEAR = 2023
VALIDATION_YEAR = 2024
TEST_YEAR = 2025
TRAINING_PARTITIONS = 4

ALPHAS = (0.001, 0.01, 0.1, 1.0)
FOREST_TREES = 350
FOREST_DEPTHS = (5, 9, None)
FOREST_LEAVES = (3, 10, 25)

C_GRID = (0.05, 0.2, 1.0, 5.0)
CLASSIFIER_TREES = 500
CLASSIFIER_DEPTHS = (4, 8, None)
CLASSIFIER_LEAVES = (3, 10, 25)
PERMUTATION_REPEATS = 40

FULL = ts.MODEL_FEATURES
WEATHER = ts.WEATHER_FEATURES
RAW = "raw__"


@dataclass
class Splits:
    train: DataFrame
    validation: DataFrame
    test: DataFrame
    scaler: md.Standardizer


def _memo(spark: SparkSession, data_dir: str, key: str, build):
    data = analysis_data(spark, data_dir)
    if key not in data.memo:
        data.memo[key] = build()
    return data.memo[key]


def splits(spark: SparkSession, data_dir: str) -> Splits:
    """In-season days split by year, with raw and z-scored feature vectors."""
    def build() -> Splits:
        days = analysis_data(spark, data_dir).season_days().withColumn(
            "label", F.col("request_count").cast("double"))
        train_raw = days.filter(F.col("year") <= TRAIN_LAST_YEAR)
        scaler = md.fit_standardizer(train_raw, FULL)
        scaled = F.array(*[scaler.columns()[c] for c in FULL])
        vectors = days.select(
            "date", "year", "month", "request_count", "label",
            array_to_vector(scaled).alias("scaled_features"),
            *[F.col(c).cast("double").alias(RAW + c) for c in FULL],
        )
        # the table is bounded by the calendar
        parts = [vectors.filter(cond).repartition(TRAINING_PARTITIONS).cache() for cond in (
            F.col("year") <= TRAIN_LAST_YEAR, F.col("year") == VALIDATION_YEAR, F.col("year") == TEST_YEAR)]
        return Splits(parts[0], parts[1], parts[2], scaler)

    return _memo(spark, data_dir, "demand_splits", build)


def _mae(df: DataFrame) -> float:
    return df.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]


def with_features(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Add ``features``: the scaled values of a subset of the model features."""
    scaled = vector_to_array(F.col("scaled_features"))
    return df.withColumn("features", array_to_vector(F.array(*[scaled[FULL.index(c)] for c in features])))


# daily count models ------------------------------------------------------------
@dataclass
class ForecastResults:
    metrics: DataFrame
    predictions: DataFrame
    poisson: md.SearchResult
    forest: md.SearchResult
    train_mean: float


def forecast(spark: SparkSession, data_dir: str) -> ForecastResults:
    def build() -> ForecastResults:
        s = splits(spark, data_dir)
        train_mean = s.train.agg(F.avg("label")).first()[0]
        scaled = [with_features(d, FULL) for d in (s.train, s.validation, s.test)]
        glr = GeneralizedLinearRegression(family="poisson", link="log", maxIter=100, tol=1e-10)
        # the library's penalty is scaled by the mean label; this matches alpha/2 |b|^2
        poisson = md.holdout_search(
            glr, [{"regParam": a / train_mean} for a in ALPHAS], scaled[0], scaled[1], _mae, False)
        poisson.params = {"alpha": ALPHAS[poisson.index]}
        grid = [(d, leaf) for d in FOREST_DEPTHS for leaf in FOREST_LEAVES]
        forests = fo.fit_forests(s.train, FULL, "label", FOREST_LEAVES, trees=FOREST_TREES, tried=len(FULL), seed=SEED, prefix=RAW)
        forest = fo.search_forests(forests, grid, s.validation, RAW, lambda rows: rows.groupBy("candidate").agg(
            F.avg(F.abs(F.col("label") - F.col("prediction")))), False)

        baseline = ts.seasonal_baseline(s.test, s.train)
        preds = (
            baseline.select(F.lit("seasonal_baseline").alias("model"), "date", "request_count", "prediction")
            .unionByName(poisson.model.transform(scaled[2]).select(
                F.lit("poisson").alias("model"), "date", "request_count", "prediction"))
            .unionByName(forest.model.transform(s.test, RAW).select(
                F.lit("random_forest").alias("model"), "date", "request_count", "prediction"))
        )
        preds = overwrite_table(spark, preds, analysis_data(spark, data_dir).path("demand_test_predictions"))
        rows = []
        for name, alpha, depth, leaf in (
            ("seasonal_baseline", None, None, None),
            ("poisson", poisson.params["alpha"], None, None),
            ("random_forest", None, forest.params["max_depth"], forest.params["min_samples_leaf"]),
        ):
            m = mt.regression_metrics(preds.filter(F.col("model") == name))
            rows.append(m.select(
                F.lit(name).alias("model"), "mae", "rmse", "r2", "poisson_deviance",
                F.lit(alpha).cast("double").alias("alpha"),
                F.lit(depth).cast("int").alias("max_depth"),
                F.lit(leaf).cast("int").alias("min_samples_leaf")))
        metrics = rows[0].unionByName(rows[1]).unionByName(rows[2])
        return ForecastResults(metrics, preds, poisson, forest, train_mean)

    return _memo(spark, data_dir, "forecast", build)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(spark, data_dir).metrics


def poisson_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised coefficients of the chosen Poisson model and their exponentials."""
    model = forecast(spark, data_dir).poisson.model
    rows = [(f, float(c)) for f, c in zip(FULL, model.coefficients.toArray())]
    schema = "feature string, coefficient_per_sd double"
    coef = spark.createDataFrame(rows, schema)
    return coef.withColumn("multiplicative_effect_per_sd", F.exp("coefficient_per_sd"))


def poisson_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return poisson_regression(spark, data_dir).orderBy(F.desc("coefficient_per_sd"), "feature")


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MAE of every forest candidate, the chosen one flagged."""
    result = forecast(spark, data_dir).forest
    grid = [(d, leaf) for d in FOREST_DEPTHS for leaf in FOREST_LEAVES]
    rows = [(i + 1, d, leaf, float(s), i == result.index) for i, ((d, leaf), s) in enumerate(zip(grid, result.scores))]
    return spark.createDataFrame(
        rows, "candidate int, max_depth int, min_samples_leaf int, validation_mae double, chosen boolean")


def permutation_importance(spark: SparkSession, data_dir: str,
                           repeats: int = PERMUTATION_REPEATS) -> DataFrame:
    """Mean rise in test MAE of the chosen demand forest when one feature is shuffled.

    Every (feature, repeat) pair gets its own seeded permutation of the test
    days: rows are ordered by a hash of (date, feature, repeat) and take the
    feature value of the day holding that position in date order.  All
    permuted copies are scored by one ``transform`` and reduced by one
    grouped aggregate.
    """
    def build() -> DataFrame:
        res = forecast(spark, data_dir)
        test = splits(spark, data_dir).test
        base = test.select("date", "label", F.array(*[F.col(RAW + c) for c in FULL]).alias("x"))
        positioned = base.withColumn("pos", F.row_number().over(Window.orderBy("date")))
        pairs = F.explode(F.array(*[
            F.struct(F.lit(i).alias("f"), F.lit(r).alias("r")) for i in range(len(FULL)) for r in range(repeats)
        ])).alias("p")
        copies = positioned.select("date", "label", "x", "pos", pairs).select(
            "date", "label", "x", "pos", "p.f", "p.r")
        shuffle_order = Window.partitionBy("f", "r").orderBy(F.xxhash64("date", "f", "r", F.lit(SEED)), "date")
        copies = copies.withColumn("donor_pos", F.row_number().over(shuffle_order))
        donors = positioned.select(F.col("pos").alias("donor_pos"), F.col("x").alias("donor_x"))
        permuted = copies.join(donors, "donor_pos").select(
            "f", "r", "label",
            F.transform("x", lambda v, i: F.when(i == F.col("f"), F.col("donor_x")[i]).otherwise(v)).alias("x"))
        scored = permuted.withColumn("prediction", res.forest.model.score(F.col("x"))[0])
        per_repeat = scored.groupBy("f", "r").agg(F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"))
        baseline_mae = _mae(res.forest.model.transform(test, RAW))
        names = spark.createDataFrame([(i, c) for i, c in enumerate(FULL)], "f int, feature string")
        table = per_repeat.groupBy("f").agg((F.avg("mae") - F.lit(baseline_mae)).alias("importance_mae")).join(
            names, "f").select("feature", "importance_mae")
        return overwrite_table(spark, table, analysis_data(spark, data_dir).path("permutation_importance", repeats))

    scores = _memo(spark, data_dir, f"permutation_importance {repeats}", build)
    return scores.orderBy(F.desc("importance_mae"), "feature")


# high-demand days ----------------------------------------------------------------
@dataclass
class ClassifierResult:
    name: str
    search: md.SearchResult
    threshold: float
    metrics: DataFrame


def _labelled(spark: SparkSession, data_dir: str):
    def build():
        s = splits(spark, data_dir)
        cut = ts.high_demand_threshold(s.train).first()["threshold"]
        parts = []
        for df in (s.train, s.validation, s.test):
            parts.append(df.withColumn("high_demand", (F.col("request_count") >= F.lit(cut)).cast("double")))
        n = parts[0].count()
        per_class = {r["high_demand"]: r["count"] for r in parts[0].groupBy("high_demand").count().collect()}
        weights = {c: n / (2.0 * k) for c, k in per_class.items()}
        weight = F.coalesce(*[F.when(F.col("high_demand") == c, F.lit(w)) for c, w in weights.items()],
                            F.lit(1.0))
        parts = [p.withColumn("class_weight", weight).cache() for p in parts]
        return parts, float(cut), n

    return _memo(spark, data_dir, "high_demand_splits", build)


def high_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the training threshold, and how many in-season test days reach it."""
    (_, _, test), threshold, _ = _labelled(spark, data_dir)
    return test.agg(
        F.lit(threshold).alias("threshold"), F.count(F.lit(1)).alias("test_days"),
        F.count_if(F.col("high_demand") == 1).alias("positive_test_days"), F.avg("high_demand").alias("prevalence"))


def _ap(df: DataFrame) -> float:
    scored = md.positive_probability(df)
    return mt.average_precision(scored, "high_demand", "score").first()[0]


def _classifier_metrics(name: str, search: md.SearchResult, val_scored: DataFrame, test_scored: DataFrame,
                        c_value, depth, leaf) -> ClassifierResult:
    """Threshold from validation and test metrics, both of rows that hold ``score``."""
    found = mt.best_threshold(val_scored, "high_demand", "score").first()
    threshold = found["threshold"] if found else None
    parts = [
        mt.roc_auc(test_scored, "high_demand", "score"),
        mt.average_precision(test_scored, "high_demand", "score"),
        mt.brier_score(test_scored, "high_demand", "score"),
        mt.threshold_metrics(test_scored, "high_demand", "score", threshold).drop("threshold"),
    ]
    row = {}
    for p in parts:
        row.update(p.first().asDict())
    schema = T.StructType([
        T.StructField("model", T.StringType()),
        *[T.StructField(k, T.DoubleType()) for k in
          ("roc_auc", "pr_auc", "brier", "precision", "recall", "f1", "balanced_accuracy", "threshold", "C")],
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_samples_leaf", T.IntegerType()),
    ])
    values = (name, row["roc_auc"], row["pr_auc"], row["brier"], row["precision"], row["recall"],
              row["f1"], row["balanced_accuracy"], float(threshold) if threshold is not None else None,
              c_value, depth, leaf)
    frame = val_scored.sparkSession.createDataFrame([values], schema)
    return ClassifierResult(name, search, threshold, frame)


def classifiers(spark: SparkSession, data_dir: str) -> dict[str, ClassifierResult]:
    """Logistic and forest searches on all features and on weather features alone.

    The two feature sets are searched concurrently.  Each tree of a forest balances the
    classes of its own bootstrap.
    """
    def build():
        from concurrent.futures import ThreadPoolExecutor

        (train, validation, test), _, n = _labelled(spark, data_dir)
        grid = [(d, leaf) for d in CLASSIFIER_DEPTHS for leaf in CLASSIFIER_LEAVES]

        def search(suffix: str, features: tuple[str, ...]) -> dict[str, ClassifierResult]:
            out = {}
            sc = [with_features(d, features) for d in (train, validation, test)]
            logistic = LogisticRegression(labelCol="high_demand", weightCol="class_weight",
                                          elasticNetParam=0.0, standardization=False,
                                          maxIter=2000, tol=1e-9)
            # class-balanced weights sum to n, so C maps to 1 / (C * n)
            lsearch = md.holdout_search(logistic, [{"regParam": 1.0 / (c * n)} for c in C_GRID],
                                        sc[0], sc[1], _ap, True)
            out[f"logistic{suffix}"] = _classifier_metrics(
                f"logistic{suffix}", lsearch, *[md.positive_probability(lsearch.model.transform(d)) for d in sc[1:]],
                C_GRID[lsearch.index], None, None)
            forests = fo.fit_forests(train, features, "high_demand", CLASSIFIER_LEAVES, trees=CLASSIFIER_TREES,
                                     tried=math.isqrt(len(features)), seed=SEED, balanced=True, prefix=RAW)
            fsearch = fo.search_forests(forests, grid, validation, RAW, lambda rows: mt.average_precision(
                rows, "high_demand", "prediction", by=["candidate"]), True)
            out[f"random_forest{suffix}"] = _classifier_metrics(
                f"random_forest{suffix}", fsearch,
                *[fsearch.model.transform(d, RAW).withColumnRenamed("prediction", "score") for d in (validation, test)],
                None, *grid[fsearch.index])
            return out

        with ThreadPoolExecutor(max_workers=2) as pool:
            parts = list(pool.map(lambda args: search(*args), (("", FULL), ("_weather", WEATHER))))
        return {**parts[0], **parts[1]}

    return _memo(spark, data_dir, "classifiers", build)


def high_demand_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of both families on both feature sets; writes the forest's importances."""
    results = classifiers(spark, data_dir)
    impurity_importance(spark, data_dir)
    order = ["logistic", "random_forest", "logistic_weather", "random_forest_weather"]
    out = results[order[0]].metrics
    for name in order[1:]:
        out = out.unionByName(results[name].metrics)
    return out


def high_demand_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_demand_classification(spark, data_dir).filter(F.col("model").startswith("logistic"))


def high_demand_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_demand_classification(spark, data_dir).filter(F.col("model").startswith("random_forest"))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of each family with all features against weather features alone."""
    table = high_demand_classification(spark, data_dir)
    full = table.filter(~F.col("model").endswith("_weather")).select(
        F.col("model").alias("family"), F.col("roc_auc").alias("roc_auc_all"),
        F.col("pr_auc").alias("pr_auc_all"))
    weather = table.filter(F.col("model").endswith("_weather")).select(
        F.regexp_replace("model", "_weather$", "").alias("family"),
        F.col("roc_auc").alias("roc_auc_weather"), F.col("pr_auc").alias("pr_auc_weather"))
    return full.join(weather, "family").withColumn(
        "pr_auc_change", F.col("pr_auc_weather") - F.col("pr_auc_all"))


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity-decrease importances of the all-feature high-demand forest."""
    model = classifiers(spark, data_dir)["random_forest"].search.model
    rows = [(f, float(v)) for f, v in zip(FULL, model.importances())]
    table = spark.createDataFrame(rows, "feature string, importance double")
    written = overwrite_table(spark, table, analysis_data(spark, data_dir).path("impurity_importance"))
    return written.orderBy(F.desc("importance"), "feature")


# exact tables ------------------------------------------------------------------------
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year metrics of the seasonal baseline."""
    data = analysis_data(spark, data_dir)
    days = data.season_days()
    train = days.filter(F.col("year") <= TRAIN_LAST_YEAR)
    test = ts.seasonal_baseline(days.filter(F.col("year") == TEST_YEAR), train)
    return mt.regression_metrics(test)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form z-scores of the 24 model features with training means and population deviations."""
    days = analysis_data(spark, data_dir).season_days()
    scaler = md.fit_standardizer(days.filter(F.col("year") <= TRAIN_LAST_YEAR), FULL)
    scaled = days.select("date", *[v.alias(k) for k, v in scaler.columns().items()])
    return scaled.unpivot("date", list(FULL), "feature", "z")


# Reference SQL (DuckDB) over the landed tables, used by the tests.
REGRESSION_METRICS_SQL = f"""
WITH b AS ({ts.SEASONAL_BASELINE_SQL}),
d AS ({ts.SEASON_DAYS_SQL}),
t AS (SELECT b.request_count::DOUBLE AS y, greatest(b.prediction, 1e-8) AS p
      FROM b JOIN d USING (date) WHERE d.year = 2025)
SELECT avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
  avg(2 * (CASE WHEN y > 0 THEN y * ln(y / p) ELSE 0 END - y + p)) AS poisson_deviance
FROM t
"""

_UNPIVOT_COLUMNS = ", ".join(FULL)
STANDARDIZE_SQL = f"""
WITH d AS ({ts.SEASON_DAYS_SQL}),
l AS (UNPIVOT (SELECT date, year, {", ".join(f"{c}::DOUBLE AS {c}" for c in FULL)} FROM d)
      ON {_UNPIVOT_COLUMNS} INTO NAME feature VALUE x),
s AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd FROM l WHERE year <= 2023 GROUP BY feature)
SELECT l.date, l.feature, (l.x - s.m) / CASE WHEN s.sd > 0 THEN s.sd ELSE 1 END AS z
FROM l JOIN s USING (feature)
"""
