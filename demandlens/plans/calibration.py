"""Real probabilities from the closure model's class-balanced scores.

The model weighs slow and quick closures equally, so its scores are far above the share of
slow ones.  The calibration is the never-falling function of the score that fits the
validation year best; it is written as a table of points, with straight lines between them.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import categories as cat
from demandlens.plans import closure
from demandlens.plans.context import analysis_data
from demandlens.session import workspace_root
from demandlens.sources.materialize import overwrite_table

CALIBRATION_YEAR = 2024
CHECKED_YEAR = 2025


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """Fit ``target_slow`` by ``score``, each row counting ``weight`` times; None without rows.

    Rows are summed per distinct score first, so the fit never sees the requests themselves.
    """
    weight = F.col("weight").cast("double")
    points = scored.groupBy("score").agg((F.sum(weight * F.col("target_slow")) / F.sum(weight)).alias("label"), F.sum(weight).alias("weight"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", weightCol="weight").fit(points)


def calibration_points(spark: SparkSession, model: IsotonicRegressionModel | None) -> DataFrame:
    """The corners of the calibration: ``score`` and ``probability``, both ascending."""
    pairs = [] if model is None else zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist(), strict=True)
    return spark.createDataFrame(list(pairs), "score double, probability double")


def expected_by_month(scored: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Per month: requests, slow ones, and the slow ones that raw and calibrated scores lead to expect."""
    if model is None:
        rows = scored.withColumn("calibrated", F.lit(None).cast("double"))
    else:
        rows = model.setPredictionCol("calibrated").transform(scored)
    return rows.groupBy("month").agg(
        F.sum("weight").cast("bigint").alias("requests"),
        F.sum(F.col("weight") * F.col("target_slow")).cast("bigint").alias("slow"),
        F.sum(F.col("weight") * F.col("score")).alias("expected_raw"),
        F.sum(F.col("weight") * F.col("calibrated")).alias("expected_calibrated"))


def closure_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and observed slow closures of each test month; writes the calibration's points."""
    data = analysis_data(spark, data_dir)
    rows = cat.expand_grouped(closure.collapsed(spark, data_dir)).filter(F.col("year").isin(CALIBRATION_YEAR, CHECKED_YEAR))
    workspace_root(spark)
    scored = closure.closure_models(spark, data_dir).score_logistic(rows).select(
        "year", "month", "target_slow", "weight", "score").checkpoint()
    model = fit_calibration(scored.filter(F.col("year") == CALIBRATION_YEAR))
    overwrite_table(spark, calibration_points(spark, model), data.path("closure_calibration"))
    return expected_by_month(scored.filter(F.col("year") == CHECKED_YEAR), model)
