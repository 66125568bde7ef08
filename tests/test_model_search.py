"""Model search in a session that observes other queries."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from demandlens.operators import metrics as mt
from demandlens.operators import models as md


def test_search_after_an_observation(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    x = F.col("id") % 50
    rows = spark.range(400).select(
        array_to_vector(F.array(x / 50.0, F.col("id") % 7 / 7.0)).alias("features"), (x > 30).cast("double").alias("label"))
    weak, strong = {"regParam": 100.0}, {"regParam": 1e-4}
    found = md.holdout_search(LogisticRegression(), [weak, strong], rows, rows, lambda df: mt.brier_score(
        md.positive_probability(df), "label", "score").first()[0], False)
    assert found.index == 1 and found.scores[1] < 0.02 < found.scores[0]
    counts = md.holdout_search(GeneralizedLinearRegression(family="poisson"), [weak, strong], rows, rows, lambda df: df.agg(
        F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0], False)
    assert counts.index == 1
