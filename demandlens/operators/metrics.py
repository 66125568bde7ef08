"""Weighted model metrics as distributed aggregates.

Ranking metrics (ROC area, average precision) need running totals over the
score order; they use ``cumulative_by_value``, which combines rows per distinct
score and range-partitions the scores instead of sorting everything in one
task.  Threshold search takes its candidates from exact quantiles found in the same
running totals, and evaluates all of them in one pass by bucketing each row by the
candidates it clears.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.ordering import count_up_to, cumulative_by_value, exact_quantiles

PREDICTION_FLOOR = 1e-8


def _weight(weight: str | None) -> Column:
    return F.lit(1.0) if weight is None else F.col(weight).cast("double")


def _class_weights(df: DataFrame, label: str, score: str, weight: str | None, by: Sequence[str]) -> DataFrame:
    w = _weight(weight)
    y = F.col(label).cast("double")
    return df.select(*by, F.col(score).cast("double").alias("_s"),
                     (w * y).alias("_pos"), (w * (F.lit(1.0) - y)).alias("_neg"))


def regression_metrics(df: DataFrame, label: str = "request_count",
                       prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE, R² and mean Poisson deviance with predictions floored at 1e-8.

    R² is null when the label is constant; the deviance's log term is 0 at y = 0.
    """
    y = F.col(label).cast("double")
    p = F.greatest(F.col(prediction).cast("double"), F.lit(PREDICTION_FLOOR))
    log_term = F.when(y > 0, y * F.log(y / p)).otherwise(F.lit(0.0))
    stats = df.agg(
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.sum((y - p) * (y - p)).alias("_ss_res"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_ss_tot"),
        F.avg(F.lit(2.0) * (log_term - y + p)).alias("poisson_deviance"),
    )
    r2 = F.when(F.col("_ss_tot") > 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot"))
    return stats.select("mae", "rmse", r2.alias("r2"), "poisson_deviance")


def _score_table(df: DataFrame, label: str, score: str, weight: str | None, by: Sequence[str] = ()) -> DataFrame:
    return cumulative_by_value(_class_weights(df, label, score, weight, by), "_s", ["_pos", "_neg"],
                               descending=True, partition_cols=by)


def roc_auc(df: DataFrame, label: str, score: str, weight: str | None = None) -> DataFrame:
    """Weighted probability that a positive outranks a negative; ties count half; null with one class."""
    table = _score_table(df, label, score, weight)
    pairs = F.col("_neg") * (F.col("cum__pos") - F.col("_pos") / 2.0)
    agg = table.agg(F.sum(pairs).alias("_pairs"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_pairs") / (F.col("_p") * F.col("_n")))
    return agg.select(auc.alias("roc_auc"))


def average_precision(df: DataFrame, label: str, score: str, weight: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Step-wise area: sum over distinct scores of the recall gained times the precision there.

    With ``by``, one row per group; the groups' scores are ordered together.
    """
    table = _score_table(df, label, score, weight, by)
    precision = F.try_divide(F.col("cum__pos"), F.col("cum__pos") + F.col("cum__neg"))
    agg = table.groupBy(*by).agg(F.sum(F.col("_pos") * precision).alias("_area"), F.sum("_pos").alias("_p"))
    ap = F.when(F.col("_p") > 0, F.col("_area") / F.col("_p"))
    return agg.select(*by, ap.alias("pr_auc"))


def brier_score(df: DataFrame, label: str, score: str, weight: str | None = None) -> DataFrame:
    w = _weight(weight)
    err = F.col(score).cast("double") - F.col(label).cast("double")
    return df.agg((F.sum(w * err * err) / F.sum(w)).alias("brier"))


def _rates(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    zero = F.lit(0.0)
    precision = F.coalesce(F.try_divide(tp, tp + fp), zero)
    recall = F.coalesce(F.try_divide(tp, tp + fn), zero)
    f1 = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), zero)
    tpr = F.try_divide(tp, tp + fn)
    tnr = F.try_divide(tn, tn + fp)
    balanced = F.when(tpr.isNull(), tnr).when(tnr.isNull(), tpr).otherwise((tpr + tnr) / 2.0)
    return {"precision": precision, "recall": recall, "f1": f1, "balanced_accuracy": balanced}


def threshold_metrics(df: DataFrame, label: str, score: str, threshold: float | Column,
                      weight: str | None = None) -> DataFrame:
    """Weighted precision, recall, F1 and balanced accuracy of ``score >= threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    w = _weight(weight)
    y = F.col(label).cast("double")
    hit = F.col(score) >= t
    sums = df.agg(
        F.sum(F.when(hit, w * y).otherwise(0.0)).alias("tp"),
        F.sum(F.when(hit, w * (1 - y)).otherwise(0.0)).alias("fp"),
        F.sum(F.when(~hit, w * y).otherwise(0.0)).alias("fn"),
        F.sum(F.when(~hit, w * (1 - y)).otherwise(0.0)).alias("tn"),
    )
    rates = _rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return sums.select(t.cast("double").alias("threshold"), *[c.alias(k) for k, c in rates.items()])


def quantile_levels(count: int = 160, low: float = 0.02, high: float = 0.98) -> list[float]:
    return [low + (high - low) * i / (count - 1) for i in range(count)]


def best_threshold(df: DataFrame, label: str, score: str, weight: str | None = None,
                   metric: str = "f1", levels: Sequence[float] | None = None) -> DataFrame:
    """Candidate thresholds are the distinct interpolated quantiles of the (unweighted) scores.

    Every row is bucketed by the number of candidates at or below its score,
    bucket totals are summed from the top, and each candidate's confusion
    counts come from those running totals: one pass over the data for all
    candidates.  Maximises weighted F1 (or balanced accuracy for any other
    ``metric``); ties go to the lowest threshold.  Returns (threshold, score).
    """
    levels = quantile_levels() if levels is None else list(levels)
    s = F.col(score).cast("double")
    found = exact_quantiles(df.select(s.alias("_score")), "_score", levels).first()
    candidates = sorted(set(found["quantiles"])) if found and found["quantiles"] else []
    w = _weight(weight)
    y = F.col(label).cast("double")
    bucketed = df.select(count_up_to(candidates, s).alias("bucket"), (w * y).alias("_pos"), (w * (1 - y)).alias("_neg"))
    totals = bucketed.groupBy("bucket").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    # one row per candidate plus one, so that empty buckets still carry running totals
    buckets = df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(len(candidates)))).alias("bucket"))
    sums = buckets.join(totals, "bucket", "left").fillna(0.0, subset=["_pos", "_neg"])
    from_top = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    cum = sums.select(
        "bucket",
        F.sum("_pos").over(from_top).alias("tp"),
        F.sum("_neg").over(from_top).alias("fp"),
        F.sum("_pos").over(everything).alias("_p"),
        F.sum("_neg").over(everything).alias("_n"),
    ).filter(F.col("bucket") >= 1)
    values = F.lit(np.array(candidates or [float("nan")], dtype=np.float64))
    scored = cum.select(
        F.element_at(values, F.col("bucket")).alias("threshold"),
        *[v.alias(k) for k, v in _rates(F.col("tp"), F.col("fp"), F.col("_p") - F.col("tp"),
                                         F.col("_n") - F.col("fp")).items()],
    )
    target = "f1" if metric == "f1" else "balanced_accuracy"
    return scored.orderBy(F.desc(target), F.asc("threshold")).limit(1).select(
        "threshold", F.col(target).alias(target))


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chance-corrected pair agreement of two labelings; 1 for identical trivial partitions.

    Pair counts are doubles so they do not overflow at large n.
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("n_ij"))

    def pairs(c: Column) -> Column:
        return c * (c - 1) / 2.0

    rows = cells.groupBy(a).agg(F.sum("n_ij").alias("m"))
    cols = cells.groupBy(b).agg(F.sum("n_ij").alias("m"))
    index = cells.agg(F.sum(pairs(F.col("n_ij"))).alias("index"), F.sum("n_ij").alias("n"))
    sum_a = rows.agg(F.sum(pairs(F.col("m")))).scalar()
    sum_b = cols.agg(F.sum(pairs(F.col("m")))).scalar()
    expected = F.try_divide(sum_a * sum_b, pairs(F.col("n")))  # null with a single member
    maximum = (sum_a + sum_b) / 2.0
    ari = F.when(expected.isNull() | (maximum == expected), F.lit(1.0)).otherwise(
        (F.col("index") - expected) / (maximum - expected))
    return index.select(ari.alias("ari"))
