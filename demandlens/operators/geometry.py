"""Point sets as feature vectors, scaling, and blocked all-pairs distance sums.

Silhouette needs, for every point, its mean distance to every cluster.  That is
quadratic in the number of points, so the points are hashed into blocks of at
most ``block_size`` and every ordered pair of blocks is handed to one task
(a co-grouped ``applyInPandas``), which computes the distances with NumPy and
emits only per-point, per-label sums.  No task ever holds more than two blocks
and no pair rows are materialised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.session import ship_library

DEFAULT_BLOCK = 2048


def standardize_long(df: DataFrame, key: str = "comm_code", feature: str = "feature",
                     value: str = "value", fit_on: DataFrame | None = None) -> DataFrame:
    """z = (x - mean) / population sd per feature; a zero deviation divides by 1.

    Statistics come from ``fit_on`` (default: the same rows).
    """
    fit_rows = df if fit_on is None else fit_on
    stats = fit_rows.groupBy(feature).agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"))
    scale = F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0))
    return df.join(stats, feature).withColumn("z", (F.col(value) - F.col("_mean")) / scale).drop(
        "_mean", "_sd")


def to_vectors(long: DataFrame, key: str = "comm_code", feature: str = "feature",
               value: str = "z") -> DataFrame:
    """(key, features array<double>) with features in name order; one row per key."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(feature).alias("f"), F.col(value).alias("v"))))
    return long.groupBy(key).agg(F.transform(pairs, lambda s: s["v"]).alias("features"))


def block_count(n: int, block_size: int = DEFAULT_BLOCK) -> int:
    return max(1, math.ceil(n / block_size))


def label_distance_sums(points: DataFrame, n_labelings: int, key: str = "comm_code",
                        block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per point, labeling and label: sum of Euclidean distances to the points with that label.

    ``points`` has ``key``, ``features`` (array<double>) and ``labels``
    (array<int>, one label per labeling).  The point itself is included with
    distance 0 and counted in ``count``.
    """
    ship_library(points.sparkSession)
    n = points.count()
    blocks = block_count(n, block_size)
    # an int like the other side's numbers: Spark deals equal ints and bigints to different tasks
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int")
    base = points.select(key, "features", "labels", block.alias("_block"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = base.select(key, "features", "labels", F.col("_block").alias("a"), others.alias("b"))
    right = base.select(F.col(key).alias("r_key"), F.col("features").alias("r_features"),
                        F.col("labels").alias("r_labels"), others.alias("a"), F.col("_block").alias("b"))
    schema = T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("labeling", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("dist_sum", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ])

    def block_pair(lhs: pd.DataFrame, rhs: pd.DataFrame) -> pd.DataFrame:
        if lhs.empty or rhs.empty:
            return pd.DataFrame()
        x = np.stack(lhs["features"].to_numpy()).astype(float)
        y = np.stack(rhs["r_features"].to_numpy()).astype(float)
        d2 = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2.0 * x @ y.T
        dist = np.sqrt(np.maximum(d2, 0.0))
        rlabels = np.stack(rhs["r_labels"].to_numpy()).astype(int)
        keys = lhs[key].to_numpy()
        frames = []
        for m in range(n_labelings):
            for lab in np.unique(rlabels[:, m]):
                mask = rlabels[:, m] == lab
                frames.append(pd.DataFrame({
                    key: keys, "labeling": m, "label": int(lab),
                    "dist_sum": dist[:, mask].sum(1), "count": int(mask.sum()),
                }))
        return pd.concat(frames, ignore_index=True)

    sums = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(block_pair, schema)
    return sums.groupBy(key, "labeling", "label").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("count").alias("count"))


def silhouette_by_labeling(points: DataFrame, n_labelings: int, key: str = "comm_code",
                           block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Mean silhouette per labeling: ``(b - a) / max(a, b)``, 0 for a point alone in its label.

    Null when a labeling has fewer than two labels.
    """
    sums = label_distance_sums(points, n_labelings, key, block_size)
    own = points.select(key, F.posexplode("labels").alias("labeling", "own"))
    joined = sums.join(own, [key, "labeling"])
    per_point = joined.groupBy(key, "labeling").agg(
        F.max(F.when(F.col("label") == F.col("own"), F.col("count"))).alias("_own_count"),
        F.max(F.when(F.col("label") == F.col("own"), F.col("dist_sum"))).alias("_own_sum"),
        F.min(F.when(F.col("label") != F.col("own"), F.col("dist_sum") / F.col("count"))).alias("b"),
        F.count(F.lit(1)).alias("_labels"),
    )
    a = F.col("_own_sum") / (F.col("_own_count") - 1)
    s = F.when(F.col("_own_count") <= 1, F.lit(0.0)).otherwise(
        F.try_divide(F.col("b") - a, F.greatest(a, F.col("b"))))
    scored = per_point.select("labeling", F.coalesce(s, F.lit(0.0)).alias("s"), "_labels")
    return scored.groupBy("labeling").agg(
        F.when(F.max("_labels") >= 2, F.avg("s")).alias("silhouette"))


def labels_array(assignments: DataFrame, key: str, label_cols: Sequence[str]) -> DataFrame:
    return assignments.select(key, F.array(*[F.col(c).cast("int") for c in label_cols]).alias("labels"))
