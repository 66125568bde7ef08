"""Feature scaling, design matrices and hold-out model search on Spark ML.

Scalers are fitted with one aggregate over the training rows (population
standard deviation, a zero deviation scaling by 1) and applied as column
arithmetic, so scaled features stay inside whole-stage codegen.  Candidate
hyperparameters are fitted concurrently on training rows and
the winner is chosen on the validation split only; nothing is refitted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.session import delete_path, workspace_root


@dataclass(frozen=True)
class Standardizer:
    """Training means and scales per column."""

    means: dict[str, float]
    scales: dict[str, float]

    def columns(self) -> dict[str, Column]:
        return {c: (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.scales[c])
                for c in self.means}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


def fit_standardizer(train: DataFrame, columns: Sequence[str]) -> Standardizer:
    """Means and population deviations in one pass; only 2 numbers per column reach the driver."""
    row = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    means = {c: float(row[f"m_{i}"] or 0.0) for i, c in enumerate(columns)}
    scales = {}
    for i, c in enumerate(columns):
        sd = row[f"s_{i}"]
        scales[c] = float(sd) if sd is not None and sd > 0 else 1.0
    return Standardizer(means, scales)


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="error").transform(df)


def positive_probability(df: DataFrame, column: str = "probability", out: str = "score") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(column))[1])


TREE_MEMORY_MB = 128


def heap_megabytes(spark) -> int:
    """Maximum heap of the driver JVM (in local mode also the executor's)."""
    return int(spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1 << 20))


def tree_fit_parallelism(spark, partitions: int, memory_mb: int = TREE_MEMORY_MB, cap: int = 8) -> int:
    """Concurrent tree-ensemble fits that keep split statistics within half of the heap.

    Each fit's tasks may each hold up to ``memory_mb`` of node statistics.
    """
    budget = heap_megabytes(spark) // 2
    return max(1, min(cap, budget // max(1, partitions * memory_mb)))


def without_summary(model: Model, spark: SparkSession) -> Model:
    """The fitted model as it is when read from disk: without its training summary.

    A summary keeps the session that fitted the model.  Spark sends both to its tasks with
    the model, which fails once anything in the session has used an ``Observation``.
    """
    if not getattr(model, "hasSummary", False):
        return model
    path = f"{workspace_root(spark)}/demandlens/models/{uuid.uuid4().hex}"
    model.save(path)
    bare = type(model).load(path)
    delete_path(spark, path)
    return bare


@dataclass
class SearchResult:
    """The chosen candidate and every candidate's validation score."""

    index: int
    params: dict
    model: Model
    scores: list[float] = field(default_factory=list)


def holdout_search(
    estimator: Estimator,
    candidates: Sequence[dict],
    train: DataFrame,
    validation: DataFrame,
    score: Callable[[DataFrame], float],
    higher_is_better: bool,
    parallelism: int = 8,
) -> SearchResult:
    """Fit every candidate on ``train``; keep the best validation score, first listed on ties.

    Candidates are fitted and scored from a small thread pool, so several Spark
    jobs run at once (as ``CrossValidator`` does with its ``parallelism``); a
    small training table then still keeps every core busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    param_maps = [{estimator.getParam(k): v for k, v in c.items()} for c in candidates]

    def fit_and_score(i: int) -> tuple[Model, float]:
        model = without_summary(estimator.copy(param_maps[i]).fit(train), train.sparkSession)
        return model, score(model.transform(validation))

    workers = max(1, min(parallelism, len(candidates)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(pool.map(fit_and_score, range(len(candidates))))
    models: dict[int, Model] = {i: m for i, (m, _) in enumerate(results)}
    scores = [s for _, s in results]
    best = 0
    for i, s in enumerate(scores):
        if s is None:
            continue
        if scores[best] is None or (s > scores[best] if higher_is_better else s < scores[best]):
            best = i
    return SearchResult(best, dict(candidates[best]), models[best], scores)
