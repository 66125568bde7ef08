"""Closure outcome tables: categories, splits, vocabularies and weighted rows.

The closure extract has one row per combination of seven keys with counts ``n``
and ``quick``, so a few hundred thousand groups stand for millions of requests.
Every step keeps that grain: models later read the counts as instance weights
instead of one row per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.ordering import top_by_total
from demandlens.operators.requests import CLOSURE_KEYS

CATEGORY_COLUMNS = ("source", "service_name", "agency_responsible", "location_type")
MISSING = "MISSING"
OTHER_SERVICE = "OTHER_SERVICE"
OTHER_AGENCY = "OTHER_AGENCY"
TOP_SERVICES = 180
TOP_AGENCIES = 70
TRAIN_LAST_YEAR = 2023
VALIDATION_YEAR = 2024
TEST_YEAR = 2025
EXTRACT_COLUMNS = CLOSURE_KEYS + ("n", "quick")


def fill_missing_categories(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """A null category becomes ``MISSING``; rows are not merged afterwards."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in columns})


def closure_measures(df: DataFrame) -> DataFrame:
    """``slow = n - quick`` and ``quick_rate = quick / n`` (null when n is 0)."""
    return df.withColumns({
        "slow": F.col("n") - F.col("quick"),
        "quick_rate": F.try_divide(F.col("quick").cast("double"), F.col("n").cast("double")),
    })


def split_of(year: Column, train_last: int = TRAIN_LAST_YEAR, validation: int = VALIDATION_YEAR,
             test: int = TEST_YEAR) -> Column:
    """Chronological split by year; later years belong to no split."""
    return (
        F.when(year <= train_last, "train")
        .when(year == validation, "validation")
        .when(year == test, "test")
    )


def chronological_split(df: DataFrame, **years: int) -> DataFrame:
    return df.withColumn("split", split_of(F.col("year"), **years))


def training_rows(df: DataFrame, train_last: int = TRAIN_LAST_YEAR) -> DataFrame:
    return df.filter(F.col("year") <= train_last)


def collapse_categories(df: DataFrame, train: DataFrame, top_services: int = TOP_SERVICES,
                        top_agencies: int = TOP_AGENCIES) -> DataFrame:
    """Services and agencies outside the training top lists become catch-all buckets.

    The vocabularies hold at most ``top_services`` and ``top_agencies`` rows, a
    bound set by the parameters, so they are broadcast to every task.
    """
    services = top_by_total(train, "service_name", "n", top_services).select(
        F.col("value").alias("_service"))
    agencies = top_by_total(train, "agency_responsible", "n", top_agencies).select(
        F.col("value").alias("_agency"))
    out = (
        df.join(F.broadcast(services), F.col("service_name") == F.col("_service"), "left")
        .join(F.broadcast(agencies), F.col("agency_responsible") == F.col("_agency"), "left")
    )
    return out.withColumns({
        "service_name": F.when(F.col("_service").isNotNull(), F.col("service_name"))
                         .otherwise(F.lit(OTHER_SERVICE)),
        "agency_responsible": F.when(F.col("_agency").isNotNull(), F.col("agency_responsible"))
                               .otherwise(F.lit(OTHER_AGENCY)),
    }).drop("_service", "_agency")


def expand_grouped(df: DataFrame) -> DataFrame:
    """Each group becomes ``(target_slow=0, weight=quick)`` and ``(1, n - quick)``; zero weights dropped.

    Both halves come from one scan through ``inline`` rather than a union of two scans.
    """
    halves = F.array(
        F.struct(F.lit(0).alias("target_slow"), F.col("quick").cast("bigint").alias("weight")),
        F.struct(F.lit(1).alias("target_slow"),
                 (F.col("n") - F.col("quick")).cast("bigint").alias("weight")),
    )
    keep = [c for c in df.columns if c not in ("n", "quick")]
    return df.select(*keep, F.inline(halves)).filter(F.col("weight") > 0)


def balanced_weights(rows: DataFrame, label: str = "target_slow", weight: str = "weight",
                     split: str = "split") -> DataFrame:
    """``balanced_weight = weight * W / (2 W_class)`` from the training split's weights.

    The class table has at most two rows.
    """
    train = rows.filter(F.col(split) == "train")
    total = train.agg(F.sum(weight).cast("double")).scalar()
    per_class = train.groupBy(label).agg(F.sum(weight).cast("double").alias("_class_weight"))
    factor = total / (F.lit(2.0) * F.col("_class_weight"))
    out = rows.join(F.broadcast(per_class), label, "left")
    return out.withColumn("balanced_weight", F.col(weight) * factor).drop("_class_weight")


def split_summary(df: DataFrame) -> DataFrame:
    """Per split: requests, slow requests and the request-weighted slow prevalence."""
    return (
        df.filter(F.col("split").isNotNull())
        .groupBy("split")
        .agg(F.sum("n").cast("bigint").alias("requests"),
             F.sum(F.col("n") - F.col("quick")).cast("bigint").alias("slow"))
        .withColumn("prevalence", F.try_divide(F.col("slow").cast("double"),
                                               F.col("requests").cast("double")))
    )


def slow_rate_table(df: DataFrame, column: str, min_n: int, year: int = TEST_YEAR) -> DataFrame:
    """Requests, slow requests and slow rate per category in one year; ``n >= min_n`` only."""
    return (
        df.filter(F.col("year") == year)
        .groupBy(column)
        .agg(F.sum("n").cast("bigint").alias("n"),
             F.sum(F.col("n") - F.col("quick")).cast("bigint").alias("slow"))
        .filter(F.col("n") >= min_n)
        .withColumn("slow_rate", F.col("slow") / F.col("n"))
        .orderBy(F.desc("slow_rate"), F.asc(column))
    )


def ranked_extremes(rates: DataFrame, column: str = "service_name", metric: str = "slow_rate",
                    n: int = 10) -> DataFrame:
    """The ``n`` highest (``slowest``) and ``n`` lowest (``fastest``) rows; ties by key."""
    slowest = rates.orderBy(F.desc(metric), F.asc(column)).limit(n)
    fastest = rates.orderBy(F.asc(metric), F.asc(column)).limit(n)

    def positioned(df: DataFrame, end: str, order: list[Column]) -> DataFrame:
        from pyspark.sql import Window

        # at most n rows
        w = Window.orderBy(*order)
        return df.select(F.lit(end).alias("end"), F.row_number().over(w).alias("position"),
                         column, metric)

    return positioned(slowest, "slowest", [F.desc(metric), F.asc(column)]).unionByName(
        positioned(fastest, "fastest", [F.asc(metric), F.asc(column)]))


def training_levels(train: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct (column, level) pairs of the training rows: the one-hot vocabulary."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns
    ])).alias("p")).select("p.*")
    return stacked.filter(F.col("level").isNotNull()).distinct()


def one_hot_long(df: DataFrame, levels: Sequence[tuple[str, str]], keys: Sequence[str],
                 columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Long one-hot form: one row per input row and training level, indicator 1 when it matches.

    ``levels`` is the fitted vocabulary (bounded by the category top lists);
    a level not seen in training matches no column and so gives all zeros.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(level).alias("level"),
                 F.when(F.col(c) == F.lit(level), 1).otherwise(0).alias("indicator"))
        for c, level in levels if c in columns
    ])
    return df.select(*keys, F.inline(pairs))


def service_slow_share_score(df: DataFrame, train: DataFrame) -> DataFrame:
    """Stand-in score: slow share of training requests with the same service (else of all training)."""
    per_service = train.groupBy("service_name").agg(
        (F.sum(F.col("n") - F.col("quick")) / F.sum("n")).alias("_service_share"))
    overall = train.agg(F.sum(F.col("n") - F.col("quick")) / F.sum("n")).scalar()
    # one row per collapsed service: bounded by the service top list
    out = df.join(F.broadcast(per_service), "service_name", "left")
    return out.withColumn("score", F.coalesce(F.col("_service_share"), overall)).drop("_service_share")
