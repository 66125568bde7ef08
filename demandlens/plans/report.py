"""Reporting: data volumes, the stacked metrics table, best models and the results document."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.operators import requests as rq
from demandlens.operators import timeseries as ts
from demandlens.plans import closure, community, demand
from demandlens.plans.context import analysis_data
from demandlens.sources.materialize import overwrite_table

METRIC_COLUMNS = ("question", "model", "mae", "rmse", "r2", "poisson_deviance", "alpha", "max_depth",
                  "min_samples_leaf", "roc_auc", "pr_auc", "brier", "precision", "recall", "f1",
                  "balanced_accuracy", "threshold", "C")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    data = analysis_data(spark, data_dir)
    return spark.range(1).select(
        data.snow_counts.agg(F.sum("request_count").cast("bigint")).scalar().alias("snow_requests"),
        data.daily_features.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("daily_rows"),
        data.closure_outcomes.agg(F.sum("n").cast("bigint")).scalar().alias("closure_requests"),
        data.closure_outcomes.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias("closure_rows"),
        data.community_service_counts.agg(F.count(F.lit(1)).cast("bigint")).scalar().alias(
            "community_service_rows"),
    )


def fit_together(spark: SparkSession, data_dir: str, *models: Callable[[SparkSession, str], object]) -> None:
    """Fit models that do not need each other at the same time; each keeps its results for later calls.

    Their jobs are many and small, so one model alone leaves most cores idle.
    """
    demand.splits(spark, data_dir)  # shared by the demand models, and it builds the request table shared by all
    with ThreadPoolExecutor(len(models)) as pool:
        list(pool.map(lambda fit: fit(spark, data_dir), models))


def fit_everything(spark: SparkSession, data_dir: str) -> None:
    """Fit all models behind the results."""
    fit_together(spark, data_dir, demand.permutation_importance, demand.classifiers, closure.closure_analysis,
                 community.community_analysis)


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's test metrics, stacked with a question column; absent metrics are null."""
    data = analysis_data(spark, data_dir)
    if "metrics_table" not in data.memo:
        fit_together(spark, data_dir, demand.forecast, demand.classifiers, closure.closure_models)
        parts = [
            demand.demand_forecast(spark, data_dir).withColumn("question", F.lit("daily_demand")),
            demand.high_demand_classification(spark, data_dir).withColumn("question", F.lit("high_demand")),
            closure.closure_analysis(spark, data_dir).withColumn("question", F.lit("closure")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        data.memo["metrics_table"] = out.select(*METRIC_COLUMNS)
    return data.memo["metrics_table"]


def _positioned(table: DataFrame) -> DataFrame:
    # at most a dozen metric rows
    return table.withColumn("position", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best test score per contest: lowest MAE for daily demand (baseline excluded), highest
    PR-AUC for each classifier question; the first listed model wins ties.  Descriptive only:
    hyperparameters were chosen on validation, this ranking reads test scores."""
    table = _positioned(metrics_table(spark, data_dir))
    contest = (
        F.when(F.col("question") == "daily_demand", F.lit("daily_demand"))
        .when((F.col("question") == "high_demand") & F.col("model").endswith("_weather"),
              F.lit("high_demand_weather"))
        .when(F.col("question") == "high_demand", F.lit("high_demand"))
        .otherwise(F.lit("closure")))
    score = F.when(F.col("question") == "daily_demand", F.col("mae")).otherwise(-F.col("pr_auc"))
    rows = table.filter(F.col("model") != "seasonal_baseline").withColumns(
        {"contest": contest, "_score": score})
    best = rows.groupBy("contest").agg(F.min_by(F.struct("model", "mae", "pr_auc"),
                                                F.struct("_score", "position")).alias("b"))
    return best.select("contest", "b.model", F.when(F.col("contest") == "daily_demand", F.col("b.mae"))
                       .otherwise(F.col("b.pr_auc")).alias("test_score"))


def holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation score of every hyperparameter candidate of every searched model."""
    rows = []
    fc = demand.forecast(spark, data_dir)
    for alpha, s in zip(demand.ALPHAS, fc.poisson.scores):
        rows.append(("daily_demand", "poisson", f"alpha={alpha}", "mae", s, alpha == fc.poisson.params["alpha"]))
    grid = [(d, leaf) for d in demand.FOREST_DEPTHS for leaf in demand.FOREST_LEAVES]
    for i, ((d, leaf), s) in enumerate(zip(grid, fc.forest.scores)):
        rows.append(("daily_demand", "random_forest", f"max_depth={d}, min_samples_leaf={leaf}", "mae", s,
                     i == fc.forest.index))
    cls_grid = [(d, leaf) for d in demand.CLASSIFIER_DEPTHS for leaf in demand.CLASSIFIER_LEAVES]
    for name, result in demand.classifiers(spark, data_dir).items():
        params = ([f"C={c}" for c in demand.C_GRID] if name.startswith("logistic")
                  else [f"max_depth={d}, min_samples_leaf={leaf}" for d, leaf in cls_grid])
        for i, (p, s) in enumerate(zip(params, result.search.scores)):
            rows.append(("high_demand", name, p, "pr_auc", s, i == result.search.index))
    tree = closure.closure_models(spark, data_dir).tree
    for i, (depth, s) in enumerate(zip(closure.TREE_DEPTHS, tree.scores)):
        rows.append(("closure", "decision_tree", f"max_depth={depth}", "pr_auc", s, i == tree.index))
    rows = [(q, m, p, k, float(s) if s is not None else None, c) for q, m, p, k, s, c in rows]
    return spark.createDataFrame(rows, "question string, model string, candidate string, "
                                       "validation_metric string, validation_score double, chosen boolean")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of every chosen model, thresholds from validation, with its hyperparameters."""
    return metrics_table(spark, data_dir)


def _rows(df: DataFrame):
    """A small result table as an array of structs (top-k lists and per-model rows only)."""
    return df.agg(F.collect_list(F.struct(*df.columns))).scalar()


def results_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON document of totals, metrics, top-ten lists, profiles and best models."""
    fit_everything(spark, data_dir)
    data = analysis_data(spark, data_dir)
    correlations = ts.spearman_correlations(data.season_days()).orderBy(
        F.desc(F.abs("spearman_rho")), "feature").limit(10)
    rates = closure.ranked_extremes(spark, data_dir)
    doc = spark.range(1).select(F.struct(
        _rows(dataset_summary(spark, data_dir)).alias("totals"),
        _rows(metrics_table(spark, data_dir)).alias("metrics"),
        _rows(best_models(spark, data_dir)).alias("best_models"),
        _rows(correlations).alias("top_correlations"),
        _rows(demand.permutation_importance(spark, data_dir).limit(10)).alias("top_permutation_importance"),
        _rows(demand.impurity_importance(spark, data_dir).limit(10)).alias("top_impurity_importance"),
        _rows(demand.poisson_effects(spark, data_dir).limit(10)).alias("top_poisson_effects"),
        _rows(rates.filter(F.col("end") == "slowest")).alias("slowest_services"),
        _rows(rates.filter(F.col("end") == "fastest")).alias("fastest_services"),
        _rows(closure.slow_rate_by_source(spark, data_dir)).alias("slow_rates_by_channel"),
        _rows(closure.split_summary(spark, data_dir)).alias("closure_splits"),
        _rows(demand.high_demand_summary(spark, data_dir)).alias("high_demand_days"),
        _rows(community.k_sweep(spark, data_dir)).alias("k_selection"),
        _rows(community.cluster_profiles(spark, data_dir)).alias("cluster_profiles"),
        _rows(community.community_summary(spark, data_dir)).alias("community_summary"),
    ).alias("d"))
    text = doc.select(F.to_json("d", {"ignoreNullFields": "false"}).alias("document"))
    written = overwrite_table(spark, text, data.path("results_document_table"))
    written.coalesce(1).write.mode("overwrite").text(data.path("results_document_json"))
    return written


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every extract, run the four analyses, write their tables and the results document.

    Returns one row per written output with its row count.
    """
    from demandlens.plans import jobs

    fit_everything(spark, data_dir)
    outputs = {
        "snow_counts": analysis_data(spark, data_dir).snow_counts,
        "closure_outcomes": analysis_data(spark, data_dir).closure_outcomes,
        "community_service_counts": analysis_data(spark, data_dir).community_service_counts,
        "community_agency_counts": analysis_data(spark, data_dir).community_agency_counts,
        "daily_features": jobs.daily_feature_table(spark, data_dir),
        "monthly_totals": jobs.monthly_totals(spark, data_dir),
        "spearman_correlations": jobs.spearman_correlations(spark, data_dir),
        "demand_metrics": demand.demand_forecast(spark, data_dir),
        "poisson_effects": demand.poisson_effects(spark, data_dir),
        "permutation_importance": demand.permutation_importance(spark, data_dir),
        "high_demand_metrics": demand.high_demand_classification(spark, data_dir),
        "impurity_importance": demand.impurity_importance(spark, data_dir),
        "closure_metrics": closure.closure_analysis(spark, data_dir),
        "closure_odds_ratios": closure.closure_odds_ratios(spark, data_dir),
        "community_assignments": community.community_analysis(spark, data_dir),
        "k_selection": community.k_sweep(spark, data_dir),
        "cluster_profiles": community.cluster_profiles(spark, data_dir),
        "metrics_table": metrics_table(spark, data_dir),
        "best_models": best_models(spark, data_dir),
        "results_document": results_document(spark, data_dir),
    }
    data = analysis_data(spark, data_dir)
    rows = []
    for name, df in outputs.items():
        path = data.path(f"analysis_{name}")
        written = overwrite_table(spark, df, path)
        rows.append((name, path, written.count()))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


# Reference SQL (DuckDB) over the landed tables, used by the tests.
DATASET_SUMMARY_SQL = f"""
SELECT (SELECT sum(request_count) FROM ({rq.SNOW_COUNTS_SQL}))::BIGINT AS snow_requests,
       (SELECT count(*) FROM ({ts.DAILY_FEATURE_TABLE_SQL}))::BIGINT AS daily_rows,
       (SELECT sum(n) FROM ({rq.CLOSURE_OUTCOMES_SQL}))::BIGINT AS closure_requests,
       (SELECT count(*) FROM ({rq.CLOSURE_OUTCOMES_SQL}))::BIGINT AS closure_rows,
       (SELECT count(*) FROM ({rq.COMMUNITY_SERVICE_COUNTS_SQL}))::BIGINT AS community_service_rows
"""
