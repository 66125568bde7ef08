"""Community profiles: yearly statistics, eligibility, request-mix shares and growth.

Inputs are the community extracts (one row per year, community code, name and
service or agency).  Every step is a grouped aggregate keyed by community, so it
partitions by ``comm_code``; the category vocabularies are top-N lists whose
size is a parameter, which is what lets them be inlined as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.ordering import top_by_total

FULL_WINDOW = (2021, 2025)
EARLY_WINDOW = (2021, 2024)
LATE_WINDOW = (2022, 2025)
MIN_TOTAL = 500
TOP_SERVICES = 15
TOP_AGENCIES = 8
DIMENSIONS = {
    "service_name": ("service_share__", "Other services", TOP_SERVICES),
    "agency_responsible": ("agency_share__", "Other agencies", TOP_AGENCIES),
}
INTENSITY_FEATURES = ("log_mean_annual_requests", "annual_cv", "recent_log_ratio")


def in_years(counts: DataFrame, window: tuple[int, int]) -> DataFrame:
    return counts.filter(F.col("year").between(window[0], window[1]))


def normalize_entity_names(counts: DataFrame) -> DataFrame:
    """A null community name falls back to the code; other names stay exactly as given."""
    return counts.withColumn("comm_name", F.coalesce(F.col("comm_name"), F.col("comm_code")))


def display_names(counts: DataFrame) -> DataFrame:
    """One name per code: the non-null name with most requests, ties to the smaller name."""
    named = counts.filter(F.col("comm_name").isNotNull()).groupBy("comm_code", "comm_name").agg(
        F.sum("n").alias("_n"))
    return named.groupBy("comm_code").agg(
        F.min_by("comm_name", F.struct(-F.col("_n"), F.col("comm_name"))).alias("comm_name"))


def yearly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("comm_code", "year").agg(F.sum("n").cast("bigint").alias("requests"))


def annual_entity_stats(counts: DataFrame, window: tuple[int, int] = FULL_WINDOW) -> DataFrame:
    """Per code: total, active years, mean and sample deviation of yearly totals (active years only)."""
    rows = in_years(counts, window)
    stats = yearly_totals(rows).groupBy("comm_code").agg(
        F.sum("requests").cast("bigint").alias("total_requests"),
        F.count(F.lit(1)).cast("int").alias("active_years"),
        F.avg("requests").alias("mean_annual_requests"),
        F.stddev_samp("requests").alias("sd_annual_requests"),
    )
    out = stats.join(display_names(rows), "comm_code", "left")
    return out.select(
        "comm_code",
        F.coalesce(F.col("comm_name"), F.col("comm_code")).alias("comm_name"),
        "total_requests", "active_years", "mean_annual_requests", "sd_annual_requests",
    )


def eligible_entities(stats: DataFrame, window: tuple[int, int] = FULL_WINDOW,
                      min_total: int = MIN_TOTAL) -> DataFrame:
    """Enough requests and enough active years: ``max(3, end - start)`` of them."""
    years_needed = max(3, window[1] - window[0])
    return stats.filter((F.col("total_requests") >= min_total)
                        & (F.col("active_years") >= years_needed))


def restrict_to_eligible(counts: DataFrame, eligible: DataFrame) -> DataFrame:
    """Count rows of eligible codes, unaltered and in their original column order."""
    return counts.join(eligible.select("comm_code"), "comm_code", "left_semi").select(*counts.columns)


def top_categories(service_counts: DataFrame, agency_counts: DataFrame,
                   top_services: int = TOP_SERVICES, top_agencies: int = TOP_AGENCIES) -> DataFrame:
    """Top services and agencies by requests over all rows given; nulls never enter."""
    services = top_by_total(service_counts, "service_name", "n", top_services)
    agencies = top_by_total(agency_counts, "agency_responsible", "n", top_agencies)
    return services.select(F.lit("service_name").alias("dimension"), "value", "total", "rank").unionByName(
        agencies.select(F.lit("agency_responsible").alias("dimension"), "value", "total", "rank"))


def vocabulary(categories: DataFrame) -> dict[str, list[str]]:
    """Collect the fitted top lists; their length is bounded by the top-N parameters."""
    vocab: dict[str, list[str]] = {d: [] for d in DIMENSIONS}
    for row in categories.orderBy("dimension", "rank").collect():
        vocab[row["dimension"]].append(row["value"])
    return vocab


def _collapsed_category(column: str, kept: Sequence[str], other: str) -> Column:
    return F.when(F.col(column).isin(list(kept)), F.col(column)).otherwise(F.lit(other))


def share_profile(counts_by_dimension: dict[str, DataFrame], vocab: dict[str, list[str]]) -> DataFrame:
    """Per community, dimension and category: share of the community's requests in that dimension.

    Every category of the vocabulary plus the Other bucket gets a row, zero
    when the community has none there.
    """
    parts = []
    for dimension, counts in counts_by_dimension.items():
        _, other, _ = DIMENSIONS[dimension]
        kept = vocab[dimension]
        categories = list(kept) + [other]
        sums = counts.groupBy("comm_code", _collapsed_category(dimension, kept, other).alias("category")).agg(
            F.sum("n").alias("_n"))
        totals = counts.groupBy("comm_code").agg(F.sum("n").alias("_total"))
        grid = totals.select("comm_code", "_total",
                             F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
        filled = grid.join(sums, ["comm_code", "category"], "left")
        parts.append(filled.select(
            "comm_code", F.lit(dimension).alias("dimension"), "category",
            F.try_divide(F.coalesce(F.col("_n"), F.lit(0)).cast("double"),
                         F.col("_total").cast("double")).alias("share"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def recent_log_ratio(counts: DataFrame, eligible: DataFrame,
                     window: tuple[int, int] = FULL_WINDOW) -> DataFrame:
    """``ln(1 + mean of the two latest years) - ln(1 + mean of the two earliest)``.

    The years are those present in the window's data for any community; a
    community's missing year counts as zero.
    """
    rows = in_years(counts, window)
    years = rows.agg(F.array_sort(F.collect_set("year"))).scalar()
    first = F.slice(years, 1, 2)
    last = F.slice(years, -2, 2)
    per = restrict_to_eligible(yearly_totals(rows), eligible).groupBy("comm_code").agg(
        F.sum(F.when(F.array_contains(first, F.col("year")), F.col("requests")).otherwise(0)).alias("_early"),
        F.sum(F.when(F.array_contains(last, F.col("year")), F.col("requests")).otherwise(0)).alias("_late"),
    )
    ratio = (F.log1p(F.col("_late") / F.size(last)) - F.log1p(F.col("_early") / F.size(first)))
    return per.select("comm_code", ratio.alias("recent_log_ratio"))


def intensity_features(eligible: DataFrame) -> DataFrame:
    """``ln(1 + mean)`` and the coefficient of variation ``(sd or 0) / max(mean, 1)``."""
    return eligible.select(
        "comm_code",
        F.log1p("mean_annual_requests").alias("log_mean_annual_requests"),
        (F.coalesce(F.col("sd_annual_requests"), F.lit(0.0))
         / F.greatest(F.col("mean_annual_requests"), F.lit(1.0))).alias("annual_cv"),
    )


def entity_features(service_counts: DataFrame, agency_counts: DataFrame, vocab: dict[str, list[str]],
                    window: tuple[int, int] = FULL_WINDOW, min_total: int = MIN_TOTAL) -> DataFrame:
    """Long-form feature table: (comm_code, comm_name, total_requests, feature, value).

    Shares of the collapsed service and agency categories plus the three
    intensity features, for communities present in all three parts.
    """
    stats = annual_entity_stats(service_counts, window)
    eligible = eligible_entities(stats, window, min_total)
    restricted = {
        "service_name": restrict_to_eligible(in_years(service_counts, window), eligible),
        "agency_responsible": restrict_to_eligible(in_years(agency_counts, window), eligible),
    }
    shares = share_profile(restricted, vocab).select(
        "comm_code",
        F.when(F.col("dimension") == "service_name", F.lit("service_share__"))
        .otherwise(F.lit("agency_share__")).alias("_prefix"),
        "category", "share",
    ).select("comm_code", F.concat("_prefix", "category").alias("feature"), F.col("share").alias("value"))
    intensity = intensity_features(eligible).join(
        recent_log_ratio(service_counts, eligible, window), "comm_code", "inner")
    scalar = intensity.unpivot("comm_code", list(INTENSITY_FEATURES), "feature", "value")
    present = shares.select("comm_code").distinct().join(intensity.select("comm_code"), "comm_code")
    features = shares.unionByName(scalar).join(present, "comm_code", "left_semi")
    names = eligible.select("comm_code", "comm_name", "total_requests")
    return features.join(names, "comm_code").select(
        "comm_code", "comm_name", "total_requests", "feature", "value")


def common_entities(service_counts: DataFrame,
                    windows: Sequence[tuple[int, int]] = (FULL_WINDOW, EARLY_WINDOW, LATE_WINDOW),
                    min_total: int = MIN_TOTAL) -> DataFrame:
    """Codes eligible in every window, each window with its own eligibility rule."""
    out = None
    for window in windows:
        codes = eligible_entities(annual_entity_stats(service_counts, window), window,
                                  min_total).select("comm_code")
        out = codes if out is None else out.intersect(codes)
    return out


def dominant_category(shares: DataFrame, dimension: str) -> DataFrame:
    """Per community, the category with the largest share in one dimension; ties by name."""
    return shares.filter(F.col("dimension") == dimension).groupBy("comm_code").agg(
        F.min_by("category", F.struct(-F.col("share"), F.col("category"))).alias("label"))
