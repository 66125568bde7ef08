"""Global orderings without a single-task window.

Ranks and running totals over a whole table are the one place where Spark's
window functions fall back to one partition.  Here the rows are first combined
per distinct value (a map-side aggregate), the distinct values are dealt
into ranges, running totals are taken inside each range, and each range gets
the total of all earlier ranges as an offset (one row per range).  Equal values
always land in the same range, so ties are never split.  A row finds its range by
binary search, so the plan does not grow with the number of ranges.

Exact quantiles read the same running totals: a value holds the positions between
the total before it and the total after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.session import workspace_root

_UNBOUNDED = Window.unboundedPreceding


def leading_count(size: int, holds: Callable[[Column], Column]) -> Column:
    """How many of the places 1 to ``size`` satisfy ``holds``, which must be true up to a place and false after it."""
    if size == 0:
        return F.lit(0)
    steps = F.lit(np.array([1 << bit for bit in reversed(range(size.bit_length()))], dtype=np.int32))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= size) & holds(at + step), at + step).otherwise(at))


def count_up_to(bounds: Sequence[float], value: Column, *, inclusive: bool = True) -> Column:
    """How many of the ascending ``bounds`` lie at or below ``value`` (below it, if not ``inclusive``)."""
    table = F.lit(np.array(bounds, dtype=np.float64)) if len(bounds) else None
    at = lambda place: F.element_at(table, place)
    return leading_count(len(bounds), lambda k: at(k) <= value if inclusive else at(k) < value)


def _running_totals(df: DataFrame, key: str, value_cols: Sequence[str], descending: bool,
                    partition_cols: Sequence[str]) -> DataFrame:
    """Per distinct key: its sums, ``cum_`` running sums and ``total_`` sums of all keys."""
    spark = df.sparkSession
    workspace_root(spark)
    order = F.col(key).desc() if descending else F.col(key).asc()
    # Read three times below; written once, so that whatever made the values runs once.
    sums = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*partition_cols, key)
        .agg(*[F.sum(c).alias(c) for c in value_cols])
        .checkpoint()
    )
    number = F.col(key).cast("double")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels = F.lit(np.arange(1, ranges, dtype=np.float64) / ranges) if ranges > 1 else F.array(F.lit(0.5))
    cuts = sorted(set(sums.agg(F.percentile_approx(number, levels)).first()[0] or []))
    above = count_up_to(cuts, number, inclusive=False)
    ranged = sums.withColumn("_range", -above if descending else above)
    within = Window.partitionBy(*partition_cols, "_range").orderBy(order).rowsBetween(_UNBOUNDED, 0)
    local = ranged.select(
        *partition_cols, "_range", key, *value_cols,
        *[F.sum(c).over(within).alias(f"_local_{c}") for c in value_cols],
    )
    totals = ranged.groupBy(*partition_cols, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in value_cols])
    everything = Window.partitionBy(*partition_cols)
    before = everything.orderBy("_range").rowsBetween(_UNBOUNDED, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_of_{c}") for c in partition_cols], F.col("_range").alias("_of_range"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_offset_{c}") for c in value_cols],
        *[F.sum(f"_sum_{c}").over(everything).alias(f"total_{c}") for c in value_cols],
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partition_cols],
                  F.col("_range") == F.col("_of_range"))
    # without groups there is one offset row per range, a bound fixed by configuration
    joined = local.join(offsets if partition_cols else F.broadcast(offsets), same)
    return joined.select(
        *partition_cols, key, *value_cols,
        *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(f"cum_{c}") for c in value_cols],
        *[f"total_{c}" for c in value_cols],
    )


def cumulative_by_value(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    *,
    descending: bool = False,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Per distinct ``key`` (a number): the sums of ``value_cols`` at that key and running sums up to it.

    The running sum ``cum_<c>`` includes every row whose key comes at or before
    this key in the requested direction.  Rows with a null key are ignored.
    """
    table = _running_totals(df, key, value_cols, descending, partition_cols)
    return table.drop(*[f"total_{c}" for c in value_cols])


def exact_quantiles(df: DataFrame, column: str, levels: Sequence[float], partition_cols: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles of the non-null values, equal to ``percentile`` but for its memory.

    Returns ``partition_cols`` and ``quantiles``, one value per level in the order of
    ``levels``.  Groups without a value are absent.
    """
    order = sorted(range(len(levels)), key=lambda k: levels[k])
    table = F.lit(np.array([levels[k] for k in order], dtype=np.float64))
    values = df.select(*partition_cols, F.col(column).cast("double").alias("_value"), F.lit(1).cast("bigint").alias("_rows"))
    running = _running_totals(values, "_value", ["_rows"], False, partition_cols)
    position = lambda k: F.element_at(table, k) * (F.col("total__rows") - 1)
    end, start = F.col("cum__rows"), F.col("cum__rows") - F.col("_rows")
    # a level's position lies between two whole places; this value may hold the lower one, the upper one or both
    low = lambda edge: leading_count(len(levels), lambda k: position(k) < edge)
    high = lambda edge: leading_count(len(levels), lambda k: position(k) <= edge - 1)
    places = lambda first, last: F.when(last > first, F.sequence(first + 1, last)).otherwise(F.lit([]).cast("array<int>"))
    held = running.select(*partition_cols, "_value", "total__rows", F.explode(F.array_distinct(F.concat(
        places(low(start), low(end)), places(high(start), high(end))))).alias("_level"))
    ends = held.groupBy(*partition_cols, "_level").agg(
        F.min("_value").alias("_low"), F.max("_value").alias("_high"), F.first("total__rows").alias("total__rows"))
    exact = position(F.col("_level"))
    value = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        (F.ceil(exact) - exact) * F.col("_low") + (exact - F.floor(exact)) * F.col("_high"))
    place = F.element_at(F.lit(np.array(order, dtype=np.int32)), F.col("_level"))
    found = F.array_sort(F.collect_list(F.struct(place.alias("k"), value.alias("v"))))
    return ends.groupBy(*partition_cols).agg(F.transform(found, lambda q: q["v"]).alias("quantiles")).filter(
        F.size("quantiles") > 0)


def average_rank(
    df: DataFrame, column: str, out: str = "rank", partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Ascending rank from 1; rows with equal values share the mean of their positions."""
    counted = df.select(*partition_cols, column).withColumn("_rows", F.lit(1))
    cum = cumulative_by_value(counted, column, ["_rows"], partition_cols=partition_cols)
    ranks = cum.select(
        *partition_cols,
        column,
        (F.col("cum__rows") - (F.col("_rows") - 1) / 2.0).cast("double").alias(out),
    )
    return df.join(ranks, [*partition_cols, column], "left")


def top_by_total(df: DataFrame, column: str, weight: str, n: int) -> DataFrame:
    """The ``n`` non-null values of ``column`` with the largest summed ``weight``.

    Ties go to the smaller value (code point order).  Spark plans the limit as
    a distributed top-k, so only ``n`` rows per task reach the final merge.
    Returns (value, total, rank).
    """
    totals = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.sum(weight).cast("bigint").alias("total"))
    )
    top = totals.orderBy(F.desc("total"), F.asc("value")).limit(n)
    w = Window.orderBy(F.desc("total"), F.asc("value"))
    return top.withColumn("rank", F.row_number().over(w))
