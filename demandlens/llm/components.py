"""Connected components of a large graph with DataFrame joins.

Alternates the large-star and small-star steps of Kiveris et al. (2014): each
round links every node to the smallest neighbour it knows.  Rounds are few (about
the logarithm of the longest chain), each is two grouped minimums and joins, and
its result is written before the next, so nothing gathers on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.storage import discard, store


def _star(edges: DataFrame, *, large: bool) -> DataFrame:
    """``edges`` hold (u, v).  Link the larger (or the smaller) neighbours of u to the least node around it."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = edges.join(least, "u")
    if large:
        return joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    others = joined.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> tuple[DataFrame, str]:
    """The smallest node that each linked node can reach, as (node, component), and the table's path.

    Nodes without a link to another node are absent; so are links with a null end.
    """
    spark = edges.sparkSession
    pair = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    current, path = store(pair, "links")
    mark = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        following, new_path = store(_star(_star(both, large=True), large=False), "links")
        discard(spark, path)
        current, path = following, new_path
        now = current.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")), F.sum(F.xxhash64("u", "v") % 1000003)).first()
        if now == mark:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")), path
        mark = now
