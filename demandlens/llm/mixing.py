"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis, 2006); taking a source's documents in key order is a
weighted sample.  A source whose target exceeds its size first gives complete
epochs, and the rest comes from the head of that order up to the token budget.

The order is never sorted as a whole.  Keys fall into bins, running sums over the
bins find the one bin where the budget ends, and only its documents are ranked.
A source that holds a third of all rows therefore sorts a few thousandths of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.storage import store

BINS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of characters that are neither digits nor markup symbols."""
    marks = F.regexp_count(text, F.lit(r"[0-9#$%&*|<>{}=_\\]"))
    share = F.lit(1.0) - F.coalesce(marks / F.greatest(F.length(text), F.lit(1)), F.lit(0.0))
    return F.greatest(share, F.lit(0.1))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of sources with columns ``source`` and ``source_size`` (one row each).

    Sources in code point order, null last, get ``weights`` in turn.  ``share`` times
    all sizes is dealt by weight; no target exceeds ``most`` times its source's size,
    and what is over goes to the others by weight.  The sources that reach their
    limit are those with the least room per weight, so one pass in that order finds
    them.  The table has one row per source.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    sources = sources.withColumn("_weight", F.element_at(F.lit([float(w) for w in weights]), turn.cast("int")))
    room = F.lit(float(most)) * F.col("source_size")
    by_room = Window.orderBy(room / F.col("_weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    total = F.lit(float(share)) * F.sum("source_size").over(everything)
    earlier = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    dealt = sources.withColumn("_level", (total - earlier) / later).withColumn("_room", room)
    full = F.col("_room") <= F.col("_level") * F.col("_weight")
    open_level = F.max(F.when(~full, F.col("_level"))).over(everything)
    return dealt.select("source", "source_size", F.when(full, F.col("_room")).otherwise(
        F.coalesce(open_level * F.col("_weight"), F.col("_room"))).alias("target"))


def mix_sources(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: Sequence[float] = (3.0, 1.0, 2.0), share: float = 1.5,
                most: float = 2.0, seed: int = 20, bins: int = BINS, carry: Sequence[str] = ()) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``id_column``, ``size`` (words), ``source_size``, ``target`` (of the
    document's source) and ``taken`` (words, repeats counted), one row per input row.
    A null text has size 0; a null source is a source.  The draw depends on ``seed``
    and the id alone, so reruns agree.  The document at which the budget ends is
    taken if at least half of it fits.  Columns named in ``carry`` are returned as they
    are, for instance a key that tells rows with the same id apart.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    key = -F.ln(draw) / text_quality(F.col(text_column))
    rows, _ = store(documents.select(
        F.col(id_column).alias("_id"), F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"), key.alias("_key"), *carry), "mix-sizes")
    rows = rows.withColumn("_bin", F.floor(F.lit(bins) * F.col("_key") / (F.lit(1.0) + F.col("_key"))).cast("int"))
    # one row per source and bin; the bins are a parameter, so this table stays small
    filled = rows.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
    targets = source_targets(filled.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_epochs", epochs.cast("long")).withColumn(
        "_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    before = filled.withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0)))
    targets = targets.withColumnRenamed("source", "_source")
    plan = before.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_from"), F.col("_bin").alias("_at"), "_words", "_before", "source_size", "target", "_epochs", "_rest")
    plan = plan.select("*", F.when(F.col("_before") + F.col("_words") <= F.col("_rest"), 1)
                       .when(F.col("_before") >= F.col("_rest"), 0).alias("_whole"))
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_bin") == F.col("_at"))).select(
        "_id", "source", "size", "_key", "source_size", "target", "_epochs", "_rest", "_before", "_whole", *carry)
    split = placed.filter(F.col("_whole").isNull())
    ranked = Window.partitionBy("source").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.coalesce(F.sum("size").over(ranked), F.lit(0)) + F.col("size") / 2
    split = split.withColumn("_whole", F.when(reached <= F.col("_rest"), 1).otherwise(0))
    return placed.filter(F.col("_whole").isNotNull()).unionByName(split).select(
        F.col("_id").alias(id_column), "size", "source_size", "target",
        (F.col("size") * (F.col("_epochs") + F.col("_whole"))).alias("taken"), *carry)
