"""Draw documents in proportion to how much they look like a target text collection.

Words, or runs of words, are hashed into buckets.  A bucket that is more frequent in the
target than in the documents has a positive gain, and a document weighs the sum of its
features' gains.  Adding Gumbel noise to the weights turns "the highest scores" into a
weighted draw without replacement.

Bucket counts of all texts are summed per task first, so only one small table is
shuffled; scoring looks gains up in an array.  The scores are written once.  The cut-off
is found by bisection: each step is one exact count over the written scores, and ties at
the cut-off are settled the same way over the ids.  Nothing is sorted but the documents
drawn, and those are sorted by range.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.storage import store
from demandlens.llm.textarrays import ALPHANUMERIC, LOWER, join_words, text_blocks, word_spans
from demandlens.session import ship_library

BUCKETS = 10_000
_FEW = 64
MEASURE = T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & np.uint32(1), (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, one byte of all spans at a time."""
    order = np.argsort(starts - ends, kind="stable")  # long spans first, so that the unfinished ones lie in front
    starts, lengths = starts[order], (ends - starts)[order]
    crc = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    done = 0
    while (active := int(np.searchsorted(-lengths, -done, side="left"))) > _FEW:
        crc[:active] = _CRC[(crc[:active] ^ data[starts[:active] + done]) & 255] ^ (crc[:active] >> np.uint32(8))
        done += 1
    crc ^= np.uint32(0xFFFFFFFF)
    for k in range(active):
        crc[k] = zlib.crc32(data[starts[k] + done:starts[k] + lengths[k]], int(crc[k]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def text_features(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: words of each text, the text of each feature and its bucket."""
    for _, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        if longest > 1:
            lengths = ends - starts
            data, starts, _ = join_words(data, starts, ends, first)
            ends = starts + lengths
        owners, found = [], []
        for n in range(1, longest + 1):
            whole = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:]) if len(text) >= n else np.zeros(0, np.int64)
            owners.append(text[whole])
            found.append(crc32_of_spans(data, starts[whole], ends[whole + n - 1]) % buckets)
        yield np.diff(first), np.concatenate(owners), np.concatenate(found).astype(np.int64)


def bucket_counts(texts: DataFrame, text_column: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one partial sum leaves each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, found in text_features(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the source, both with one more feature a bucket."""
    ratio = (target + 1.0) * (source.sum() + len(source)) / ((source + 1.0) * (target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def _measure(gains: np.ndarray, longest: int):
    def run(texts: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, np.int64)] * 3]
        for words, owner, found in text_features(texts, longest, len(gains)):
            weight = np.zeros(len(words), dtype=np.int64)
            np.add.at(weight, owner, gains[found])
            parts.append([words, np.bincount(owner, minlength=len(words)), weight])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts, strict=True)],
                                          MEASURE.names)

    return F.arrow_udf(run, MEASURE).asNondeterministic()


def gumbel(id_column: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, that depends on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def smallest_reaching(count: Callable[[int], int], low: int, high: int, wanted: int) -> int:
    """The smallest value up to which ``count`` finds ``wanted`` rows or more, by bisection of [low, high]."""
    while low < high:
        middle = (low + high) // 2
        if count(middle) >= wanted:
            high = middle
        else:
            low = middle + 1
    return low


def _cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The value that the ``wanted`` smallest rows reach up to, and how many rows lie below it."""
    up_to = lambda value: rows.filter(F.col(column) <= value).count()
    low, high = rows.agg(F.min(column), F.max(column)).first()
    value = smallest_reaching(up_to, low, high, wanted)
    return value, up_to(value - 1)


def _ranked(drawn: DataFrame) -> tuple[DataFrame, str]:
    """Add ``rank`` from 1 by falling score, then id: ranges are sorted apart and each starts after those before it."""
    order = [F.desc("score"), F.asc("id")]
    placed = drawn.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place"))
    placed, path = store(placed, "drawn")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").withColumn("rank", F.col("_start") + F.col("_place") + 1), path


def draw_like_target(documents: DataFrame, target: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     target_text_column: str = "text", percent: int = 10, least_words: int = 20, longest: int = 1,
                     buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, by resemblance to ``target``.

    Words are digits, letters without case, and anything beyond ASCII; features are runs
    of 1 to ``longest`` words.  Returns a row per document: ``id_column``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``, 1 for the highest score; ties go
    to the smaller id and documents not drawn have no rank.  Ids are integers.  A document
    without an id has no score and takes no part; a null or empty text has no features;
    repeated rows draw for themselves.  The same input gives the same draw.
    """
    ship_library(documents.sparkSession)
    gains = bucket_gains(*[bucket_counts(t, c, longest, buckets) for t, c in ((documents, text_column), (target, target_text_column))])
    identifier = F.col(id_column).cast("long")
    measured = documents.select(identifier.alias("id"), _measure(gains, longest)(text_column).alias("m")).select("id", "m.*")
    scored, _ = store(measured.withColumn("score", F.col("weight") + gumbel(F.col("id"), seed)), "scores")
    taking_part = (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    eligible = scored.filter(taking_part)
    wanted = percent * eligible.count() // 100
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    if wanted == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    lowest, above = _cutoff(eligible.select((-F.col("score")).alias("falling")), "falling", wanted)
    last_id, _ = _cutoff(eligible.filter(F.col("score") == -lowest), "id", wanted - above)
    drawn = taking_part & ((F.col("score") > -lowest) | ((F.col("score") == -lowest) & (F.col("id") <= last_id)))
    ranked, _ = _ranked(scored.filter(drawn))
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))  # repeated rows may tie with the last one drawn
    others = scored.filter(~F.coalesce(drawn, F.lit(False)))
    return ranked.select(*columns, rank.alias("rank")).unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank")))
