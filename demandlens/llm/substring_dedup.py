"""Remove long passages that occur more than once anywhere in the corpus.

Windows of ``width`` bytes are compared by their hashes; no suffixes are sorted.

1. A difference cover picks a few per cent of all positions.  Whatever the distance
   between two equal strings of ``width`` bytes, some pair of cover positions falls
   on the same place in both.  So the bytes that every such pair must share are
   hashed at cover positions first; equal hashes tell where a repeat can start at all.
2. The windows that start there are hashed and dealt into buckets by hash.  Equal
   hashes within a bucket are repeats.  ``passes`` bounds how many buckets exist at
   once, and with it disk and memory.

Hashes have 64 bits for the cover positions and 96 for the windows.  Texts travel in blocks; a block
sends each string once, however often it holds it, so a passage found in a third of
all documents costs its bucket one entry per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.storage import discard, free_shuffles, store
from demandlens.llm.textarrays import Fingerprints, grouped, text_blocks
from demandlens.session import ship_library

WIDTH = 400
PASSES = 5
BLOCK = 4 << 20
BUCKET_BYTES = 64 << 20
SAMPLED = np.dtype([("key", "<u8"), ("at", "<u4")])
SUFFIX = np.dtype([("key", "<u8"), ("at", "<u4"), ("check", "<u4")])
SENT = "bucket int, block long, kind int, data binary"
RANGES = "key long, ranges binary"
RESULT = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                       T.StructField("kept_sha256", T.StringType())])


def difference_cover(limit: int) -> tuple[int, np.ndarray]:
    """The largest period up to ``limit`` of Colbourn and Ling's covers, and its positions.

    Every difference modulo the period occurs between two positions.
    """
    r = -1
    while 24 * (r + 1) ** 2 + 36 * (r + 1) + 13 <= limit:
        r += 1
    if r < 0:
        return 1, np.zeros(1, dtype=np.int64)
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *steps])


def merge(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Union of half-open ranges as rows (start, end); touching ranges join."""
    if len(starts) == 0:
        return np.zeros((0, 2), dtype=np.int64)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return np.stack([starts[new], reach[np.append(new[1:], True)]], axis=1)


def _inside(ranges: np.ndarray, n: int) -> np.ndarray:
    edges = np.zeros(n + 1, dtype=np.int32)
    np.add.at(edges, np.clip(ranges[:, 0], 0, n), 1)
    np.add.at(edges, np.clip(ranges[:, 1], 0, n), -1)
    return np.cumsum(edges[:-1]) > 0


def _sort(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the entries and, for each but the first in it, whether it equals the one before."""
    key = np.ascontiguousarray(entries["key"])
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    if "check" in entries.dtype.names:
        check = entries["check"][order]
        agree = check[1:] == check[:-1]
        if (same & ~agree).any():  # two strings share a key, so their entries may be interleaved
            order = np.lexsort([entries["check"], entries["key"]])
            key, check = entries["key"][order], entries["check"][order]
            same, agree = key[1:] == key[:-1], check[1:] == check[:-1]
        same &= agree
    return order, same


def _send(choose: Callable[[np.ndarray, np.ndarray, pa.RecordBatch, int], np.ndarray], buckets: int):
    """Deal the chosen suffixes of each block into buckets.

    Kinds: 0 names the texts of a block, 1 holds positions already known to repeat, 2
    holds entries to sort.  The first two only pass through to their block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"], BLOCK):
                entries = choose(data, offsets, batch, row)
                keys = batch["key"].to_numpy()[row:row + len(offsets) - 1].astype(np.int64)
                order, same = _sort(entries)
                entries = entries[order]
                new = np.ones(len(entries), dtype=bool)
                new[1:] = ~same
                again = ~new
                again[:-1] |= ~new[1:]
                out = [(block % buckets, 0, np.concatenate([keys, offsets]).tobytes()),
                       (block % buckets, 1, entries["at"][again].tobytes())]
                once = entries[new]
                bucket = (once["key"] >> np.uint64(33)).astype(np.int64) * buckets >> 31  # in order of the hash
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                out += [(b, 2, once[cuts[b]:cuts[b + 1]].tobytes()) for b in range(buckets) if cuts[b] < cuts[b + 1]]
                yield pa.record_batch([
                    pa.array([o[0] for o in out], pa.int32()), pa.array([block] * len(out), pa.int64()),
                    pa.array([o[1] for o in out], pa.int32()), pa.array([o[2] for o in out], pa.binary())],
                    ["bucket", "block", "kind", "data"])
                block += 1

    return run


def _sort_buckets(kind_of_entry: np.dtype):
    """Sort one bucket at a time and send the positions of equal neighbours back to their blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["bucket"]):
            kind, blocks = rows["kind"].to_numpy(), rows["block"].to_numpy()
            passed = rows.filter(pa.array(kind != 2))
            yield from passed.select(["bucket", "block", "kind", "data"]).to_batches()
            parts = rows["data"].filter(pa.array(kind == 2)).to_pylist()
            if len(parts) < 2:
                continue
            entries = np.frombuffer(b"".join(parts), dtype=kind_of_entry)
            owner = np.repeat(np.arange(len(parts)), [len(p) // kind_of_entry.itemsize for p in parts])
            order, same = _sort(entries)
            again = np.zeros(len(order), dtype=bool)
            again[1:] = same
            again[:-1] |= same
            found = np.sort(order[again])
            at, cuts = entries["at"][found], np.searchsorted(owner[found], np.arange(len(parts) + 1))
            full = np.flatnonzero(np.diff(cuts))
            own = blocks[kind == 2]
            yield pa.record_batch([
                pa.array(np.zeros(len(full)), pa.int32()), pa.array(own[full], pa.int64()), pa.array(np.ones(len(full)), pa.int32()),
                pa.array([at[cuts[k]:cuts[k + 1]].tobytes() for k in full], pa.binary())], ["bucket", "block", "kind", "data"])

    return run


def _to_texts(before: int, after: int):
    """Gather each block's repeated positions as ranges ``[at - before, at + after)`` per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["block"]):
            kind, data = rows["kind"].to_numpy(), rows["data"].to_pylist()
            names = np.frombuffer(data[int(np.flatnonzero(kind == 0)[0])], dtype=np.int64)
            keys, offsets = names[:len(names) // 2], names[len(names) // 2:]
            at = np.frombuffer(b"".join(d for d, k in zip(data, kind, strict=True) if k == 1), dtype="<u4").astype(np.int64)
            text = np.searchsorted(offsets, at, side="right") - 1
            at = at - offsets[text]
            order = np.argsort(text, kind="stable")
            text, at = text[order], at[order]
            cuts = np.searchsorted(text, np.arange(len(keys) + 1))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.record_batch([
                pa.array(keys[some], pa.int64()),
                pa.array([merge(np.maximum(at[cuts[k]:cuts[k + 1]] - before, 0), at[cuts[k]:cuts[k + 1]] + after).tobytes()
                          for k in some], pa.binary())], ["key", "ranges"])

    return run


def _repeats(texts: DataFrame, choose, entry: np.dtype, buckets: int, before: int, after: int, name: str) -> tuple[DataFrame, str]:
    """Ranges around the chosen suffixes that occur at least twice, per text that has any."""
    sent = texts.mapInArrow(_send(choose, buckets), SENT)
    sorted_ = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sort_buckets(entry), SENT)
    back = sorted_.select("block", "kind", "data").repartition("block").sortWithinPartitions("block")
    return store(back.mapInArrow(_to_texts(before, after), RANGES), name)


def _cover_sample(width: int):
    """Suffixes at cover positions, compared on the bytes that any aligned pair shares."""
    period, cover = difference_cover(width * 7 // 8)
    shared = width - period + 1
    marked = np.zeros(period, dtype=bool)
    marked[cover % period] = True

    def choose(data, offsets, batch, row):
        length = np.diff(offsets)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], length)
        at = np.flatnonzero(marked[place % period] & (place + shared <= np.repeat(length, length)))
        entries = np.empty(len(at), dtype=SAMPLED)
        entries["key"], entries["at"] = Fingerprints(data).spans(at, at + shared), at
        return entries

    return choose, period


def _candidates(width: int, part: int, passes: int):
    """Suffixes of one share of the buckets that have a repeated cover position in reach."""
    def choose(data, offsets, batch, row):
        ranges = batch["ranges"].slice(row, len(offsets) - 1).to_pylist()
        where = [np.flatnonzero(_inside(np.frombuffer(r, dtype=np.int64).reshape(-1, 2), max(0, b - a - width + 1))) + a
                 for r, a, b in zip(ranges, offsets[:-1], offsets[1:], strict=True)]
        at, prints = np.concatenate(where), Fingerprints(data)
        key = prints.spans(at, at + width)
        own = key % np.uint64(passes) == part
        at = at[own]
        entries = np.empty(len(at), dtype=SUFFIX)
        entries["key"], entries["at"] = key[own], at
        middle = at + width // 2
        entries["check"] = (prints.spans(at, middle) * np.uint64(3) + prints.spans(middle, at + width)) >> np.uint64(32)
        return entries

    return choose


def keep_rest(width: int):
    """Arrow UDF: text and the ranges found in each pass to what is removed and what stays."""
    def build(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed, spans, digests = [], [], []
        for text, found in zip(texts, ranges, strict=True):
            data = (text.as_py() or "").encode()
            cut = np.concatenate([np.frombuffer(r, dtype=np.int64).reshape(-1, 2) for r in found.as_py()])
            cut = merge(cut[:, 0], cut[:, 1])
            edges = [0, *cut.ravel().tolist(), len(data)]
            removed.append(int((cut[:, 1] - cut[:, 0]).sum()))
            spans.append(len(cut))
            digests.append(hashlib.sha256(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))).hexdigest())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests)],
                                          ["n_removed", "n_spans", "kept_sha256"])

    return F.arrow_udf(build, RESULT).asNondeterministic()


def _row_key(id_column: str, text: Column) -> Column:
    return F.xxhash64(F.col(id_column).cast("long"), text)


def repeated_passages(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      width: int = WIDTH, passes: int = PASSES) -> tuple[DataFrame, DataFrame]:
    """Find every byte covered by a string of ``width`` bytes that also starts elsewhere.

    Returns two tables with ``key`` (a hash of id and text): the texts
    that may hold repeats, and the removed byte ranges (64-bit start and end pairs) of
    those that do, one row per pass.  Texts are UTF-8, a null is empty, and strings do
    not cross texts.  Ids are integers; rows that repeat both id and text count as one.
    """
    spark = documents.sparkSession
    ship_library(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(_row_key(id_column, text).alias("key"), text.alias("text"))
    long_enough = texts.filter(F.octet_length("text") >= width)
    size = long_enough.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 48
    choose, period = _cover_sample(width)
    near, near_path = _repeats(long_enough, choose, SAMPLED, buckets, period - 1, 1, "cover")
    free_shuffles(spark)
    near = near.groupBy("key").agg(F.max("ranges").alias("ranges"))  # copies of a row have equal ranges
    held, _ = store(long_enough.join(near, "key"), "held")
    discard(spark, near_path)
    free_shuffles(spark)
    found = None
    for part in range(passes):
        ranges, _ = _repeats(held, _candidates(width, part, passes), SUFFIX, buckets, 0, width, "repeats")
        free_shuffles(spark)
        found = ranges if found is None else found.unionByName(ranges)
    return held.select("key", "text").dropDuplicates(["key"]), found


def remove_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                   passes: int = PASSES) -> DataFrame:
    """What stays of each document once repeated passages are gone.

    Returns ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``,
    one row per input row; see :func:`repeated_passages` for the rules.
    """
    texts, found = repeated_passages(documents, id_column=id_column, text_column=text_column, width=width, passes=passes)
    cut = texts.join(found.groupBy("key").agg(F.collect_list("ranges").alias("ranges")), "key").select(
        "key", keep_rest(width)("text", "ranges").alias("r")).select("key", "r.*")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("_id"), _row_key(id_column, text).alias("key"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_whole"))
    return rows.join(cut, "key", "left").select(
        F.col("_id").alias(id_column), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "_whole").alias("kept_sha256"))
