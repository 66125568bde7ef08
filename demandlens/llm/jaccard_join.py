"""Link documents whose sets of word shingles have a high Jaccard similarity.

1. A sketch per document: set size, a digest of the set, the least shingle under
   each of several hash functions, and a bitmap of the shingles.  Equal sets become
   one representative.
2. Sets that share a least shingle meet in a group.  Two sets of similarity s miss
   each other in all groups with probability (1 - s) ** functions, 7e-14 at 0.85
   with the default 16, less than that of a hash collision.
3. Members are compared with the first of their group.  That settles large groups
   of near copies with one comparison each.
4. Groups that still hold unconnected members go through a signature tree join.
   Tree nodes hold the OR of their members' bitmaps and the range of their sizes;
   walking two nodes at once drops a pair as soon as no two members can overlap
   enough.  Pairs already connected are dropped too.
5. Every surviving pair is confirmed on the shingles of the whole texts, and links
   are joined into components.

Groups beyond ``GROUP_ROWS`` are split into blocks that meet pair by pair in tasks
of their own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.components import connected_components
from demandlens.llm.storage import discard, store
from demandlens.llm.textarrays import NOT_SPACE, grouped, mix, shingle_codes, text_blocks, word_codes
from demandlens.session import ship_library

FUNCTIONS = 16
BITS = 2048
GROUP_ROWS = 4096
FANOUT = 8
SKETCH = T.StructType([
    T.StructField("size", T.IntegerType()), T.StructField("digest", T.BinaryType()),
    T.StructField("least", T.ArrayType(T.LongType())), T.StructField("bitmap", T.BinaryType())])
_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of each text."""
    for _, data, offsets in text_blocks(column):
        words, first = word_codes(data, offsets, NOT_SPACE)
        for k in range(len(offsets) - 1):
            yield np.unique(shingle_codes(words[first[k]:first[k + 1]], words_per_shingle))


def sketch(words_per_shingle: int):
    """Arrow UDF: text to SKETCH.  A text without words has size 0 and an empty list."""
    def build(texts: pa.Array) -> pa.Array:
        sizes, digests, least, bitmaps = [], [], [], []
        for codes in shingle_sets(texts, words_per_shingle):
            sizes.append(len(codes))
            sums = np.array([codes.sum(), mix(codes ^ np.uint64(0x5851F42D4C957F2D)).sum()], dtype=np.uint64)
            digests.append(sums.tobytes())
            least.append((codes[:, None] * _FACTORS).min(axis=0).view(np.int64) if len(codes) else [])
            bits = np.zeros(BITS, dtype=bool)
            bits[(codes >> np.uint64(64 - BITS.bit_length() + 1)).astype(np.int64)] = True
            bitmaps.append(np.packbits(bits).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(least, pa.list_(pa.int64())),
             pa.array(bitmaps, pa.binary())], [f.name for f in SKETCH.fields])

    return F.arrow_udf(build, SKETCH).asNondeterministic()


def similar(words_per_shingle: int, percent: int):
    """Arrow UDF: do two texts reach ``percent`` per cent Jaccard similarity?  Exact, in integers."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(left, words_per_shingle), shingle_sets(right, words_per_shingle), strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, T.BooleanType()).asNondeterministic()


class SignatureTree:
    """Levels of OR-combined bitmaps with size ranges over one group, leaves first."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        spare = sizes - np.bitwise_count(bitmaps).sum(axis=1)  # shingles that share a bit with another
        self.levels = [(bitmaps, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, spare = self.levels[-1]
            cuts = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(spare, cuts)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of leaves (i < j) whose greatest possible overlap allows the similarity."""
        a = b = np.zeros(1, dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            if depth < len(self.levels) - 1:
                below = len(self.levels[depth][0])
                step = np.arange(FANOUT)
                a = (a[:, None, None] * FANOUT + step[None, :, None] + 0 * step[None, None, :]).ravel()
                b = (b[:, None, None] * FANOUT + 0 * step[None, :, None] + step[None, None, :]).ravel()
                inside = (a < below) & (b < below) & ((a < b) if depth == 0 else (a <= b))
                a, b = a[inside], b[inside]
            elif depth == 0:
                return a[:0], b[:0]
            keep = [self._possible(depth, a[k:k + 65536], b[k:k + 65536], percent) for k in range(0, len(a), 65536)]
            keep = np.concatenate(keep) if keep else np.zeros(0, dtype=bool)
            a, b = a[keep], b[keep]
        return a, b

    def _possible(self, depth: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        maps, low, high, spare = self.levels[depth]
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(axis=1) + np.minimum(spare[a], spare[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return (100 + percent) * overlap >= percent * (low[a] + low[b])


def _tree_join(percent: int):
    """Join the groups of rows sorted by group; a group may span batches."""
    def join_group(rows: pa.Table) -> pa.RecordBatch:
        order = np.lexsort([rows["id"].to_numpy(), rows["size"].to_numpy()])
        rows = rows.take(order)
        maps = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), dtype=np.uint64).reshape(len(rows), -1)
        sizes, ids = rows["size"].to_numpy().astype(np.int64), rows["id"].to_numpy()
        part, block = rows["component"].to_numpy(), rows["block"].to_numpy()
        a, b = SignatureTree(maps, sizes).pairs(percent)
        other = (part[a] != part[b]) & ((block[a] != block[b]) | rows["alone"].to_numpy()[a])
        a, b = a[other], b[other]
        return pa.record_batch([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(join_group, grouped(batches, ["group", "pair"]))

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, test) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("_left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("_right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", test("_left", "_right").alias("_same")).filter(
        "_same").select("a", "b")


def similar_components(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shingle similarity of ``percent`` or more.

    Words are runs between white space with A-Z in lower case.  A text with fewer
    words than a shingle is one shingle; a text without words, or null, is linked with
    nothing.  Returns ``id_column``, ``n_shingles`` and ``component_id`` (the smallest
    id reachable by links, itself included), one row per input row.  Ids are integers
    and name one text each; repeated rows are copies, and a row without an id stands
    for itself, with a null ``component_id`` unless a copy has an id.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = rows.select("id", sketch(words_per_shingle)("text").alias("s")).select("id", "s.*")
    sketches, _ = store(described, "sketches")
    sets, sets_path = store(
        sketches.filter((F.col("size") > 0) & F.col("id").isNotNull()).groupBy("digest", "size").agg(
            F.min("id").alias("id"), F.first("least").alias("least"), F.first("bitmap").alias("bitmap")), "sets")

    meeting = sets.select("id", "size", F.posexplode("least").alias("f", "value")).select(
        F.xxhash64("f", "value").alias("group"), "id", "size")
    first = meeting.groupBy("group").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    groups, groups_path = store(meeting.join(first, "group"), "groups")
    near = (100 * F.least("size", "other") >= percent * F.greatest("size", "other"))
    needed = groups.select("id").distinct()
    texts, texts_path = store(rows.join(needed, "id", "left_semi").dropDuplicates(["id"]), "texts")
    test = similar(words_per_shingle, percent)
    sizes = sets.select(F.col("id").alias("first"), F.col("size").alias("other"))
    to_first = groups.filter("id != first").select("id", "size", "first").distinct().join(sizes, "first").filter(near).select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    links, links_path = store(_confirmed(to_first, texts, test), "links")
    parts, parts_path = connected_components(links, "a", "b")

    labelled = groups.join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "group", "id", "members", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select("group")
    blocks = F.ceil(F.col("members") / GROUP_ROWS).cast("int")
    block = F.pmod(F.hash("id"), blocks)
    dealt = labelled.join(mixed, "group").select(
        "group", "id", "component", (blocks == 1).alias("alone"), block.alias("block"), blocks.alias("_blocks"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_with"))
    # with one block a group is compared with itself; with more, block i meets block j in the task of pair (i, j)
    dealt = dealt.select("group", "id", "component", (F.col("alone") | (F.col("block") == F.col("_with"))).alias("alone"), "block",
                         (F.least("block", "_with") * F.col("_blocks") + F.greatest("block", "_with")).cast("long").alias("pair"))
    signed = dealt.join(sets.select("id", "size", "bitmap"), "id").select(
        "group", "pair", "id", "size", "component", "block", "alone", "bitmap")
    candidates = signed.repartition("group", "pair").sortWithinPartitions("group", "pair").mapInArrow(
        _tree_join(percent), "a long, b long").distinct()
    more, more_path = store(_confirmed(candidates, texts, test), "links")
    parts, _ = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more), "a", "b")

    named = sets.select("digest", "size", "id").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", "size", F.coalesce("component", "id").alias("component_id"))
    named, _ = store(named, "components")
    discard(spark, sets_path, groups_path, texts_path, links_path, more_path, parts_path)
    return sketches.select("id", "digest", "size").join(named, ["digest", "size"], "left").select(
        F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
