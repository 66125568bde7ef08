"""Link near copies with HyperMinHash sketches.

A set of word shingles is dealt into buckets by hash.  Each bucket keeps its least hash,
compressed to two bytes: the number of leading zeros and the ten bits behind them.  A
bucket without shingles borrows the register of another bucket, chosen by a fixed order,
so that small sets have full sketches too.  Two sets agree in a register with a
probability equal to their Jaccard similarity, plus a small chance of collision that the
estimate takes off again.

1. Equal sets become one representative.
2. ``ROWS`` registers at a time form bands.  Sets with an equal band meet in a group; two
   sets at 0.8 share no band with a probability of 5e-13.
3. Each member is compared with the smallest id that it meets, which settles large groups
   of near copies with one comparison each.  Those still apart are compared with the first
   of each of their groups, and linked ones are joined into components.
4. Members outside the largest component of their group are compared with all members of
   other components.  Families of edited copies hold many pairs just below the threshold,
   which these registers cannot tell from links, so such members get a finer sketch of
   one byte a bucket.  Groups are split into blocks: members of the largest component are
   read once per block of the others, however large it is.
5. Pairs whose corrected estimate comes near the threshold are confirmed on their full
   sets of shingles before they count.  Members of a block bring these sets along, so that
   pairs are settled where they meet and one link per pair of components leaves the task.
   Sets of more than ``CARRIED`` shingles stay behind; their pairs are confirmed by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.components import connected_components
from demandlens.llm.jaccard_join import shingle_sets, similar
from demandlens.llm.storage import discard, free_shuffles, store
from demandlens.llm.textarrays import grouped, mix
from demandlens.session import ship_library

BANDS = 54
ROWS = 4
BUCKETS = BANDS * ROWS
MANTISSA = 10
BLOCK_ROWS = 2048
#: Estimates scatter around the true similarity by less than 0.04 (one standard deviation), fine ones by 0.0125.
SLACK = 0.3
FINE_BUCKETS = 1024
FINE_SLACK = 0.08
PAIRS_AT_ONCE = 1 << 18
#: With two blocks to a task, the sets that come along take at most 64 MB.
CARRIED = 2048
FINE = T.StructType([T.StructField("fine", T.BinaryType()), T.StructField("codes", T.BinaryType())])
SKETCH = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("digest", T.BinaryType()),
                       T.StructField("registers", T.BinaryType())])
#: For every bucket, the order in which it looks at the others when it is empty.
_TURNS = mix(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)


def _least(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a non-empty set of sorted 64-bit codes fills, and the least hash in each."""
    bucket = ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    return bucket[first], np.minimum.reduceat(mix(codes ^ np.uint64(0x2545F4914F6CDD1D)), first)


def registers(codes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of sorted 64-bit codes, two bytes a bucket."""
    filled, least = _least(codes, BUCKETS)
    fraction, exponent = np.frexp(np.maximum(least, 1).astype(np.float64))
    behind = ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64)
    own = ((64 - exponent) << MANTISSA | behind).astype(np.uint16)
    if len(filled) == BUCKETS:
        return own
    out = own[_TURNS[:, filled].argmin(axis=1)]
    out[filled] = own
    return out


def fine_registers(codes: np.ndarray) -> np.ndarray:
    """The finer sketch: one byte a bucket, 0 where it is empty."""
    filled, least = _least(codes, FINE_BUCKETS)
    out = np.zeros(FINE_BUCKETS, dtype=np.uint8)
    out[filled] = 1 + (least % np.uint64(255)).astype(np.uint8)
    return out


def fine_estimate(many: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each of ``many`` fine sketches with ``one``: equal buckets among those that either fills."""
    filled = one != 0
    equal = (many[:, filled] == one[filled]).sum(axis=1)
    either = filled.sum() + (many[:, ~filled] != 0).sum(axis=1)
    return (equal / either - 1 / 255) / (1 - 1 / 255)


def estimate(equal: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers and the sizes of both sets.

    Two unrelated minima fall into the same cell with a probability of 0.17 cells of the
    mantissa for sets of equal size, and less for unequal ones.
    """
    a, b = a.astype(np.float64), b.astype(np.float64)
    collision = 0.17 * 4 * a * b / (a + b) ** 2 / (1 << MANTISSA)
    return (equal / BUCKETS - collision) / (1 - collision)


def sketch(words_per_shingle: int):
    """Arrow UDF: text to SKETCH.  A text without words has size 0 and no registers."""
    def build(texts: pa.Array) -> pa.Array:
        sizes, digests, sketches = [], [], []
        for codes in shingle_sets(texts, words_per_shingle):
            sizes.append(len(codes))
            sums = np.array([codes.sum(), mix(codes ^ np.uint64(0x5851F42D4C957F2D)).sum()], dtype=np.uint64)
            digests.append(sums.tobytes())
            sketches.append(registers(codes).tobytes() if len(codes) else b"")
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())], SKETCH.names)

    return F.arrow_udf(build, SKETCH).asNondeterministic()


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), BUCKETS)


def _promising(percent: int):
    """Arrow UDF: do two sketches leave room for ``percent`` per cent similarity?"""
    def compare(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        equal = (_matrix(a) == _matrix(b)).sum(axis=1)
        return pa.array(estimate(equal, size_a.to_numpy(), size_b.to_numpy()) >= percent / 100 - SLACK)

    return F.arrow_udf(compare, T.BooleanType()).asNondeterministic()


def fine_slack(size: int) -> float:
    """How far a fine estimate may fall short; in a small set, two shingles in one bucket weigh more."""
    return FINE_SLACK + 2 / size


def _fine(words_per_shingle: int, carried: int):
    """Arrow UDF: text to its fine sketch and its shingle codes; no codes if there are more than ``carried``."""
    def build(texts: pa.Array) -> pa.Array:
        fine, whole = [], []
        for codes in shingle_sets(texts, words_per_shingle):
            fine.append(fine_registers(codes).tobytes())
            whole.append(codes.tobytes() if len(codes) <= carried else b"")
        return pa.StructArray.from_arrays([pa.array(fine, pa.binary()), pa.array(whole, pa.binary())], FINE.names)

    return F.arrow_udf(build, FINE).asNondeterministic()


def shared_codes(one: np.ndarray, many: list[np.ndarray]) -> np.ndarray:
    """How many codes each of ``many`` sets has in common with ``one``.  All are sorted, distinct and not empty."""
    codes = np.concatenate(many)
    found = one[np.minimum(np.searchsorted(one, codes), len(one) - 1)] == codes
    return np.add.reduceat(found, np.cumsum([0] + [len(m) for m in many[:-1]]), dtype=np.int64)


def _meet(percent: int):
    """Compare each row of a cell that asks with each row that answers, if their components differ.

    Returns pairs (a, b) with ``sure``: true for a link confirmed on both full sets, false
    for a promising pair that is still to be confirmed.  A link makes one of two components,
    so a cell has fewer sure links than components.
    """
    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, part, sizes = rows["id"].to_numpy(), rows["component"].to_numpy().copy(), rows["size"].to_numpy().astype(np.int64)
        sketches = np.frombuffer(b"".join(rows["fine"].to_pylist()), dtype=np.uint8).reshape(len(rows), FINE_BUCKETS)
        codes = [np.frombuffer(c, dtype=np.uint64) for c in rows["codes"].to_pylist()]
        whole = np.array([len(c) > 0 for c in codes])
        answers = np.flatnonzero(rows["answers"].to_numpy())
        sizes_there, sketches_there = sizes[answers], sketches[answers]
        left, right, sure = [], [], []

        def batch() -> pa.RecordBatch:
            a, b = ids[np.array(left, dtype=np.int64)], ids[np.array(right, dtype=np.int64)]
            return pa.record_batch([np.minimum(a, b), np.maximum(a, b), pa.array(sure, pa.bool_())], ["a", "b", "sure"])

        for k in np.flatnonzero(rows["asks"].to_numpy()):
            near = 100 * np.minimum(sizes_there, sizes[k]) >= percent * np.maximum(sizes_there, sizes[k])
            near = np.flatnonzero(near & (part[answers] != part[k]))
            near = near[fine_estimate(sketches_there[near], sketches[k]) >= percent / 100 - fine_slack(sizes[k])]
            others = answers[near]
            known = whole[others] & whole[k]
            open_pairs, others = others[~known], others[known]
            if len(others):
                both = shared_codes(codes[k], [codes[o] for o in others])
                others = others[100 * both >= percent * (sizes[others] + sizes[k] - both)]
                others = others[np.unique(part[others], return_index=True)[1]]
                for other in others:
                    part[part == part[other]] = part[k]
            left += [k] * (len(open_pairs) + len(others))
            right += [*open_pairs, *others]
            sure += [False] * len(open_pairs) + [True] * len(others)
            if len(left) > PAIRS_AT_ONCE:
                yield batch()
                left, right, sure = [], [], []
        if left:
            yield batch()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["group", "cell"]):
            yield from pairs(rows)

    return run


def _cells(labelled: DataFrame) -> DataFrame:
    """Deal the members of mixed groups into cells of bounded size.

    Members outside the group's largest component ask, and every member answers.  Both
    sides are cut into blocks, and each pair of blocks is a cell.
    """
    parts = labelled.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("group").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("members"), F.max("n").alias("most")).filter(
        "members > most")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ROWS).cast("long")
    rows = labelled.join(main.withColumn("others", F.col("members") - F.col("most")), "group").select(
        "group", "id", "component", (F.col("component") != F.col("main")).alias("other"),
        blocks("members").alias("_answering"), blocks("others").alias("_asking"))
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(n))
    cell = lambda asking, answering: asking * F.col("_answering") + answering
    answers = rows.select("group", "id", "component", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_asking") - 1), lambda q: cell(q, place("_answering", 1)))).alias("cell"),
        F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    asks = rows.filter("other").select("group", "id", "component", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_answering") - 1), lambda a: cell(place("_asking", 2), a))).alias("cell"),
        F.lit(True).alias("asks"), F.lit(False).alias("answers"))
    return answers.unionByName(asks)


def _confirmed(pairs: DataFrame, texts: DataFrame, test) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("_left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("_right"))
    return pairs.join(left, "a").join(right, "b").filter(test("_left", "_right")).select("a", "b")


def _bands(column: Column) -> Column:
    """A hash of each band's place and registers."""
    width = 2 * ROWS
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring(column, k * width + 1, F.lit(width))))


def near_copies(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shingle similarity of ``percent`` (80 or more) per cent.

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
    sketches, _ = store(rows.select("id", sketch(words_per_shingle)("text").alias("s")).select("id", "s.*"), "sketches")
    sets, sets_path = store(sketches.filter((F.col("size") > 0) & F.col("id").isNotNull()).groupBy("digest", "size").agg(
        F.min("id").alias("id"), F.first("registers").alias("registers")), "sets")
    described = sets.select("id", "size", "registers")

    meeting = sets.select("id", F.explode(_bands(F.col("registers"))).alias("group"))
    first = meeting.groupBy("group").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    groups, groups_path = store(meeting.join(first, "group"), "groups")
    free_shuffles(spark)
    texts, texts_path = store(rows.join(groups.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")
    test, promising = similar(words_per_shingle, percent), _promising(percent)

    sides = [described.select(*[F.col(c).alias(f"{c}_{side}") for c in described.columns]) for side in ("a", "b")]

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (id, first) that are similar: by size, then by registers, then by whole texts."""
        both = pairs.select(F.col("id").alias("id_a"), F.col("first").alias("id_b")).join(sides[0], "id_a").join(sides[1], "id_b")
        near = both.filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).filter(
            promising("registers_a", "registers_b", "size_a", "size_b"))
        return _confirmed(near.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), texts, test)

    others = groups.filter("id != first")
    links, links_path = store(linked(others.groupBy("id").agg(F.min("first").alias("first"))), "links")
    early, early_path = connected_components(links, "a", "b")
    # most members are settled now; only those still apart from another group's first are compared with it
    part = lambda name: early.select(F.col("node").alias(name), F.col("component").alias(f"_{name}"))
    apart = others.select("id", "first").distinct().join(part("id"), "id", "left").join(part("first"), "first", "left").filter(
        F.coalesce("_id", "id") != F.coalesce("_first", "first"))
    later, later_path = store(linked(apart.select("id", "first")), "links")
    parts, parts_path = connected_components(
        early.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(later), "a", "b")

    labelled, labelled_path = store(groups.filter("members > 2").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "group", "id", F.coalesce("component", "id").alias("component")), "labelled")
    cells, cells_path = store(_cells(labelled), "cells")
    fine, fine_path = store(texts.join(cells.select("id").distinct(), "id", "left_semi").select(
        "id", _fine(words_per_shingle, CARRIED)("text").alias("f")).select("id", "f.*"), "fine")
    dealt = cells.join(fine, "id").join(sets.select("id", "size"), "id").select(
        "group", "cell", "id", "component", "size", "fine", "codes", "asks", "answers")
    met, met_path = store(dealt.repartition("group", "cell").sortWithinPartitions("group", "cell").mapInArrow(
        _meet(percent), "a long, b long, sure boolean"), "met")
    more, more_path = store(_confirmed(met.filter("NOT sure").select("a", "b").distinct(), texts, test), "links")
    everything = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more).unionByName(
        met.filter("sure").select("a", "b"))
    whole, _ = connected_components(everything, "a", "b")

    named, _ = store(sets.select("digest", "size", "id").join(whole.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", "size", F.coalesce("component", "id").alias("component_id")), "components")
    discard(spark, sets_path, groups_path, texts_path, links_path, early_path, later_path, parts_path, labelled_path, cells_path, fine_path,
            met_path, more_path)
    return sketches.select("id", "digest", "size").join(named, ["digest", "size"], "left").select(
        F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
