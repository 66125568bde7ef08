"""Write token ids in training order as shards of fixed-stride records.

Documents are tokenised once and laid end to end.  The stream is cut into sequences
of equal length, and a keyed Feistel permutation gives each sequence its slot in
training order: no shuffle table, and any slot can be computed on its own.  Slots are
dealt into shards by range, so a trainer reads shards one after the other and resumes
at any slot by seeking.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.storage import discard, free_shuffles, new_path, store
from demandlens.llm.textarrays import grouped, mix
from demandlens.session import ship_library

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 1024
SHARD_SEQUENCES = 4096
RECORD_END = "\n"
ROUNDS = 4
PASSES = 3


@dataclass(frozen=True)
class RankedVocabulary:
    """A byte-pair vocabulary: the lines of a rank file, its split pattern and the id that ends a document."""

    lines: bytes
    end_id: int
    pattern: str = SPLIT

    @classmethod
    def read(cls, path: str, end_id: int, pattern: str = SPLIT) -> RankedVocabulary:
        with open(path, "rb") as file:
            return cls(file.read(), end_id, pattern)

    def encoder(self) -> Callable[[str], list[int]]:
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.lines.splitlines())}
        return tiktoken.Encoding("ranked", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")


def permute(values: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed bijection of [0, n): Feistel rounds on the next power of four, walked until inside."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(2654435761))
    out = values.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _encode(vocabulary: RankedVocabulary):
    """Rows (part, start, tokens, data): each text's tokens and end mark, and where they start in this task's stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = vocabulary.encoder(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                starts, counts, data = [], [], []
                for text in batch["text"].slice(first, 512):
                    tokens = np.array([*encode(text.as_py() or ""), vocabulary.end_id], dtype=vocabulary.dtype)
                    starts.append(start)
                    counts.append(len(tokens))
                    data.append(tokens.tobytes())
                    start += len(tokens)
                yield pa.record_batch([pa.array([part] * len(starts), pa.int32()), pa.array(starts, pa.int64()),
                                       pa.array(counts, pa.int64()), pa.array(data, pa.binary())],
                                      ["part", "start", "tokens", "data"])

    return run


def _cut(length: int, sequences: int, per_shard: int, key: int, width: int, first: int, end: int):
    """Cut texts at sequence borders; keep the pieces whose sequence has its slot in the shards ``[first, end)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch["start"].to_numpy()
            ends = starts + pc.binary_length(batch["data"]).to_numpy() // width
            reach = (ends - 1) // length - starts // length + 1
            row = np.repeat(np.arange(len(starts)), reach)
            sequence = starts[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(reach) - reach, reach)
            slots = permute(sequence, sequences, key)
            here = (slots // per_shard >= first) & (slots // per_shard < end)
            row, sequence, slots = row[here], sequence[here], slots[here]
            low = np.maximum(starts[row], sequence * length)
            high = np.minimum(ends[row], (sequence + 1) * length)
            pieces, current, data = [], -1, b""
            for k, a, b in zip(row.tolist(), ((low - starts[row]) * width).tolist(), ((high - starts[row]) * width).tolist(), strict=True):
                if k != current:
                    current, data = k, batch["data"][k].as_py()
                pieces.append(data[a:b])
            yield pa.record_batch([pa.array(slots // per_shard, pa.int32()), pa.array(slots, pa.int64()),
                                   pa.array(low % length, pa.int32()), pa.array(pieces, pa.binary())],
                                  ["shard", "slot", "place", "data"])

    return run


def _assemble(length: int, width: int, end: bytes):
    """Join the pieces of each slot; the last sequence is filled up with end marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for pieces in grouped(batches, ["slot"]):
            data = b"".join(pieces["data"].to_pylist())
            rows.append((pieces["shard"][0].as_py(), pieces["slot"][0].as_py(), len(data) // width,
                         data + end * (length - len(data) // width)))
            if len(rows) == 1024:
                yield _records(rows)
                rows = []
        if rows:
            yield _records(rows)

    return run


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                           ["shard", "slot", "n_tokens", "tokens"])


@dataclass(frozen=True)
class _Stream:
    """The tokens of all documents end to end, and how the stream is cut and dealt."""

    tokens: DataFrame  # start, data
    path: str
    total: int
    vocabulary: RankedVocabulary
    length: int
    per_shard: int
    key: int

    @property
    def sequences(self) -> int:
        return max(1, -(-self.total // self.length))

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.per_shard)

    def arrange(self, first: int = 0, end: int | None = None) -> DataFrame:
        """The sequences of the shards in ``[first, end)``, one partition a shard, sorted by slot."""
        end = self.shards if end is None else end
        width = self.vocabulary.dtype.itemsize
        pieces = self.tokens.mapInArrow(
            _cut(self.length, self.sequences, self.per_shard, self.key, width, first, end), "shard int, slot long, place int, data binary")
        dealt = pieces.repartitionById(end - first, F.col("shard") - first).sortWithinPartitions("slot", "place")
        filler = np.array([self.vocabulary.end_id], dtype=self.vocabulary.dtype).tobytes()
        return dealt.mapInArrow(_assemble(self.length, width, filler), "shard int, slot long, n_tokens int, tokens binary")


def _tokenise(documents: DataFrame, vocabulary: RankedVocabulary, text_column: str, length: int, per_shard: int, key: int) -> _Stream:
    spark = documents.sparkSession
    ship_library(spark)
    encoded, path = store(documents.select(F.col(text_column).alias("text")).mapInArrow(
        _encode(vocabulary), "part int, start long, tokens long, data binary"), "tokens")
    parts = encoded.groupBy("part").agg(F.sum("tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    # one row per task that tokenised, so the broadcast stays small
    placed = encoded.join(F.broadcast(offsets), "part").select((F.col("start") + F.col("offset")).alias("start"), "data")
    return _Stream(placed, path, total, vocabulary, length, per_shard, key)


def training_sequences(documents: DataFrame, vocabulary: RankedVocabulary, *, text_column: str = "text",
                       length: int = LENGTH, per_shard: int = SHARD_SEQUENCES, key: int = 10) -> DataFrame:
    """All tokens of all documents as sequences in training order.

    Returns ``shard``, ``slot`` (0, 1, 2, ... over all shards), ``n_tokens`` and
    ``tokens`` (little-endian ids, always ``length`` of them).  Every document ends with
    the vocabulary's end id, a null or empty text is that id alone, and only the last
    sequence is filled up.  Each partition holds one shard, sorted by slot.  No documents
    give no sequences.
    """
    return _tokenise(documents, vocabulary, text_column, length, per_shard, key).arrange()


def write_shards(sequences: DataFrame, path: str) -> None:
    """Write one binary file per shard under ``path``, beside the shards already there: records of equal size in slot order.

    A record is the sequence's token ids and one closing byte, so record ``k`` of a shard
    starts at ``k * (size + 1)``.
    """
    rows = sequences.sortWithinPartitions("shard", "slot").select("shard", _raw(F.col("tokens")).alias("value"))
    rows.write.mode("append").partitionBy("shard").option("lineSep", RECORD_END).option("maxRecordsPerFile", 0).text(path)


def _raw(data: Column) -> Column:
    return data.cast("string")


def _shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(path)


def read_shards(spark: SparkSession, path: str, *, size: int, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """The records of the files that :func:`write_shards` wrote: ``shard``, ``slot`` and ``tokens`` of ``size`` bytes."""
    stride = size + 1
    shard = F.regexp_extract("path", "shard=([0-9]+)/[^/]*$", 1).cast("int")
    places = F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1)
    # Bound to a variable, the content is copied out of its row once, not once a record.
    records = F.flatten(F.transform(F.array("content"), lambda data: F.transform(places, lambda k: F.struct(
        k.alias("place"), F.substring(data, k * stride + 1, F.lit(size)).alias("tokens")))))
    return _shard_files(spark, path).select(shard.alias("shard"), F.inline(records)).select(
        "shard", (F.col("shard").cast("long") * per_shard + F.col("place")).alias("slot"), "tokens")


def training_shards(documents: DataFrame, vocabulary: RankedVocabulary, *, text_column: str = "text",
                    length: int = LENGTH, per_shard: int = SHARD_SEQUENCES, key: int = 10, passes: int = PASSES) -> tuple[DataFrame, str]:
    """Write all documents as binary shards to a new folder of the workspace.

    Texts are tokenised once; each of ``passes`` passes then shuffles and writes one
    range of shards, so that the shuffle never holds the whole corpus.  Returns the
    sequences as read back from those files, with the columns of
    :func:`training_sequences`, and the folder.  Raises if the files' size is not that of
    the sequences made.
    """
    spark = documents.sparkSession
    path = new_path(spark, "shards")
    stream = _tokenise(documents, vocabulary, text_column, length, per_shard, key)
    for k in range(passes):
        first, end = stream.shards * k // passes, stream.shards * (k + 1) // passes
        if first < end:
            write_shards(stream.arrange(first, end), path)
            free_shuffles(spark)
    discard(spark, stream.path)
    size, made = length * vocabulary.dtype.itemsize, -(-stream.total // length)
    written = _shard_files(spark, path).agg(F.sum("length")).first()[0] or 0
    if written != made * (size + 1):
        raise RuntimeError(f"{path} holds {written} bytes instead of {made} records of {size + 1}")
    records = read_shards(spark, path, size=size, per_shard=per_shard)
    last = int(permute(np.array([stream.sequences - 1]), stream.sequences, key)[0])  # only this sequence can be shorter
    n_tokens = F.when(F.col("slot") == last, stream.total - (stream.sequences - 1) * length).otherwise(length)
    return records.select("shard", "slot", n_tokens.cast("int").alias("n_tokens"), "tokens"), path
