"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

The patterns are windows of consecutive benchmark words.  As in Wu and Manber
(1994), a shift table over blocks of two words says how far the search may jump,
a zero shift leads to a bucket of patterns with the same suffix, and a word by
word comparison confirms the occurrence.  The search runs over many stretches of
text at once, so each jump is one NumPy operation for all of them.

Benchmark items are dealt into blocks of bounded size, each sent to the tasks in
turn, so the patterns in memory stay bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.textarrays import ALPHANUMERIC, mix, text_blocks, word_codes
from demandlens.session import ship_library

WINDOW = 13
PATTERN_BYTES = 16 << 20
STRETCH = 256
RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class Patterns:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """``windows``: one row of word codes per window; ``items``: the item number of each."""
        self.width = windows.shape[1]
        order = np.lexsort(windows.T)
        windows, items = windows[order], items[order]
        new = np.ones(len(windows), dtype=bool)
        new[1:] = (windows[1:] != windows[:-1]).any(axis=1)
        suffix = _suffix(windows[new], min(4, self.width))
        by_suffix = np.argsort(suffix, kind="stable")
        self.words, self.suffixes = windows[new][by_suffix], suffix[by_suffix]
        bounds = np.append(np.flatnonzero(new), len(windows))
        self.items = [np.unique(items[bounds[k]:bounds[k + 1]]) for k in by_suffix]
        self.block = min(2, self.width)
        places = self.width - self.block + 1
        self.mask = np.uint64((1 << (int(2 * len(windows)).bit_length() + 3)) - 1)
        self.shift = np.full(int(self.mask) + 1, places, dtype=np.uint16)
        for end in range(self.block, self.width + 1):
            slots = _suffix(windows[:, :end], self.block) & self.mask
            np.minimum.at(self.shift, slots.astype(np.int64), self.width - end)

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the last word and pattern number of every occurrence inside a text."""
        cuts = [np.arange(a + self.width - 1, b, STRETCH) for a, b in zip(first[:-1], first[1:], strict=True)
                if b - a >= self.width]
        if not cuts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.concatenate(cuts)
        stop = np.minimum(at + STRETCH, first[np.searchsorted(first, at, side="right")])
        ends, patterns = [], []
        while len(at):
            block = _suffix_at(words, at, self.block) & self.mask
            jump = self.shift[block.astype(np.int64)].astype(np.int64)
            here = at[jump == 0]
            if len(here):
                suffix = _suffix_at(words, here, min(4, self.width))
                low = np.searchsorted(self.suffixes, suffix, side="left")
                high = np.searchsorted(self.suffixes, suffix, side="right")
                while len(here := here[low < high]):
                    low, high = low[low < high], high[low < high]
                    same = np.ones(len(here), dtype=bool)
                    for k in range(self.width):
                        same &= words[here - k] == self.words[low, self.width - 1 - k]
                    ends.append(here[same])
                    patterns.append(low[same])
                    low = low + 1
            at = at + np.maximum(jump, 1)
            at, stop = at[at < stop], stop[at < stop]
        if not ends:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(ends), np.concatenate(patterns)


def _suffix(windows: np.ndarray, n: int) -> np.ndarray:
    """Code of the last ``n`` words of each row."""
    return _suffix_at(windows.reshape(-1), np.arange(1, len(windows) + 1) * windows.shape[1] - 1, n)


def _suffix_at(words: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    code = np.zeros(len(ends), dtype=np.uint64)
    for k in range(n):
        code = mix(code + words[ends - k])
    return code


def build_patterns(texts: Iterable[str | None], width: int = WINDOW) -> list[Patterns]:
    """Windows of ``width`` words of each text; a shorter text is one window, an empty one none."""
    by_width: dict[int, tuple[list, list]] = {}
    column = pa.array(texts, type=pa.string())
    for row, data, offsets in text_blocks(column):
        words, first = word_codes(data, offsets, ALPHANUMERIC)
        for k in range(len(offsets) - 1):
            own = words[first[k]:first[k + 1]]
            if len(own):
                windows = np.lib.stride_tricks.sliding_window_view(own, min(width, len(own)))
                rows, numbers = by_width.setdefault(windows.shape[1], ([], []))
                rows.append(windows)
                numbers.append(np.full(len(windows), row + k))
    return [Patterns(np.concatenate(rows), np.concatenate(numbers)) for rows, numbers in by_width.values()]


def search_texts(column: pa.Array, patterns: list[Patterns], names: list[str]) -> pa.Array:
    """For each text: its words, the indices of words inside occurrences, the names of the items that occur, each once."""
    numbers: dict[str, int] = {}
    same_name = [numbers.setdefault(name, k) for k, name in enumerate(names)]
    n_words, hits, hit_counts, found, found_counts = [], [], [], [], []
    for _, data, offsets in text_blocks(column):
        words, first = word_codes(data, offsets, ALPHANUMERIC)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        pairs = []
        for own in patterns:
            ends, which = own.search(words, first)
            np.add.at(edges, ends - own.width + 1, 1)
            np.add.at(edges, ends + 1, -1)
            texts = np.searchsorted(first, ends, side="right") - 1
            for text, pattern in np.unique(np.stack([texts, which], axis=1), axis=0):
                pairs.extend((text, same_name[item]) for item in own.items[pattern])
        hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        bounds = np.searchsorted(hit, first)
        hits.append(hit - np.repeat(first[:-1], np.diff(bounds)))
        hit_counts.append(np.diff(bounds))
        pairs = np.array(sorted(set(pairs)), dtype=np.int64).reshape(-1, 2)
        found.extend(names[i] for i in pairs[:, 1])
        found_counts.append(np.bincount(pairs[:, 0], minlength=len(offsets) - 1))
        n_words.append(np.diff(first))
    lists = lambda counts, values, kind: pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), pa.int32()), pa.array(values, kind))
    if not n_words:
        return pa.array([], pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words), pa.int64()), lists(hit_counts, np.concatenate(hits), pa.int32()),
         lists(found_counts, found, pa.string())], ["n_words", "hits", "items"])


def _searcher(patterns: list[Patterns], names: list[str]) -> Callable[[Column], Column]:
    def search(texts: pa.Array) -> pa.Array:
        return search_texts(texts, patterns, names)

    search.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, RESULT).asNondeterministic()


def find_benchmark(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", output: str = "contamination",
                   width: int = WINDOW, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """Add a struct column ``output`` that says where benchmark passages occur.

    ``n_words``: words of the text; ``hits``: indices of the words inside any
    occurrence, ascending; ``items``: ids (as strings) of the items that occur, each
    once.  A null or empty text has no words; an item without words or id never
    occurs; repeated items count once.  Raises if ``documents`` has a column of that
    name.
    """
    if output in documents.columns:
        raise ValueError(f"documents already have a column {output}")
    spark = documents.sparkSession
    ship_library(spark)
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // pattern_bytes + 1
    columns = [F.col(c) for c in documents.columns]
    parts = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()  # about pattern_bytes
        search = _searcher(build_patterns([r.text for r in rows], width), [r.id for r in rows])
        parts.append(search(F.col(text_column)))
    if blocks == 1:
        return documents.select(*columns, parts[0].alias(output))
    names = [f"_{output}_{k}" for k in range(blocks)]
    searched = documents.select(*columns, *[p.alias(n) for p, n in zip(parts, names, strict=True)])
    merged = F.struct(
        F.col(names[0]).n_words.alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n).hits for n in names])))).alias("hits"),
        F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))).alias("items"))
    return searched.select(*columns, merged.alias(output))


def is_contaminated(result: Column, one_in: int = 20) -> Column:
    """At least one word in ``one_in`` lies inside a benchmark passage."""
    hits = F.size(result["hits"])
    return (hits > 0) & (hits * one_in >= result["n_words"])
