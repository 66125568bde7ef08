"""Vectorised byte and word arithmetic on Arrow text columns.

A column is cut into blocks of a few megabytes.  In a block, every span of bytes
has a 64-bit polynomial fingerprint that two look-ups in a running sum give, so
windows and words are hashed without a Python loop.  Texts are never cut: a text
longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps)
        if n <= 4 * BLOCK_BYTES:
            _POWERS[base] = table
    return table[:n]


class Fingerprints:
    """Fingerprints of any spans of ``data``; equal bytes give equal values."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, n), out=self._sums[1:])
        self._back = _powers(_INVERSE, n + 1)

    def windows(self, start: int, end: int, width: int) -> np.ndarray:
        """One value for each window of ``width`` bytes starting in ``[start, end)``."""
        s = self._sums
        return mix((s[start + width:end + width] - s[start:end]) * self._back[start:end])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._back[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of whole texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words made of digits, lower-case letters and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[128:] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and for each text the index of its first word.

    The third array has one more entry than there are texts.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = letters[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | breaks))
    ends = np.flatnonzero(before & (~inside | breaks))
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the lower-cased words, and for each text the index of its first word."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, letters)
    return Fingerprints(data).spans(starts, ends), first


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given words with one space between those of a text: bytes, first byte of each word, and offsets of the texts.

    ``first`` holds for each text the index of its first word, and the number of words at its end.
    """
    gap = np.ones(len(starts), dtype=np.int64)  # the byte after a word becomes its space
    gap[first[1:][first[1:] > first[:-1]] - 1] = 0
    edges = np.zeros(len(data) + 2, dtype=np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + gap, -1)
    taken = np.cumsum(edges[:len(data)]) > 0
    place = np.append(0, np.cumsum(ends - starts + gap))
    out = data[taken]
    out[place[1:][gap == 1] - 1] = 32
    return out, place[:-1], place[first]


def shingle_codes(words: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` words; a shorter sequence is one run, no words are none."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k:k + len(out)]
    return mix(out + np.uint64(width))


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows that are sorted by ``keys`` (non-null integers), one at a time; a group may span batches."""
    waiting: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = np.stack([batch[k].to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and tuple(values[start]) != current:
                yield pa.Table.from_batches(waiting)
                waiting = []
            current = tuple(values[start])
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)
