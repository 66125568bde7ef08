"""Find stretches of words that repeat themselves, such as menus, log lines or a stuck generator.

A run with period q is a stretch whose words equal those q places before.  On the
diagonal of lag q, its words form an unbroken line of matches.  The words of a text are
read once per context width: each word looks up the nearest earlier occurrence of the
context that ends with it.  That occurrence names one lag and makes its match one word
longer; when a word no longer continues the lag, the diagonal ends and, if it is long
enough, its run is complete.

Looking at single words, frequent ones would give a square number of matches.  A context
at least as wide as the period is exact and sparse instead: inside a run of smallest
period q, the nearest earlier occurrence of q or more words lies exactly q back, never
at a multiple.  Widths double, each covers the periods up to its own width, and only
contexts that occur twice are read again at the next width, so ordinary text costs one
pass and no text costs more than a logarithmic number of passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.textarrays import NOT_SPACE, Fingerprints, join_words, mix, text_blocks, word_spans

WORDS = 24
REPEATS = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)
RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
RESULT = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def find_runs(codes: np.ndarray, first: np.ndarray, words: int = WORDS, repeats: int = REPEATS) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of every run in a block of texts, by text, start and period.

    ``codes`` are the words' fingerprints and ``first`` the index of each text's first
    word, with the number of words at its end.  A run has ``repeats`` periods (three at
    least) and ``words`` words or more, and no neighbouring word continues it.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(codes)) - first[text]
    longest = int(np.diff(first).max(initial=0))
    context = mix(codes + text.astype(np.uint64) * _STEP)
    width, least, found = 1, 1, []
    # The narrowest context still fits into the matches of every run that its periods can form.
    narrow = max(1, words // 3)
    at = None
    while True:
        if width >= narrow:
            ends = np.flatnonzero(place >= width - 1) if at is None else at[place[at] >= width - 1]
            order = np.argsort(context[ends], kind="stable")
            ordered = ends[order]
            same = context[ordered[1:]] == context[ordered[:-1]]
            here, lag = ordered[1:][same], (ordered[1:] - ordered[:-1])[same]
            kept = np.append(same, False) | np.append(False, same)
            at = np.sort(ordered[kept]) if len(ordered) else ordered
            fits = (lag >= least) & (lag <= width)
            here, lag = here[fits], lag[fits]
            line = np.argsort(here)
            here, lag = here[line], lag[line]
            if len(here):
                cuts = np.flatnonzero((np.diff(here) != 1) | (np.diff(lag) != 0) | (np.diff(text[here]) != 0)) + 1
                begin, end = np.append(0, cuts), np.append(cuts, len(here))
                period = lag[begin]
                length = end - begin + width - 1 + period
                start = here[begin] - width + 1 - period
                long = length >= np.maximum(words, repeats * period)
                found.append(np.stack([text[start[long]], place[start[long]], length[long], period[long]]))
            least = width + 1
            if not len(at) or least * repeats > longest:
                break
        # contexts of twice the width; those that would begin before their text are never read
        context = mix(np.append(context[:width], context[:-width]) * _STEP + context) if width < len(context) else context
        width *= 2
    runs = np.concatenate(found, axis=1) if found else np.zeros((4, 0), dtype=np.int64)
    return tuple(runs[:, np.lexsort([runs[3], runs[1], runs[0]])])


def _search(words: int, repeats: int):
    def run(column: pa.Array) -> pa.Array:
        counts, runs, offsets_out, texts = [np.zeros(1, np.int64)], [], [np.zeros(1, np.int64)], []
        for _, data, offsets in text_blocks(column):
            starts, ends, first = word_spans(data, offsets, NOT_SPACE)
            text, start, length, period = find_runs(Fingerprints(data).spans(starts, ends), first, words, repeats)
            edges = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(edges, first[text] + start + period, 1)
            np.add.at(edges, first[text] + start + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            out, _, places = join_words(data, starts[kept], ends[kept], np.append(0, np.cumsum(kept))[first])
            counts.append(np.bincount(text, minlength=len(offsets) - 1))
            runs.append(np.stack([start, length, period]))
            texts.append(out.tobytes())
            offsets_out.append(places[1:] + offsets_out[-1][-1])
        start, length, period = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), np.int64)
        structs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start, length, period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), structs)
        collapsed = pa.LargeStringArray.from_buffers(
            len(column), pa.py_buffer(np.concatenate(offsets_out).astype(np.int64)), pa.py_buffer(b"".join(texts)))
        return pa.StructArray.from_arrays([lists, collapsed.cast(pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(run, RESULT).asNondeterministic()


def repetition(text: Column, words: int = WORDS, repeats: int = REPEATS) -> Column:
    """Runs of repeated words in a text, and the text with each run cut to its first period.

    Words are what white space separates; they are numbered from 0 and joined by one
    space in ``collapsed``.  ``runs`` holds start, length and period by start, then period.
    A run has ``words`` words and ``repeats`` periods or more; shorter repeats stay.  A
    null or empty text has no runs and collapses to an empty text.  Needs the library on
    the workers, see :func:`demandlens.session.ship_library`.
    """
    return _search(words, repeats)(text)
