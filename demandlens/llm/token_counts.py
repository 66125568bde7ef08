"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character.
Dynamic programming carries the best score and its number of pieces.  Ties are
broken as unigram tokenizers do: a later start must score strictly higher.  Pieces
never cross a word start, so counts are kept per distinct word.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.session import ship_library

MARK = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in id order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class TokenCounter:
    """Counts for one vocabulary.  A character that no piece covers counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces on the best path through ``word``."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        covered = [False] * n
        for last, (length, score) in self.automaton.iter(word):
            ending[last + 1].append((last + 1 - length, score))
            covered[last] |= length == 1
        best, pieces = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            top = None
            options = ending[end]
            if not covered[end - 1]:
                options = [*options, (end - 1, self.unknown)]
            for start, score in sorted(options):
                total = best[start] + score
                if top is None or total > top:
                    top, best[end] = total, total
                    pieces[end] = pieces[start] + (len(word[start].encode()) if end - start == 1 and not covered[start] else 1)
        return pieces[n]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        total, known = 0, self.words
        first, *rest = text.replace(" ", MARK).split(MARK)
        if first:
            rest.insert(0, first)
        for word in rest:
            n = known.get(word)
            if n is None:
                n = self.count_word(MARK + word)
                if len(word) < 64:
                    known[word] = n
            total += n
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def token_count(spark, vocabulary: Sequence[tuple[str, float]]):
    """Column function: tokens of a whole text; 0 for a null or empty one."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(list(vocabulary))  # a vocabulary is a few megabytes at most
    key = hash(tuple(vocabulary))

    def count(texts: pa.Array) -> pa.Array:
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(shared.value)
        counter = _COUNTERS[key]
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return F.arrow_udf(count, T.LongType()).asNondeterministic()
