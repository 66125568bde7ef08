"""Toxicity score from character n-grams weighted by naive Bayes log-count ratios.

After Wang and Manning (2012): a linear classifier whose features are n-gram
presences multiplied by the log ratio of their frequencies in the two classes.
N-grams are hashed, whole texts are read, and a text is scored by one look-up per
character and n-gram length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.textarrays import LOWER, Fingerprints, text_blocks
from demandlens.session import ship_library

# bytes; of six choices the one with the fewest errors in cross-validation
SIZES = (5, 7, 9)
SLOT_BITS = 22
TRAINING_ROWS = 12_000
BLOCK = 1 << 18


def grams(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct n-gram slots of each text; only those that ``wanted`` marks, if given."""
    for _, data, offsets in text_blocks(column, BLOCK):
        prints = Fingerprints(LOWER[data])
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        slots, texts = [], []
        for size in SIZES:
            if len(data) < size:
                continue
            slot = (prints.windows(0, len(data) - size + 1, size) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
            at = np.flatnonzero(wanted[slot]) if wanted is not None else np.arange(len(slot))
            text = owner[at]
            inside = at + size <= offsets[text + 1]
            slots.append(slot[at[inside]])
            texts.append(text[inside])
        if not slots:
            yield from [np.zeros(0, dtype=np.int64)] * (len(offsets) - 1)
            continue
        pairs = np.unique((np.concatenate(texts).astype(np.int64) << SLOT_BITS) | np.concatenate(slots))
        bounds = np.searchsorted(pairs, np.arange(len(offsets), dtype=np.int64) << SLOT_BITS)
        pairs &= (1 << SLOT_BITS) - 1
        yield from (pairs[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


@dataclass(frozen=True)
class NgramClassifier:
    """A weight per slot (most are zero) and an intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, dtype=np.float64)
        table[self.slots] = self.weights
        margin = np.array([table[g].sum() for g in grams(column, table != 0)]) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit(texts: pa.Array, labels: np.ndarray, *, least_texts: int = 5, least_ratio: float = 2.0,
        penalty: float = 0.3, passes: int = 300) -> NgramClassifier:
    """Fit on labelled texts.  Without examples of both classes the score is the smoothed share of label 1."""
    labels = np.asarray(labels, dtype=np.float64)
    ones, n = labels.sum(), len(labels)
    prior = float(np.log((ones + 1) / (n - ones + 1)))
    if ones in (0, n):
        return NgramClassifier(np.zeros(0, np.int64), np.zeros(0), prior)
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.float32)
    for own, label in zip(grams(texts), labels, strict=True):
        counts[int(label), own] += 1
    ratio = np.log((counts[1] + 1) / (ones + 2)) - np.log((counts[0] + 1) / (n - ones + 2))
    keep = (counts.sum(axis=0) >= least_texts) & (np.abs(ratio) >= least_ratio)
    slots = np.flatnonzero(keep)
    place = np.zeros(1 << SLOT_BITS, dtype=np.int32)
    place[slots] = np.arange(len(slots))
    own = [place[g] for g in grams(texts, keep)]
    sizes = np.array([len(o) for o in own])
    feature = np.concatenate(own)
    # the same presences a second time, ordered by feature, so that both sums run over neighbours
    row = np.repeat(np.arange(n, dtype=np.int32), sizes)[np.argsort(feature, kind="stable")]
    some = np.flatnonzero(sizes)
    by_text = (np.cumsum(sizes) - sizes)[some]
    held = np.bincount(feature, minlength=len(slots))
    by_feature = np.cumsum(held) - held
    ratio = ratio[slots].astype(np.float64)
    # Adagrad on the mean logistic loss with an L2 penalty
    weight, bias, seen, seen_bias = np.zeros(len(slots)), prior, np.full(len(slots), 1e-8), 1e-8
    for _ in range(passes if len(slots) else 0):
        margin = np.full(n, bias)
        margin[some] += np.add.reduceat((weight * ratio)[feature], by_text)
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels
        slope = ratio * np.add.reduceat(error[row], by_feature) / n + penalty * weight / n
        seen += slope * slope
        weight -= 0.05 * slope / np.sqrt(seen)
        seen_bias += error.mean() ** 2
        bias -= 0.05 * error.mean() / np.sqrt(seen_bias)
    return NgramClassifier(slots, weight * ratio, float(bias))


def train(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", rows: int = TRAINING_ROWS, seed: int = 3) -> NgramClassifier:
    """Fit on at most ``rows`` labelled texts, half of them of label 1 if there are as many.

    The choice depends on the ids and ``seed`` alone.  Null labels and ids are ignored.
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")).dropna()
    pick = lambda value: known.filter(F.col("_label") == value).orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(rows // 2)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))  # at most ``rows`` ids
    found = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(chosen, "_id")
    table = found.select("_id", "_text", "_label").toArrow().sort_by("_id")
    return fit(table["_text"].combine_chunks(), table["_label"].to_numpy())


def toxicity(spark, classifier: NgramClassifier):
    """Column function: whole text to its probability of being toxic.  Null and empty texts get the score of no n-gram."""
    ship_library(spark)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.score(texts), pa.float64())

    return F.arrow_udf(score, T.DoubleType()).asNondeterministic()
