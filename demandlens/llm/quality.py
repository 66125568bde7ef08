"""Quality score from a sparse ensemble of rules over text statistics.

After Friedman and Popescu (2008): shallow trees propose conjunctions such as
"few distinct words and many capitals", a lasso-penalised logistic regression
keeps the useful ones, and the score is a plain Spark column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.trees import Rule, node_rules, rule_column, sigmoid

SEED = 11
TRAINING_ROWS = 40_000


def statistics(text: Column) -> dict[str, Column]:
    """Named numbers about a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(text, r"[ \n\t\r]+"), F.split(text, "\n")
    length = F.greatest(F.length(text), F.lit(1))
    per_char = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    distinct = lambda parts: F.size(F.array_distinct(parts)) / F.sqrt(F.size(parts).cast("double"))
    return {
        "characters": F.log1p(F.length(text).cast("double")),
        "word_length": length / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_words_by_root": distinct(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.log1p(length / F.size(lines)),
        "capitals": per_char(r"\p{Lu}"),
        "digits": per_char("[0-9]"),
        "marks": per_char(r"[^\p{L}\p{N}\s.,;:'-]"),
        "stops": per_char("[.,;:]"),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted score: an intercept and weighted rules over :func:`statistics`."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, features: Sequence[Column]) -> Column:
        """Probability of label 1, from 0 to 1."""
        return sigmoid(sum((rule_column(r, features) * w for w, r in self.rules), F.lit(self.intercept)))


def fit_rules(rows: DataFrame, features: Sequence[str], label: str, *, trees: int = 20, depth: int = 3,
              penalty: float = 0.0005, seed: int = SEED) -> RuleEnsemble:
    """Fit on ``rows`` with double columns ``features`` and a 0/1 ``label``.

    Rows with a null label are ignored.  With one class, or without rows, the score
    is constant: the smoothed share of label 1.
    """
    rows = rows.filter(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *features)
    rows = rows.withColumn("features", array_to_vector(F.array(*features))).cache()
    ones, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    if ones in (0, n):
        from math import log

        return RuleEnsemble(log((ones + 1) / (n - ones + 1)), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.5, featureSubsetStrategy="0.5",
                                    minInstancesPerNode=5, seed=seed).fit(rows)
    rules = sorted(set().union(*(node_rules(tree) for tree in forest.trees)))
    columns = [F.col(f) for f in features]
    matrix = rows.select("label", array_to_vector(F.array(*[rule_column(r, columns) for r in rules])).alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(matrix)
    matrix.unpersist()
    rows.unpersist()
    weights = zip(lasso.coefficients.toArray().tolist(), rules, strict=True)
    return RuleEnsemble(float(lasso.intercept), tuple((w, r) for w, r in weights if w != 0.0))
