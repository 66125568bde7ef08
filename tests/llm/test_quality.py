"""The rule ensemble on invented texts it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from demandlens.llm import quality


def test_rules_separate_junk_from_prose(spark):
    rng = random.Random(6)
    rows = []
    for k in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        good = k % 3 != 0
        text = " ".join(words) + "." if good else rng.choice(["!! ".join(words).upper(), " ".join(words[:2] * 20)])
        rows.append((k, text, int(good)))
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, good int")
    numbers = quality.statistics(F.col("text"))
    measured = docs.select("doc_id", "good", *[c.alias(n) for n, c in numbers.items()])
    model = quality.fit_rules(measured.filter("doc_id < 400"), list(numbers), "good", trees=5)
    assert model.rules
    scored = measured.select("doc_id", "good", model.score([F.col(n) for n in numbers]).alias("s")).collect()
    assert len(scored) == 602 and all(0 <= r.s <= 1 for r in scored)
    tested = [r for r in scored if 400 <= r.doc_id < 600]
    assert sum((r.s >= 0.7) == bool(r.good) for r in tested) > 0.95 * len(tested)
    constant = quality.fit_rules(measured.filter("good = 1"), list(numbers), "good")
    assert constant.rules == ()
