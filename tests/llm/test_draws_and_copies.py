"""Repeated runs, importance draws and compressed sketches against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandlens.llm import compressed_minhash as cm
from demandlens.llm import importance, periodic_runs
from demandlens.session import ship_library
from tests.llm.test_corpus_operators import benchmark_words, frame, shingles, texts


def slow_runs(w: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Every diagonal word by word, then the periods that a shorter one explains are taken out."""
    out = []
    for q in range(1, len(w) // repeats + 1):
        i = q
        while i < len(w):
            start = i
            while i < len(w) and w[i] == w[i - q]:
                i += 1
            run = w[start - q:i]
            if len(run) >= max(least, repeats * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                out.append((start - q, len(run), q))
            i += i == start
    return sorted(out, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,repeats", [(24, 3), (6, 3), (30, 4)])
def test_runs_match_every_diagonal(spark, least, repeats):
    rng = random.Random(5)
    data: list[str | None] = [None, "", " \n", "é " * 90, "x " * 40000]
    for k in range(300):
        letters, n = rng.choice(["ab", "abc", "abcdefghij"]), rng.randint(0, 150)
        w = [rng.choice(letters) for _ in range(n)]
        if k % 2 and n:  # a made-up text that gets stuck
            a, p = rng.randrange(n), rng.randint(1, max(1, n // 4))
            w = [w[i] if i < a else w[a + (i - a) % p] for i in range(n)] + ["ab"] * (k % 3)
        data.append(rng.choice([" ", "\n ", "\t"]).join(w))
    ship_library(spark)
    docs = frame(spark, data)
    got = docs.select("doc_id", periodic_runs.repetition(F.col("text"), least, repeats).alias("r")).collect()
    assert len(got) == len(data)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", data[row.doc_id] or "")
        want = slow_runs(words, least, repeats) if len(words) < 1000 else [(0, 40000, 1)]
        assert [tuple(r) for r in row.r.runs] == want
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row.r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("longest,percent", [(1, 30), (2, 100), (1, 1)])
def test_draw_matches_definition(spark, longest, percent):
    data = texts() + [f"same words {'again ' * 22}"] * 9
    target = [data[35], "One two", None, "", data[33]]
    features = lambda t: [zlib.crc32(" ".join(w[k:k + n]).encode()) % 500 for w in [benchmark_words(t)]
                          for n in range(1, longest + 1) for k in range(len(w) - n + 1)]
    s, t = (Counter(f for text in side for f in features(text)) for side in (data, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    want, part = {}, []
    for k, text in enumerate(data):
        own = features(text)
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        want[k] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(benchmark_words(text)) >= 20:
            part.append(k)
    part.sort(key=lambda k: (-want[k][2], k))
    for rank, k in enumerate(part[:percent * len(part) // 100], 1):
        want[k][3] = rank
    bench = spark.createDataFrame([(x,) for x in target], "text string")
    got = importance.draw_like_target(frame(spark, data), bench, percent=percent, longest=longest, buckets=500, seed=7).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == want and len(got) == len(data)


def test_draw_settles_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(importance, "gumbel", lambda column, seed: F.lit(0))
    rows = [(k // 2, "w " * 30) for k in range(20)] + [(None, "w " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance.draw_like_target(docs, docs, percent=35).collect()
    assert len(got) == 21 and sorted((r["rank"], r.doc_id) for r in got if r["rank"]) == [(k + 1, k // 2) for k in range(7)]
    assert importance.draw_like_target(docs.filter("false"), docs).count() == 0


@pytest.mark.parametrize("block,carried", [(2048, 2048), (3, 2048), (3, 6), (2048, 0)])
def test_near_copies_match_all_pairs(spark, block, carried, monkeypatch):
    monkeypatch.setattr(cm, "BLOCK_ROWS", block)
    monkeypatch.setattr(cm, "CARRIED", carried)
    data = texts() + ["a b c d", "a b c d e", "b c d e", "a b c d e f", "A  b"]
    sets = [shingles(t, 2) for t in data]
    least, changed = list(range(len(data))), True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    got = cm.near_copies(frame(spark, data), words_per_shingle=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), least[k]) for k in range(len(data))}
    assert len(got) == len(data)
    if carried == 0:
        assert cm.near_copies(frame(spark, ["x"]).filter("false")).count() == 0


def test_every_member_meets_all_other_components(spark, monkeypatch):
    monkeypatch.setattr(cm, "BLOCK_ROWS", 4)
    members = [(g, k, 0 if k < n else k) for g, (n, total) in enumerate([(30, 37), (1, 12), (20, 20)]) for k in range(total)]
    cells = cm._cells(spark.createDataFrame(members, "group long, id long, component long")).collect()
    met = {(a.group, min(a.id, b.id), max(a.id, b.id)) for a in cells for b in cells
           if a.asks and b.answers and (a.group, a.cell) == (b.group, b.cell) and a.component != b.component}
    assert met == {(g, a, b) for g, a, p in members for h, b, q in members if g == h and a < b and p != q}
    assert max(Counter((c.group, c.cell) for c in cells).values()) < 24
    assert not any(c.group == 2 for c in cells)


def test_a_cell_settles_its_pairs_with_few_links():
    rng = np.random.default_rng(8)
    base, members = np.unique(rng.integers(0, 1 << 63, 200, dtype=np.uint64)), []
    for k in range(120):  # edited copies: pairs lie on both sides of the threshold
        kept = rng.random(len(base)) > rng.choice([0.02, 0.1, 0.13])
        members.append(np.unique(np.append(base[kept], rng.integers(0, 1 << 63, 8, dtype=np.uint64))))
    n = len(members)
    rows = pa.table({
        "group": [1] * n, "cell": [0] * n, "id": np.arange(n), "component": np.arange(n), "size": [len(m) for m in members],
        "fine": [cm.fine_registers(m).tobytes() for m in members],
        "codes": [m.tobytes() if k % 10 else b"" for k, m in enumerate(members)], "asks": [True] * n, "answers": [True] * n})
    met = pa.Table.from_batches(cm._meet(80)(iter(rows.to_batches()))).to_pylist()
    linked = {(a, b) for a in range(n) for b in range(a + 1, n) for both in [len(np.intersect1d(members[a], members[b]))]
              if 100 * both >= 80 * (len(members[a]) + len(members[b]) - both)}
    sure = [(r["a"], r["b"]) for r in met if r["sure"]]
    assert set(sure) <= linked and len(sure) < n
    assert all(r["a"] % 10 == 0 or r["b"] % 10 == 0 for r in met if not r["sure"])
    found = linked & {(r["a"], r["b"]) for r in met}

    def parts(links):
        label = list(range(n))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(k for k in range(n) if label[k] == x) for x in label}

    assert parts(found) == parts(linked) and len(linked) > 2 * n


def test_registers_estimate_similarity():
    rng = np.random.default_rng(3)
    for size, shared in ((6, 5), (40, 32), (3000, 2000), (3000, 0)):
        ratios, fine = [], []
        for _ in range(60):
            pool = rng.integers(0, 1 << 63, 2 * size - shared, dtype=np.uint64) * np.uint64(2)
            a, b = np.unique(pool[:size]), np.unique(pool[size - shared:])
            equal = np.array([(cm.registers(a) == cm.registers(b)).sum()])
            ratios.append(cm.estimate(equal, np.array([size]), np.array([size]))[0])
            fine.append(cm.fine_estimate(cm.fine_registers(a)[None], cm.fine_registers(b))[0])
        assert np.mean(ratios) == pytest.approx(shared / (2 * size - shared), abs=0.03)
        assert fine == pytest.approx([shared / (2 * size - shared)] * 60, abs=cm.fine_slack(size))
