"""Corpus operators against brute force on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandlens.llm import decontamination, exact_dedup, jaccard_join, mixing, pii, queries, substring_dedup, token_counts, token_output, toxicity
from demandlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, size string, key string, component string"


def texts(seed: int = 1) -> list[str | None]:
    """Invented texts: random words, near copies, exact copies, shared passages, empty, null and odd bytes."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(40), prose(120).split()
    out: list[str | None] = [None, "", " \n\t ", "one", "One two", "one two", "a" * 90, "ÀÉ 😀 \x00 x"]
    out += [prose(rng.randint(1, 80)) for _ in range(25)]
    out += [f"{prose(10)} {passage} {prose(12)}" for _ in range(6)]
    for k in range(12):
        near = list(base)
        for _ in range(k):
            near[rng.randrange(len(near))] = word()
        out.append(" ".join(near))
    return out + out[30:36] + [" ".join(base)] * 3


def frame(spark, values, parts: int = 3):
    rows = [(k, t, ["a", None, "b", ""][k % 4], "x", "y", "z") for k, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts, "doc_id")


@pytest.fixture(scope="module")
def values():
    return texts()


def test_exact_duplicates_survive_a_colliding_hash(spark, values):
    want = defaultdict(list)
    for k, t in enumerate(values):
        want[t or ""].append(k)
    for digest in (exact_dedup.content_hash, lambda t: F.length(t) % 2):
        got = exact_dedup.duplicate_groups(frame(spark, values), digest=digest).collect()
        assert len(got) == len(values)
        for r in got:
            group = want[values[r.doc_id] or ""]
            assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
            assert r.text_sha256 == hashlib.sha256((values[r.doc_id] or "").encode()).hexdigest()


def shingles(text: str | None, size: int) -> set:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block", [4096, 3])
def test_similar_components_match_all_pairs(spark, values, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_ROWS", block)
    sets = [shingles(t, 4) for t in values]
    least = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(sets)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    got = jaccard_join.similar_components(frame(spark, values), words_per_shingle=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        k: (len(sets[k]), least[k]) for k in range(len(values))}
    assert len(got) == len(values)


def test_signature_tree_finds_every_similar_pair():
    rng = np.random.default_rng(5)
    sets = [set(rng.integers(0, 400, rng.integers(1, 60)).tolist()) for _ in range(90)]
    sets += [s - set(list(s)[:2]) for s in sets[:40] if len(s) > 20]
    bits = np.zeros((len(sets), 256), dtype=bool)
    for k, s in enumerate(sets):
        bits[k, [x % 256 for x in s]] = True
    tree = jaccard_join.SignatureTree(np.packbits(bits, axis=1).view(np.uint64), np.array([len(s) for s in sets]))
    found = set(zip(*(x.tolist() for x in tree.pairs(80)), strict=True))
    want = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert want and want <= found
    assert len(found) < len(sets) ** 2 / 8


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (300, 200)]
    got, _ = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    want = {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 130)} | {300: 200}
    assert {r.node: r.component for r in got.collect() if r.node != r.component} == want


def benchmark_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("pattern_bytes", [1 << 24, 200])
def test_benchmark_search_matches_brute_force(spark, values, pattern_bytes):
    items = [values[35], "One", "", None, " ".join((values[33] or "").split()[8:30]), values[35], "not there at all"]
    repeated = [(0, items[0]), (1, "One two")]  # the same row again, and another text of the same item
    bench = spark.createDataFrame([*enumerate(items), *repeated], "item_id long, text string")
    found = decontamination.find_benchmark(frame(spark, values), bench, output="found", pattern_bytes=pattern_bytes).collect()
    assert len(found) == len(values)
    some = 0
    for r in found:
        words, hits, names = benchmark_words(values[r.doc_id]), set(), set()
        for k, item in [*enumerate(items), *repeated]:
            own = benchmark_words(item)
            width = min(13, len(own))
            windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
            for i in range(len(words) - width + 1):
                if width and tuple(words[i:i + width]) in windows:
                    hits |= set(range(i, i + width))
                    names.add(str(k))
        some += bool(hits)
        assert (r.found.n_words, r.found.hits, sorted(r.found["items"])) == (len(words), sorted(hits), sorted(names))
    assert some > 5


def test_repeated_passages_match_brute_force(spark, values):
    width = 30
    data = [(t or "").encode() for t in values]
    counts = Counter(d[k:k + width] for d in data for k in range(len(d) - width + 1))
    got = substring_dedup.remove_repeats(frame(spark, values), width=width, passes=2).collect()
    assert len(got) == len(values)
    for r in got:
        d = data[r.doc_id]
        gone = np.zeros(len(d) + 1, dtype=bool)
        for k in range(len(d) - width + 1):
            if counts[d[k:k + width]] > 1:
                gone[k:k + width] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        runs = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(d), int(gone.sum()), runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_texts_under_one_id_are_judged_apart(spark):
    rows = [(1, "x" * 40), (1, "q" + "abcdefghijklmnopqrst" * 2), (None, "short"), (2, "abcdefghijklmnopqrst")]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), width=20, passes=2).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(5, 0), (20, 20), (40, 40), (41, 40)]


@pytest.mark.parametrize("limit", [1, 13, 75, 181, 350])
def test_difference_cover_holds_every_difference(limit):
    period, cover = substring_dedup.difference_cover(limit)
    assert period <= limit
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(k, "w " * (k % 17), ["big", "b", "c", None][0 if k % 3 else k % 4]) for k in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "b")], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, bins=16).collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5), bins=16).collect())
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    source = {k: s for k, _, s in rows} | {900: "b"}
    for r in got:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        targets[s] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    weights = dict(zip(["b", "big", "c", None], [3, 1, 2, 3], strict=True))
    total = sum(sizes.values())
    left, open_sources, want = 1.5 * total, set(sizes), {}
    while True:
        per = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if per * weights[s] > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_sources -= over
    want |= {s: per * weights[s] for s in open_sources}
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - targets[s]) <= 17


# Invented personal data: none of these addresses and numbers belongs to anyone.
PERSONAL = [
    "mail a.b+c@ex-ample.co.uk. or x@y_z@w.org", "a@b.c_d@e.f", "no@dot and @x.y", "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.256",
    "card 4539 1488 0343 6467, 4539148803436468, 49927398716", "+1 (555) 010-9999 and +44 20 7946 0958) +12", "é😀 é +49 30 123456789",
    "1 2 3 4 5 6 7 8 9 0 1 2 3 " * 40, "5-5-5", None, "", "0" * 3000, "+1" + "(" * 500, "v" * 5000 + "@q.r", "+555 4539-1488-0343-6467",
]


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict(text: str) -> list[tuple]:
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_personal_data_keeps_strict_matches(spark):
    rows = [(k, t) for k, t in enumerate(PERSONAL)]
    more = [(100 + k, f"call {'+' if k % 2 else ''}49 30 {1000000 + 7919 * k % 8999999} ref {10 ** 11 + 7 * k}") for k in range(300)]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string")
    model = pii.fit_look_alikes(docs)
    assert model is not None
    for chosen in (None, model):
        for r in pii.find_personal_data(docs, chosen).withColumn("clean", pii.redact(F.col("text"), F.col("personal_data.spans"))).collect():
            text = dict(rows + more)[r.doc_id] or ""
            want = strict(text)
            assert [tuple(s) for s in r.personal_data.base] == want, text[:80]
            assert set(want) <= {tuple(s) for s in r.personal_data.spans}
            assert not r.personal_data.spans or "[" in r.clean


def test_neighbouring_numbers_are_proposed_apart(spark):
    # Invented numbers and addresses.
    text = "é 7536784127813050 4845168114407329 and +1 (826) 555-4081 190.137.223.204, 10.0.0.256 or jo.doe [at] ex.org"
    docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
    got = {(pii.KINDS[s.kind], text[s.start:s.end]) for s in docs.select(pii.proposals(F.col("text")).alias("p")).first().p}
    assert got >= {("card", "7536784127813050"), ("card", "4845168114407329"), ("phone", "+1 (826) 555-4081"),
                   ("ip", "10.0.0.256"), ("email", "jo.doe [at] ex.org")}
    many = [(k, f"a +1 (8{k % 90 + 10}) 555-{1000 + k} b, 10.0.0.{k % 250} c 7536784127813050") for k in range(1, 400)]
    found = pii.find_personal_data(docs, pii.fit_look_alikes(docs.union(spark.createDataFrame(many, docs.schema)))).first()
    assert {text[s.start:s.end] for s in found.personal_data.spans} >= {"+1 (826) 555-4081", "7536784127813050"}


def test_look_alikes_are_learnt_where_numbers_are_rare(spark):
    # Invented numbers, in one document of twenty.
    rows = [(k, f"call +49 30 {1000000 + 7919 * k} ref {10 ** 11 + 7 * k}" if k % 20 == 0 else "no number") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert pii.fit_look_alikes(docs, sample_rows=2, rounds=2) is not None
    assert pii.fit_look_alikes(docs.filter("text = 'no number'"), sample_rows=2) is None


def test_look_alikes_are_learnt_from_all_documents(spark, monkeypatch):
    # Invented addresses, every other one out of range.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('host 10.0.', id div 250, '.', id % 250 + 300 * (id % 2)) AS text")
    seen = []

    class Counting(pii.GBTClassifier):
        def fit(self, rows):
            seen.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(pii, "GBTClassifier", Counting)
    pii.fit_look_alikes(docs, rounds=1)
    pii.fit_look_alikes(docs, rounds=1, sample_rows=30_000)
    assert seen[0] == seen[1] > 15_000


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ve", "lu", "ka"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for k in range(900):
        words = [word() for _ in range(rng.randint(5, 200))]
        if k % 4 == 0:  # invented insults
            words.insert(rng.randrange(len(words)), rng.choice(["grubnik", "zonkhead", "Grubniks"]))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.filter("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(spark, model)("text").alias("s")).collect()}
    assert len(scores) == 902 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.7) == bool(t) for k, _, t in rows[600:]]) > 0.97
    assert toxicity.fit(pa.array(["x"]), np.array([1])).score(pa.array(["x", None])).tolist() == [2 / 3, 2 / 3]


def test_token_counts_equal_the_tokenizer(spark, values):
    from tokenizers import Tokenizer, models, pre_tokenizers

    rng = random.Random(2)
    pieces = {"▁", *"abcdx"} | {"".join(rng.choice("▁abcde") if k == 0 else rng.choice("abcdeé") for k in range(rng.randint(2, 5))) for _ in range(150)}
    vocabulary = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", -50.0) for b in range(256)] + [(p, -float(rng.randint(1, 6))) for p in sorted(pieces)]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    count = token_counts.token_count(spark, vocabulary)
    for r in frame(spark, values).select("doc_id", count("text").alias("n")).collect():
        assert r.n == len(tokenizer.encode(values[r.doc_id] or "").ids), values[r.doc_id]


def byte_vocabulary() -> token_output.RankedVocabulary:
    import base64

    return token_output.RankedVocabulary(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)), 256)


def test_token_shards_round_trip(spark, values, tmp_path):
    got = token_output.training_sequences(frame(spark, values), byte_vocabulary(), length=16, per_shard=8)
    rows = sorted(got.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert all(len(r.tokens) == 32 and r.shard == r.slot // 8 for r in rows)
    stream = np.concatenate([np.frombuffer(rows[s].tokens, "<u2")[:rows[s].n_tokens] for s in token_output.permute(np.arange(len(rows)), len(rows), 10)])
    documents = Counter(bytes(p.astype(np.uint8)) for p in np.split(stream, np.flatnonzero(stream == 256) + 1)[:-1])
    assert documents == Counter((t or "").encode() + b"\0" for t in values)
    token_output.write_shards(got, f"{tmp_path}/shards")
    for shard in range(rows[-1].shard + 1):
        data = b"".join(f.read_bytes() for f in sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*")))
        own = [r.tokens for r in rows if r.shard == shard]
        assert [data[33 * k:33 * k + 32] for k in range(len(own))] == own and len(data) == 33 * len(own)


def test_training_shards_are_files(spark, tmp_path, monkeypatch):
    docs = frame(spark, texts())
    want = sorted(token_output.training_sequences(docs, byte_vocabulary(), length=16, per_shard=8).collect())
    got, path = token_output.training_shards(docs, byte_vocabulary(), length=16, per_shard=8)
    assert sorted(got.collect()) == want and want[-1].shard > 1
    assert sum(f.stat().st_size for f in Path(path.removeprefix("file:")).glob("shard=*/part-*")) == 33 * len(want)

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "ranks").write_bytes(byte_vocabulary().lines)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    monkeypatch.setattr(queries, "RANKS", "ranks")
    rows = queries.training_shards(spark, str(tmp_path))
    files = [Path(f.removeprefix("file:")) for f in rows.inputFiles()]
    assert sum(f.stat().st_size for f in files if f.name.startswith("part-")) == 2049 * rows.count()


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_permutation_is_a_bijection(n):
    assert sorted(token_output.permute(np.arange(n), n, 5).tolist()) == list(range(n))


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).filter("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.duplicate_groups(docs).count() == 0
    assert jaccard_join.similar_components(docs).count() == 0
    assert decontamination.find_benchmark(docs, items).count() == 0
    assert substring_dedup.remove_repeats(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert pii.fit_look_alikes(docs) is None and pii.find_personal_data(docs, None).count() == 0
    assert token_output.training_sequences(docs, byte_vocabulary()).count() == 0
    assert token_output.training_shards(docs, byte_vocabulary())[0].count() == 0
    assert toxicity.train(docs, docs.selectExpr("doc_id", "1 AS toxic")).intercept == 0
