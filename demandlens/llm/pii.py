"""Personal data in text: strict patterns plus a boosted model for their look-alikes.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Broader generators for each kind propose spans that may overlap them and
each other.  Boosted trees, trained on which proposals the strict checks accept, look
at format and context alone, so they recognise a card with a mistyped digit or an
address with "at" spelt out.  Of overlapping proposals the best scored one stays.  The
thresholds are set on held-out proposals.  Trees are compiled to column expressions:
the whole path is Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.trees import sigmoid, tree_column

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the tests of what stands before keep the search linear in the text.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Each generator looks ahead for a span (group 1) and moves on by its first part only, so spans may overlap.
_GROUP = "[0-9]++(?![A-Za-z])"
_AT, _DOT, _LABEL = r" ?(?:@|[\[(] ?at ?[\])]) ?", r"(?:\.| dot | ?[\[(] ?(?:dot|\.) ?[\])] ?)", "[A-Za-z0-9-]++"
GENERATORS = {
    "email": rf"(?i)(?<![{_LOCAL}])(?=([{_LOCAL}]++(?:{_AT}{_LABEL}(?:{_DOT}{_LABEL})*+| at {_LABEL}(?:{_DOT}{_LABEL})++)))[{_LOCAL}]++",
    "ip": r"(?<![0-9])(?=([0-9]{1,4}+(?:(?: ?[.,] ?|[ _-]|\[\.\]|\(\.\))[0-9]{1,4}+){3}(?![0-9])))[0-9]++",
    "number": rf"(?<![0-9A-Za-z])(?=(?:[^0-9]{{0,3}}[0-9]){{9}})(?=([+(]{{0,2}}{_GROUP}(?:[ ()./-]{{1,3}}{_GROUP}){{0,18}}+))[+(]{{0,2}}[0-9]++",
}
CONTEXT = 24
# One number in ten passes the card check by chance.  Where a fifth of a format pass, one that does is more likely a card.
CHECKED_CARD_SCORE = 0.2


def occurrences(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches as an array of (start, end, value) in characters, end exclusive.

    With ``group`` 1 the value is that group, which must begin where the match begins and may reach beyond it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(found.alias("match"), value.alias("value"), F.split(text, pattern, -1).alias("gap"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        length = F.coalesce(F.length(part["value"]), F.lit(0))
        after = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), (start + length).alias("end"), part["value"].alias("value"))
        return F.struct(after.alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(
            F.array_append(done["spans"], span)).alias("spans"))

    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(F.size(found) > 0, walked).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """Validated matches of one kind as (start, kind number, end)."""
    found = F.filter(occurrences(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def _is(kind: str) -> Column:
    return F.lit(KINDS.index(kind))


def _windows(run: Column) -> Column:
    """Cards and phone numbers that may begin where a run of digit groups begins: 9 to 19 digits in whole groups."""
    groups = F.split(run["value"], "(?<=[0-9])(?=[^0-9])")
    values = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda k: F.array_join(F.slice(groups, 1, k), ""))
    return F.transform(F.filter(values, lambda v: F.length(_digits(v)).between(9, 19)), lambda v: F.struct(
        run["start"].alias("start"), (run["start"] + F.length(v)).alias("end"), v.alias("value"),
        F.when(v.startswith("+") | (F.length(_digits(v)) < 12), _is("phone")).otherwise(_is("card")).alias("kind")))


def proposals(text: Column) -> Column:
    """Spans that look like personal data, overlapping ones included, with their kind and the text before them.

    Values are spelt in one way, so that nothing but format and context tells them apart.
    """
    def spelt(kind: str, value) -> Column:
        return F.transform(occurrences(text, GENERATORS[kind], 1), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), value(s["value"]).alias("value"), _is(kind).alias("kind")))

    emails = spelt("email", lambda v: F.regexp_replace(F.regexp_replace(v, f"(?i){_AT}| at ", "@"), f"(?i){_DOT}", "."))
    ips = spelt("ip", lambda v: F.regexp_replace(v, "[^0-9]+", "."))
    numbers = F.flatten(F.transform(occurrences(text, GENERATORS["number"], 1), _windows))
    return F.transform(F.concat(emails, ips, numbers), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["kind"].alias("kind"),
        F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1,
                            F.least(s["start"], F.lit(CONTEXT)))).alias("before")))


def features(span: Column) -> list[Column]:
    """Format and context of a proposal as doubles; no checksum is among them."""
    value, before = span["value"], span["before"]
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return [
        count(value, "[0-9]"), count(value, "[ ]"), count(value, "-"), count(value, r"\."), count(value, r"[()/]"),
        value.startswith("+").cast("double"), F.length(F.regexp_extract(value, "^[^0-9]*([0-9]+)", 1)).cast("double"),
        F.length(F.regexp_extract(value, "([0-9]+)$", 1)).cast("double"),
        count(before, r"tel|phone|call|mobil|fax|whatsapp|anruf"), count(before, r"card|visa|credit|karte|carte|tarjeta|pay"),
        count(before, r"order|invoice|isbn|serial|version|ref|#|[0-9]"),
        span["kind"].cast("double"), F.length(F.regexp_extract(value, r"\.([A-Za-z]+)$", 1)).cast("double"),
        count(before, r"mail|contact|write|kontakt|correo"), count(before, r"\bip\b|host|server|address"),
    ]


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _best(spans: Column) -> Column:
    """Of overlapping spans the one with the highest score, then the longest, then the first."""
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        (-s["score"]).alias("score"), (s["start"] - s["end"]).alias("length"), s["start"].alias("start"),
        s["kind"].alias("kind"), s["end"].alias("end"))))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.aggregate(ranked, none, lambda done, s: F.when(_overlaps(s, done), done).otherwise(
        F.array_append(done, F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))))


class LookAlikes:
    """Boosted trees over proposals with the threshold of each kind that reached the wanted precision."""

    def __init__(self, trees: Sequence, weights: Sequence[float], thresholds: Sequence[float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, columns: Sequence[Column]) -> Column:
        return sigmoid(F.lit(2.0) * sum(tree_column(t, columns) * w for t, w in zip(self.trees, self.weights, strict=True)))

    def choose(self, spans: Column) -> Column:
        """The proposals that reach their kind's threshold or pass the card check, without overlaps, as (start, kind, end)."""
        known = F.transform(spans, lambda s: F.struct(
            s["start"], s["end"], s["kind"], (s["kind"] == _is("card")) & _valid("card", s["value"]), F.array(*features(s))))
        known = known.cast("array<struct<start:int,end:int,kind:int,checked:boolean,features:array<double>>>")
        size = len(features(F.struct(F.lit("").alias("value"), F.lit("").alias("before"), F.lit(0).alias("kind"))))
        scored = F.transform(known, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["checked"].alias("checked"),
            self.score([s["features"][k] for k in range(size)]).alias("score")))
        least = lambda s: F.element_at(F.lit(list(self.thresholds)), s["kind"] + 1)
        return _best(F.filter(scored, lambda s: (s["score"] >= least(s)) | (s["checked"] & (s["score"] >= CHECKED_CARD_SCORE))))


def fit_look_alikes(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", sample_rows: int | None = None,
                    precision: float = 0.95, rounds: int = 10, seed: int = 8) -> LookAlikes | None:
    """Train on the proposals in all documents, or in about ``sample_rows`` chosen by id and text.

    Where a sample lacks an example of either class, eight times as many are read, up to
    all of them.  None if the whole table lacks one.

    A proposal is positive if it is a validated match of its kind; parts of such a match
    are left out.  A third of the proposals is held out; the threshold of a kind is the
    lowest score from which on ``precision`` of them are positive.
    """
    share = 1.0 if sample_rows is None else min(1.0, sample_rows / max(1, documents.count()))
    text = F.coalesce(F.col(text_column), F.lit(""))
    strict = F.concat(*[strict_spans(text, kind) for kind in KINDS])
    same = lambda s, o: (o["kind"] == s["kind"]) & (o["start"] == s["start"]) & (o["end"] == s["end"])
    within = lambda s, o: (o["kind"] == s["kind"]) & (o["start"] <= s["start"]) & (o["end"] >= s["end"])
    span = F.col("s")
    draw = F.pmod(F.xxhash64(F.lit(seed), id_column, text), F.lit(1 << 40))

    def examples(share: float) -> DataFrame:
        sample = (documents if share == 1 else documents.filter(draw < int(share * (1 << 40)))).select(proposals(text).alias("p"), strict.alias("strict"))
        proposed = sample.filter(F.size("p") > 0).select(F.explode("p").alias("s"), "strict").filter(
            F.exists("strict", lambda o: same(span, o)) | ~F.exists("strict", lambda o: within(span, o)))
        return proposed.select(
            F.exists("strict", lambda o: same(span, o)).cast("double").alias("label"), span["kind"].alias("kind"),
            array_to_vector(F.array(*features(span))).alias("features"),
            (F.pmod(F.xxhash64("s"), F.lit(3)) == 0).alias("held_out"))

    rows = examples(share).cache()
    while rows.select("held_out", "label").distinct().count() < 4:  # both classes, for training and held out
        rows.unpersist()
        if share == 1:
            return None
        share = min(1.0, 8 * share)
        rows = examples(share).cache()
    model = GBTClassifier(maxIter=rounds, maxDepth=3, minInstancesPerNode=5, seed=seed).fit(rows.filter(~F.col("held_out")))
    tested = model.transform(rows.filter("held_out"))
    scored = tested.select("kind", "label", F.floor(vector_to_array("probability")[1] * 100).alias("score"))
    counts = sorted(((r.score, r.kind, r.positive, r.n) for r in scored.groupBy("kind", "score").agg(
        F.sum("label").alias("positive"), F.count(F.lit(1)).alias("n")).collect()), reverse=True)  # 101 rows a kind at most
    rows.unpersist()
    thresholds, good, seen = [1.01] * len(KINDS), [0.0] * len(KINDS), [0] * len(KINDS)
    for score, kind, positive, n in counts:
        good[kind], seen[kind] = good[kind] + positive, seen[kind] + n
        if good[kind] >= precision * seen[kind]:
            thresholds[kind] = score / 100
    return LookAlikes(model.trees, model.treeWeights, thresholds)


def find_personal_data(documents: DataFrame, model: LookAlikes | None, *, text_column: str = "text",
                       output: str = "personal_data") -> DataFrame:
    """Add a struct column ``output`` with ``base`` and ``spans``, arrays of (start, kind, end) in order.

    ``base`` holds the validated matches and ``spans`` those and the model's.  ``kind``
    is an index into :data:`KINDS`; positions count characters.  A null text is empty.
    Base spans always stay; the model adds the best of the spans that overlap none of
    them.  Raises if ``documents`` has a
    column of that name.
    """
    if output in documents.columns:
        raise ValueError(f"documents already have a column {output}")
    columns = [F.col(c) for c in documents.columns]
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = F.array_sort(F.concat(*[strict_spans(text, kind) for kind in KINDS]))
    if model is None:
        return documents.select(*columns, base.alias(output)).select(*columns, F.struct(
            F.col(output).alias("base"), F.col(output).alias("spans")).alias(output))
    found = documents.select(*columns, F.struct(base.alias("base"), proposals(text).alias("proposed")).alias(output))
    strict, proposed = F.col(output)["base"], F.col(output)["proposed"]
    added = model.choose(F.filter(proposed, lambda s: ~_overlaps(s, strict)))
    return found.select(*columns, F.struct(
        strict.alias("base"), F.array_sort(F.concat(strict, added)).alias("spans")).alias(output))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def label_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; an overlapping span extends the last one."""
    names = F.lit([f"[{kind.upper()}]" for kind in KINDS])

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        added = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.element_at(names, span["kind"] + 1))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], F.when(fresh, added).otherwise("")).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
