"""From raw documents to training shards, one stage at a time.

Each stage is ``(spark, documents, folder) -> DataFrame``.  :func:`run` writes every
stage's result before the next one reads it, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import decontamination, jaccard_join, mixing, queries, token_output, toxicity
from demandlens.llm.storage import store


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.train(queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity(spark, model)(F.col("text")) < queries.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles: the one with the smallest id.

    Of rows that repeat an id, one stays; rows without an id all stay.
    """
    groups = jaccard_join.similar_components(docs)
    copies = groups.filter("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = decontamination.find_benchmark(docs, queries.table(spark, folder, "benchmark"), output="_found")
    return found.filter(~decontamination.is_contaminated(F.col("_found"))).select(docs.columns)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice.

    Rows are told apart by a key of their own, written with them, so repeated and missing
    ids neither multiply nor lose documents.
    """
    row, times = unused_name(docs, "_row"), unused_name(docs, "_times")
    keyed, _ = store(docs.withColumn(row, F.monotonically_increasing_id()), "mix-documents")
    taken = mixing.mix_sources(keyed, carry=[row]).filter("taken > 0").select(row, (F.col("taken") / F.col("size")).cast("int").alias(times))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(times)))
    return keyed.join(taken, row).select(*docs.columns, repeats.alias(times)).select(docs.columns)


def write_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Binary token shards in the workspace, and the sequences they hold in training order."""
    vocabulary = token_output.RankedVocabulary.read(queries.tokenizer_file(queries.RANKS), queries.END_OF_TEXT)
    return token_output.training_shards(docs, vocabulary)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_output", write_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; return the token sequences."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs, _ = store(stage(spark, docs, folder), name)
    return docs
