"""Corpus jobs over the tables of one folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import (
    compressed_minhash, decontamination, exact_dedup, importance, jaccard_join, mixing, pii, quality, substring_dedup,
    token_counts, token_output, toxicity)
from demandlens.llm.storage import store

THRESHOLD = 0.7
PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold; labels of one fold are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of fold 2 of 4 are not learnt from."""
    documents = table(spark, folder, "documents")
    numbers = quality.statistics(F.col("text"))
    measured, _ = store(documents.select("doc_id", F.struct(*[c.alias(n) for n, c in numbers.items()]).alias("s")), "statistics")
    measured = measured.select("doc_id", "s.*")
    labels = table(spark, folder, "labels").filter(_fold(4) != 2).select("doc_id", "quality")
    labels = labels.orderBy(F.xxhash64("doc_id")).limit(quality.TRAINING_ROWS)
    model = quality.fit_rules(measured.join(labels, "doc_id"), list(numbers), "quality")
    score = model.score([F.col(n) for n in numbers])
    return measured.select("doc_id", (_fold(4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 400 bytes that occur elsewhere."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of fold 1 of 3 are not learnt from."""
    documents = table(spark, folder, "documents")
    model = toxicity.train(documents, table(spark, folder, "labels").filter(_fold(3) != 1))
    return documents.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.toxicity(spark, model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    count = token_counts.token_count(spark, token_counts.unigram_vocabulary(tokenizer_file(PIECES)))
    return table(spark, folder, "documents").select("doc_id", count("text").alias("n_tokens"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = decontamination.find_benchmark(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"), output="found")
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return jaccard_join.similar_components(table(spark, folder, "documents"), words_per_shingle=4, percent=85)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the newest id stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"), keep="largest")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict matches, and all spans chosen for redaction."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents, pii.fit_look_alikes(documents), output="found").select("doc_id", "found")
    base = F.col("found.base")
    counts = [pii.count_kind(base, kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.label_spans(base), 256).alias("base_sha256"),
                        pii.label_spans(F.col("found.spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document by a mix of one and a half times the corpus."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as binary token shards in the workspace; returns the sequences those files hold."""
    vocabulary = token_output.RankedVocabulary.read(tokenizer_file(RANKS), END_OF_TEXT)
    return token_output.training_shards(table(spark, folder, "documents"), vocabulary)[0]


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return importance.draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_copies_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80% of their word pairs; the smallest id of each stays."""
    found = compressed_minhash.near_copies(table(spark, folder, "documents"), words_per_shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
