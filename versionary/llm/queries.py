"""The operators with production settings, applied to whole tables of a folder.

Each function takes a session and a folder that holds ``documents.parquet`` and the like, and
returns its full result. Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionary.llm import (bpe, decontamination, hard_negatives, html_extraction, line_dedup, quality_classifier,
                            quality_rules, sentence_spans, sharding, simhash, token_alignment, token_counts)

#: Tokens that fit a training sequence.
SEQUENCE_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    return html_extraction.main_text(pages, html_extraction.learn_weights(pages))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and the smallest id of its group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats, and how many went."""
    docs = _table(spark, folder, "documents")
    return line_dedup.drop_boilerplate(docs.select("doc_id", "source", "text"), "source", dropped_col="n_dropped")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one, and how many sentences went."""
    docs = _table(spark, folder, "documents")
    return sentence_spans.drop_repeated(docs.select("doc_id", "text"), dropped_col="n_dropped")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits, and whether the standard policy keeps it."""
    rows = quality_rules.ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"), "failures")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and whether they exceed a training sequence."""
    counts = token_counts.token_counts(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model that never saw a third of the labels."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = quality_classifier.fit_model(docs.where(~held_out), labels.where(~held_out & (F.col("quality") == 1)))
    scored = quality_classifier.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document gives away, with the share of it that is covered."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = sharding.equal_shards(_table(spark, folder, "documents"), 40)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select("doc_id", sharding.row_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with one label in seven moved on as noise."""
    rows = hard_negatives.scaled_vectors(_table(spark, folder, "embeddings"), "vec_id", "label", "embedding", 256)
    noisy = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", noisy), F.col("id") % 100 == 0)


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by two vocabularies, aligned, with how usual their links are in the corpus."""
    return token_alignment.align_corpus(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file("piece_bpe_32k.model"))
