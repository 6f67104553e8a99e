"""From raw documents to training tokens, in five stages that each work on what the last one kept.

A stage takes the session, the documents and the folder of tables, and returns the documents that
go on; the last returns their tokens. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionary.llm import decontamination, line_dedup, quality_rules, queries, simhash
from versionary.llm.bpe import round_trip
from versionary.session import materialize


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return quality_rules.keep_passing(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return line_dedup.drop_boilerplate(docs, "source").withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, with digests of the ids and of the text they decode to."""
    return round_trip(docs, queries.tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written and read again before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
