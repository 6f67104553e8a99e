"""The corpus pipeline on whole small tables."""

import os

import corpus_pipeline
from versionary.session import materialize


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns
        assert after.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        assert after.count() > 0.75 * docs.count()
        docs = materialize(after)


def test_odd_rows_pass_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
