"""The corpus pipeline over the smallest tables."""

import os

import corpus_pipeline


def test_every_stage_narrows_the_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept and kept < {r.doc_id for r in docs.select("doc_id").collect()}
