"""All stages on a small table folder, with odd rows among the documents."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from docketlens.llm import queries


def test_stages_keep_columns_and_drop_documents(spark, odd_root):
    docs = queries.table(spark, odd_root, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, odd_root))
        assert name == "tokens" or docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] == left[-2]
    assert left[0] / 2 < left[-1] < left[1] < left[0]


def test_every_document_has_one_row(spark, odd_root):
    count = queries.table(spark, odd_root, "documents").count()
    jobs = (
        queries.exact_duplicates, queries.quality_scores, queries.document_shards, queries.toxicity_scores, queries.repeated_strings,
        queries.document_tokens, queries.benchmark_hits, queries.near_duplicates, queries.repeated_passages,
    )
    for job in jobs:
        assert job(spark, odd_root).select("doc_id").distinct().count() == job(spark, odd_root).count() == count
    pages = queries.table(spark, odd_root, "pages").count()
    assert queries.page_archives(spark, odd_root).where("intact").count() == pages


def test_rows_without_id_spread_over_shards(spark, scratch):
    folder = f"{scratch}/rows_without_id"
    doc_id = F.when(F.col("id") % 2 == 0, F.col("id"))
    spark.range(4000).select(doc_id.alias("doc_id"), F.lit("the same text").alias("text")).write.parquet(f"{folder}/documents.parquet")
    found = queries.document_shards(spark, folder)
    assert found.select("shard", "slot").distinct().count() == found.count() == 4000
    assert {r["count"] for r in found.groupBy("shard").count().collect()} <= set(range(248, 253))


def test_vocabulary_path_is_a_parameter(spark, small_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert queries.document_tokens(spark, small_root, path).where("n_tokens > 0").count() > 0
