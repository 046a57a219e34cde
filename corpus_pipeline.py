"""Turns raw documents into token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents its predecessor kept, and the folder of
tables; it returns documents with the same columns, but for the last, which returns
their tokens.  Between stages the documents are written to shared storage, so a lost
executor costs a stage's tasks, not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.llm import bpe, decontamination, exact_dedup, near_dedup, queries, toxicity
from docketlens.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not find toxic."""
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    groups = exact_dedup.exact_duplicates(docs).where("kept")
    digest = F.sha2(exact_dedup.lower_ascii("text"), 256)
    mark = lambda digest: F.concat_ws("/", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), digest)
    marked = docs.withColumn("_mark", mark(digest))
    kept = marked.join(groups.select(mark(F.col("text_sha256")).alias("_mark")), "_mark", "left_semi")
    return kept.dropDuplicates(["_mark"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; rows that share an id stay together."""
    gone = near_dedup.near_duplicates(docs, shingle=5, percent=80).groupBy(F.col("doc_id").alias("_id")).agg(F.max("kept").alias("_kept")).where("not _kept")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]), "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item, and that are not mostly a shorter one."""
    return decontamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids, and the text that the ids decode to.

    The ids are written before they are decoded, so that a core runs one Python process at a time.
    """
    content = queries.vocabulary()
    return bpe.decode(saved(bpe.encode(docs, content)), content)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the `documents` table on."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
