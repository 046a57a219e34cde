"""Named corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html), each in
`<root>/<name>.parquet`.  Jobs read whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.llm import bpe, decontamination, exact_dedup, lexical_search, near_dedup, packing, quality, repeat_index, sharding, substring_dedup, toxicity, warc
from docketlens.session import scratch_folder

#: Labelled documents of each class that a classifier learns from at most.
LABELLED_DOCUMENTS = 8_000
#: Shards that documents lie in before, and shards they are dealt to.
OLD_SHARDS, SHARDS = 12, 16
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, of which the one with the largest id stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = table(spark, root, "documents")
    model = quality.fit(labelled(docs, table(spark, root, "labels"), "quality", ~_held_out(3, 1)))
    return quality.score(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = table(spark, root, "documents")
    model = toxicity_model(docs, table(spark, root, "labels"))
    return toxicity.score(docs, model).select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(labelled(docs, labels, "toxic", ~_held_out(5, 0)))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document's labels are kept for testing; its id decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, allowed: Column) -> DataFrame:
    """(text, label) of at most `LABELLED_DOCUMENTS` documents of each class, those with the lowest hashed ids.

    Only their ids, a bounded number, are sent to where the texts are.
    """
    known = labels.where(allowed).select("doc_id", label)
    one, other = (known.where(F.col(label) == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS) for kind in (0, 1))
    return docs.select("doc_id", "text").join(F.broadcast(one.union(other)), "doc_id").drop("doc_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt from 12 shards by id to 16 of near equal bytes, as they lie in the new files."""
    docs = table(spark, root, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    old = F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS))
    # Ids may be null or repeat; a row's place in its file tells it from others, whenever it is read.
    key = F.struct("doc_id", "_metadata.file_name", "_metadata.row_index")
    rows = sharding.reshard(docs, old, size, key, SHARDS)
    return rows.select(
        "row.doc_id",
        "size",
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the 200-byte strings that occur more than once."""
    found = repeat_index.remove_repeated_strings(table(spark, root, "documents"), length=200)
    return found.select("doc_id", "n_bytes", _covered("removed").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _covered(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to.

    `tokenizer` is the path of a byte-level BPE file; the default lies in `TOKENIZER_DIR`.
    """
    content = vocabulary(tokenizer)
    decoded = bpe.decode(bpe.encode(table(spark, root, "documents"), content), content)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def vocabulary(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and whose."""
    found = decontamination.benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, directly or through others."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), shingle=2, percent=80)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Records of all pages, written to web archives and read back."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(warc.mark_revisits(table(spark, root, "pages")), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages of 13 words or more that an earlier one has."""
    found = substring_dedup.remove_repeated_windows(table(spark, root, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 1,024, with a digest of each piece."""
    pieces = packing.pack(table(spark, root, "documents"), vocabulary(tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by the words they share."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), top=50)
