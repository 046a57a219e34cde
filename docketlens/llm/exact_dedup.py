"""Exact duplicates by deterministic block naming, in DataFrame operations only.

A text is cut into blocks of `BLOCK_BYTES` bytes.  All distinct blocks are sorted
and numbered, so that a block's number is its name.  Then neighbouring names are
paired, and the distinct pairs are numbered in the same way, until each document
has one name.  Two documents have the same name exactly if their texts are equal.

The text itself is shuffled once, with copies merged before.  To look up a block's
name, a document carries a 128-bit fingerprint of the block; before use, the
fingerprints are checked against the distinct blocks, and another seed is taken if
two different blocks share one.
"""

from __future__ import annotations

from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlens.llm.storage import saved

BLOCK_BYTES = 16 << 10


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical once A-Z are in lower case; null counts
    as empty.  Of equal texts the row with the largest id stays, and exactly one row
    if ids repeat; null is below every id.  Other columns are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), lower_ascii(text).alias("text")).withColumn("data", F.encode("text", "utf-8"))
    places = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.octet_length("text") / block_bytes) - 1).cast("int"))
    blocks = F.transform(places, lambda i: F.substring("data", i * block_bytes + 1, F.lit(block_bytes)))
    for seed in count():
        names = _name_blocks(texts.select(F.explode(blocks).alias("block")), seed)
        if names.groupBy("print").count().where("count > 1").isEmpty():
            break
    rows = saved(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2("data", 256).alias("text_sha256"),
            F.transform(blocks, lambda block: fingerprint(block, seed)).alias("prints"),
        )
    )
    parts = rows.select("row", F.size("prints").alias("parts"), F.posexplode("prints").alias("place", "print"))
    parts = parts.join(names, "print").select("row", "parts", "place", "name")
    identity = _name_documents(parts, rows.agg(F.max(F.size("prints"))).first()[0] or 1)

    named = saved(identity.join(rows.drop("prints"), "row"))
    best = F.max(F.struct("doc_id", "row"))
    groups = saved(named.groupBy("level", "name").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"
    )


def lower_ascii(text: str) -> Column:
    """The text with A-Z, and no other letters, in lower case; null becomes empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)


def fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(block, F.lit(2 * seed + 1)).alias("b"))


def _name_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    distinct = blocks.select("block", fingerprint(F.col("block"), seed).alias("print")).distinct()
    return saved(distinct.sortWithinPartitions("block").select("print", F.monotonically_increasing_id().alias("name")))


def _name_documents(parts: DataFrame, most: int) -> DataFrame:
    """(row, level, name): names of different levels belong to texts of different lengths."""
    done, level = [], 0
    if most > 1:
        parts = saved(parts)
    while True:
        done.append(parts.where("parts = 1").select("row", F.lit(level).alias("level"), "name"))
        if most == 1:
            break
        side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = parts.where("parts > 1").groupBy("row", "parts", F.floor(F.col("place") / 2).alias("place"))
        pairs = saved(pairs.agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")))
        names = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
        names = saved(names.withColumn("name", F.monotonically_increasing_id()))
        parts = saved(pairs.join(names, ["left", "right"]).select("row", F.ceil(F.col("parts") / 2).alias("parts"), "place", "name"))
        most, level = -(-most // 2), level + 1
    identity = done[0]
    for more in done[1:]:
        identity = identity.union(more)
    return identity
