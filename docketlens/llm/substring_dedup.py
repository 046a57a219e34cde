"""Removal of word passages that an earlier document already holds.

Every window of `window` consecutive words gets a Rabin-Karp hash.  Spark
counts in which chunks of documents each hash occurs; a window that also starts
in a document with a smaller id is repeated, and repeated windows merge into
maximal intervals, which are cut out.

Documents are dealt into chunks by id, in order, so whether an earlier document
has a window is whether an earlier chunk has its hash, or an earlier document
of the same chunk.  Each chunk sends every distinct hash once and gets one bit
back for it.

Hashes have 64 bits: over n distinct windows about n * n / 2**65 pairs share a
hash by chance, below one pair up to some six billion distinct windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays, chunks

#: Distinct hashes that one bucket compares at once, about 16 bytes each in transit.
BUCKET_KEYS = 2 << 20
RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_LOWEST = -(1 << 63)


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """One row per document: its kept words joined by one space, and the removed word intervals.

    Words are runs of characters other than space and tab to carriage return.
    A null text has no words.  A null id counts as smaller than any other.  Rows
    that share an id do not remove each other's words.  Other columns are not
    read, whatever their names.  An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LOWEST)).alias("doc_id"), F.col(text).alias("text"))
    _, size = chunks.total_bytes(docs, "text")
    count = chunks.chunk_count(size)
    bits = max(0, (size // 6 // BUCKET_KEYS)).bit_length()
    chunked = _by_id(docs, count).repartition(chunks.partitions(docs, count), "chunk")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.unique(_windows(table, window)[-1])
        edges = chunks.slices(keys, bits)
        rows = [(key[0].as_py(), b, arrays.pack(keys[i:j])) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
        return chunks.blocks(rows, pa.schema({"chunk": pa.int64(), "bucket": pa.int32(), "keys": pa.binary()}))

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        return _cut(table.sort_by("doc_id"), replies, window, bits)

    asked = chunked.groupBy("chunk").applyInArrow(ask, "chunk long, bucket int, keys binary")
    seen = asked.groupBy("bucket").applyInArrow(_seen_earlier, chunks.REPLY)
    kept = chunked.groupBy("chunk").cogroup(seen.groupBy("chunk")).applyInArrow(cut, RESULT)
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(_LOWEST)))


def _by_id(docs: DataFrame, count: int) -> DataFrame:
    """Adds `chunk`, which rises with the id and holds about as many rows everywhere."""
    if count == 1:
        return docs.withColumn("chunk", F.lit(0).cast("long"))
    shares = [i / count for i in range(1, count)]
    bounds = np.array(docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * count))).first()[0] or [], np.int64)

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy()))

    return docs.withColumn("chunk", place("doc_id"))


def _windows(table: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    data, offsets = arrays.text_bytes(table["text"])
    starts, ends, first = arrays.words(data, offsets)
    return data, starts, ends, first, *arrays.word_windows(arrays.word_hashes(data, starts, ends), first, window)


def _seen_earlier(asked: pa.Table) -> pa.Table:
    """For each hash of each chunk: whether a chunk with a smaller number has it too."""
    asked = asked.sort_by("chunk")
    blocks = [arrays.unpack(x) for x in asked["keys"].to_pylist()]
    keys = np.concatenate(blocks)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    seen = np.zeros(len(keys), np.uint8)
    seen[order[1:]] = keys[1:] == keys[:-1]
    ends = np.cumsum([len(x) for x in blocks])
    replies = [np.packbits(seen[end - len(x) : end]).tobytes() for x, end in zip(blocks, ends)]
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "bits": pa.array(replies, pa.binary())})


def _cut(table: pa.Table, replies: pa.Table, window: int, bits: int) -> pa.Table:
    """Removes from documents in order of their ids what an earlier one has."""
    data, starts, ends, first, at, hashes = _windows(table, window)
    keys, lowest, which = np.unique(hashes, return_index=True, return_inverse=True)
    edges = chunks.slices(keys, bits)
    rows = {r["bucket"]: np.frombuffer(r["bits"], np.uint8) for r in replies.to_pylist()}
    seen = np.concatenate([np.unpackbits(rows[b], count=j - i) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i] or [np.zeros(0, np.uint8)]).astype(bool)
    ids = table["doc_id"].to_numpy()[np.searchsorted(first, at, "right") - 1]
    repeated = seen[which] | (ids > ids[lowest][which])

    gone = arrays.covered(at[repeated], window, len(starts))
    cut_from, cut_to = arrays.runs(gone, first)
    removed = np.concatenate([[0], np.cumsum(gone)])[first]
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "text": _joined(data, starts, ends, first, ~gone),
            "n_words": pa.array(np.diff(first)),
            "n_removed": pa.array(np.diff(removed)),
            "removed": arrays.spans_column(cut_from, cut_to, first),
        }
    )


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    before = np.concatenate([[0], np.cumsum(keep)])[first]
    starts, lengths = starts[keep], (ends - starts)[keep]
    gap = np.ones(len(starts), np.int64)
    gap[before[:-1][np.diff(before) > 0]] = 0
    stops = np.cumsum(lengths + gap)
    out = np.full(stops[-1] if len(stops) else 0, 0x20, np.uint8)
    out[arrays.ranges(stops - lengths, lengths)] = data[arrays.ranges(starts, lengths)]
    offsets = np.concatenate([[0], stops])[before]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
