"""Texts in chunks of bounded size that ask questions of shared, hash-ranged buckets.

Operators that look for repeated content hash far more items than there are
rows.  Sending one row per item would cost several times the input.  Here each
chunk of texts sends one packed block of sorted hashes to each bucket, and gets
one block of bits back in the same order.  A hash that is frequent in a chunk
travels once, so a passage that a third of all texts share stays cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
ASK = "chunk long, bucket int, keys binary, extra binary"
REPLY = "chunk long, bucket int, bits binary"


def total_bytes(docs: DataFrame, text: str) -> tuple[int, int]:
    """Rows, and bytes of text."""
    row = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text))).first()
    return row[0], row[1] or 0


def chunk_count(size: int, chunk_bytes: int = CHUNK_BYTES) -> int:
    return max(1, -(-size // chunk_bytes))


def partitions(docs: DataFrame, chunks: int) -> int:
    """As many partitions as chunks, but not fewer than the session's setting if there are enough."""
    return min(chunks, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chunks // 8))


def slices(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits buckets begins and ends in sorted keys."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def blocks(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def split_replies(replies: pa.Table, kind: str | None = None) -> np.ndarray:
    """The bytes of a chunk's replies, bucket after bucket."""
    rows = sorted((r["bucket"], r["bits"]) for r in replies.to_pylist() if kind is None or r["kind"] == kind)
    return np.frombuffer(b"".join(bits for _, bits in rows), np.uint8)
