"""Byte-pair encoding and decoding of whole texts, where they lie."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays
from docketlens.llm.tokenizer import byte_characters, text_encoder

#: Bytes of text encoded at once, and documents decoded at once.
PIECE_BYTES, DECODED_ROWS = 1 << 20, 200


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and ids (array of int), without added special tokens.

    `tokenizer` is the content of a byte-level BPE tokenizer's JSON file.  The
    strings of its special tokens become their ids.  A null or empty text has no
    ids.  Ids of documents may be null or repeat.  Other columns are not read.  An empty
    table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in arrays.pieces(batches, "text", PIECE_BYTES):
            ids = [encoder.encode(text or "").astype(np.int32) for text in batch["text"].to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))})

    return docs.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per document: doc_id, ids and text, special tokens included.

    Bytes that are no valid UTF-8 become the replacement character.  Null ids give
    an empty text; ids outside the vocabulary give nothing.
    """
    encoded = encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).cast("array<int>").alias("ids"))
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, sizes = piece_table(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                lists = part["ids"]
                flat = lists.flatten().fill_null(-1).to_numpy()
                flat = np.where((flat >= 0) & (flat < len(sizes)), flat, len(sizes) - 1)
                counts = np.nan_to_num(np.array(lists.value_lengths().to_numpy(zero_copy_only=False), float)).astype(np.int64)
                lengths = sizes[flat]
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                joined = data[arrays.ranges(starts[flat], lengths)]
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined)])
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": lists, "text": _as_text(texts)})

    return encoded.mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


@cache
def piece_table(tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all pieces, and where each id's piece begins and how long it is; the last one is empty."""
    described = json.loads(tokenizer)
    byte = byte_characters()
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in described["model"]["vocab"].items() if all(c in byte for c in piece)}
    pieces |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    listed = [pieces.get(i, b"") for i in range(max(pieces) + 2)]
    sizes = np.array([len(x) for x in listed])
    return np.frombuffer(b"".join(listed), np.uint8), np.cumsum(sizes) - sizes, sizes


def _as_text(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode(errors="replace") for x in texts.to_pylist()], pa.string())
