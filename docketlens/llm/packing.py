"""Packs documents into training windows of near-equal fill by multiway differencing.

Documents are cut into pieces: whole windows first, and what is left in equal parts.
Blocks of pieces are then shared out over as few windows as can hold them.  Every piece starts as a partial partition, one window filled and the others empty.
The two partitions with the largest imbalance merge, the fullest window of one with
the emptiest of the other, until one partition is left; its windows are almost
equally full.  If the fullest is too full, the block is dealt again over one more.

Blocks are formed inside each task, so nothing is shuffled and memory does not
depend on the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays
from docketlens.llm.tokenizer import text_encoder

#: Windows that a block of pieces fills, about.
BLOCK_WINDOWS = 256
#: Parts of a window that a piece of a document's end is at most.  Finer pieces are tried
#: where coarser ones leave more padding than `PADDING` of a block and one window.
PARTS, PADDING = (4, 8, 16, 32), 0.01
#: Sequences that one task can number.
_TASK_SEQUENCES = 1 << 33


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    `tokenizer` is the content of a byte-level BPE tokenizer's JSON file.  Each
    document's tokens are followed by `end_id`, so a null or empty text has that one
    alone.  `ids` holds little-endian 32-bit numbers.  `start` counts from the
    document's first token, `offset` from the sequence's.  No sequence is longer than
    `window`.  Ids of documents are only passed through and may be null or repeat.
    Other columns are not read.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], np.uint32)
        sequence = TaskContext.get().partitionId() * _TASK_SEQUENCES
        block = Block(window)
        for batch in arrays.pieces(batches, "text"):
            for name, content in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                block.add(name, np.concatenate([encoder.encode(content or ""), end]))
                if block.tokens >= BLOCK_WINDOWS * window:
                    yield block.packed(sequence, batch.schema.field("doc_id").type)
                    sequence += block.windows
                    block = Block(window)
        if block.tokens:
            yield block.packed(sequence, batch.schema.field("doc_id").type)

    return docs.mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class Block:
    """Documents whose pieces share a set of windows."""

    def __init__(self, window: int):
        self.window, self.tokens, self.windows = window, 0, 0
        self.documents: list[tuple[object, np.ndarray]] = []

    def add(self, name: object, ids: np.ndarray) -> None:
        self.documents.append((name, ids))
        self.tokens += len(ids)

    def packed(self, first_sequence: int, kind: pa.DataType) -> pa.RecordBatch:
        for parts in PARTS:
            pieces = [(name, ids, *cut) for name, ids in self.documents for cut in cuts(len(ids), self.window, parts)]
            lengths = np.array([end - start for *_, start, end in pieces])
            placed = windows_of(lengths, self.window)
            self.windows = int(placed.max()) + 1
            if self.windows * self.window - self.tokens <= PADDING * self.tokens + self.window:
                break
        order = np.argsort(placed, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        new = np.diff(placed[order], prepend=-1) > 0
        offset = np.empty(len(order), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(new, before, 0))
        content = [ids[start:end].astype("<u4").tobytes() for _, ids, start, end in pieces]
        columns = {
            "doc_id": pa.array([name for name, *_ in pieces], kind),
            "start": [start for *_, start, _ in pieces],
            "length": lengths,
            "ids": pa.array(content, pa.binary()),
            "doc_tokens": [len(ids) for _, ids, *_ in pieces],
            "sequence_id": first_sequence + placed,
            "offset": offset,
        }
        return pa.RecordBatch.from_pydict(columns)


def cuts(length: int, window: int, parts: int) -> list[tuple[int, int]]:
    """Where a document is cut: after each whole window; what is left, into equal pieces."""
    rest = length % window
    count = -(-rest * parts // window)
    edges = [*range(0, length - rest + 1, window), *(length - rest + rest * i // count for i in range(1, count + 1))]
    return list(zip(edges, edges[1:]))


def windows_of(lengths: np.ndarray, window: int) -> np.ndarray:
    """The number of the window that each piece goes to; none gets more than `window` tokens."""
    whole = lengths == window
    placed = np.cumsum(whole) - 1
    parts = lengths[~whole]
    if len(parts):
        count = -(-int(parts.sum()) // window)
        while True:
            dealt = difference(parts, count)
            if np.bincount(dealt, parts).max() <= window:
                break
            count += 1
        placed[~whole] = whole.sum() + np.unique(dealt, return_inverse=True)[1]
    return placed


def difference(sizes: np.ndarray, count: int) -> np.ndarray:
    """Deals sizes over `count` sets of near-equal sums; returns the set of each.

    A partial partition holds the sums of its sets, largest first, and a node for
    each; empty sets are left out.  Sets that merge become children of a new node.
    """
    partitions = [(-int(size), i, sizes[i : i + 1], np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(partitions)
    nodes, merges = len(sizes), []
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, sets = heapq.heappop(partitions)
        _, _, other_sums, other_sets = partitions[0]
        # Against the largest of one stand the empty sets of the other, then its smallest.
        alone, other_alone = max(0, count - len(other_sums)), max(0, count - len(sums))
        joined = np.arange(nodes, nodes + max(0, len(sums) - alone))
        left, right = sets[alone:], other_sets[other_alone:][::-1]
        if len(joined):
            merges.append((nodes, left, right))
            nodes += len(joined)
            sums = np.concatenate([sums[:alone], sums[alone:] + other_sums[other_alone:][::-1], other_sums[:other_alone]])
        else:
            sums = np.concatenate([sums, other_sums])
        sets = np.concatenate([sets[:alone], joined, other_sets[:other_alone]])
        order = np.argsort(-sums, kind="stable")
        sums, sets = sums[order], sets[order]
        smallest = int(sums[-1]) if len(sums) == count else 0
        heapq.heapreplace(partitions, (smallest - int(sums[0]), turn, sums, sets))
    found = np.empty(nodes, np.int64)
    found[partitions[0][3]] = np.arange(len(partitions[0][3]))
    for first, left, right in reversed(merges):
        found[left] = found[right] = found[first : first + len(left)]
    return found[: len(sizes)]
