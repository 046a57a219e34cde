"""Removal of long repeated byte strings, by a run-length compressed index.

A byte goes if it lies in a string of `length` bytes that also starts somewhere
else.  The index is a Burrows-Wheeler transform kept as runs, with the text
position and match length sampled at run ends only: inside a run the match of
the next position is one byte shorter, so the samples give the matching
statistics of every position in one pass over the text.

To build such indexes in parallel, texts are cut where content decides it.  Of
the short grams in a window of `length` bytes, the one with the smallest hash is
the window's anchor; equal windows have equal anchors.  Neighbouring windows with
one anchor form a context.  Contexts meet by anchor, in three steps:

1. each chunk of texts sends hashes of its anchors and contexts, and learns which
   contexts occur elsewhere and which anchors have several different contexts;
2. one copy of each context of the latter anchors goes to its anchor's bucket,
   where an index finds the windows that recur in another context;
3. each chunk marks its repeated windows and cuts the bytes they cover.

Text that never recurs is not sent, and exact copies travel once.  An anchor with
very many contexts, such as a license line in otherwise different documents, would
fill one task; there, hashes of the single windows are compared instead, each in a
bucket of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays, chunks

GRAM_BYTES = 50
#: Bytes of contexts indexed at once; some sixty times as much memory is in use.
INDEX_BYTES = 2 << 20
#: Distinct contexts of one anchor up to which an index compares them.
INDEXED_CONTEXTS = 2_000
RESULT = "doc_id long, kept binary, n_bytes long, removed array<struct<start: long, end: long>>"
_ELSEWHERE, _VARIED, _FIRST, _COMMON = 1, 2, 4, 8
_CONTEXTS = pa.schema({"chunk": pa.int64(), "bucket": pa.int32(), "anchors": pa.binary(), "sizes": pa.binary(), "text": pa.binary()})


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document: the bytes that stay, and the maximal removed byte spans.

    Texts are UTF-8 bytes; a null text is empty.  A string may recur in the same
    document or overlap itself.  Ids are only passed through, so null or repeated
    ids do no harm.  Other columns are not read.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    _, size = chunks.total_bytes(docs, "text")
    count = chunks.chunk_count(size)
    bits = (size // (8 << 20)).bit_length()
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(count)))
    chunked = chunked.repartition(chunks.partitions(docs, count), "chunk")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        found = Contexts(table, length)
        edges = chunks.slices(found.anchors, bits)
        rows = [(key[0].as_py(), b, arrays.pack(found.anchors[i:j]), arrays.pack(found.contents[i:j])) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
        return chunks.blocks(rows, pa.schema({"chunk": pa.int64(), "bucket": pa.int32(), "keys": pa.binary(), "extra": pa.binary()}))

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        found = Contexts(table, length)
        told = chunks.split_replies(replies)
        chunk, rows = table["chunk"][0].as_py(), []
        indexed, common = _sent(told)
        for b, picked in _by_bucket(found.anchors, indexed, bits):
            sizes = found.ends[picked] - found.starts[picked]
            text = found.data[arrays.ranges(found.starts[picked], sizes)]
            rows.append((chunk, b, arrays.pack(found.anchors[picked]), sizes.astype(np.int32).tobytes(), text.tobytes()))
        keys = np.unique(found.windows(common))
        for b, picked in _by_bucket(keys, np.arange(len(keys)), bits):
            rows.append((chunk, (1 << bits) + b, arrays.pack(keys[picked]), None, None))
        return chunks.blocks(rows, _CONTEXTS)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        return _cut(table, replies, length)

    asked = chunked.groupBy("chunk").applyInArrow(ask, chunks.ASK)
    told = asked.groupBy("bucket").applyInArrow(_compare, chunks.REPLY)
    sent = chunked.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(send, "chunk long, bucket int, anchors binary, sizes binary, text binary")
    matched = sent.groupBy("bucket").applyInArrow(lambda table: _match(table, length), chunks.REPLY)
    replies = told.withColumn("kind", F.lit("context")).union(matched.withColumn("kind", F.lit("window")))
    return chunked.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(cut, RESULT)


def _sent(told: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The contexts that a chunk sends to be indexed, and those whose windows it sends."""
    first = (told & _VARIED > 0) & (told & _FIRST > 0)
    common = told & _COMMON > 0
    return np.flatnonzero(first & ~common), np.flatnonzero(first & common)


def _by_bucket(keys: np.ndarray, chosen: np.ndarray, bits: int) -> list[tuple[int, np.ndarray]]:
    """The chosen places of sorted keys, for each bucket that has any."""
    edges = np.searchsorted(chosen, chunks.slices(keys, bits))
    return [(b, chosen[i:j]) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]


class Contexts:
    """The distinct contexts of some texts, in order of anchor and content.

    `which` gives the distinct context of each occurrence, `at` and `until` the
    first and last window start of the occurrence.
    """

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.data, self.offsets = arrays.text_bytes(table["text"])
        self.prefix = prefix = arrays.byte_prefix(self.data)
        gram = min(GRAM_BYTES, length)
        grams = prefix.windows(gram)
        at, anchor = _anchors(grams, self.offsets, length, length - gram + 1)
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.at = at[new]
        self.until = at[np.append(new[1:], len(at)) - 1] if len(at) else at
        contents = prefix.spans(self.at, self.until + length)
        # Smallest hashes lie close together; mixed, they spread evenly over the buckets.
        anchors = arrays.mix(grams[anchor[new]])
        order = np.lexsort((contents, anchors))
        anchors, contents = anchors[order], contents[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(fresh) - 1
        self.anchors, self.contents = anchors[fresh], contents[fresh]
        self.starts, self.ends = self.at[order][fresh], self.until[order][fresh] + length
        self.counts = np.bincount(self.which, minlength=len(self.anchors))

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """The hashes of all windows of some distinct contexts."""
        if not len(chosen):
            return np.zeros(0, np.uint64)
        places = arrays.ranges(self.starts[chosen], self.ends[chosen] - self.starts[chosen] - self.length + 1)
        return self.prefix.spans(places, places + self.length)


def _anchors(grams: np.ndarray, offsets: np.ndarray, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each start of a whole window, and the position of the window's leftmost smallest gram."""
    if not len(grams):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    coded = np.full(-(-len(grams) // width) * width, ~np.uint64(0), np.uint64)
    coded[: len(grams)] = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    rows = coded.reshape(-1, width)
    head = np.minimum.accumulate(rows, axis=1).ravel()
    tail = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    at = arrays.ranges(offsets[:-1], sizes)
    return at, (np.minimum(tail[at], head[at + width - 1]) & low).astype(np.int64)


def _compare(asked: pa.Table) -> pa.Table:
    """For each context of each chunk, what the other chunks make of it."""
    asked = asked.sort_by("chunk")
    blocks = [arrays.unpack(x) for x in asked["keys"].to_pylist()]
    anchors, contents = np.concatenate(blocks), np.concatenate([arrays.unpack(x) for x in asked["extra"].to_pylist()])
    order = np.lexsort((contents, anchors))
    anchors, contents = anchors[order], contents[order]
    new_anchor = np.append(True, anchors[1:] != anchors[:-1])
    new = new_anchor | np.append(True, contents[1:] != contents[:-1])
    group = np.cumsum(new_anchor) - 1
    variants = np.bincount(group, new)[group]
    told = np.empty(len(order), np.uint8)
    told[order] = _ELSEWHERE * (~new | np.append(~new[1:], False)) + _VARIED * (variants > 1) + _COMMON * (variants > INDEXED_CONTEXTS) + _FIRST * new
    ends = np.cumsum([len(x) for x in blocks])
    replies = [told[end - len(x) : end].tobytes() for x, end in zip(blocks, ends)]
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "bits": pa.array(replies, pa.binary())})


def _match(sent: pa.Table, length: int) -> pa.Table:
    return _index(sent, length) if sent["text"][0].is_valid else _elsewhere(sent)


def _elsewhere(sent: pa.Table) -> pa.Table:
    """For each window hash of each chunk: 1 if another chunk has it too."""
    blocks = [arrays.unpack(x) for x in sent["anchors"].to_pylist()]
    keys = np.concatenate(blocks)
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    repeated = np.empty(len(keys), np.uint8)
    repeated[order] = np.append(False, same) | np.append(same, False)
    ends = np.cumsum([len(x) for x in blocks])
    replies = [repeated[end - len(x) : end].tobytes() for x, end in zip(blocks, ends)]
    return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"], "bits": pa.array(replies, pa.binary())})


def _index(sent: pa.Table, length: int) -> pa.Table:
    """For each window of each context: 1 if another context has it, or the same one twice."""
    blocks = [np.frombuffer(x, np.int32).astype(np.int64) for x in sent["sizes"].to_pylist()]
    anchors, sizes = np.concatenate([arrays.unpack(x) for x in sent["anchors"].to_pylist()]), np.concatenate(blocks)
    text = np.concatenate([np.frombuffer(x, np.uint8) for x in sent["text"].to_pylist()])
    starts = np.cumsum(sizes) - sizes
    repeated = np.zeros(len(text), np.uint8)
    order = np.argsort(anchors, kind="stable")
    anchors, filled = anchors[order], np.cumsum(sizes[order]) // INDEX_BYTES
    fresh = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    cuts = np.append(fresh[np.append(True, np.diff(filled[fresh]) > 0)], len(order))
    for i, j in zip(cuts, cuts[1:]):
        part = order[i:j]
        places = arrays.ranges(starts[part], sizes[part])
        repeated[places] = matching_statistics(text[places], sizes[part]) >= length
    ends = np.cumsum([x.sum() for x in blocks])
    replies = [repeated[end - x.sum() : end].tobytes() for x, end in zip(blocks, ends)]
    return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"], "bits": pa.array(replies, pa.binary())})


def matching_statistics(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """At each byte of the joined strings: the length of its longest match that starts elsewhere.

    Matches end where a string ends.  The transform's runs are found from a suffix
    array made by doubling; match lengths are computed at run ends only.
    """
    count, total = len(sizes), len(text) + len(sizes)
    owner = np.repeat(np.arange(count), sizes + 1)
    borders = np.cumsum(sizes + 1) - 1
    symbols = np.zeros(total + 8, np.int64)
    letters = np.ones(total, bool)
    letters[borders] = False
    symbols[:total][letters] = text.astype(np.int64) + 1
    order, levels = _suffixes(symbols, owner, total)

    before = symbols[order - 1]
    before[order == 0] = 0
    breaks = (before[1:] != before[:-1]) | (before[1:] == 0)
    left, right = order[:-1][breaks], order[1:][breaks]
    match = _common(levels, symbols, left, right)
    place = np.arange(total)
    result = np.zeros(total, np.int64)
    for ends in (left, right):
        sampled = np.zeros(total, np.int64)
        sampled[ends] = match + ends
        result = np.maximum(result, np.maximum.accumulate(sampled) - place)
    return result[letters]


def _suffixes(symbols: np.ndarray, owner: np.ndarray, total: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffix array, and the ranks of all substrings of 7, 14, 28, ... symbols.

    A string's end differs from every other string's end.
    """
    key, alive = np.zeros(total, np.int64), np.ones(total, bool)
    for shift in range(7):
        symbol = np.where(alive, symbols[shift : shift + total], 0)
        alive &= symbol > 0
        key = key << 9 | symbol
    tie = np.where(alive, 0, owner + 1)
    order = np.lexsort((tie, key))
    key, tie = key[order], tie[order]
    new = np.append(True, (key[1:] != key[:-1]) | (tie[1:] != tie[:-1]))
    places, rank = np.arange(total), np.empty(total, np.int32)
    levels, span = [], 7
    while True:
        # A group of equal substrings has the place of its first as rank; only groups of several are sorted on.
        rank[order[places]] = np.maximum.accumulate(np.where(new, places, 0))
        places = places[~new | np.append(~new[1:], False)]
        if not len(places):
            return order, levels
        levels.append((span, rank.copy()))
        tied = order[places]
        after = tied + span
        key = rank[tied].astype(np.int64) * (total + 1) + np.where(after < total, rank[np.minimum(after, total - 1)] + 1, 0)
        sort = np.argsort(key, kind="stable")
        order[places], key = tied[sort], key[sort]
        new = np.append(True, key[1:] != key[:-1])
        span *= 2


def _common(levels: list[tuple[int, np.ndarray]], symbols: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of suffixes, pair by pair."""
    total = len(symbols) - 8
    length = np.zeros(len(left), np.int64)
    for span, rank in reversed(levels):
        a, b = np.minimum(left + length, total - 1), np.minimum(right + length, total - 1)
        length += np.where(rank[a] == rank[b], span, 0)
    going = np.ones(len(left), bool)
    for _ in range(6):
        a, b = symbols[left + length], symbols[right + length]
        going &= (a == b) & (a > 0)
        length += going
    return length


def _cut(table: pa.Table, replies: pa.Table, length: int) -> pa.Table:
    found = Contexts(table, length)
    told = chunks.split_replies(replies, "context")
    windows = found.until - found.at + 1
    everywhere = ((told & _ELSEWHERE > 0) | (found.counts > 1))[found.which]
    starts = [arrays.ranges(found.at[everywhere], windows[everywhere])]

    indexed, common = _sent(told)
    repeated = chunks.split_replies(replies, "window") > 0
    sizes = found.ends[indexed] - found.starts[indexed]
    place = np.full(len(told), -1)
    place[indexed] = np.cumsum(sizes) - sizes
    some = np.flatnonzero(~everywhere & (place[found.which] >= 0))
    at = arrays.ranges(found.at[some], windows[some])
    starts.append(at[repeated[arrays.ranges(place[found.which[some]], windows[some])]])

    # What is left are windows of common anchors, each context of which occurs once in all.
    keys, counts = np.unique(found.windows(common), return_counts=True)
    place[common] = 0
    place[indexed] = -1
    some = np.flatnonzero(~everywhere & (place[found.which] >= 0))
    at = arrays.ranges(found.at[some], windows[some])
    key = np.searchsorted(keys, found.prefix.spans(at, at + length))
    starts.append(at[(repeated[sizes.sum() :] | (counts > 1))[key]])
    gone = arrays.covered(np.concatenate(starts), length, len(found.data))
    cut_from, cut_to = arrays.runs(gone, found.offsets)
    stays = np.concatenate([[0], np.cumsum(~gone)])[found.offsets]
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(stays.astype(np.int64)), pa.py_buffer(found.data[~gone])])
    return pa.table({"doc_id": table["doc_id"], "kept": kept.cast(pa.binary()), "n_bytes": pa.array(np.diff(found.offsets)), "removed": arrays.spans_column(cut_from, cut_to, found.offsets)})
