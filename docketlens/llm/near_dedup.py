"""Near-duplicate documents by a multi-index Hamming join of minhash signatures.

A document's set holds its distinct shingles of consecutive words.  Documents
are linked if their sets' Jaccard similarity reaches a threshold; a link is only
made after comparing the full sets.

To find candidates, each set gets a signature of `CHUNKS * CHUNK_VALUES` minhash
values of eight bits.  Two signatures that differ in at most `2 * CHUNKS - 1`
values differ in at most one value of some chunk (pigeonhole), so a signature is
filed under each chunk with each one of its values left out in turn: all pairs
within that distance share a key.  Pairs further apart are found if any chunk has
at most one error, which fails for about 2 in 100,000 pairs at a similarity of 0.8.

Equal sets are one class from the start.  Under each key, members are linked to
one of them instead of to each other; the components of these links are small
groups of related classes, within which full sets are compared.  A class that has
joined a component is not compared again.  Large groups are cut into blocks, and
every pair of blocks is compared in a task of its own.

A class is known by a 64-bit hash of its set.  Its text is that of one of its rows,
found by the row's own number, since ids may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays, chunks
from docketlens.llm.graph import connected_components
from docketlens.llm.storage import saved

CHUNKS, CHUNK_VALUES = 10, 6
#: Shingles that a task compares at once.
BLOCK_SHINGLES = 2 << 20
#: Keys filed in one bucket.
BUCKET_KEYS = 2 << 20

_SEEDS = arrays.mix(np.arange(1, 2 * CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64)).reshape(2, -1)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable by links), kept.

    Words are runs of characters other than space and tab to carriage return, with
    A-Z in lower case.  A text of fewer words than a shingle has one shingle, all
    its words.  A text without words has none, and is linked with nothing.  Of a
    component, the row with the smallest id is kept; of rows that share an id and a
    text, all are.  A null id is passed through; its row is kept if no linked row has an id.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = saved(docs.mapInArrow(lambda batches: _describe(batches, shingle), "row long, doc_id long, text string, n_shingles long, class long, signature binary"))
    filled = described.where("n_shingles > 0")
    classes = saved(filled.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature")))
    links = _links(described.select("row", "text"), classes, shingle, percent)
    component = connected_components(links).withColumnRenamed("node", "class")
    lowest = classes.join(component, "class").groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = component.join(lowest, "component").select("class", "linked_id")
    own = classes.select("class", F.col("doc_id").alias("own_id"))
    named = saved(own.join(linked, "class", "left").select("class", F.coalesce("linked_id", "own_id").alias("component_id")))
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    result = described.drop("signature", "text").join(named, "class", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _links(texts: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (u, v) between classes that connect all classes with similar sets."""
    count = classes.count()
    bits = (count * CHUNKS * CHUNK_VALUES // BUCKET_KEYS).bit_length()
    filed = classes.select("class", "signature").mapInArrow(lambda batches: _file(batches, bits), "bucket int, keys binary, members binary, links binary")
    related = connected_components(saved(filed.groupBy("bucket").applyInArrow(_meet, "u long, v long").distinct()))

    related = saved(related.withColumnRenamed("node", "class").join(classes.drop("signature"), "class"))
    sizes = related.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    blocks = F.ceil(F.col("size") * 2 / BLOCK_SHINGLES)
    tasks = max(1, (related.agg(F.sum("n_shingles")).first()[0] or 0) * 2 // BLOCK_SHINGLES)
    # A small component shares a task with others; a large one has a task for each pair of its blocks.
    mine = F.pmod(F.xxhash64("class"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least(other, F.col("mine")).alias("low"), F.greatest(other, F.col("mine")).alias("high")))
    pairs = F.filter(pairs, lambda pair: pair["low"] < pair["high"])
    alone = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("low"), F.lit(-1).cast("long").alias("high")))
    placed = related.join(sizes.withColumn("blocks", blocks), "component").withColumn("mine", mine)
    placed = placed.select("class", "row", F.when(F.col("blocks") > 1, F.col("component")).alias("group"), F.when(F.col("blocks") > 1, pairs).otherwise(alone).alias("tasks"))

    # A merge join at every size: the related classes grow with the table.
    texts = texts.join(placed.hint("merge"), "row").select("class", "group", "tasks", "text")
    sets = texts.mapInArrow(lambda batches: _sets(batches, shingle), "class long, group long, tasks array<struct<low: long, high: long>>, shingles binary")
    dealt = sets.select("class", "group", F.explode("tasks").alias("task"), "shingles")
    return saved(dealt.groupBy("group", "task").applyInArrow(lambda table: _compare(table, percent), "u long, v long"))


def shingles(column: pa.ChunkedArray | pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, in rising order, and the offsets between texts."""
    data, offsets = arrays.text_bytes(column)
    data = arrays.LOWER[data]
    starts, ends, first = arrays.words(data, offsets)
    hashes = arrays.word_hashes(data, starts, ends)
    at, found = arrays.word_windows(hashes, first, length)
    text = np.searchsorted(first, at, "right") - 1
    sizes = np.diff(first)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    if len(short):
        whole = arrays.Prefix(hashes, arrays._WORD_BASE).spans(first[short], first[short + 1])
        text, found = np.concatenate([text, short]), np.concatenate([found, whole])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[: len(text)]
    return found[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def _describe(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.pieces(batches, "text"):
        found, offsets = shingles(batch["text"], length)
        sizes = np.diff(offsets)
        filled = np.flatnonzero(sizes)
        signature = np.zeros((batch.num_rows, _SEEDS.shape[1]), np.uint8)
        classes = np.zeros(batch.num_rows, np.uint64)
        if len(filled):
            starts = offsets[filled]
            for i, (seed, factor) in enumerate(_SEEDS.T):
                signature[filled, i] = np.minimum.reduceat(((found ^ seed) * (factor | np.uint64(1))) >> np.uint64(32), starts)
            classes[filled] = arrays.mix(np.add.reduceat(arrays.mix(found), starts) + sizes[filled].astype(np.uint64))
        yield pa.record_batch(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "text": batch["text"],
                "n_shingles": pa.array(sizes),
                "class": pa.array(classes.view(np.int64)),
                "signature": _binary(signature),
            }
        )


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a byte matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _file(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Files classes under their keys.  A key that several classes of a batch share is sent once, beside links between them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        members = batch["class"].to_numpy()
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(len(members), CHUNKS, CHUNK_VALUES).astype(np.uint64)
        keys = []
        for out in range(CHUNK_VALUES):
            key = np.broadcast_to(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(out), values.shape[:2])
            for i in range(CHUNK_VALUES):
                key = key if i == out else key << np.uint64(8) | values[:, :, i]
            keys.append(arrays.mix(key.ravel()))
        keys, who = np.concatenate(keys), np.tile(np.repeat(members, CHUNKS), CHUNK_VALUES)
        order = np.lexsort((who, keys))
        keys, who = keys[order], who[order]
        new, links = _star(keys, who)
        edges = chunks.slices(keys[new], bits)
        parts = [(b, arrays.pack(keys[new][i:j]), arrays.pack(who[new][i:j]), b"") for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
        parts[0] = (*parts[0][:3], links.tobytes())
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "keys", "members", "links"])


def _star(keys: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries begin a key, and the distinct links of the others to their key's first member."""
    new = np.append(True, keys[1:] != keys[:-1])
    hub = who[new][np.cumsum(new) - 1]
    apart = hub != who
    return new, np.unique(np.stack([who[apart], hub[apart]], axis=1), axis=0)


def _meet(filed: pa.Table) -> pa.Table:
    keys = np.concatenate([arrays.unpack(x) for x in filed["keys"].to_pylist()])
    who = np.concatenate([arrays.unpack(x) for x in filed["members"].to_pylist()]).view(np.int64)
    order = np.lexsort((who, keys))
    _, links = _star(keys[order], who[order])
    links = np.concatenate([links, np.frombuffer(b"".join(filed["links"].to_pylist()), np.int64).reshape(-1, 2)])
    return pa.table({"u": pa.array(links[:, 0]), "v": pa.array(links[:, 1])})


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.pieces(batches, "text"):
        found, offsets = shingles(batch["text"], length)
        packed = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(found)])
        yield pa.record_batch({"class": batch["class"], "group": batch["group"], "tasks": batch["tasks"], "shingles": packed})


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links that join all sets of the table which are similar, directly or through others.

    Grows one component at a time: each of its members is compared with the sets
    that have no component yet, through the list of sets that hold each shingle.
    """
    names, kept = np.unique(table["class"].to_numpy(), return_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].take(pa.array(kept)).to_pylist()]
    sizes = np.array([len(x) for x in sets])
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    _, which, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists = np.cumsum(holders) - holders
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(which, kind="stable")]
    free = np.ones(len(sets), bool)
    links = []
    for root in range(len(sets)):
        waiting = [root] if free[root] else []
        free[root] = False
        while waiting:
            one = waiting.pop()
            own = which[firsts[one] : firsts[one + 1]]
            near = owners[arrays.ranges(lists[own], holders[own])]
            near, shared = np.unique(near[free[near]], return_counts=True)
            near = near[100 * shared >= percent * (sizes[one] + sizes[near] - shared)]
            free[near] = False
            waiting += near.tolist()
            links += [(names[root], names[x]) for x in near]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"u": pa.array(pairs[:, 0]), "v": pa.array(pairs[:, 1])})
