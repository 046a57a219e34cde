"""Ranks all documents for each of many questions by the words they share.

A document's impact for a word depends on how often it holds the word and on its
length; a question weighs words by rarity.  Documents are scored where they lie, in
blocks.  Each document's impacts fold into a sketch: every word is hashed to one of
a few thousand places, and a place keeps the largest impact.  Looking up a
question's words there gives a score that is never too low, for all documents and
many questions in one product of matrices.  Documents are then scored exactly by
falling bound, until no bound reaches the worst of the best found so far.

Counts of words come from a first pass over the documents.  What leaves a task is
its counts in the first pass and its best documents in the second.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm import arrays
from docketlens.llm.storage import saved

#: Words of questions that tasks hold at once; more of them take further passes over the documents.
QUESTION_WORDS = 1_000_000
#: Places of a sketch, documents sketched at once, and questions looked up at once.
PLACES, BLOCK_DOCUMENTS, BLOCK_QUESTIONS = 2048, 2048, 256
#: Documents scored between two looks at the threshold.
SCORED_AT_ONCE = 64
#: Keeps bounds from falling short by rounding.
_ROUNDING = np.float32(1.0001)
#: Parts of a question's candidates that are ranked apart first.
_PARTS = 64
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def search(docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The `top` best documents for each item: item_id, rank (from 1), doc_id (long), score.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z
    in lower case.  Only documents that share a word of some weight with an item are
    listed; equal scores are ordered by doc_id, null last.  Every row of `items` is an item, even
    if ids repeat or are null.  Null, empty and wordless texts match nothing.  Other
    columns are not read.  Without documents or items the result is empty.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counts = saved(docs.select("text").mapInArrow(_count, "word long, documents long, words long").groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")))
    total = counts.where("word is null").first()
    kind = items.schema[item_id].dataType.simpleString()
    result = f"item long, item_id {kind}, doc_id long, score long"
    numbered = items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    rarity = F.floor(1000 * F.log((2 * F.lit(total.documents if total else 0) + 2) / (2 * F.col("documents") + 1)))
    questions = saved(numbered.mapInArrow(_question_words, f"item long, item_id {kind}, word long").join(counts, "word").select("item", "item_id", "word", rarity.alias("weight")))
    passes = -(-questions.count() // QUESTION_WORDS)
    found = [docs.limit(0).select(F.lit(0).alias("item"), F.lit(None).cast(kind).alias("item_id"), "doc_id", F.lit(0).alias("score"))]
    for number in range(passes):
        chosen = questions.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).orderBy("item").toArrow()
        found.append(docs.mapInArrow(_searcher(chosen, total.documents, total.words, top), result))
    best = reduce(DataFrame.union, found)
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")


class Postings:
    """Which words some texts hold, and how often.

    `words` are the hashes of the distinct words in order, `pairs` number a text and
    one of its words as `text * len(words) + word`, in order; `lengths` count the words
    of each text.
    """

    def __init__(self, column: pa.Array):
        data, offsets = arrays.text_bytes(column)
        data = arrays.LOWER[data]
        starts, ends = arrays.runs(_WORD[data], offsets)
        self.lengths = np.diff(np.searchsorted(starts, offsets))
        self.words, which = np.unique(arrays.word_hashes(data, starts, ends), return_inverse=True)
        pairs = np.repeat(np.arange(len(self.lengths)), self.lengths) * len(self.words) + which
        self.pairs, self.counts = np.unique(pairs, return_counts=True)
        self.texts, self.which = np.divmod(self.pairs, max(1, len(self.words)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in arrays.pieces(batches, "text"):
        for start in range(0, piece.num_rows, BLOCK_DOCUMENTS):
            yield piece.slice(start, BLOCK_DOCUMENTS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each word; the row without a word counts texts with any, and all words."""
    for batch in _blocks(batches):
        found = Postings(batch["text"])
        words = pa.array([*found.words.view(np.int64).tolist(), None], pa.int64())
        texts = np.append(np.bincount(found.which, minlength=len(found.words)), np.count_nonzero(found.lengths))
        totals = np.zeros(len(texts), np.int64)
        totals[-1] = found.lengths.sum()
        yield pa.record_batch({"word": words, "documents": texts.astype(np.int64), "words": totals})


def _question_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches):
        found = Postings(batch["text"])
        yield pa.record_batch({"item": batch["item"].take(found.texts), "item_id": batch["item_id"].take(found.texts), "word": found.words[found.which].view(np.int64)})


def _searcher(questions: pa.Table, documents: int, words: int, top: int):
    """Scores documents for questions, whose rows (item, item_id, word, weight) are in order of item."""
    items, first = np.unique(questions["item"].to_numpy(), return_index=True)
    names = questions["item_id"].combine_chunks().take(first)
    bounds = np.append(first, len(questions))
    asked, weights = questions["word"].to_numpy().view(np.uint64), questions["weight"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, bool, int]]] = defaultdict(list)
        for batch in _blocks(batches):
            block = ScoredBlock(Postings(batch["text"]), documents, words)
            ids = [(i is None, i or 0) for i in batch["doc_id"].to_pylist()]
            for start in range(0, len(items), BLOCK_QUESTIONS):
                edges = bounds[start : start + BLOCK_QUESTIONS + 1]
                mine = slice(edges[0], edges[-1])
                highest = block.bounds(asked[mine], weights[mine], edges - edges[0])
                threshold = np.array([-best[q][-1][0] if len(best[q]) == top else 1 for q in range(start, start + len(edges) - 1)])
                for q in np.flatnonzero((highest >= threshold).any(axis=0)).tolist():
                    own = slice(edges[q], edges[q + 1])
                    best[start + q] = _improved(best[start + q], block, highest[:, q], asked[own], weights[own], ids, top)
        rows = [(q, is_null, doc, -score) for q, found in best.items() for score, is_null, doc in found]
        which = np.array([row[0] for row in rows], np.int64)
        yield pa.record_batch({"item": items[which], "item_id": names.take(which), "doc_id": pa.array([None if row[1] else row[2] for row in rows], pa.int64()), "score": pa.array([row[3] for row in rows], pa.int64())})

    return run


def _improved(best: list[tuple[int, bool, int]], block: ScoredBlock, bounds: np.ndarray, asked: np.ndarray, weights: np.ndarray, ids: list[tuple[bool, int]], top: int) -> list[tuple[int, bool, int]]:
    """The best documents of one question after those of a block, which are scored by falling bound."""
    order = np.argsort(-bounds)
    for start in range(0, len(order), SCORED_AT_ONCE):
        threshold = -best[-1][0] if len(best) == top else 1
        texts = order[start : start + SCORED_AT_ONCE]
        texts = texts[bounds[texts] >= threshold]
        if not len(texts):
            break
        scores = block.scores(texts, asked, weights)
        better = scores >= threshold
        best = sorted(best + [(-score, *ids[text]) for score, text in zip(scores[better].tolist(), texts[better].tolist())])[:top]
    return best


class ScoredBlock:
    """Impacts of the words of some documents, and their sketches."""

    def __init__(self, postings: Postings, documents: int, words: int):
        self.postings = postings
        # Python's integers, since a long document's length times the number of documents may not fit 64 bits.
        longest = np.array([50 + 50 * n * documents // words for n in postings.lengths.tolist()], np.int64)
        counts = postings.counts
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 20 * longest[postings.texts])
        self.sketches = np.zeros((len(postings.lengths), PLACES), np.float32)
        places = postings.texts * PLACES + _places(postings.words)[postings.which]
        np.maximum.at(self.sketches.reshape(-1), places, self.impacts.astype(np.float32))

    def bounds(self, asked: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """For each document and question, a score that the exact one does not exceed."""
        weighed = np.zeros((PLACES, len(edges) - 1), np.float32)
        np.add.at(weighed, (_places(asked), np.repeat(np.arange(len(edges) - 1), np.diff(edges))), weights.astype(np.float32))
        return self.sketches @ weighed * _ROUNDING

    def scores(self, texts: np.ndarray, asked: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some documents for one question."""
        known, pairs = self.postings.words, self.postings.pairs
        place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
        held = known[place] == asked
        wanted = texts[:, None] * len(known) + place[held]
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return (np.where(pairs[at] == wanted, self.impacts[at], 0) * weights[held]).sum(axis=1)


def _places(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(PLACES)).astype(np.int64)
