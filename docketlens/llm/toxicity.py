"""A toxicity classifier that does not react to the mere mention of groups of people.

A text is the set of its words; the score is a logistic function of the words'
weights.  For training, each labelled text that names a group gets a counterfactual
twin in which another group is named.  The loss adds the squared difference of the
two scores, so that weight moves off the group names and onto the insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays
from docketlens.llm.logistic import sigmoid

#: Words that name a group of people; each is exchanged for another of its line.
GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "old", "young"),
)
#: Labelled texts used for training.
SAMPLE_TEXTS = 16_000
BUCKET_BITS = 18
COUNTERFACTUAL_WEIGHT = 1.0
RIDGE = 1e-4
RARE, NEUTRAL = 4, 0.7
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    offset: float

    def scores(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(_sums(self.weights[words], offsets) + self.offset)


def text_words(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each distinct word of each text, and the offsets between texts."""
    data, offsets = arrays.text_bytes(column)
    data = arrays.LOWER[data]
    starts, ends = arrays.runs(_WORD[data], offsets)
    buckets = (arrays.word_hashes(data, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    pairs = np.unique(text << BUCKET_BITS | buckets)
    return pairs & ((1 << BUCKET_BITS) - 1), np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(offsets)))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[offsets])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits a model to texts labelled 1 (toxic) or 0.

    At most `SAMPLE_TEXTS` texts are used, those with the lowest hashes, so the same
    table gives the same model.  Rows without text or label are left out.  Without
    any, all texts score 0.5.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.pieces(batches, "text"):
            words, offsets = text_words(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words, pa.int32()))
            yield pa.record_batch({"order": batch["order"], "label": batch["label"], "words": lists})

    words = known.withColumn("order", F.xxhash64("text")).mapInArrow(run, "order long, label int, words array<int>")
    table = words.orderBy("order").limit(SAMPLE_TEXTS).toArrow()
    if not len(table):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    lists = table["words"].combine_chunks()
    return train(lists.flatten().to_numpy().astype(np.int64), np.append(0, np.cumsum(lists.value_lengths().to_numpy())), table["label"].to_numpy())


def train(words: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 250) -> ToxicityModel:
    """Full-batch Adam on the logistic loss, the ridge and the counterfactual penalty.

    Both classes weigh the same.  Words are scaled by how much likelier they are in
    one class, so that rare telling words are learned before frequent neutral ones;
    words that are about as likely in both, or in fewer than `RARE` texts, have no weight.
    """
    size = 1 << BUCKET_BITS
    owner = np.repeat(np.arange(len(labels)), np.diff(offsets))
    share = np.array([np.sum(labels == 0), np.sum(labels == 1)])
    counts = [np.bincount(words[labels[owner] == kind], minlength=size) for kind in (0, 1)]
    scale = np.abs(np.log((counts[1] + 0.5) / (share[1] + 1)) - np.log((counts[0] + 0.5) / (share[0] + 1)))
    other = _counterparts()
    used = np.flatnonzero((counts[0] + counts[1] >= RARE) & (scale >= NEUTRAL) | (other >= 0))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    telling = place[words] >= 0
    named = np.flatnonzero(other[words] >= 0)
    removed, added, twin = place[words[named]], place[other[words[named]]], owner[named]
    words, owner, scale = place[words[telling]], owner[telling], scale[used]
    importance = (0.5 / np.maximum(share, 1))[labels]

    weights, offset = np.zeros(len(used)), 0.0
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        scaled = weights * scale
        total = np.bincount(owner, scaled[words], len(labels)) + offset
        odds = sigmoid(total)
        other_odds = sigmoid(total + np.bincount(twin, scaled[added] - scaled[removed], len(labels)))
        gap = 2 * COUNTERFACTUAL_WEIGHT * importance * (odds - other_odds)
        there = gap * other_odds * (1 - other_odds)
        error = importance * (odds - labels) + gap * odds * (1 - odds) - there
        slope = np.bincount(words, error[owner], len(used))
        slope += np.bincount(removed, there[twin], len(used)) - np.bincount(added, there[twin], len(used))
        slope = np.append(slope * scale + RIDGE * weights, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights, offset = weights - move[:-1], offset - move[-1]
    result = np.zeros(size)
    result[used] = weights * scale
    return ToxicityModel(result, float(offset))


def _counterparts() -> np.ndarray:
    """For the bucket of each group name, that of the name it is exchanged for; else -1."""
    other = np.full(1 << BUCKET_BITS, -1)
    for line in GROUPS:
        buckets = text_words(pa.array(line))[0]
        other[buckets] = np.roll(buckets, 1)
    return other


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher: likelier toxic), predicted (1 from 0.5 on).

    The whole text counts; null, empty and wordless texts get the score of no words.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.pieces(batches, "text"):
            scores = model.scores(*text_words(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))})

    return docs.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text the model does not find toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.pieces(batches, text):
            yield batch.filter(pa.array(model.scores(*text_words(batch[text])) < 0.5))

    return docs.mapInArrow(run, docs.schema)
