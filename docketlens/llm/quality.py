"""Quality scores from compression with two dictionaries.

One Zstandard dictionary is built from texts labelled good, one from texts labelled
bad.  A text is compressed with each; the difference of the compressed sizes, in
relation to the text's length, says which it resembles.  A logistic curve fitted to
labelled texts that went into neither dictionary turns the difference into a score.

All of a text is compressed, but piece by piece: a long text compressed in one go
finds its matches in itself, and the dictionaries would hardly count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays
from docketlens.llm.logistic import fit_line, sigmoid
from docketlens.llm.storage import saved

#: Labelled texts of each class that are used for fitting.
SAMPLE_TEXTS = 2_000
#: Bytes of text compressed at once, and pieces of this size that a dictionary is trained on at most.
PIECE_BYTES, SAMPLE_PIECES = 4_000, 2_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """How much shorter each text gets with the good dictionary than with the bad one, per byte."""
        good, bad = _compressor(self.good), _compressor(self.bad)

        def gain(text: bytes) -> int:
            parts = [text[at : at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]
            return sum(len(bad.compress(x)) - len(good.compress(x)) for x in parts)

        return np.array([gain(x) / (len(x) + 16) for x in texts])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.slope * self.differences(texts) + self.offset)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fits a model to texts labelled 1 (good) or 0 (bad).

    At most `SAMPLE_TEXTS` different texts of each class are used, those with the lowest
    hashes, so the same table gives the same model.  Half of them make the dictionaries,
    from pieces of all their parts, and half the curve.  Rows without text or label are
    left out.  With fewer than eight texts of a class, the score is 0.5 for all texts.
    """
    known = labelled.select(F.encode(F.col(text), "utf-8").alias("data"), F.col(label).cast("int").alias("label"))
    known = known.where("length(data) > 0 and label in (0, 1)").withColumn("hash", F.xxhash64("data"))
    hashes = known.select("label", "hash").distinct()
    picked = [[row.hash for row in hashes.where(F.col("label") == kind).orderBy("hash").limit(SAMPLE_TEXTS).collect()] for kind in (0, 1)]
    if min(map(len, picked)) < 8:
        return QualityModel(b"", b"", 0.0, 0.0)
    roles = [(kind, value, i % 2 == 1) for kind in (0, 1) for i, value in enumerate(picked[kind])]
    roles = labelled.sparkSession.createDataFrame(roles, "label int, hash long, curve boolean")
    sample = saved(known.join(F.broadcast(roles), ["label", "hash"]).dropDuplicates(["label", "hash"]))

    bad, good = (_dictionary(_pieces(sample.where((F.col("label") == kind) & ~F.col("curve")))) for kind in (0, 1))
    values = _differences(sample.where("curve"), QualityModel(good, bad, 1.0, 0.0)).orderBy("label", "difference").toPandas()
    slope, offset = fit_line(values["difference"].to_numpy(), values["label"].to_numpy(float))
    return QualityModel(good, bad, slope, offset)


def _pieces(texts: DataFrame) -> list[bytes]:
    """Pieces of the texts; if there are too many, each has the same chance, wherever in a text it lies."""
    starts = F.sequence(F.lit(1), F.length("data"), F.lit(PIECE_BYTES))
    cut = F.transform(starts, lambda at: F.struct(F.xxhash64("hash", at).alias("rank"), F.substring("data", at, F.lit(PIECE_BYTES)).alias("data")))
    pieces = texts.select(F.explode(cut).alias("piece")).select("piece.*")
    return [bytes(row.data) for row in pieces.orderBy("rank").limit(SAMPLE_PIECES).collect()]


def _differences(texts: DataFrame, model: QualityModel) -> DataFrame:
    """label and difference of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.pieces(batches, "data"):
            yield pa.record_batch({"label": batch["label"], "difference": pa.array(model.differences(batch["data"].to_pylist()), pa.float64())})

    return texts.select("label", "data").mapInArrow(run, "label int, difference double")


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def score(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher: better), predicted (1 from 0.5 on).

    The whole text counts; a null text is scored as an empty one.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8").alias("data"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch["data"].to_pylist()) if batch.num_rows else np.zeros(0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64()), "predicted": pa.array((scores >= 0.5).astype(np.int32))})

    return docs.mapInArrow(run, f"doc_id {kind}, score double, predicted int")
