"""Finds passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are normalised to words: A-Z in lower case, and every character that is not
a letter, a digit or beyond ASCII parts words.  Each word of the benchmark gets two
characters of its own, so that a document becomes two characters per word, and an
item's windows become short strings.  The automaton then finds all windows in one
scan, and a match's position gives the word's number, which leads back to the bytes
of the original text.

A large benchmark takes several automata of bounded size.  Documents are written to
the shared folder between two of them, so that a task never holds more than one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm import arrays
from docketlens.llm.storage import saved

#: Benchmark words in one automaton, some 1.3 KB of memory each; more words take further scans.
WORDS_AT_ONCE = 100_000
#: Characters that a word's first character is one of, and its second. An automaton's
#: step searches the characters that may follow, so there are few of them.
_LETTERS = 500
#: Ids of items with their normalised words.
Block = list[tuple[str | None, list[bytes]]]
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_NORMAL = bytes(int(arrays.LOWER[b]) if _WORD[b] else 0x20 for b in range(256))
#: Stands for words that no item has.
_OTHER = "\0\0"


def benchmark_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, hits (numbers of the words in an item's
    window), spans (their byte ranges in the text) and items (ids of the items found).

    A window is `window` consecutive words of an item, or all words of a shorter one.
    A null or wordless text, or item, has no windows.  An item without an id marks
    words but is not listed.  Ids may repeat.  Other columns are not read.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(None).cast("array<long>").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    kind = found.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, n_words long, hits array<long>, items array<string>, spans array<struct<start: long, end: long>>"
    for number, (block, last) in enumerate(_blocks(items, item_id, item_text, window)):
        found = (saved(found) if number else found).mapInArrow(_scanner(block, window, last), schema)
    return found.drop("text")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """The rows, with all their columns, whose text is not taken from an item.

    A text that holds `window` consecutive words of an item goes.  An item of fewer
    words, such as a one-word answer, may well occur in any text; it only counts
    against one of which it makes up more than half.
    """
    for number, (block, _) in enumerate(_blocks(items, item_id, item_text, window)):
        docs = (saved(docs) if number else docs).mapInArrow(_filter(block, window, text), docs.schema)
    return docs


def _blocks(items: DataFrame, item_id: str, item_text: str, window: int) -> Iterator[tuple[Broadcast[Block], bool]]:
    """The items in blocks of `WORDS_AT_ONCE` words at most, and whether a block is the last; there is always one.

    A longer item is cut into parts that overlap by a word less than a window, so that
    each window lies in one of them.  The driver holds one block at a time.
    """
    send = items.sparkSession.sparkContext.broadcast
    block, size = [], 0
    for name, text in items.select(F.col(item_id).cast("string"), F.col(item_text)).toLocalIterator():
        words = normal_words(text)
        for start in range(0, max(1, len(words) - window + 1), WORDS_AT_ONCE - window + 1):
            part = words[start : start + WORDS_AT_ONCE]
            if size + len(part) > WORDS_AT_ONCE:
                yield send(block), False
                block, size = [], 0
            block.append((name, part))
            size += len(part)
    yield send(block), True


def _filter(block: Broadcast[Block], window: int, text: str):
    def taken(words: str, automaton: ahocorasick.Automaton) -> bool:
        return any(size == window or 4 * size > len(words) for _, (size, _) in automaton.iter(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, automaton = _automaton(block, window)
        for batch in arrays.pieces(batches, text):
            coded = (_coded(x, letters) for x in batch[text].cast(pa.binary()).to_pylist())
            yield batch.filter(pa.array([not (x and len(automaton) and taken(x, automaton)) for x in coded], pa.bool_()))

    return run


def _coded(text: bytes | None, letters: dict[bytes, str]) -> str:
    return "".join(map(letters.get, normal_words(text), repeat(_OTHER)))


def normal_words(text: str | bytes | None) -> list[bytes]:
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_NORMAL).split()


def _scanner(block: Broadcast[Block], window: int, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, automaton = _automaton(block, window)
        for batch in arrays.pieces(batches, "text"):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            counts, hits, items, spans = [], [], [], []
            for text, old_hits, old_items in zip(texts, batch["hits"].to_pylist(), batch["items"].to_pylist()):
                words = _coded(text, letters)
                marked, names = set(old_hits or ()), set(old_items or ())
                if words and len(automaton):
                    for place, (size, owners) in automaton.iter(words):
                        end = place // 2 + 1
                        marked.update(range(end - size, end))
                        names.update(owners)
                counts.append(len(words) // 2)
                hits.append(sorted(marked))
                items.append(sorted(names))
                spans.append(_spans(text, hits[-1]) if last and marked else [])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.nulls(len(texts), pa.string()) if last else batch["text"],
                    "n_words": pa.array(counts, pa.int64()),
                    "hits": pa.array(hits, pa.list_(pa.int64())),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                }
            )

    return scan


@lru_cache(maxsize=1)
def _automaton(block: Broadcast[Block], window: int) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    letters: dict[bytes, str] = {}
    owners: dict[str, set[str]] = defaultdict(set)
    for name, words in block.value:
        coded = "".join(letters.setdefault(w, _letters(len(letters))) for w in words)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            owners[coded[2 * start : 2 * (start + window)]] |= {name} - {None}
    automaton = ahocorasick.Automaton()
    for key, names in owners.items():
        automaton.add_word(key, (len(key) // 2, tuple(names)))
    if owners:
        automaton.make_automaton()
    return letters, automaton


def _letters(number: int) -> str:
    """Two characters for a word; none is used in both places, so that a match starts with a word."""
    first, second = divmod(number, _LETTERS)
    return chr(1 + first) + chr(1 + _LETTERS + second)


def _spans(text: bytes, hits: list[int]) -> list[dict[str, int]]:
    """Byte ranges of consecutive hit words."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = arrays.runs(_WORD[data], np.array([0, len(data)]))
    hit = np.array(hits)
    new = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
    until = np.append(new[1:], len(hit)) - 1
    return [{"start": s, "end": e} for s, e in zip(starts[hit[new]].tolist(), ends[hit[until]].tolist())]
