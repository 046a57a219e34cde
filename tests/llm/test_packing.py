"""Packed sequences hold every token once, with little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from docketlens.llm import packing
from docketlens.llm.tokenizer import TextEncoder


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def put_together(pieces: list) -> tuple[list[list[int]], dict[int, int]]:
    """The documents' tokens and the sequences' lengths, after a check that neither has gaps."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece.length > 0
        documents[piece.doc_id, piece.doc_tokens].append((piece.start, ids))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(length for _, length in parts[:i]) for i in range(len(parts))]
    found = []
    for (_, tokens), parts in documents.items():
        parts.sort()
        joined = [i for _, ids in parts for i in ids]
        assert len(joined) == tokens and all(start == sum(len(ids) for _, ids in parts[:i]) for i, (start, _) in enumerate(parts))
        found.append(joined)
    return found, {sequence: sum(length for _, length in parts) for sequence, parts in sequences.items()}


@pytest.mark.parametrize(("window", "block"), [(1024, 256), (64, 8)])
def test_every_token_lies_in_one_sequence(docs, pairs, vocabulary, monkeypatch, window, block):
    monkeypatch.setattr(packing, "BLOCK_WINDOWS", block)
    tokenizer = Tokenizer.from_str(vocabulary)
    found, lengths = put_together(packing.pack(docs.coalesce(2), vocabulary, window=window).collect())
    assert sorted(found) == sorted([*tokenizer.encode(text, add_special_tokens=False).ids, 0] for _, text in pairs)
    assert max(lengths.values()) <= window
    padding = len(lengths) * window - sum(lengths.values())
    # Each block may leave one window and a hundredth of its tokens; each of two tasks has a smaller last block.
    blocks = sum(lengths.values()) // (block * window) + 2
    assert padding <= 0.01 * sum(lengths.values()) + blocks * window


def test_odd_rows_and_a_very_long_text(spark, odd_ids, no_docs, vocabulary):
    pieces = packing.pack(odd_ids, vocabulary).collect()
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0) and sum(p.start == 0 for p in pieces) == 8
    assert sum(p["ids"] == bytes(4) for p in pieces) == 2
    assert packing.pack(no_docs, vocabulary).count() == 0
    long = spark.createDataFrame([(1, "words and more " * 300_000), (2, None)], "doc_id long, text string")
    found, lengths = put_together(packing.pack(long.coalesce(1), vocabulary).collect())
    assert sorted(map(len, found)) == [1, 900_002] and len(lengths) <= 900_003 // 1024 + 2


def test_differencing_is_near_the_best_deal():
    rng = random.Random(2)
    for _ in range(60):
        sizes, count = np.array([rng.randint(1, 20) for _ in range(7)]), rng.randint(1, 4)
        deals = (np.bincount(deal, sizes, minlength=count) for deal in product(range(count), repeat=len(sizes)))
        best = min(sums.max() for sums in deals)
        dealt = packing.difference(sizes, count)
        assert len(dealt) == 7 and 0 <= dealt.min() and dealt.max() < count
        assert np.bincount(dealt, sizes).max() <= 1.25 * best + 1
    assert packing.difference(np.array([5, 4, 3, 3, 3]), 2).tolist() in ([0, 0, 1, 1, 1], [1, 1, 0, 0, 0], [0, 1, 0, 1, 1], [1, 0, 1, 0, 0], [0, 1, 1, 0, 1], [0, 1, 1, 1, 0])


def test_ids_equal_the_tokenizers_library(vocabulary):
    tokenizer, encoder = Tokenizer.from_str(vocabulary), TextEncoder(vocabulary)
    odd = ["", "a\n\n<|endoftext|>b", " \n <|endoftext|>\t\t", "\n" * 50 + "a", "a" * 5000, "\x85\x85 x\x1c\x1d", "it's  WE'LL 's", "日本語 👩‍👩‍👧 ½ ²  "]
    for text in [*odd, "".join(map(chr, range(0xD800))), " ".join(map(chr, range(0xE000, 0x20000)))]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
