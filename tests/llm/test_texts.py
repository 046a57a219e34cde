"""Exact copies, benchmark passages and tokens, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketlens.llm import bpe, decontamination, exact_dedup


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("block", [1 << 14, 64])
def test_equal_texts_share_a_name(docs, pairs, block):
    groups = defaultdict(list)
    for i, t in pairs:
        groups[lower(t)].append(i)
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, block_bytes=block).collect()}
    assert len(found) == len(pairs)
    for i, t in pairs:
        group = groups[lower(t)]
        assert tuple(found[i]) == (i, max(group), len(group), i == max(group), hashlib.sha256(lower(t).encode()).hexdigest())


def test_colliding_fingerprints_are_replaced(docs, monkeypatch):
    expected = sorted(exact_dedup.exact_duplicates(docs).collect())
    good, seeds = exact_dedup.fingerprint, []

    def weak(block, seed):
        seeds.append(seed)
        return good(block, seed) if seed else F.struct((F.length(block) % 5).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))

    monkeypatch.setattr(exact_dedup, "fingerprint", weak)
    assert sorted(exact_dedup.exact_duplicates(docs).collect()) == expected
    assert set(seeds) == {0, 1}


def test_exact_copies_with_odd_ids(odd_ids, no_docs):
    found = exact_dedup.exact_duplicates(odd_ids).collect()
    assert len(found) == 8 and sum(r.kept for r in found) == 3
    assert {(r.keep_id, r.group_size) for r in found} == {(2, 5), (1, 1), (1, 2)}
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("scans", [1, 3])
def test_benchmark_words_are_found(spark, docs, pairs, scans, monkeypatch):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = [t for _, t in pairs if len(t) > 300]
    items = [(1, long[0][20:200].upper()), (2, long[3][:90]), (10, "One, TWO!"), (4, None), (5, "..."), (6, long[8]), (6, "not in any text"), (None, long[9][:99])]
    if scans > 1:
        words = sum(len(word.findall(lower(t or ""))) for _, t in items)
        monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", max(20, words // scans))
    windows = defaultdict(set)
    for i, t in items:
        w = word.findall(lower(t or ""))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(i))
    found = {r.doc_id: r for r in decontamination.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(found) == len(pairs)
    for i, t in pairs:
        w, hit, names = word.findall(lower(t)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (key := tuple(w[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[key] - {"None"}
        assert (found[i].n_words, found[i].hits, found[i].items) == (len(w), sorted(hit), sorted(names))
        marked = [x for s in found[i].spans for x in word.findall(lower(t.encode()[s.start : s.end].decode()))]
        assert marked == [w[k] for k in sorted(hit)]


def test_benchmark_of_more_words_than_characters_exist(spark):
    """Every word is a number that occurs once, so that a passage is an item's if its numbers follow each other there."""
    size, count = 1_000, 1_250
    items = spark.range(count).selectExpr("id AS item_id", f"concat_ws(' ', transform(sequence(id * {size}, id * {size} + {size - 1}), x -> concat('w', x))) AS text")
    starts = [0, 995, 299_990, 299_996, 777_123, 1_249_980]
    texts = [(k, " ".join(["other"] * 3 + [f"W{n}" for n in range(k, k + 14)])) for k in starts] + [(-1, "w1 w3 w5"), (-2, None), (-3, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    expected = {-1: ([], []), -2: ([], []), -3: ([], [])}
    for k in starts:
        first = [n for n in range(k, k + 5) if n // size == (n + 9) // size]
        expected[k] = (sorted({n + i - k + 3 for n in first for i in range(10)}), sorted({str(n // size) for n in first}))
    found = decontamination.benchmark_passages(docs, items).collect()
    assert {r.doc_id: (r.hits, r.items) for r in found} == expected
    kept = decontamination.drop_contaminated(docs, items)
    assert {r.doc_id for r in kept.collect()} == {k for k, (hits, _) in expected.items() if not hits}


def test_short_items_only_count_against_short_texts(spark):
    """Benchmark items and documents are made up for this test."""
    long = "which river runs past the old mill before it meets the sea"
    items = spark.createDataFrame([(1, "Paris"), (2, "the"), (3, long), (4, None)], "item_id long, text string")
    rows = [(1, "We took the train to Paris and the night bus back"), (2, "Paris!"), (3, f"Quiz: {long}?"), (4, "the the the"), (5, None), (6, "the mill")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [1, 4, 5, 6]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_tokens_equal_the_tokenizers_library(spark, docs, pairs, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    odd = ["a\n\n<|endoftext|>b", "a  <|endoftext|>  \n<|endoftext|>\t\t", "a <|endoftext|> b<|endoftext|><|endoftext|>!<|endoftext|>", " <|endoftext|>", "<|endoftext", "it's  we'll \n\n x\x1c\x1d y\x85", "!!<<|endoftext|>|>", "日本語 emoji 👩‍👩‍👧 ½ ²", "tabs\t\t\tand   spaces   "]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    encoded = bpe.encode(docs.select("doc_id", "text").union(more), vocabulary)
    found = {r.doc_id: r for r in bpe.decode(encoded, vocabulary).collect()}
    assert len(found) == len(pairs) + len(odd)
    for i, t in [*pairs, *((1000 + i, t) for i, t in enumerate(odd))]:
        ids = tokenizer.encode(t, add_special_tokens=False).ids
        assert found[i].ids == ids, t
        assert found[i].text == tokenizer.decode(ids, skip_special_tokens=False) == t


def test_any_ids_decode(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    rows = [(1, [447, 50256, 13]), (2, None), (3, []), (4, [15])]
    found = {r.doc_id: r.text for r in bpe.decode(spark.createDataFrame(rows, "doc_id int, ids array<int>"), vocabulary).collect()}
    assert found == {i: tokenizer.decode(ids or [], skip_special_tokens=False) for i, ids in rows}


def test_tokens_of_no_documents(no_docs, odd_ids, vocabulary):
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).count() == 0
    assert sorted(r.text for r in bpe.decode(bpe.encode(odd_ids, vocabulary), vocabulary).collect()) == sorted(r.text or "" for r in odd_ids.collect())
