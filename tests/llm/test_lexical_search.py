"""Ranked documents against plain Python over every pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from docketlens.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, score long, rank string"


def terms(text: str | None) -> Counter:
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = [(i, counts) for i, text in docs if (counts := terms(text))]
    total = sum(sum(counts.values()) for _, counts in held)
    documents = Counter(word for _, counts in held for word in counts)
    found = []
    for item, text, *_ in items:
        scores = []
        for i, counts in held:
            longest = 50 + 50 * sum(counts.values()) * len(held) // total
            weight = {w: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * documents[w] + 1))) for w in terms(text) if w in counts}
            score = sum(weight[w] * (10**9 * counts[w] // (1000 * counts[w] + 20 * longest)) for w in weight)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        found += [(item, rank, None if null else i, -score) for rank, (score, null, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("limits", [{}, {"QUESTION_WORDS": 20, "BLOCK_QUESTIONS": 2, "BLOCK_DOCUMENTS": 7, "SCORED_AT_ONCE": 3, "PLACES": 16}])
@pytest.mark.parametrize("top", [5, 1000])
def test_best_documents_equal_a_full_search(spark, docs, pairs, monkeypatch, limits, top):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    long = [text for _, text in pairs if len(text) > 300]
    items = [(1, long[0][:200].upper()), (1, long[1]), (2, "one, TWO; one"), (3, None), (4, "..."), (None, long[2][50:120]), (5, "in no text at all"), (6, "é" * 250)]
    rows = [(i, text, 7, "x") for i, text in items]
    found = lexical_search.search(docs, spark.createDataFrame(rows, ITEMS), top=top).collect()
    assert sorted(map(tuple, found), key=str) == ranked(pairs, rows, top)


def test_ties_odd_ids_and_empty_tables(spark, odd_ids, no_docs):
    rows = [(1, "other passage", 7, "x"), (2, "other passage", 7, "x")]
    items = spark.createDataFrame(rows, ITEMS)
    docs = odd_ids.union(spark.createDataFrame([(9, "more other words"), (8, "more other words"), (7, "more"), (6, "")], odd_ids.schema))
    expected = ranked([tuple(r) for r in docs.collect()], rows, 4)
    assert sorted(map(tuple, lexical_search.search(docs, items, top=4).collect()), key=str) == expected
    assert lexical_search.search(no_docs, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.where("text is null"), items).count() == 0


def test_a_very_long_text_among_short_ones(spark):
    rows = [(1, "word other " * 400_000), (2, "word"), (3, "other thing"), (4, "nothing")]
    items = [(1, "word thing", 0, "")]
    found = lexical_search.search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, ITEMS))
    assert sorted(map(tuple, found.collect()), key=str) == ranked(rows, items, 50)
