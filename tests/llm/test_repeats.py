"""Repeated passages and near copies, against plain comparisons of all texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from docketlens.llm import chunks, near_dedup, repeat_index, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=[1 << 30, 4000])
def chunk_bytes(request, monkeypatch):
    """All texts in one chunk, or in many."""
    monkeypatch.setattr(chunks.chunk_count, "__defaults__", (request.param,))
    monkeypatch.setattr(substring_dedup, "BUCKET_KEYS", request.param // 100)


def test_words_of_earlier_documents_go(docs, pairs, chunk_bytes):
    first, words = {}, {i: WORD.findall(t) for i, t in pairs}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_windows(docs).collect()}
    assert len(found) == len(pairs)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert {k for s in found[i].removed for k in range(s.start, s.end)} == gone


@pytest.mark.parametrize("indexed", [2_000, 2, 0])
def test_repeated_bytes_go(docs, pairs, chunk_bytes, indexed, monkeypatch):
    monkeypatch.setattr(repeat_index, "INDEXED_CONTEXTS", indexed)
    data = {i: t.encode() for i, t in pairs}
    count = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    found = {r.doc_id: r for r in repeat_index.remove_repeated_strings(docs).collect()}
    assert len(found) == len(pairs)
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if count[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(found[i].kept) == bytes(np.frombuffer(t, np.uint8)[~gone])
        assert found[i].n_bytes == len(t)
        assert sum(s.end - s.start for s in found[i].removed) == gone.sum()
        assert len(found[i].removed) == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_matching_statistics_equal_a_plain_search():
    parts = [b"abracadabra", b"cadabra", b"aaaaaaaaaaaaaaaaaaaa", b"xabracadabrax", b"q", b"abracadabraaaaaaaaaaa"]
    text, sizes = np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts])
    places = [(i, k) for i, p in enumerate(parts) for k in range(len(p))]

    def common(a: bytes, b: bytes) -> int:
        return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    expected = [max(common(parts[i][k:], parts[j][m:]) for j, m in places if (j, m) != (i, k)) for i, k in places]
    assert repeat_index.matching_statistics(text, sizes).tolist() == expected


def components(sets: dict, percent: int) -> dict:
    names = {i: i for i in sets}

    def top(i):
        while names[i] != i:
            i = names[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                names[high] = low
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("length, block", [(2, 2 << 20), (5, 2 << 20), (2, 3000)])
def test_near_copies_form_components(docs, pairs, length, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    sets = {}
    for i, t in pairs:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    expected = components(sets, 80)
    found = near_dedup.near_duplicates(docs, shingle=length).collect()
    assert len(found) == len(pairs)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_different_texts_may_share_an_id(spark, texts):
    a, b, c, d, e = [t for t in texts[::3] if t and len(t) > 500][:5]
    rows = [(1, a), (1, b), (1, e), (2, a + " more"), (3, b + " more"), (None, c), (None, d), (4, c + " more"), (5, d + " more"), (6, e + " more")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.component_id, r.kept) for r in found if (r.doc_id or 0) > 1} == {2: (1, False), 3: (1, False), 4: (4, True), 5: (5, True), 6: (1, False)}
    assert sorted(r.component_id for r in found if r.doc_id is None) == [4, 5]


def test_odd_ids_and_empty_tables(odd_ids, no_docs):
    cut = defaultdict(list)
    for r in substring_dedup.remove_repeated_windows(odd_ids).collect():
        cut[r.doc_id].append(r.n_removed)
    assert {i: sorted(n) for i, n in cut.items()} == {None: [0, 0, 0], 1: [0, 16, 16], 2: [16, 16]}
    assert repeat_index.remove_repeated_strings(odd_ids, length=20).where("n_bytes > 0 and size(removed) = 1").count() == 6
    near = near_dedup.near_duplicates(odd_ids).collect()
    assert len(near) == 8 and {r.component_id for r in near if r.n_shingles} == {1}
    for operator in (substring_dedup.remove_repeated_windows, repeat_index.remove_repeated_strings, near_dedup.near_duplicates):
        assert operator(no_docs).count() == 0
