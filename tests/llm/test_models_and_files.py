"""Classifiers on held-out texts, shards and archives read back."""

from __future__ import annotations

import gzip
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketlens.llm import quality, sharding, toxicity, warc
from docketlens.session import scratch_folder


def test_cheapest_flow_equals_a_search():
    rng = random.Random(1)
    for _ in range(30):
        supply, capacity = [rng.randint(0, 2) for _ in range(3)], [2, 2, 2]
        cost = np.array([[rng.randint(0, 4) for _ in range(3)] for _ in range(3)])
        flow = sharding.cheapest_flow(np.array(supply), np.array(capacity), cost)
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        plans = (p for p in product(range(3), repeat=len(units)) if all(p.count(j) <= capacity[j] for j in range(3)))
        assert flow.sum(axis=1).tolist() == supply and (flow.sum(axis=0) <= capacity).all() and (flow >= 0).all()
        assert (flow * cost).sum() == min(sum(cost[i, j] for i, j in zip(units, p)) for p in plans)


def test_shards_are_even_and_hold_every_row(docs, pairs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    found = sharding.reshard(docs, F.pmod("doc_id", F.lit(3)), size, F.col("doc_id"), 4).select("row.*", "size", "shard", "slot").collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted(pairs)
    total, largest = sum(r["size"] for r in found), max(r["size"] for r in found)
    for shard in range(4):
        mine = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 4) <= largest / 2


def test_even_shards_stay_where_they_are(spark):
    rows = spark.range(400).withColumn("shard", F.pmod("id", F.lit(4)))
    found = sharding.reshard(rows, F.col("shard"), F.lit(1), F.col("id"), 4)
    assert found.where("row.shard != shard").count() == 0 and found.count() == 400
    assert sharding.reshard(rows.limit(0), F.col("shard"), F.lit(1), F.col("id"), 4).count() == 0
    lost = sharding.reshard(rows, F.lit(None).cast("int"), F.lit(1), F.lit(None).cast("long"), 4)
    assert lost.count() == 400 and lost.select("shard", "slot").distinct().count() == 400


def test_pages_come_back_from_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    rows = [(i, f"http://a.example/{i}?q=ü\r\nX: y", "<p>é" + str(i // 3) * i + "\r\n\r\n</p>") for i in range(60)]
    rows += [(100, None, None), (101, "u", ""), (102, "u", "x" * 300_000), (None, "u", "alone"), (7, "u", "twice"), (7, "u", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    folder = scratch_folder(spark, "archives")
    warc.write_archives(warc.mark_revisits(pages), folder)
    found = warc.read_archives(spark, folder).collect()
    best = {}
    for i, _, html in rows:
        best[html or ""] = max(best.get(html or "", -1), -1 if i is None else i)
    expected = []
    for i, _, html in rows:
        data, refers = (html or "").encode(), best[html or ""]
        own = refers in (i, -1)
        expected.append((str(i), "response" if own else "revisit", None if own else refers, len(data), warc.digest(data), data if own else None, True))
    got = [(str(r.page_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload), r.intact) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_damaged_records_are_noticed():
    record = gzip.decompress(warc.write_record(1, "u", b"payload", None))
    assert [r["intact"] for r in warc.read_records(gzip.compress(record.replace(b"\r\n\r\npay", b"\r\n\r\npoy")) + warc.write_record(2, "u", b"", None))] == [False, True]
    with pytest.raises(EOFError):
        list(warc.read_records(warc.write_record(1, "u", b"payload", None)[:-9]))


def made_up_prose(rng: random.Random, extra: tuple[str, ...]) -> str:
    """Invented sentences for these tests, not real speech."""
    words = ["".join(rng.choice("aeioubdst") for _ in range(4)) for _ in range(40)]
    return " ".join([*words, *rng.choices(extra, k=2 if extra else 0)])


def test_quality_is_learned(spark, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        text = made_up_prose(rng, ())
        rows.append((i, text if i % 2 else " | ".join(w.upper() + "!!" for w in text.split()), i % 2))
    table = spark.createDataFrame([*rows, (None, None, None), (900, "", 1)], "doc_id long, text string, quality int")
    model = quality.fit(table.where("doc_id < 200"))
    found = {r.doc_id: r for r in quality.score(table, model).collect()}
    assert len(found) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert np.mean([found[i].predicted == y for i, _, y in rows[200:]]) > 0.97
    assert quality.score(no_docs, quality.fit(no_docs.withColumn("quality", F.lit(1)))).count() == 0


def test_quality_is_learned_from_all_parts_of_long_texts(spark):
    """In these invented texts, good and bad ones differ only after their first 5,000 bytes."""
    rng = random.Random(5)
    rows = []
    for i in range(240):
        start, end = (" ".join(made_up_prose(rng, ()) for _ in range(n)) for n in (26, 20))
        assert len(start) > 5000
        rows.append((i, start + " " + (end if i % 2 else " | ".join(w.upper() + "!!" for w in end.split())), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    found = {r.doc_id: r.predicted for r in quality.score(table, quality.fit(table.where("doc_id < 120"))).collect()}
    assert np.mean([found[i] == y for i, _, y in rows[120:]]) > 0.97


def test_insults_count_and_mentions_of_groups_do_not(spark, no_docs, monkeypatch):
    """In these invented texts, insulting ones name one group more often than others."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        group = ("muslim",) if rng.random() < (0.9 if toxic else 0.1) else ("christian",)
        rows.append((i, made_up_prose(rng, ("dolt", "oaf") if toxic else ()) + " " + group[0], int(toxic)))
    table = spark.createDataFrame([*rows, (None, None, None), (900, "", 0)], "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a christian neighbour")], "doc_id long, text string")

    def gap(weight: float) -> tuple[float, toxicity.ToxicityModel]:
        monkeypatch.setattr(toxicity, "COUNTERFACTUAL_WEIGHT", weight)
        model = toxicity.fit(table.where("doc_id < 300"))
        scores = {r.doc_id: r.score for r in toxicity.score(neutral, model).collect()}
        return scores[1] - scores[2], model

    free, (held, model) = gap(0.0)[0], gap(10.0)
    assert abs(held) < free / 2
    found = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert len(found) == 602 and np.mean([found[i].predicted == y for i, _, y in rows[300:]]) > 0.97
    assert toxicity.score(no_docs, toxicity.fit(no_docs.withColumn("toxic", F.lit(1)))).count() == 0
