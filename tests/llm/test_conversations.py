"""Repairs of conversations against a search through all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docketlens.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, kind string, n int"
REGULAR = re.compile(r"(s?(ua)+)?\Z")


def faults(rows: list[tuple]) -> list[str]:
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple], found: list[str]) -> tuple[int, str, str]:
    """The cheapest edits and their result, from all that cost no more than to delete every turn."""
    best = [4 * len(rows), "D" * len(rows), []]

    def search(i: int, cost: int, audit: str, result: list[tuple]) -> None:
        if cost > best[0]:
            return
        if i == len(rows) and REGULAR.match("".join(role[0] for role, _ in result)) and (cost, audit) < (best[0], best[1]):
            best[:] = [cost, audit, result]
        for role in ("user", "assistant"):
            search(i, cost + 3, audit + "I", [*result, (role, "")])
        if i < len(rows):
            search(i + 1, cost + 4, audit + "D", result)
            if found[i] not in ("blank", "duplicate"):
                extra = 3 * (found[i] == "truncated")
                search(i + 1, cost + extra, audit + "K", [*result, rows[i]])
                for role in ("user", "assistant"):
                    search(i + 1, cost + 3 + extra, audit + "R", [*result, (role, rows[i][1])])

    search(0, 0, "", [])
    return best[0], best[1], "\n".join(f"{role}:{text}" for role, text in best[2])


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "and then", " \t", "", None, "Why? ", "é"]
    rows = [(conv, rng.choice([i, i, i + 2, None]), rng.choice(roles), rng.choice(texts)) for conv in [*range(150), None] for i in range(rng.randint(1, 5))]
    rng.shuffle(rows)
    return spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS).repartition(5).cache()


@pytest.mark.parametrize("in_memory", [1 << 20, 4])
def test_repairs_are_the_cheapest(spark, turns, monkeypatch, in_memory):
    monkeypatch.setattr(conversations, "MOVES_IN_MEMORY", in_memory)
    more = spark.createDataFrame([(999,), (999,), (3,)], "conv_id long")
    report = conversations.repair(turns, more).cache()
    grouped = defaultdict(list)
    for r in turns.collect():
        grouped[r.conv_id].append((r.turn is not None, r.turn or 0, " " if r.role is None else r.role, " " if r.text is None else r.text))
    grouped[999] = []
    assert report.count() == len(grouped)
    for r in report.collect():
        rows = sorted(grouped[r.conv_id])
        numbers = {turn for known, turn, *_ in rows if known}
        plain = [row[2:] for row in rows]
        found, initials = faults(plain), [role[:1] for role, _ in plain]
        cost, audit, text = cheapest(plain, found)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), plain
        assert (r.turns, r.blank, r.duplicate, r.truncated) == (len(rows), *(found.count(x) for x in ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)

    line = F.transform(F.array_sort(F.collect_list(F.struct("position", "role", "text"))), lambda x: F.concat(x["role"], F.lit(":"), x["text"]))
    repaired = conversations.repaired_turns(turns, report).groupBy("conv_id").agg(F.sha2(F.array_join(line, "\n"), 256).alias("digest"))
    digests = {r.conv_id: r.digest for r in repaired.collect()}
    empty = hashlib.sha256().hexdigest()
    assert all(digests.get(r.conv_id, empty) == r.repaired_sha256 for r in report.collect())


def test_long_conversations_and_empty_tables(spark, turns):
    assert conversations.repair(turns.limit(0)).count() == 0
    long = spark.range(30_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    long = long.union(spark.createDataFrame([(2, 5, "user", "long " * 400_000)], long.schema))
    found = {r.conv_id: r for r in conversations.repair(long).collect()}
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(30_000))
    assert (found[1].audit, found[1].repaired_sha256) == ("K" * 30_000, hashlib.sha256(text.encode()).hexdigest())
    assert (found[2].truncated, found[2].cost, found[2].audit) == (1, 4, "D")
