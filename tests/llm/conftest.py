"""Made-up texts with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, chunk long, bucket string, u long"


def made_up_texts(count: int = 120, seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(900)]
    texts: list[str | None] = []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.choice([3, 30, 90, 300]))]
        if i % 3 == 1:
            text = texts[i - 1].split(" ")
            for _ in range(rng.randint(0, 1 + len(text) // 12)):
                text[rng.randrange(len(text))] = rng.choice(words)
        if i % 7 == 5:
            passage = (texts[5] if i > 5 else " ".join(rng.choice(words) for _ in range(70))).split(" ")[:70]
            text[len(text) // 2 : len(text) // 2] = passage
        texts.append(" ".join(text))
    odd = [None, "", " ", "\n\t", "one", "ONE", "One two", "a" * 1500, "ab" * 700 + "c" + "ab" * 300, " twice  spaced ", "é" * 250, "x y " * 400]
    return [*texts, *odd, *texts[:6]]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts under shuffled ids, with columns whose names operators use inside."""
    ids = list(range(len(texts)))
    random.Random(3).shuffle(ids)
    rows = [(i, t, "en", None, None, 5, "x", 1) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def odd_ids(spark):
    """Null and repeated ids, and whole rows repeated."""
    passage = "a long passage of words that comes again and again in many of these texts here"
    rows = [(None, passage), (None, passage), (1, passage), (1, "other " + passage), (1, None), (None, None), (2, passage), (2, passage)]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
