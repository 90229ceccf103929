"""Small corpora that the tests build, with odd rows in them.  All texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string, size int, task int, word int"


def document(doc_id, text, source="a"):
    return doc_id, text, "en", source, len(text or ""), "mine", 1, 2, 3


@pytest.fixture(scope="session")
def words():
    rng = random.Random(7)
    return ["".join(rng.choices("abcdefghinorstuéß", k=rng.randint(2, 9))) for _ in range(400)]


@pytest.fixture(scope="session")
def rows(words):
    """Ordinary texts; copies and near copies; texts without words, without an id, very long or repeated."""
    rng = random.Random(8)
    shared = ["  The Same Line in Many Documents \t", "another line that is found everywhere"]
    texts = []
    for i in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(shared))
        texts.append("\n".join(lines))
    texts += [None, "", " \n\t ", "\n\n", texts[3], texts[3], texts[5] + " x", " ".join(rng.choices(words, k=30_000)),
              "ÉTÉ été <|endoftext|> \x1c  ́x", shared[0].lower() + "\n" + shared[0]]
    out = [document(i * 3, t, [None, "a", "b", "ä"][i % 4] if i % 7 else "a") for i, t in enumerate(texts)]
    return out + [out[4], document(None, "no id but words"), document(-5, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
