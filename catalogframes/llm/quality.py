"""A text quality classifier with supervised subword embeddings.

Each word and each of its character n-grams has a learned vector, found by hashing.  A
document is the mean of these vectors, and a softmax over two classes judges it.  The
vectors and the softmax are learned together by stochastic gradient descent on a bounded
sample of labelled documents.

After training, what a feature adds to the score is one number, so scoring is a sum over
words, and a word's numbers are worked out once for each task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.llm.text import map_batches
from catalogframes.session import materialize, ship_package

BUCKETS = 1 << 14
NGRAMS = (2, 3, 4)
#: Words whose features a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: The feature of a word that repeats the word before it.
REPEAT = 0


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of ``words``, and the index of the word that each belongs to."""
    whole = np.fromiter((crc32(w.encode()) for w in words), dtype=np.uint64, count=len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))  # letters to the word's end
    codes, owners = [whole], [np.arange(len(words))]
    for n in NGRAMS:
        at = np.flatnonzero(left >= n)
        code = np.full(len(at), n, dtype=np.uint64)
        for i in range(n):
            code = code * np.uint64(0x100000001B3) + letters[at + i]
        codes.append(code)
        owners.append(owner[at])
    mixed = np.concatenate(codes) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    return (mixed % np.uint64(BUCKETS - 1)).astype(np.int64) + 1, np.concatenate(owners)


def repeats(words: list[str]) -> int:
    return sum(map(eq, words, words[1:]))


@dataclass
class QualityModel:
    """What each feature adds towards label 1, and the bias."""

    gain: np.ndarray
    bias: float


def _bag(text: str | None) -> bytes:
    """The features of a text, as 16-bit buckets followed by their shares as 16-bit floats."""
    words = (text or "").split()
    counts = np.bincount(word_features(words)[0], minlength=BUCKETS) if words else np.zeros(BUCKETS, np.int64)
    counts[REPEAT] = repeats(words)
    held = np.flatnonzero(counts)
    return held.astype(np.uint16).tobytes() + (counts[held] / max(1, counts.sum()) * BUCKETS).astype(np.float16).tobytes()


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1000, dimensions: int = 8, steps: int = 1500,
          rate: float = 0.2, seed: int = 42) -> QualityModel:
    """Learns ``labels.quality`` (0 or 1) from the texts of the labelled ``docs``.

    At most ``rows_per_label`` documents of each label are taken, in the order of a hash of
    their id, and weighed so that scores keep the labels' shares.  Other labels, NULL among
    them, and labels without a document don't count.  With no rows at all every score is
    0.5; with one label alone the scores lean to it.
    """
    ship_package(docs.sparkSession)
    marks = (docs.select("doc_id").join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label")), "doc_id")
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    marks = materialize(marks, "labelled-documents")
    counts = {r.label: r["count"] for r in marks.groupBy("label").count().collect()}
    if not counts:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    some = [marks.where(F.col("label") == label).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows_per_label)
            for label in sorted(counts)]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = pa.array([_bag(t.as_py()) for t in batch.column("text")], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), bags, batch.column("label").cast(pa.int32())], ["doc_id", "bag", "label"])

    sample = F.broadcast(reduce(DataFrame.unionByName, some))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("doc_id").cast("string"), "text", "label")
    # Rows come in no fixed order, and an id may have several texts.
    found = sorted({(r["doc_id"], r["bag"], r["label"]) for r in map_batches(texts, run, "doc_id string, bag binary, label int").toArrow().to_pylist()})
    found = [row for row, before in zip(found, [(None,), *found]) if row[0] != before[0]]
    x = [(np.frombuffer(b, np.uint16, len(b) // 4), np.frombuffer(b, np.float16, offset=len(b) // 2)) for _, b, _ in found]
    y = np.array([label for *_, label in found])
    share = np.array([counts.get(k, 0) for k in (0, 1)]) / sum(counts.values())
    weight = (share / np.maximum(np.bincount(y, minlength=2), 1) * len(y))[y]
    return fit(x, y, weight, dimensions, steps, rate, seed)


def fit(x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, weight: np.ndarray, dimensions: int, steps: int, rate: float, seed: int) -> QualityModel:
    """Gradient descent on feature vectors and softmax; ``x`` has the buckets and shares of each row's features."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1 / np.sqrt(dimensions), (BUCKETS, dimensions)).astype(np.float32)
    out = random.normal(0, 0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    for step in range(steps):
        rows = random.integers(len(y), size=32)
        pace = np.float32(rate * (1 - step / steps))
        mean = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for own, row in zip(mean, rows):
            own[x[row][0]] = x[row][1]
        mean /= np.float32(np.sqrt(BUCKETS))
        hidden = mean @ vectors
        scores = hidden @ out + bias
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(rows)), y[rows]] -= 1
        error = chance * (weight[rows] / len(rows))[:, None].astype(np.float32)
        back = error @ out.T
        out -= pace * hidden.T @ error
        bias -= pace * error.sum(axis=0)
        vectors -= pace * mean.T @ back
    gain = vectors.astype(np.float64) @ (out[:, 1] - out[:, 0]) * np.sqrt(BUCKETS)
    return QualityModel(gain, float(bias[1] - bias[0]))


class Scorer:
    """Scores texts and remembers what their words add."""

    def __init__(self, model: QualityModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.sums = np.zeros((0, 2))

    def learn(self, words: set[str]) -> None:
        new = sorted(words - self.index.keys())
        if not new:
            return
        if len(self.index) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = sorted(words)
        bucket, owner = word_features(new)
        sums = np.stack([np.bincount(owner, self.model.gain[bucket], len(new)), np.bincount(owner, minlength=len(new))], axis=1)
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.sums = np.concatenate([self.sums, sums])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        words = [(t or "").split() for t in texts]
        self.learn(set(chain.from_iterable(words)))
        logits = np.empty(len(texts))
        for i, own in enumerate(words):
            gain, features = self.sums[np.fromiter(map(self.index.__getitem__, own), np.int64, len(own))].sum(axis=0)
            same = repeats(own)
            logits[i] = self.model.bias + (gain + same * self.model.gain[REPEAT]) / max(1, features + same)
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, the chance of label 1 from 0 to 1.

    Only the text counts.  A text that is NULL, empty or blank has the score of the
    labels' shares alone.  Repeated rows have equal scores; a column of that name is
    replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)
    docs = docs.withColumn(column, F.lit(0.0))

    def run(batches):
        scorer = Scorer(sent.value)
        for batch in batches:
            for start in range(0, max(1, batch.num_rows), 256):
                some = batch.slice(start, 256)
                found = pa.array(scorer.scores(some.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([found if f.name == column else some.column(f.name) for f in some.schema], schema=some.schema)

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks a fixed fifth of all documents, to be left out of training for a test."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
