"""Secrets in texts, with a random forest that tells them from what only looks like one.

Every long run of key characters is a candidate, and so is whatever follows a word like
"password" or stands as the password of a URL, however short.  The forest judges it by its length and
characters, by how likely its character transitions are in ordinary words, by how much of
it a dictionary covers, by its file's path and by the words around it.  All of these are
learned from labelled findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.session import ship_package

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{16,}")
#: Words, in lower case, that announce a secret.
KEYS = ("password", "passwort", "passwd", "passphrase", "passcode", "pwd", "kennwort", "mot de passe", "contraseña", "пароль", "secret",
        "token", "credential", "api_key", "api-key", "apikey", "api key", "access_key", "access key", "accesskey",
        "private_key", "private key")
_KEYED = re.compile(rf"(?:{'|'.join(KEYS)})[\w-]*[\"'`]?(?:\s*(?::=|=>|[:=])\s*|\s+(?:(?:is|ist|est|es)\b:?\s+)?)"
                    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|`([^`\n]+)`|([^\s\"'`<>]*[^\s\"'`<>,;]))", re.IGNORECASE)
_URL_PASSWORD = re.compile(r"://[^\s/:@]*:([^\s/]+)@")
_WORD = re.compile(r"\w+")
#: Characters around a candidate in which its neighbours are looked for.
NEAR = 80


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of all that may be a secret; a value in a longer run is given beside it."""
    spans = {m.span() for m in CANDIDATE.finditer(text)}
    low = text.lower()
    if any(key in low for key in KEYS):
        # A value may itself be a word that announces the next one, as in "secret token: ...".
        at = 0
        while m := _KEYED.search(text, at):
            spans.add(m.span(m.lastindex))
            at = m.start(m.lastindex)
    if "://" in text:
        spans.update(m.span(1) for m in _URL_PASSWORD.finditer(text))
    return sorted(spans)


def around(text: str, start: int, end: int) -> tuple[str, str]:
    """The text just before and just after a candidate."""
    return text[max(0, start - NEAR):start], text[end:end + NEAR]


class Words:
    """What labelled findings say about words and characters."""

    def __init__(self, rows: list[tuple[str, str, str, str]], labels: np.ndarray) -> None:
        seen: dict[str, list[Counter]] = {"before": [Counter(), Counter()], "path": [Counter(), Counter()]}
        pairs, singles, ordinary = Counter(), Counter(), Counter()
        for (path, before, _, after), label in zip(rows, labels):
            seen["before"][label].update(set(self.near(before)))
            seen["path"][label].update(set(_WORD.findall(path.lower())))
            ordinary.update(_WORD.findall((before + " " + after).lower()))
        for word, n in ordinary.items():
            singles.update({c: n for c in word[:-1]})
            pairs.update({a + b: n for a, b in zip(word, word[1:])})
        self.likely = {p: log((n + 0.1) / (singles[p[0]] + 4)) for p, n in pairs.items()}
        self.rare = log(0.1 / 1000)
        self.fragments = {w[i:i + 4] for w in ordinary for i in range(len(w) - 3) if w.isalpha()}
        total = np.bincount(labels, minlength=2)
        self.odds = {k: {w: log((yes[w] + 1) / (total[1] + 2)) - log((no[w] + 1) / (total[0] + 2)) for w in yes | no}
                     for k, (no, yes) in seen.items()}

    @staticmethod
    def near(before: str) -> list[str]:
        return _WORD.findall(before.lower())[-3:]

    def features(self, path: str, before: str, candidate: str, after: str) -> list[float]:
        low, n = candidate.lower(), len(candidate)
        steps = [self.likely.get(low[i:i + 2], self.rare) for i in range(n - 1)]
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(low, low[1:])) / n
        covered = sum(low[i:i + 4] in self.fragments for i in range(n - 3)) / max(1, n - 3)
        near = [self.odds["before"].get(w, 0.0) for w in self.near(before)] or [0.0]
        paths = [self.odds["path"].get(w, 0.0) for w in _WORD.findall(path.lower())]
        return [n, sum(steps) / max(1, n - 1), changes, covered, sum(c.isdigit() for c in candidate) / n,
                sum(c.isupper() for c in candidate) / n, len(set(candidate)) / n, sum(c in "/._-" for c in candidate) / n,
                near[-1], sum(near), sum(paths), float(before.rstrip(" ")[-1:] in ("\"", "'", "=", ":")),
                float(after[:1] in "\"'" and after != ""), float(after[:1] == "@"),
                sum(not c.isalnum() and c not in "/._-" for c in candidate) / n]


def grow(x: np.ndarray, y: np.ndarray, random: np.random.Generator, depth: int) -> tuple:
    """A decision tree: (feature, threshold, low branch, high branch), or (share of secrets,)."""
    if depth == 0 or len(y) < 4 or y.min() == y.max():
        return (float(y.mean()),)
    best = None
    for f in random.choice(x.shape[1], size=round(x.shape[1] ** 0.5) + 1, replace=False):
        for at in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 16))):
            low = x[:, f] <= at
            if 0 < low.sum() < len(y):
                a, b = y[low], y[~low]
                impure = len(a) * a.mean() * (1 - a.mean()) + len(b) * b.mean() * (1 - b.mean())
                if best is None or impure < best[0]:
                    best = (impure, f, at)
    if best is None:
        return (float(y.mean()),)
    _, f, at = best
    low = x[:, f] <= at
    return int(f), float(at), grow(x[low], y[low], random, depth - 1), grow(x[~low], y[~low], random, depth - 1)


def chance(tree: tuple, row: list[float]) -> float:
    while len(tree) > 1:
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree[0]


class SecretForest:
    """Scores findings from 0 to 1; higher is likelier a secret."""

    def __init__(self, rows: list[tuple[str, str, str, str]], labels: np.ndarray, trees: int, depth: int, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.words = Words(rows, labels)
        x = np.array([self.words.features(*row) for row in rows])
        picks = (random.integers(len(labels), size=len(labels)) for _ in range(trees if rows else 0))
        self.trees = [grow(x[p], labels[p], random, depth) for p in picks]

    def score(self, path: str, before: str, candidate: str, after: str) -> float:
        row = self.words.features(path, before, candidate, after)
        return sum(chance(tree, row) for tree in self.trees) / max(1, len(self.trees))


def train(findings: DataFrame, max_rows: int = 4000, trees: int = 40, depth: int = 8, seed: int = 42) -> SecretForest:
    """Learns from ``findings``: ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    At most ``max_rows`` are taken, in the order of a hash.  NULL texts count as empty; rows
    without a candidate or label are left out.  If none is left, every score is 0.
    """
    texts = {c: F.substring(c, 1, 4 * NEAR) for c in ("path", "candidate", "after")} | {"before": F.right("before", F.lit(4 * NEAR))}
    some = findings.where("candidate <> '' AND is_secret IS NOT NULL").select(
        *[F.coalesce(texts[c], F.lit("")).alias(c) for c in ("path", "before", "candidate", "after")],
        F.col("is_secret").cast("int").alias("label"))
    # Only about twice as many as are taken get sorted, however many there are.
    mark, few = F.xxhash64(F.lit(seed), "candidate", "before"), min(1.0, (2 * max_rows + 100) / max(1, some.count()))
    few = some.where(F.shiftrightunsigned(mark, 33) <= int(few * (1 << 31)))
    rows = few.orderBy(F.shiftrightunsigned(mark, 33), mark, "label", "path", "after").limit(max_rows).collect()
    return SecretForest([tuple(r)[:4] for r in rows], np.array([r.label for r in rows], dtype=np.int64), trees, depth, seed)


def find_secrets(docs: DataFrame, forest: SecretForest, path: Column | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate of ``docs``: ``doc_id``, ``start``, ``end``, ``preview``, ``score``, ``is_secret``.

    ``start`` and ``end`` count characters of the whole text.  ``preview`` shows the first
    four characters, of short candidates a quarter, so that the result holds no secrets.  ``path`` tells where a
    document comes from.  Texts that are NULL or hold no candidate have no rows; repeated
    documents have theirs each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(forest)
    place = F.lit("") if path is None else F.coalesce(path.cast("string"), F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = sent.value
        for batch in batches:
            ids, found = [], []
            for i, (text, where) in enumerate(zip(batch.column("text").to_pylist(), batch.column("path").to_pylist())):
                for start, end in candidates(text or ""):
                    before, after = around(text, start, end)
                    score = judge.score(where, before, text[start:end], after)
                    ids.append(i)
                    found.append((start, end, text[start:min(start + 4, start + (end - start) // 4)], score, score >= threshold))
            columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5,
                                                      (pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(ids, pa.int32())), *columns],
                                             ["doc_id", "start", "end", "preview", "score", "is_secret"])

    return docs.select("doc_id", "text", place.alias("path")).mapInArrow(
        run, f"doc_id {kind}, start int, end int, preview string, score double, is_secret boolean")
