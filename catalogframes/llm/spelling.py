"""Groups spelling variants of the words of a corpus: each rare form with the frequent one beside it.

The vocabulary is a trie held as a table of edges, and all words walk through it at once.  A
walk's state is the word, the letters it has still to read, and the node that it has reached,
with its one edit spent.  Each level joins all states with the edges and keeps those that find
their next letters; states that end where a word ends have found a neighbour.

The edit lies in one half of the word, so the other half leads straight to a node far down
the trie.  Edits in the second half are sought in the trie of the words, those in the first
half in the trie of the words read backwards.  Near the root, where most words share few
nodes, nothing branches and no node gathers the vocabulary.

An edge spans several letters, more at each level, so a few joins reach the end of long words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.llm.text import ascii_lower
from catalogframes.session import discard, materialize, ship_package

#: Letters that an edge spans at the first level, and how many times more at each further one.
FIRST_SPAN = 2
SPAN_GROWTH = 4
_BATCH_ROWS = 1 << 16


def words_in(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of ``letters`` in the whole texts.

    A-Z becomes lower case, other letters stay as they are.  NULL and empty texts have no words.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"[{letters}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """The words of a corpus with the form that each is most likely a variant of.

    ``words`` has a row for each occurrence of a ``word``; other columns don't matter.  Words
    of fewer than ``min_length`` characters or ``min_count`` occurrences, and NULL, are left
    out.  Two words are near if one inserted, deleted or replaced character turns one into
    the other.  Gives for each word:

    * ``form``: its most frequent near word (of equally frequent ones the first by code
      points), if that occurs at least ``factor`` times as often, else NULL;
    * ``root``: the last word reached from form to form, or the word itself;
    * ``n``, ``n_near``, ``form_n``: its occurrences, its near words and the form's occurrences.

    An empty table gives no rows.
    """
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = materialize(counted.where(F.col("n") >= min_count), "vocabulary")
    pairs = near_words(counted)
    best = (pairs.join(counted.select(F.col("word").alias("near"), "n"), "near").groupBy("word")
            .agg(F.min(F.struct((-F.col("n")).alias("rank"), "near")).alias("best"), F.count("*").alias("n_near")))
    known = materialize(counted.join(best, "word", "left").withColumn("form_n", -F.col("best.rank")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("form_n") >= factor * F.col("n"), F.col(c)).alias(a) for c, a in (("best.near", "form"), ("form_n", "form_n"))]),
        "forms")
    roots = _roots(known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``), in both orders, of distinct words one edit apart."""
    ship_package(vocabulary.sparkSession)
    words = vocabulary.select("word")
    longest = words.agg(F.max(F.char_length("word"))).first()[0] or 0
    steps = materialize(words.mapInArrow(_steps, "word string, node long, own string, rest string, after long, opens boolean"), "trie-steps")
    opened = steps.where("opens")
    dropped = opened.select("word", "rest", "node")
    # Of two words that differ in one character, the one with the smaller character looks for the other.
    # The character behind it must agree (at the end: be missing), which few branches fulfil.
    behind = F.substring("rest", 1, 1).alias("behind")
    branches = steps.select("node", F.col("own").alias("other"), behind, F.col("after").alias("branch")).distinct()
    replaced = (opened.select("word", "node", "own", "rest", behind).join(branches, ["node", "behind"]).where(F.col("other") > F.col("own"))
                .select("word", F.expr("substring(rest, 2)").alias("rest"), F.col("branch").alias("node")))
    states = materialize(dropped.unionByName(replaced), "trie-states")
    discard(steps)

    span, left = FIRST_SPAN, (longest + 1) // 2
    while left > 0:
        label = F.substring("rest", 1, span)
        edges = words.mapInArrow(lambda batches, span=span: _edges(batches, span), "node long, label string, child long").distinct()
        moved = (states.where("rest != ''").withColumn("label", label).join(edges, ["node", "label"])
                 .select("word", F.expr(f"substring(rest, {span + 1})").alias("rest"), F.col("child").alias("node")))
        before, states = states, materialize(states.where("rest = ''").unionByName(moved), "trie-states")
        discard(before)
        left, span = left - span, span * SPAN_GROWTH

    ends = words.mapInArrow(_ends, "node long, near string")
    # Nodes are known by their hashes, so what was found is looked at once more.
    found = states.join(ends, "node").where(F.levenshtein("word", "near") == 1).select("word", "near").distinct()
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(links: DataFrame) -> DataFrame:
    """Follows ``root`` from word to word to the end; each round doubles the steps made.

    Every step leads to a more frequent word, so there are no circles.
    """
    while True:
        links = materialize(links, "roots")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return links
        links = joined.select("word", F.coalesce("next", "root").alias("root"))


# ----------------------------------------------------------------------------- the trie


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[int], int]]:
    """Each word, forwards and backwards, with its nodes from the middle on and the first place for edits.

    ``nodes[i]`` is the node after ``len(word) // 2 + i`` characters.
    """
    for batch in batches:
        for word in batch.column(0).to_pylist():
            half = len(word) // 2
            for backwards, text in enumerate((word, word[::-1])):
                path = xxhash.xxh64(text[:half].encode(), seed=backwards)
                nodes = [path.intdigest()]
                for letter in text[half:]:
                    path.update(letter.encode())
                    nodes.append(path.intdigest())
                yield word, text, [n - (1 << 64) if n >> 63 else n for n in nodes], len(word) - half if backwards else half


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each step of a word through the trie, the node two letters on, and whether the word may spend its edit there."""
    schema = pa.schema([("word", pa.string()), ("node", pa.int64()), ("own", pa.string()), ("rest", pa.string()),
                        ("after", pa.int64()), ("opens", pa.bool_())])
    return _batches(((word, nodes[i], text[at], text[at + 1:], nodes[min(i + 2, len(nodes) - 1)], at >= first)
                     for word, text, nodes, first in _paths(batches)
                     for i, at in enumerate(range(len(text) // 2, len(text)))), schema)


def _edges(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Edges of up to ``span`` letters; only the last ones of a word are shorter."""
    schema = pa.schema([("node", pa.int64()), ("label", pa.string()), ("child", pa.int64())])
    return _batches(((nodes[i], text[at:at + span], nodes[min(i + span, len(nodes) - 1)])
                     for _, text, nodes, _ in _paths(batches)
                     for i, at in enumerate(range(len(text) // 2, len(text)))), schema)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last node of each word in either trie."""
    return _batches(((nodes[-1], word) for word, _, nodes, _ in _paths(batches)),
                    pa.schema([("node", pa.int64()), ("near", pa.string())]))
