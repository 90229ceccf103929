"""Benchmark passages in training texts, found with suffix arrays over the training words.

A batch of documents is one shard.  Its words become numbers from the benchmark's own
vocabulary, and stretches with enough known words in a row to hold a passage form the
shard's text: nothing else can match.  A suffix array sorts that text, every suffix of
every benchmark item is looked up in it by binary search, and the range of training
suffixes that begin with a whole passage gives its occurrences.  Each occurrence is then
followed to the end of its longest verbatim match.

The benchmark is sent to the executors in blocks of bounded size, and texts pass through
one step for each block, so neither side has to fit anywhere as a whole.  Nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.llm.text import map_batches
from catalogframes.session import materialize, ship_package

#: UTF-8 bytes of benchmark texts in one block.
BLOCK_BYTES = 16 << 20
#: Characters of documents in one shard, unless a single text has more.
SHARD_BYTES = 16 << 20
HITS_TYPE = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"

#: A-Z become a-z; other ASCII characters but digits and letters part words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in lower case: runs of digits, letters and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class Items:
    """A block of benchmark items as one array of word numbers, each item ended by a 0."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        self.names = [name for name, _ in texts]
        self.numbers: dict[bytes, int] = {}
        flat = [self.numbers.setdefault(w, len(self.numbers) + 1) for _, words in texts for w in words]
        lengths = np.array([len(words) for _, words in texts], dtype=np.int64)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.words = np.zeros(int((lengths + 1).sum()), dtype=np.int64)
        self.words[np.arange(len(flat)) + np.repeat(np.arange(len(lengths)), lengths)] = flat
        self.longest = int(lengths.max(initial=0))
        # A suffix with a whole passage: of `window` words, or the item if that is shorter.
        need = np.minimum(lengths, window)
        counts = lengths - need + 1
        self.item = np.repeat(np.arange(len(texts)), counts)
        self.offset = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        self.suffix = self.starts[self.item] + self.offset
        self.need = need[self.item]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, told apart by ``depth`` numbers at least."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(rank, kind="stable"), 1
    while step < depth and len(text) and rank.max() < len(text) - 1:
        follow = np.zeros_like(rank)
        follow[:-step or None] = rank[step:] + 1
        key = rank * (len(text) + 1) + follow
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        step *= 2
    return order


def search(text: np.ndarray, order: np.ndarray, items: Items, last: bool) -> np.ndarray:
    """Where each passage belongs in the suffix array: before its occurrences, or after them."""
    low, high = np.zeros(len(items.suffix), dtype=np.int64), np.full(len(items.suffix), len(order))
    while (open_ := np.nonzero(low < high)[0]).size:
        middle = (low[open_] + high[open_]) // 2
        at, want, need = order[middle], items.suffix[open_], items.need[open_]
        less, equal = np.zeros(len(open_), dtype=bool), np.ones(len(open_), dtype=bool)
        for i in range(int(need.max())):
            go = np.nonzero(equal & (i < need))[0]
            if not go.size:
                break
            here, there = text[np.minimum(at[go] + i, len(text) - 1)], items.words[want[go] + i]
            less[go] = here < there
            equal[go] = here == there
        right = less | (equal & last)
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def occurrences(numbers: np.ndarray, items: Items, window: int) -> tuple[np.ndarray, ...]:
    """(position, item, word of the item, length) of each passage's longest verbatim matches.

    ``numbers`` are the words of a shard, 0 for unknown words and after each document.
    """
    edge = np.flatnonzero(np.diff(np.concatenate([[0], numbers != 0, [0]]).astype(np.int8)))
    begin, end = edge[::2], edge[1::2]
    shortest = int(items.need.min(initial=window))
    keep = end - begin >= shortest
    begin, size = begin[keep], (end - begin)[keep] + 1  # with the 0 that follows
    if not len(begin) or not len(items.suffix):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    source = np.arange(int(size.sum())) + np.repeat(begin - (np.cumsum(size) - size), size)
    text = np.append(numbers, 0)[source]

    order = suffix_array(text, items.longest)
    first, after = search(text, order, items, False), search(text, order, items, True)
    count = after - first
    which = np.repeat(np.arange(len(count)), count)
    at = order[np.arange(int(count.sum())) + np.repeat(first - (np.cumsum(count) - count), count)]
    # Follow each match to its end; passages within a longer match of the same item are part of it.
    begins = (items.offset[which] == 0) | (at == 0) | (text[at - 1] != items.words[items.suffix[which] - 1])
    which, at = which[begins], at[begins]
    length = items.need[which].copy()
    going = np.arange(len(at))
    while going.size:
        here = text[np.minimum(at[going] + length[going], len(text) - 1)]
        there = items.words[items.suffix[which[going]] + length[going]]
        going = going[(here == there) & (there != 0)]
        length[going] += 1
    return source[at], items.item[which], items.offset[which], length


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Items]:
    """The items in order of id, in blocks of about ``BLOCK_BYTES``."""
    items, size = [], 0
    rows = materialize(benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")), "items")
    for row in rows.toLocalIterator():
        items.append((row.item_id, bytes(row.text or b"")))
        size += len(items[-1][1])
        if size >= BLOCK_BYTES:
            yield Items(items, window)
            items, size = [], 0
    yield Items(items, window)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``hits``, the benchmark passages they hold.

    A passage is ``window`` consecutive words of an item, or the whole item if it has
    fewer.  ``hits`` lists longest verbatim matches: item, first word there and in the
    document, and length; ``n_hit`` counts the document's words inside any of them.
    Texts and items that are NULL or empty have no words and no hits; an item without an
    id is searched too.  Repeated rows each get their result.  Columns of these three
    names are replaced, others stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_words", "n_hit", "hits").withColumns(
        {"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hits": F.array().cast(HITS_TYPE)})
    for items in _blocks(benchmark, window):
        docs = _with_hits(docs, spark.sparkContext.broadcast(items), window)
    return docs


def _with_hits(docs: DataFrame, sent, window: int) -> DataFrame:
    """One step of ``benchmark_hits``: adds what one block of items gives."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.string()).cast(pa.binary())
        before = batch.column("hits").to_pylist()
        n_words, hits, shard, size = [], [], [], 0
        for i, text in enumerate(texts):
            shard.append(text.as_py())
            size += len(shard[-1] or b"")
            if size >= SHARD_BYTES or i == len(texts) - 1:
                for count, found in _search_shard(shard, sent.value, window):
                    hits.append(before[len(hits)] + found)
                    n_words.append(count)
                shard, size = [], 0
        n_hit = [_covered(h) for h in hits]
        new = {"n_words": n_words, "n_hit": n_hit, "hits": hits}
        return pa.RecordBatch.from_arrays(
            [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema)

    return map_batches(docs, run, docs.schema)


def _search_shard(texts: list[bytes | None], items: Items, window: int) -> Iterator[tuple[int, list[dict]]]:
    """Number of words and hits of each text."""
    sizes, numbers = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        numbers += [np.fromiter(map(items.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words)), np.zeros(1, np.int64)]
    starts = np.cumsum([0, *[n + 1 for n in sizes]])
    at, item, offset, length = occurrences(np.concatenate(numbers), items, window)
    order = np.lexsort((offset, item, at))
    doc = np.searchsorted(starts, at[order], side="right") - 1
    found: list[list[dict]] = [[] for _ in texts]
    for i, d in zip(order, doc):
        found[d].append({"item_id": items.names[item[i]], "item_word": int(offset[i]),
                         "doc_word": int(at[i] - starts[d]), "n_words": int(length[i])})
    return zip(sizes, found)


def _covered(hits: list[dict]) -> int:
    """Words inside any hit."""
    total = end = 0
    for start, length in sorted((h["doc_word"], h["n_words"]) for h in hits):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return benchmark_hits(docs, benchmark, window).where(F.col("n_hit") == 0).select(*docs.columns)
