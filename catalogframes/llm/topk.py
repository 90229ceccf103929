"""Exact top-k search by inner product, aggregating sorted lists without random access.

Each dimension is a list of the vectors sorted by their component.  A query reads the lists
from their high end where its own component is positive and from their low end where it is
negative, all to the same depth.  What it has read, and the value each list has come to,
bound every vector's score from both sides.  Vectors whose upper bound is below the k-th
best lower bound are out, and reading stops as soon as few are left; only these have their
scores worked out in full.

Lists are read in lockstep for many queries at once, which turns the bounds into matrix
products.  A task goes through its vectors in blocks and carries the k best scores along,
so later blocks end early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.session import materialize, ship_package

#: Queries sent to the executors at a time, and vectors in a block.
QUERY_ROWS = 4096
BLOCK_ROWS = 4096
#: Parts of the lists that are read before the bounds are looked at.
DEPTHS = (0.25, 0.5, 0.75)
#: Reading stops once one in so many vectors is left.
FEW = 64


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with 0, longer ones cut to ``width``."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keep = place < width
    out[row[keep], place[keep]] = vectors.flatten().to_numpy(zero_copy_only=False)[keep]
    return out


class Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.queries = k, queries
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[rank < self.k], query[rank < self.k]
        self.query, self.id, self.score = query, ids[order], score[order]

    def least(self) -> np.ndarray:
        """Each query's k-th best score; minus infinity if it has fewer."""
        out = np.full(self.queries, -np.inf)
        count = np.bincount(self.query, minlength=self.queries)
        full = count == self.k
        out[full] = self.score[np.cumsum(count)[full] - 1]
        return out


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, best: Best) -> None:
    """Adds what a block of vectors has to the best scores of ``queries``, whose ids are ``own``."""
    lists = np.sort(vectors, axis=0)
    low, high = lists[0], lists[-1]
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    needed = best.least()
    for depth in (*DEPTHS, 1.0):
        read = max(1, int(depth * len(ids)))
        top, bottom = lists[len(ids) - read], lists[read - 1]
        upper = np.maximum(vectors, top) @ up + np.minimum(vectors, bottom) @ down
        if len(ids) > best.k and not np.isfinite(needed).all():  # no scores from earlier blocks to beat
            lower = np.where(vectors >= top, vectors, low) @ up + np.where(vectors <= bottom, vectors, high) @ down
            lower[ids[:, None] == own[None, :]] = -np.inf
            needed = np.maximum(needed, np.partition(lower, -best.k, axis=0)[-best.k])
        open_ = upper >= needed
        if np.count_nonzero(open_) * FEW <= open_.size:
            break
    for first in range(0, len(ids), 256):  # bounds the memory where many are left
        row, query = np.nonzero(open_[first:first + 256])
        row += first
        other = ids[row] != own[query]
        row, query = row[other], query[other]
        best.add(query, ids[row], np.einsum("ij,ij->i", vectors[row], queries[query]))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows that meet ``is_query`` are the
    queries.  Components count as floor(scale * x), so scores are whole numbers, exact up to
    2^53.  Gives ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer than ``k`` others has them all.  Rows without an id
    or a vector, or with a component that is NULL or not finite, take no part; missing
    components at the end count as 0.  Rows with one id are one vector to themselves: none
    of them is in its own result, and repeats of others are listed as often as they occur.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & sound)
    whole = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    asked = usable.where(is_query).select("vec_id", "embedding").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")).dropDuplicates(["vec_id"])
    blocks = max(1, -(-usable.where(is_query).count() // QUERY_ROWS))
    found = []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast((some["vec_id"].to_numpy(), _matrix(some["v"])))
        found.append(materialize(_search(whole, sent, k), "top-k"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, sent, k: int) -> DataFrame:
    """Each task's best scores for one block of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = sent.value
        best = Best(len(own), k)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(first, BLOCK_ROWS)
                if len(own):
                    search_block(_matrix(some.column("v"), queries.shape[1]), some.column("vec_id").to_numpy(), queries, own, best)
        yield pa.RecordBatch.from_arrays([pa.array(own[best.query]), pa.array(best.id), pa.array(best.score.astype(np.int64))],
                                         ["query_id", "vec_id", "score"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "v").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
