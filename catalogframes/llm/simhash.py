"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most half as many
on one of their 32-bit halves.  So there are two trees, one for each half, and each finds
the pairs that are close on its half.

A tree's node has a vantage point and a radius: fingerprints within the radius belong to
the inner branch, the others to the outer one.  By the triangle inequality a fingerprint
can only be near others in a branch if its own distance reaches into it; where it does,
the fingerprint visits that branch as a guest.  The upper tree is built from a sample and
deals all fingerprints out to shards; within a shard the same steps go on until few are
left to compare, bit by bit, over all 64 bits.  A shard whose members no vantage point can
tell apart is cut into parts that are compared pair by pair.

A shard returns the links of a spanning forest rather than all close pairs, so a large
group of near copies gives no more links than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.llm.text import map_batches
from catalogframes.operators.components import connected_components
from catalogframes.session import materialize, ship_package

#: Fingerprints that a shard holds, until there are ``MAX_SHARDS``.
SHARD_ROWS = 512
MAX_SHARDS = 1 << 14
#: The upper trees are built from one fingerprint in 8 at most, and about 64 a shard.
SAMPLE_ROWS = 64 * MAX_SHARDS
COMPARED_ROWS = 256

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = (np.arange(8, dtype=np.int64) * 256)[None, :]


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; 0 for a text without words.

    Words lie between blanks, with A-Z in lower case.  A bit is set if more than half of
    the shingles' XXH64 hashes have it, repeated shingles included.  A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    counts = np.zeros((8, 256), dtype=np.int64)
    total = max(1, len(words) - shingle + 1)
    for start in range(0, total, 1 << 16):  # bounds the memory of a very long text
        part = words[start:start + (1 << 16) + shingle - 1]
        if len(words) <= shingle:
            shingles = iter([b" ".join(words)])
        else:
            shingles = map(b" ".join, zip(*[part[i:] for i in range(shingle)]))
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), dtype=np.uint8)
        counts += np.bincount((digests.reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BYTE_BITS).ravel() * 2 > total
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every document; NULL counts as empty."""
    ship_package(docs.sparkSession)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").cast(pa.binary())
        found = pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), run,
                       f"doc_id {kind}, fingerprint bigint")


# ------------------------------------------------------------------------------ vantage-point trees


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def choose_vantage(keys: np.ndarray) -> tuple[np.uint32, int] | None:
    """A vantage point and radius that part ``keys`` evenly with few close to the border.

    None if no tried point tells them apart.
    """
    some = keys[:: max(1, len(keys) // 1024)]
    best = None
    for point in some[:: max(1, len(some) // 8)]:
        within = np.cumsum(np.bincount(distance(some, point), minlength=34)) / len(some)
        for radius in range(32):
            if 0 < within[radius] < 1:
                cost = abs(within[radius] - 0.5) + (within[radius + 1] - within[radius]) / 2
                if best is None or cost < best[0]:
                    best = (cost, point, radius)
    return best and (best[1], best[2])


def part(keys: np.ndarray, home: np.ndarray, guest: np.ndarray, node: tuple[np.uint32, int], reach: int):
    """Deals members (``home``) and guests, given as indexes, out to the two branches of a node.

    A member of the outer branch that may be near one of the inner branch visits it, so
    that each pair meets once, in the branch of its inner member.
    """
    point, radius = node
    far, guest_far = distance(keys[home], point), distance(keys[guest], point)
    inner = home[far <= radius], np.concatenate([guest[guest_far <= radius + reach],
                                                 home[(far > radius) & (far <= radius + reach)]])
    return inner, (home[far > radius], guest[guest_far > radius - reach])


def build_tree(sample: np.ndarray, rate: float, shard_rows: int) -> list[tuple]:
    """Nodes of a tree whose leaves hold about ``shard_rows``; ``sample`` has one in ``rate``.

    An inner node is (point, radius, inner node, outer node); a leaf is (parts,).
    """
    nodes: list[tuple] = [()]
    waiting = [(0, sample)]
    while waiting:
        at, keys = waiting.pop()
        rows = len(keys) * rate
        found = choose_vantage(keys) if rows > shard_rows and len(keys) > 8 else None
        if found is None:
            nodes[at] = (max(1, round(rows / (4 * shard_rows))),)
            continue
        near = distance(keys, found[0]) <= found[1]
        nodes[at] = (*found, len(nodes), len(nodes) + 1)
        waiting += [(len(nodes), keys[near]), (len(nodes) + 1, keys[~near])]
        nodes += [(), ()]
    return nodes


def deal(nodes: list[tuple], prints: np.ndarray, keys: np.ndarray, reach: int) -> Iterator[tuple[int, int, np.ndarray, bool]]:
    """Yields (leaf, part, indexes, are members) for all shards that fingerprints belong to or visit."""
    waiting = [(0, np.arange(len(keys)), np.arange(0))]
    while waiting:
        at, home, guest = waiting.pop()
        if not len(home) + len(guest):
            continue
        if len(nodes[at]) > 1:
            inner, outer = part(keys, home, guest, nodes[at][:2], reach)
            waiting += [(nodes[at][2], *inner), (nodes[at][3], *outer)]
            continue
        parts = nodes[at][0]
        own = (prints[home] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
        for p in range(parts):
            yield at, p, home[own == p], True
            yield at, p, np.concatenate([guest, home[own < p]]), False


class Forest:
    """Groups of indexes joined by pairs; each index points to a smaller one of its group."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def link(prints: np.ndarray, keys: np.ndarray, members: int, max_bits: int) -> np.ndarray:
    """The root of each fingerprint's group after all links to the first ``members`` ones."""
    groups = Forest(len(prints))
    waiting = [(np.arange(members), np.arange(members, len(prints)))]
    while waiting:
        home, guest = waiting.pop()
        if not len(home) or len(home) + len(guest) < 2:
            continue
        node = choose_vantage(keys[home]) if len(home) > COMPARED_ROWS else None
        if node is not None:
            waiting += part(keys, home, guest, node, max_bits // 2)
            continue
        everyone = np.concatenate([home, guest])
        for start in range(0, len(home), COMPARED_ROWS):
            rows = home[start:start + COMPARED_ROWS]
            for first in range(start, len(everyone), 1 << 14):
                others = everyone[first:first + (1 << 14)]
                a, b = np.nonzero(distance(prints[rows][:, None], prints[others][None, :]) <= max_bits)
                groups.join(rows[a], others[b])
    return groups.root


def _half(prints: np.ndarray, tree: int) -> np.ndarray:
    return (prints >> np.uint64(32 * tree)).astype(np.uint32)


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of one another.

    ``prints`` has one column of distinct longs.  Fingerprints are connected by the result
    exactly if they are by close pairs, though not every close pair is listed.
    """
    spark = prints.sparkSession
    ship_package(spark)
    (column,) = prints.columns
    total = prints.count()
    rate = max(8, -(-total // SAMPLE_ROWS))
    rows = prints.where(F.pmod(F.xxhash64(F.lit(1), column), F.lit(rate)) == 0).toArrow()
    sample = rows.column(0).to_numpy().view(np.uint64)
    shard_rows = max(SHARD_ROWS, total // MAX_SHARDS)
    trees = spark.sparkContext.broadcast([build_tree(_half(sample, t), rate, shard_rows) for t in (0, 1)])
    reach = max_bits // 2

    def shards(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        out = []
        for tree in (0, 1):
            for leaf, piece, rows, member in deal(trees.value[tree], own, _half(own, tree), reach):
                out.append((np.full(len(rows), (leaf * 2 + tree) << 24 | piece), own[rows].view(np.int64),
                            np.full(len(rows), member)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, t) for t in (np.int64, np.int64, bool)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "print", "member"])

    def compare(shard: pa.Table) -> pa.Table:
        member = shard.column("member").to_numpy()
        own = shard.column("print").to_numpy().view(np.uint64)[np.argsort(~member, kind="stable")]
        tree = shard.column("shard")[0].as_py() >> 24 & 1
        root = link(own, _half(own, tree), int(member.sum()), max_bits)
        linked = np.nonzero(root != np.arange(len(root)))[0]
        return pa.table({"a": own[root[linked]].view(np.int64), "b": own[linked].view(np.int64)})

    dealt = map_batches(prints, shards, "shard bigint, print bigint, member boolean")
    return dealt.groupBy("shard").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits`` bits
    reach.  Texts without words have fingerprint 0 and are linked like others.  Repeated
    rows keep their number; a document without an id takes its group's, and an empty
    table gives no rows.  Only ``doc_id`` and ``text`` are read.
    """
    found = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select(F.col("fingerprint").alias("of"), "component_id")
    return found.join(named, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document and share its fate; rows without an id
    stay, as nothing names them.
    """
    gone: Callable[[DataFrame], DataFrame] = lambda d: d.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(gone(near_duplicates(docs, shingle, max_bits)), "doc_id", "left_anti")
