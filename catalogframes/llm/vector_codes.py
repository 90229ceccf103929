"""Compresses vectors to short codes: each part of a vector becomes the number of its codebook entry.

The codebooks come from whole-number k-means over all vectors, one for each part, so results
are exact and equal on every run.  Most of the work, comparing vectors with entries, is saved
by blocks: the parts at one position are sorted along a Hilbert curve, which keeps neighbours
together, and cut into flat blocks.  A block stores its least and greatest components (a box)
and its sums.  In each round the distances from box to entries leave a short list of entries
that can be nearest to any of the block's vectors.  If one is left, the block's stored sums
count for it as a whole; else its vectors are compared with the short list alone.

Only codebooks and the sums for their entries pass through the driver, whatever the number of
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.session import materialize, ship_package

BLOCK_ROWS = 128
#: Most components that a place on the Hilbert curve takes into account.
CURVE_COMPONENTS = 20
#: Up to here squared distances fit 64 bits, for vectors of up to 2,048 components.
LARGEST = 1 << 25

_BLOCK = "part int, n int, low binary, high binary, sums binary, members binary, components binary"
_BLOCK_ARROW = pa.schema([("part", pa.int32()), ("n", pa.int32()), *[(c, pa.binary()) for c in (
    "low", "high", "sums", "members", "components")]])


def is_sound(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & (F.size(vector) > 0)


def compress(vectors: DataFrame, column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6,
             scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for all vectors, and the codebooks: an array (entry, component) for each part.

    ``vectors`` has ``vec_id`` and ``column``, an array of numbers; all vectors have the same
    length, a multiple of ``parts``, else the job fails.  The codebooks start as the parts of the
    vectors with the smallest ``vec_id`` (ties: the smaller vector), and take ``rounds`` rounds.
    A vector goes to the nearest entry, of equally near ones to the first; entries that no
    vector takes stay.

    Components are first multiplied by ``scale`` and rounded down to whole numbers.

    The result has the columns of ``vectors`` without ``column``, ``code`` (an array of entry
    numbers) and ``error`` (the squared distance between the whole-number vector and what its
    code stands for); it replaces columns of these names.  Vectors that are NULL, empty, or hold
    NULL, NaN or infinite components are left out.  Repeated rows each get their code.  Without
    vectors there are no rows and no codebooks.
    """
    ship_package(vectors.sparkSession)
    rest = [c for c in vectors.columns if c not in (column, "code", "error")]
    whole = F.transform(column, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    kept = vectors.where(is_sound(F.col(column))).select(F.struct(*rest).alias("row"), whole.alias("whole"))
    kept = materialize(kept.select(F.monotonically_increasing_id().alias("member"), "*"), "whole-vectors")
    first = kept.orderBy(F.col("row.vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    if not first:
        return kept.select("row.*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), []
    width = len(first[0][0])
    sizes = kept.agg(F.min(F.size("whole")), F.max(F.size("whole")), F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    if sizes[0] != sizes[1] or width % parts:
        raise ValueError(f"vectors have {sizes[0]} to {sizes[1]} components; all need the same number, a multiple of {parts}")
    if max(-sizes[2], sizes[3]) >= LARGEST:
        raise ValueError(f"components times {scale} must stay below {LARGEST}, for exact distances")

    blocks = _blocks(kept, parts, width // parts, sizes[2], sizes[3])
    start = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), parts, -1)
    books = [start[:, p, :].copy() for p in range(parts)]
    for _ in range(rounds):
        moved = blocks.mapInArrow(lambda batches, books=books: _entry_sums(batches, books), "part int, entry int, n long, sums array<long>")
        totals = moved.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[
            F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width // parts)])
        for row in totals.collect():  # one row for each entry
            books[row["part"]][row["entry"]] = np.array(row[3:], dtype=np.int64) // row["n"]

    found = blocks.mapInArrow(lambda batches: _member_codes(batches, books), "member long, part int, entry int, error long")
    codes = found.groupBy("member").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("part", "entry"))), lambda c: c["entry"]).alias("code"),
        F.sum("error").alias("error"))
    return kept.select("member", "row").join(codes, "member").select("row.*", "code", "error"), books


def code_text(code: Column) -> Column:
    """A code as text, two hexadecimal digits for each part."""
    return F.array_join(F.transform(code, lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")


# ----------------------------------------------------------------------------- blocks


def _blocks(kept: DataFrame, parts: int, width: int, low: int, high: int) -> DataFrame:
    """Flat blocks of parts that lie close together, as a table."""
    pieces = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                         lambda p: F.struct(p.alias("part"), F.slice("whole", p * width + 1, width).alias("piece")))
    rows = kept.select("member", F.inline(pieces)).mapInArrow(
        lambda batches: _places(batches, low, high), "part int, place long, member long, piece array<long>")
    order = ["part", "place", "member"]  # the member splits many equal vectors
    n = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(_cut, _BLOCK), "vector-blocks")


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _places(batches: Iterator[pa.RecordBatch], low: int, high: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            pieces = _matrix(batch.column("piece"), batch.num_rows)[:, :CURVE_COMPONENTS]
            bits = min(16, 62 // pieces.shape[1])
            grid = (pieces - low).astype(np.float64) * ((1 << bits) - 1) / max(1, high - low)
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(hilbert_place(grid.astype(np.int64), bits)),
                                              batch.column("member"), batch.column("piece")],
                                             names=["part", "place", "member", "piece"])


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of whole numbers below ``2 ** bits``) on the Hilbert curve."""
    x = points.T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:  # turn each cube so that the curve enters where the one before it ended
        below = bit - 1
        for i in range(len(x)):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(x[i] & bit, below, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            place = (place << 1) | ((row >> b) & 1)
    return place


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive rows of one part; a batch may end with smaller ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part").to_numpy()
        members = batch.column("member").to_numpy()
        pieces = _matrix(batch.column("piece"), batch.num_rows)
        rows = []
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for begin, end in zip(edges, edges[1:]):
            for at in range(begin, end, BLOCK_ROWS):
                own = pieces[at:min(at + BLOCK_ROWS, end)]
                rows.append((int(part[at]), len(own), own.min(0).tobytes(), own.max(0).tobytes(), own.sum(0).tobytes(),
                             members[at:at + len(own)].tobytes(), own.astype(np.int32).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK_ARROW.types)], schema=_BLOCK_ARROW)


# ----------------------------------------------------------------------------- rounds


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a vector in each box: a matrix (box, entry) of truth values.

    An entry is out if even its nearest corner lies farther off than the farthest corner
    for another entry.
    """
    under, over = low[:, None, :] - book, book - high[:, None, :]
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(2)
    return nearest <= farthest.min(1, keepdims=True)


def _assigned(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[tuple]:
    """Each block with its one entry, or with the entries and distances of its vectors."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part").to_numpy()
        low, high, sums = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64).reshape(len(parts), -1)
                           for c in ("low", "high", "sums")]
        for part in np.unique(parts):
            mine, book = np.flatnonzero(parts == part), books[part]
            for i, fits in zip(mine.tolist(), shortlists(low[mine], high[mine], book)):
                yield int(part), book, np.flatnonzero(fits), sums[i], batch.column("members")[i], batch.column("components")[i], batch.column("n")[i]


def _nearest(components: pa.Scalar, book: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a block, the entry for each and its squared distance; the first of equals wins."""
    own = np.frombuffer(components.as_py(), np.int32).reshape(-1, book.shape[1]).astype(np.int64)
    far = np.stack([((own - book[e]) ** 2).sum(1) for e in listed])
    best = far.argmin(0)
    return own, listed[best], far[best, np.arange(len(own))]


def _entry_sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each entry the number and the sums of the vectors that take it, one row a task."""
    n = np.zeros((len(books), len(books[0])), np.int64)
    total = np.zeros((*n.shape, books[0].shape[1]), np.int64)
    for part, book, listed, sums, _, components, rows in _assigned(batches, books):
        if len(listed) == 1:
            n[part, listed[0]] += rows.as_py()
            total[part, listed[0]] += sums
            continue
        own, entry, _ = _nearest(components, book, listed)
        for e in listed:
            taken = entry == e
            n[part, e] += np.count_nonzero(taken)
            total[part, e] += own[taken].sum(0)
    part, entry = np.nonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n[part, entry]), pa.array(
        total[part, entry].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])


def _member_codes(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The entry and its squared distance for each vector's part."""
    for batch in batches:
        found = [[np.empty(0, t)] for t in (np.int64, np.int32, np.int32, np.int64)]
        for part, book, listed, _, members, components, rows in _assigned(iter([batch]), books):
            _, entry, error = _nearest(components, book, listed)
            for column, values in zip(found, (np.frombuffer(members.as_py(), np.int64), np.full(rows.as_py(), part), entry, error)):
                column.append(values.astype(column[0].dtype))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names=["member", "part", "entry", "error"])
