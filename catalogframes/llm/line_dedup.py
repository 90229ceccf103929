"""Removal of lines that many documents share, decided on hashes and returned as bitmaps.

Only line hashes are sorted, never texts.  They are range-partitioned and sorted by hash
and by document, largest first, so that one very common line spreads over as many tasks as
its rows need.  Each task streams its rows: the first document of a hash keeps the line,
and the later ones drop it where enough documents hold it.  A hash that crosses the edge
of a task is settled by its totals; there are at most two such hashes for each task, which
bounds the table that is broadcast.  What comes back is one compressed bitmap for each
document that loses lines.

Everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.llm.text import BLANKS, ascii_lower, free_prefix
from catalogframes.session import materialize

#: A bitmap is a list of 64-bit words; words without a set bit are only counted (``skip``).
BITMAP_TYPE = "array<struct<skip:int,bits:bigint>>"
_HASH = ["h1", "h2"]


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: blanks at both ends and the case of A-Z don't count."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines each document drops: ``doc_id``, ``version``, ``n_dropped``, ``dropped``.

    A line whose key has at least ``min_chars`` characters and that at least ``min_docs``
    documents hold stays in the document with the largest id alone, where all its
    occurrences stay.  ``version`` is the text's hash; rows that repeat a ``doc_id`` count
    as one document, and each of their texts gets its own bitmap.  A NULL ``doc_id`` is an
    id of its own, below all others.  Documents that drop nothing have no row, so an empty
    table gives no rows.  Only ``doc_id`` and ``text`` are read.
    """
    line = (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines_of(F.col("text"))))
            .select("doc_id", "version", "pos", line_key(F.col("col")).alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), F.col("key")).alias("h2")))
    line = materialize(line, "line-hashes")

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_doc = F.col("doc_id").desc_nulls_last()
    held = (line.repartitionByRange(parts, *_HASH, by_doc)
            .withColumn("task", F.spark_partition_id())
            .groupBy("task", *_HASH, "doc_id")
            .agg(F.collect_list(F.struct("version", "pos")).alias("places")))
    held = materialize(held, "line-holders")

    # Hashes at the edge of a task may go on in the next one: their totals decide.
    ends = held.groupBy("task").agg(F.min(F.struct(*_HASH)).alias("low"), F.max(F.struct(*_HASH)).alias("high"))
    edge = ends.select(F.explode(F.array("low", "high")).alias("h")).select("h.*").distinct()
    totals = (held.join(F.broadcast(edge), _HASH)
              .groupBy(*_HASH).agg(F.count("*").alias("edge_docs"), F.max("doc_id").alias("edge_keeper")))

    run = Window.partitionBy("task").orderBy(*_HASH, by_doc)
    same = F.struct(*_HASH)
    enough = F.lit(False)
    for before in range(min_docs):  # so many neighbours on either side hold the line too
        after = min_docs - 1 - before
        near = F.lit(True)
        for side, n in ((F.lag, before), (F.lead, after)):
            near = near & (F.coalesce(side(same, n).over(run) == same, F.lit(False)) if n else F.lit(True))
        enough = enough | near
    first = ~F.coalesce(F.lag(same).over(run) == same, F.lit(False))
    streamed = held.withColumn("local_drop", enough & ~first)
    drop = F.when(F.col("edge_docs").isNull(), F.col("local_drop")).otherwise(
        (F.col("edge_docs") >= min_docs) & ~F.col("doc_id").eqNullSafe(F.col("edge_keeper")))
    dropped = (streamed.join(F.broadcast(totals), _HASH, "left").where(drop)
               .select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*"))

    words = (dropped.groupBy("doc_id", "version", F.expr("pos div 64").cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits")))
    listed = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return (words.groupBy("doc_id", "version")
            .agg(F.sum(F.bit_count("bits")).alias("n_dropped"), listed.alias("w"))
            .select("doc_id", "version", "n_dropped", _compress(F.col("w")).alias("dropped")))


def _compress(words: Column) -> Column:
    """Sorted (word, bits) pairs with each word number turned into the gap before it."""
    before = F.concat(F.array(F.lit(-1)), F.transform(words, lambda w: w["word"]))
    return F.filter(F.zip_with(words, before, lambda w, b: F.struct(
        (w["word"] - b - 1).cast("int").alias("skip"), w["bits"].alias("bits"))),
        lambda w: w["bits"].isNotNull()).cast(BITMAP_TYPE)


def bitmap_flags(bitmap: Column) -> Column:
    """One boolean for each bit of a compressed bitmap, up to its last word with a set bit."""
    words = F.flatten(F.transform(bitmap, lambda w: F.concat(
        F.array_repeat(F.lit(0).cast("long"), w["skip"]), F.array(w["bits"]))))
    bits = F.sequence(F.lit(0), F.lit(63))
    return F.flatten(F.transform(words, lambda w: F.transform(
        bits, lambda i: F.call_function("getbit", w, i) == 1)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``line_bitmaps`` drops, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before.  The lines that stay are joined by a line feed; a
    NULL text becomes the empty text, and a text whose lines all go becomes empty too.
    Other columns stay as they are, but for any of the two names above, which are replaced.
    """
    p = free_prefix(docs)
    maps = line_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias(f"{p}id"), F.col("version").alias(f"{p}version"), F.col("n_dropped").alias(f"{p}n"),
        F.col("dropped").alias(f"{p}map"))
    kept = F.filter(F.zip_with(lines_of(F.col("text")), bitmap_flags(F.col(f"{p}map")),
                               lambda line, gone: F.when(~F.coalesce(gone, F.lit(False)), line)),
                    lambda line: line.isNotNull())
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.join(maps, F.col("doc_id").eqNullSafe(F.col(f"{p}id"))
                       & (F.xxhash64("text") == F.col(f"{p}version")), "left")
    return joined.select(
        *rest, F.when(F.col(f"{p}n").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(f"{p}n", F.lit(0)).cast("long").alias("n_dropped"))
