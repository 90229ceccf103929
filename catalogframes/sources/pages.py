"""Decode fetched catalog pages into statements, with rejects as a side output.

``decode_pages`` runs the per-document decoder of ``rdf_text`` inside ``mapInArrow``: Spark
reads and splits the page table, each task decodes its pages batch by batch, and the result
is one flat row per statement.  A page that cannot be decoded yields exactly one row that
carries the reject reason instead of a statement, and a page that decodes to nothing yields
one empty marker row, so no page disappears silently.

Everything after decoding is ordinary DataFrame work; ``land_pages`` writes the statements
and the rejects to Parquet so that later jobs read them with pushdown instead of decoding
again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogframes.session import ship_package
from catalogframes.sources.rdf_text import parse_document

DECODED = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("ord", T.LongType()),
    T.StructField("s", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()),
    T.StructField("o_kind", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("detail", T.StringType()),
])

STATEMENT_COLUMNS = ["doc_id", "ord", "s", "p", "o", "o_kind", "lang", "datatype"]
PAGE_KEYS = ["doc_id", "source_id", "run_id", "page_no", "fetched_at"]

_ARROW_SCHEMA = pa.schema([
    ("doc_id", pa.string()), ("source_id", pa.string()), ("run_id", pa.string()),
    ("page_no", pa.int32()), ("fetched_at", pa.timestamp("us")), ("ord", pa.int64()),
    ("s", pa.string()), ("p", pa.string()), ("o", pa.string()), ("o_kind", pa.string()),
    ("lang", pa.string()), ("datatype", pa.string()), ("reason", pa.string()),
    ("detail", pa.string()),
])

# Rows buffered before a batch is handed back to Spark; bounds Python memory per task.
_ROWS_PER_BATCH = 8192

#: About as much page text, in bytes, is decoded by one task.  A task may get all its pages in one Arrow batch.
TEXT_PER_TASK = 8 << 20


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    per_page = [*PAGE_KEYS, "reason", "detail"]
    # Values of a page are kept once and repeated for its statements when a batch is built.
    pages, counts, ords, statements = [], [], [], []

    def flush():
        repeated = np.repeat(np.arange(len(pages)), counts)
        columns = {name: pa.array(values, _ARROW_SCHEMA.field(name).type).take(pa.array(repeated))
                   for name, values in zip(per_page, zip(*pages))}
        columns["ord"] = pa.array(ords, pa.int64())
        for name, values in zip(STATEMENT_COLUMNS[2:], zip(*statements)):
            columns[name] = pa.array(values, pa.string())
        for held in (pages, counts, ords, statements):
            held.clear()
        return pa.RecordBatch.from_pydict(columns, schema=_ARROW_SCHEMA)

    for batch in batches:
        keys = zip(*[batch.column(name).to_pylist() for name in PAGE_KEYS])
        types = batch.column("content_type").to_pylist()
        texts = batch.column("content")  # one page at a time becomes a Python text
        for i, key in enumerate(keys):
            found, reject = parse_document(texts[i].as_py(), types[i])
            empty = reject is not None or not found
            pages.append((*key, *(reject or (None, None))))
            counts.append(1 if empty else len(found))
            ords.extend([None] if empty else range(len(found)))
            statements.extend([(None,) * 6] if empty else found)
            if len(ords) >= _ROWS_PER_BATCH:
                yield flush()
    if ords:
        yield flush()


def by_source(pages: DataFrame) -> DataFrame:
    """``pages`` in the order of their sources, dealt to tasks of about ``TEXT_PER_TASK``.

    More pages then make more tasks, not larger ones, and a task meets few sources, so tables
    partitioned by source get few files.  A large source is spread over many tasks.
    """
    size = pages.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, -(-size // TEXT_PER_TASK))
    return pages.repartitionByRange(tasks, "source_id", "doc_id")


def decode_pages(pages: DataFrame) -> DataFrame:
    """One row per decoded statement, plus one row per rejected or empty page.

    ``pages`` needs ``doc_id, source_id, run_id, page_no, fetched_at, content_type, content``.
    Statement rows have a non-null ``ord`` (0-based, dense per page, in document order);
    reject rows have a non-null ``reason`` ('no content' or 'parse error').
    """
    ship_package(pages.sparkSession)
    cols = PAGE_KEYS + ["content_type", "content"]
    return pages.select(*cols).mapInArrow(_decode_batches, DECODED)


def statements_of(decoded: DataFrame) -> DataFrame:
    """The statement rows of ``decode_pages`` output, with the page keys."""
    return decoded.where(F.col("ord").isNotNull()).drop("reason", "detail")


def rejects_of(decoded: DataFrame) -> DataFrame:
    """The reject rows of ``decode_pages`` output: doc_id, source_id, run_id, reason, detail."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("doc_id", "source_id", "run_id", "page_no", "fetched_at", "reason", "detail"))


def parsed_pages_of(decoded: DataFrame) -> DataFrame:
    """One row per page that decoded (with or without statements)."""
    first = F.col("ord").isNull() | (F.col("ord") == 0)
    return decoded.where(F.col("reason").isNull() & first).select(*PAGE_KEYS).dropDuplicates(["doc_id"])


def written_pages(spark: SparkSession, path: str) -> DataFrame:
    """Decoded pages as ``write_decoded`` wrote them under ``path``."""
    return spark.read.schema(DECODED).parquet(path)


def write_decoded(pages: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Decode ``pages`` and write the rows under ``path`` in document order; returns them read back.

    The tasks that decode also sort and write, a few megabytes of page text each, so the rows
    are written once and no later task has to sort many pages' statements.
    """
    rows = decode_pages(by_source(pages)).sortWithinPartitions("source_id", "doc_id", "ord")
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return written_pages(pages.sparkSession, path)


class LandedPages:
    """Decoded pages written to Parquet: statements partitioned by source, and rejects."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.spark = spark

    @cached_property  # finding the files of many sources takes a while
    def statements(self) -> DataFrame:
        return statements_of(written_pages(self.spark, f"{self.path}/statements"))

    @property
    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rejects")

    @property
    def parsed_pages(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parsed_pages")


def land_pages(pages: DataFrame, path: str) -> LandedPages:
    """Decode ``pages`` once and write statements, rejects and the list of parsed pages.

    Statements are partitioned by ``source_id`` so that per-source jobs prune files.  Pages are
    dealt to tasks in the order of their sources (``by_source``).  The folder of statements also
    holds one row for each page without any; rejects and parsed pages are taken from there.
    Rewriting the same ``path`` replaces its content.
    """
    path = path.rstrip("/")
    decoded = write_decoded(pages, f"{path}/statements", "source_id")
    rejects_of(decoded).write.mode("overwrite").parquet(f"{path}/rejects")
    parsed_pages_of(decoded).write.mode("overwrite").parquet(f"{path}/parsed_pages")
    return LandedPages(pages.sparkSession, path)
