"""Fixed-schema readers of the catalog tables stored as Parquet.

Each reader selects only the named columns, so Parquet column pruning applies, and never
infers a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SOURCE_PAGES = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("source_id", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()), T.StructField("content_type", T.StringType()),
    T.StructField("content", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
])

TRIPLES = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("ord", T.LongType()),
    T.StructField("s", T.StringType()), T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()), T.StructField("o_kind", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("datatype", T.StringType()),
])

PACKAGE_DUMPS = T.StructType([
    T.StructField("package_id", T.StringType()), T.StructField("revision_at", T.TimestampNTZType()),
    T.StructField("source_id", T.StringType()), T.StructField("body", T.StringType()),
])

EDITED_PACKAGES = T.StructType([
    T.StructField("package_id", T.StringType()), T.StructField("revision_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

PACKAGE_ARCHIVE = EDITED_PACKAGES

STATEMENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file", T.StringType()), T.StructField("line", T.StringType()),
])

HARVEST_SOURCES = T.StructType([
    T.StructField("source_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("owner_org", T.StringType()),
    T.StructField("source_type", T.StringType()), T.StructField("config", T.StringType()),
    T.StructField("active", T.BooleanType()), T.StructField("created", T.TimestampNTZType()),
])

ORGANIZATIONS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("title", T.MapType(T.StringType(), T.StringType())),
    T.StructField("url", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("created", T.TimestampNTZType()),
])

VOCAB_DOCS = T.StructType([
    T.StructField("vocabulary", T.StringType()), T.StructField("content_type", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "source_pages": SOURCE_PAGES,
    "triples": TRIPLES,
    "package_dumps": PACKAGE_DUMPS,
    "edited_packages": EDITED_PACKAGES,
    "package_archive": PACKAGE_ARCHIVE,
    "statement_lines": STATEMENT_LINES,
    "harvest_sources": HARVEST_SOURCES,
    "organizations": ORGANIZATIONS,
    "vocab_docs": VOCAB_DOCS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its fixed schema.

    With ``spread``, a scan that yields fewer splits than the cluster has cores (a small
    table, or one large row group) is spread round-robin over that many partitions, so
    decoding and per-row expressions use every core.  Filters and column pruning still
    reach the scan below the exchange; a table already split finely is left as it is.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.fieldNames())
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
