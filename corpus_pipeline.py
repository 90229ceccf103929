"""From raw documents to a training mix, in stages that each write a table.

A stage takes the session, the documents that the stage before it kept, and the folder of
tables; it reads what else it needs from there.  All but the last return the columns of
``documents``.  Nothing but the written tables passes from stage to stage, so a run
survives lost executors and each stage can be looked at on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.llm import decontaminate, line_dedup, mixing, quality, simhash
from catalogframes.llm.text import free_prefix
from catalogframes.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the classifier rejects; it learns from the labels of the rest.

    NULL and empty texts are judged by the share of good labels alone.  Without labels all
    documents stay, and repeated rows share their fate.
    """
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = f"{free_prefix(docs)}score"
    return quality.score(docs, model, score).where(F.col(score) >= 0.3).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps a line that many documents share in one of them alone, and counts ``n_chars`` anew.

    NULL texts become empty.  No document goes, not even one whose lines all go, and repeated
    rows count as one document.
    """
    own = docs.withColumnsRenamed({c: f"{free_prefix(docs)}{c}" for c in ("n_lines", "n_dropped")})
    kept = line_dedup.drop_shared_lines(own).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(*[F.col(name).alias(c) for c, name in zip(docs.columns, own.columns)])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Texts without words, NULL among them, are copies of each other.
    """
    return simhash.drop_near_duplicates(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item.

    Documents without words stay, and without benchmark items all do.
    """
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents so that sources reach their target shares: a row for each copy, numbered by ``copy``.

    Documents without words are never taken.  NULL is a source like any other.
    """
    return mixing.take_mix(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
