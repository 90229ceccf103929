"""Running estimates of how many different distribution URLs each source has ever offered.

Each batch of pages leaves a sketch for each source (HyperLogLog) and the number of its pages.
Sketches merge without counting a URL twice, so later batches never read earlier pages, a
repeated URL changes nothing, and the total of all sources comes from the same sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.namespaces import DCAT, RDF_TYPE
from catalogframes.operators.graph import DATASET, project_distributions
from catalogframes.sources.pages import statements_of, write_decoded
from catalogframes.streaming.harvest_stream import page_stream

#: Two to this power registers a sketch: a standard error under one per cent.
SKETCH_BITS = 14
_STATE = "source_id string, pages long, sketch binary, batch_id long"


def offered_urls(statements: DataFrame) -> DataFrame:
    """``source_id``, ``doc_id`` and ``url`` of every distribution of the pages' datasets; without one there is no row."""
    datasets = statements.where((F.col("p") == RDF_TYPE) & (F.col("o") == DATASET)).select("doc_id", "s").distinct()
    offered = (statements.where(F.col("p") == DCAT + "distribution").join(datasets, ["doc_id", "s"], "left_semi")
               .select("source_id", "doc_id", F.col("o").alias("node")).distinct())
    return offered.join(project_distributions(statements).select("doc_id", "node", "url"), ["doc_id", "node"]).where("url <> ''").drop("node")


def distinct_url_stream(spark: SparkSession, pages_dir: str, state_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Adds every page that has arrived (until now) to the sketches in ``state_dir``.

    A batch that runs again replaces its own sketches, so each page counts once.
    """
    state_dir = state_dir.rstrip("/")

    def batch(pages: DataFrame, batch_id: int) -> None:
        urls = offered_urls(statements_of(write_decoded(pages, f"{state_dir}/_decoded/batch_id={batch_id}")))
        (urls.groupBy("source_id", "doc_id").agg(F.hll_sketch_agg("url", SKETCH_BITS).alias("sketch")).groupBy("source_id")
         .agg(F.count("*").alias("pages"), F.hll_union_agg("sketch").alias("sketch"))
         .write.mode("overwrite").parquet(f"{state_dir}/sketches/batch_id={batch_id}"))

    query = (page_stream(spark, pages_dir, max_files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(batch).trigger(availableNow=True).start())
    query.awaitTermination()


def distinct_urls(spark: SparkSession, state_dir: str, everything: str = "*") -> DataFrame:
    """``source_id``, ``pages`` and ``distinct_urls`` so far; the row ``everything`` stands for all sources together."""
    sketches = spark.read.schema(_STATE).parquet(f"{state_dir.rstrip('/')}/sketches")
    merged = [F.sum("pages").alias("pages"), F.hll_union_agg("sketch").alias("sketch")]
    by_source = sketches.groupBy("source_id").agg(*merged)
    total = by_source.groupBy(F.lit(everything).alias("source_id")).agg(*merged)
    return by_source.unionByName(total).select("source_id", "pages", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_urls"))
