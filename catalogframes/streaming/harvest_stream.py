"""Harvesting as a restartable file stream of fetched pages.

Pages land as Parquet files in a folder; ``readStream`` picks up new files in arrival
order and ``foreachBatch`` runs the batch operators on each micro-batch:

* ``ingest_stream``: decode the batch's pages and append statements (partitioned by
  source) and rejects.
* ``harvest_stream``: decode, check and reconcile the batch against the catalog that the
  previous batch left, and write the packages that it touches, its actions and change events.
  A run stopped by a page without datasets is undone, also where earlier batches took pages of it.
* ``change_history``: every package's change events across batches, in order.

Every write of a batch goes to a partition or folder named by the batch id and replaces
it, so a batch that is retried after a failure, or replayed after a restart from the
checkpoint, leaves exactly one copy.  Progress lives in the stream checkpoint; nothing
is held in driver memory between batches.  Late pages (an earlier ``fetched_at`` than
pages already seen) are simply part of the batch in which they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogframes.operators.catalog import new_revisions
from catalogframes.operators.harvest import HarvestInputs, harvest, new_package_id, stopped_runs
from catalogframes.operators.history import CatalogHistory
from catalogframes.operators.records import latest_package_revisions, typed_packages
from catalogframes.operators.vocab import Crosswalks
from catalogframes.session import fs_exists, fs_touch, materialize
from catalogframes.sources.pages import parsed_pages_of, rejects_of, statements_of, write_decoded, written_pages
from catalogframes.sources.tables import SOURCE_PAGES

STATEMENTS = ["doc_id", "ord", "s", "p", "o", "o_kind", "lang", "datatype"]
CHANGES = ("run_id string, object_id string, user_id string, activity_type string, message string, source_id string, "
           "fetched_at timestamp_ntz, batch_id long")
ACTIONS = ("source_id string, guid string, action string, package_id string, changed boolean, run_id string, doc_id string, "
           "node string, fetched_at timestamp_ntz, batch_id long")
#: The catalog's versions are laid out anew after so many batches.
COMPACTED_BATCHES = 16


def page_stream(spark: SparkSession, pages_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fetched pages under ``pages_dir`` as a stream, oldest files first, with a fixed schema."""
    reader = spark.readStream.schema(SOURCE_PAGES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pages_dir)


def _replace_partition(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def ingest_stream(spark: SparkSession, pages_dir: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Decode every page that has arrived (until now) into ``out_dir``/statements and /rejects."""
    out_dir = out_dir.rstrip("/")

    def batch(pages: DataFrame, batch_id: int) -> None:
        decoded = write_decoded(pages, f"{out_dir}/statements/batch_id={batch_id}")
        rejects_of(decoded).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")

    query = (page_stream(spark, pages_dir, max_files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(batch).trigger(availableNow=True).start())
    query.awaitTermination()


def harvest_stream(spark: SparkSession, pages_dir: str, state_dir: str, checkpoint: str,
                   dumps: DataFrame, sources: DataFrame, organizations: DataFrame, vocab_docs: DataFrame,
                   max_files_per_trigger: int | None = None) -> None:
    """Harvest every page that has arrived (until now), batch by batch, into ``state_dir``.

    ``dumps`` is the stored catalog before the first batch.  Batch ``n`` reconciles against the
    catalog that batch ``n - 1`` left and writes the packages that it touches as step ``n`` of
    ``catalog_history``, which gives the whole catalog after any batch.

    A run may stop after some of its pages were harvested.  From then on whatever it wrote
    counts as never written, in the catalog and in all reports.
    """
    state_dir = state_dir.rstrip("/")
    cw = Crosswalks(vocab_docs)
    history = catalog_history(spark, state_dir)
    if not fs_exists(spark, f"{state_dir}/_STARTED"):
        history.start(latest_package_revisions(dumps))
        fs_touch(spark, f"{state_dir}/_STARTED")

    def batch(pages: DataFrame, batch_id: int) -> None:
        s = pages.sparkSession
        decoded = write_decoded(pages, f"{state_dir}/_decoded/batch_id={batch_id}")
        statements, parsed = statements_of(decoded), parsed_pages_of(decoded)
        stopped_runs(statements, parsed).write.mode("overwrite").parquet(f"{state_dir}/stopped_runs/batch_id={batch_id}")
        stops = void_runs(s, state_dir, batch_id)
        # The only step that reads all stored bodies; matching and naming share what it finds.
        stored = materialize(typed_packages(history.as_of(batch_id - 1, stops), active_only=False).drop("doc"), "stored-packages")
        out = harvest(HarvestInputs(statements=statements, parsed_pages=parsed, stops=stops, sources=sources, organizations=organizations,
                                    stored=stored.where(F.col("state") == "active"), crosswalks=cw))
        tag = F.lit(batch_id).cast("long")
        _replace_partition(out["actions"].withColumn("batch_id", tag), f"{state_dir}/actions", "batch_id")
        _replace_partition(out["changes"].withColumn("batch_id", tag), f"{state_dir}/changes", "batch_id")
        history.add(new_revisions(out, stored).withColumn("step", tag))
        if batch_id % COMPACTED_BATCHES == COMPACTED_BATCHES - 1:
            history.compact(batch_id)

    query = (page_stream(spark, pages_dir, max_files_per_trigger).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(batch).trigger(availableNow=True).start())
    query.awaitTermination()


def catalog_history(spark: SparkSession, state_dir: str) -> CatalogHistory:
    """The catalog that ``harvest_stream`` keeps; its steps are the batches."""
    return CatalogHistory(spark, f"{state_dir.rstrip('/')}/catalog")


def void_runs(spark: SparkSession, state_dir: str, batch_id: int | None = None) -> DataFrame:
    """``(source_id, run_id)`` of the runs known to have stopped, up to batch ``batch_id`` if given."""
    found = spark.read.schema("source_id string, run_id string, batch_id long").parquet(f"{state_dir.rstrip('/')}/stopped_runs")
    return (found if batch_id is None else found.where(F.col("batch_id") <= batch_id)).select("source_id", "run_id").distinct()


def _changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Change events of all batches, without those of stopped runs."""
    events = spark.read.schema(CHANGES).parquet(f"{state_dir.rstrip('/')}/changes")
    return events.join(void_runs(spark, state_dir), ["source_id", "run_id"], "left_anti")


def stream_actions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Outcome per (source, GUID) over all batches.

    The action comes from the first batch that accepted the GUID (created or updated), else
    from its first batch; ``changed`` is true when any batch reported a change.
    """
    a = spark.read.schema(ACTIONS).parquet(f"{state_dir.rstrip('/')}/actions").join(void_runs(spark, state_dir), ["source_id", "run_id"], "left_anti")
    accepted = F.col("action").isin("created", "updated")
    # Where a stopped run had created the package, the first run that counts is its creator.
    created = F.col("package_id") == new_package_id(F.col("source_id"), F.col("guid"))
    order = F.struct(F.when(accepted, 0).otherwise(1), F.col("batch_id"))
    return a.withColumn("action", F.when(accepted & created, F.lit("created")).otherwise(F.col("action"))).groupBy("source_id", "guid").agg(
        F.min_by("action", order).alias("action"),
        F.bool_or("changed").alias("changed"))


def stream_change_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per source with events: events written, distinct packages changed, latest page time."""
    return _changes(spark, state_dir).groupBy("source_id", "object_id").agg(
        F.count("*").alias("events"), F.max("fetched_at").alias("last_fetched_at")).groupBy("source_id").agg(
        F.sum("events").cast("long").alias("events"), F.count("*").cast("long").alias("datasets"),
        F.max("last_fetched_at").alias("last_fetched_at"))


def change_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per changed package, its change events in the order the batches wrote them.

    Columns: package_id, seq (1-based position in the package's history), batch_id, run_id,
    source_id, fetched_at (of the page that produced the event) and message (the first
    difference found).  A batch writes at most one event per package, so the window over a
    package holds at most one row per batch, however large the catalog grows.
    """
    changes = _changes(spark, state_dir)
    w = Window.partitionBy("object_id").orderBy("batch_id", "fetched_at", "run_id", "message")
    return changes.select(F.col("object_id").alias("package_id"), F.row_number().over(w).cast("int").alias("seq"),
                          F.col("batch_id").cast("long").alias("batch_id"), "run_id", "source_id", "fetched_at",
                          "message")


def ingested_statements(spark: SparkSession, out_dir: str) -> DataFrame:
    return statements_of(written_pages(spark, f"{out_dir.rstrip('/')}/statements")).select(*STATEMENTS)
