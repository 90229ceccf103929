"""Jobs over the archive of package revisions, statement dumps, page chains and the landed graph as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.functions.dates import with_iso_instant
from catalogframes.operators import archive as R
from catalogframes.operators import graph
from catalogframes.operators.analytics import dataset_themes
from catalogframes.operators.links import follow_to_end
from catalogframes.operators.merging import merge_documents
from catalogframes.operators.spans import covered_spans
from catalogframes.plans.export_queries import SITE_URL
from catalogframes.plans.harvest_queries import summarize_pagination_of
from catalogframes.plans.inputs import crosswalks, landed_pages, table
from catalogframes.session import materialize, new_scratch_path
from catalogframes.sources.ntriples import statements_of_lines, write_ntriples

#: When the published graph of the archive was last brought up to date.
PUBLISHED_AT = "2026-04-01 00:00:00"


def load_statement_dumps(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The statements of N-Triples dump files, line by line.

    Written to ``statements`` under ``target`` (a new scratch folder unless named), with the lines
    that are no statement in ``quarantine``.
    """
    target = (target or new_scratch_path(spark, "statement-dumps")).rstrip("/")
    good, bad = statements_of_lines(table(spark, base_dir, "statement_lines"))
    good.write.mode("error").parquet(f"{target}/statements")
    bad.write.mode("error").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/statements")


def merge_landed_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed documents as one graph, written as a table; blank nodes of equal content are one node."""
    statements = materialize(graph.dedupe_statements(table(spark, base_dir, "triples")), "landed-statements")
    return materialize(merge_documents(statements), "merged-graph")


def trace_page_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the next-page links lead from every fetched page: to an end, a missing or unreadable page, or in a circle."""
    landed = landed_pages(spark, base_dir)
    run = ["source_id", "run_id"]
    pages = table(spark, base_dir, "source_pages").select("doc_id", *run, "url")
    following = summarize_pagination_of(landed.statements).select("doc_id", F.col("next").alias("next_url"))
    bad = landed.rejects.select("doc_id", F.lit(True).alias("bad")).distinct()
    target = pages.groupBy(*run, F.col("url").alias("next_url")).agg(F.min("doc_id").alias("next"))
    linked = pages.join(bad, "doc_id", "left").join(following, "doc_id", "left").join(target, [*run, "next_url"], "left")
    outcome = (F.when(F.col("bad"), F.lit("unreadable")).when(F.col("next_url").isNull(), F.lit("end"))
               .when(F.col("next").isNull(), F.lit("missing")))
    ways = follow_to_end(linked.select(F.col("doc_id").alias("id"), F.when(F.col("bad").isNull(), F.col("next")).alias("next"), outcome.alias("outcome")))
    return pages.join(ways.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", *run, F.coalesce("outcome", F.lit("loop")).alias("outcome"), F.col("last").alias("last_doc_id"), "steps")


def covered_time_by_theme(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spans of time that the datasets of each theme cover, and the gaps between them (UTC)."""
    triples = table(spark, base_dir, "triples")
    periods = graph.resolve_temporal_coverage(triples)
    for bound in ("start", "end"):
        periods = with_iso_instant(periods, f"{bound}_date", f"_{bound}", "UTC")
    micros = [F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', _{b})").alias(b) for b in ("start", "end")]
    themed = periods.join(dataset_themes(triples, crosswalks(spark, base_dir), empty_as=None), ["doc_id", "node"]).select("theme", *micros)

    def text(c: str):
        moment = F.expr(f"timestampadd(MICROSECOND, `{c}`, timestamp_ntz'1970-01-01')")
        return F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")

    return covered_spans(themed, "theme").select("theme", text("start").alias("covered_from"), text("end").alias("covered_to"),
                                                 text("next").alias("next_from"), "periods")


def trace_version_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The oldest versions that every archived package stems from, and series that run in circles."""
    return R.version_series(table(spark, base_dir, "package_archive"))


def resource_list_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources added, removed, edited and moved from each saved revision to the next."""
    return R.resource_list_changes(table(spark, base_dir, "package_archive"))


def suggest_known_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known file types that are spelt like the unknown formats of archived resources."""
    return R.suggest_formats(table(spark, base_dir, "package_archive"), crosswalks(spark, base_dir))


def publish_graph_changes(spark: SparkSession, base_dir: str, target: str | None = None, published_at: str = PUBLISHED_AT) -> DataFrame:
    """What to insert into and delete from the graph published at ``published_at`` to make it current.

    Written as N-Triples files to ``insert`` and ``delete`` under ``target``, a new scratch folder
    unless named.
    """
    archive = table(spark, base_dir, "package_archive")
    before = archive.where(F.col("revision_at") <= F.lit(published_at).cast("timestamp_ntz"))
    changes = materialize(R.graph_changes(R.published_graph(before, SITE_URL), R.published_graph(archive, SITE_URL)), "graph-changes")
    target = (target or new_scratch_path(spark, "graph-update")).rstrip("/")
    for change in ("insert", "delete"):
        write_ntriples(changes.where(F.col("change") == change).withColumn("datatype", F.lit(None).cast("string")), f"{target}/{change}")
    return changes
