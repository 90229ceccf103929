"""Jobs that tell the keepers of a catalog what needs their attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.functions.dates import with_iso_instant
from catalogframes.namespaces import DCAT, RDF_TYPE
from catalogframes.operators import harvest as H
from catalogframes.plans.harvest_queries import _all_incoming, summarize_pagination_of
from catalogframes.plans.inputs import harvest_inputs, landed_pages

#: Days after which a dataset that its source still lists counts as stale.
STALE_DAYS = 90
PAGE_ZONE = "Europe/Zurich"


def orphaned_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active stored packages that no page of any source lists any more.

    A harvest never deletes, so these pile up.  Only packages of sources with a page that
    could be read are judged.  A dataset lists a package by its identifier as written or as
    qualified, or by its GUID, whether the harvest takes the dataset or not.
    """
    inp, _, nodes = _all_incoming(spark, base_dir)
    keys = nodes.select(F.explode(F.array("identifier", "identifier_out", "guid")).alias("key")).where("key IS NOT NULL").distinct()
    heard = inp.stored.join(inp.parsed_pages.select("source_id").distinct(), "source_id", "left_semi")
    for column in ("identifier", "guid"):
        heard = heard.join(keys, F.col(column) == F.col("key"), "left_anti")
    return heard.select("package_id", "source_id", "identifier")


def packages_barred_by_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active stored packages that their source's exclusion lists would keep out today.

    Exclusions stop a first import only.  ``match`` is the listed identifier, or the smallest
    homepage of an excluded licence among the package's resources.
    """
    inp = harvest_inputs(spark, base_dir)
    configs = H.source_configs(inp.sources).where("valid")
    listed = configs.select("source_id", F.explode("excluded_dataset_identifiers").alias("identifier")).distinct()
    by_identifier = inp.stored.join(listed, ["source_id", "identifier"], "left_semi").select(
        "package_id", F.lit("identifier").alias("reason"), "source_id", F.col("identifier").alias("match"))
    homepages = inp.crosswalks.licenses().select(F.col("key").alias("license"), "homepage")
    excluded = H.excluded_license_homepages(configs, inp.crosswalks)
    by_license = (inp.stored.select("package_id", "source_id", F.explode(F.array_distinct("resources.license")).alias("license"))
                  .join(homepages, "license").join(excluded, ["source_id", "homepage"], "left_semi")
                  .groupBy("package_id", "source_id").agg(F.min("homepage").alias("match"))
                  .select("package_id", F.lit("license").alias("reason"), "source_id", "match"))
    return by_identifier.unionByName(by_license)


def incomplete_harvest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvest runs that miss pages which their own paging data announces.

    A page announces its total of items over the items per page, rounded up; a page that
    was fetched but rejected is missing too.
    """
    landed = landed_pages(spark, base_dir)
    run = ["source_id", "run_id"]
    number = lambda c: F.when(F.col(c).rlike(r"^[0-9]+$"), F.col(c).try_cast("long"))
    paging = summarize_pagination_of(landed.statements).select("doc_id", number("count").alias("total"), number("items_per_page").alias("per_page"))
    announced = (landed.parsed_pages.join(paging.where("total IS NOT NULL AND per_page > 0"), "doc_id").groupBy(*run)
                 .agg(F.max(F.expr("total div per_page + int(total % per_page > 0)")).alias("expected_pages"),
                      F.max("total").alias("total_items")))
    datasets = (landed.statements.where((F.col("p") == RDF_TYPE) & (F.col("o") == DCAT + "Dataset"))
                .select("doc_id", "s").distinct().groupBy("doc_id").agg(F.count("*").alias("n")))
    passed = (landed.parsed_pages.join(datasets, "doc_id").groupBy(*run)
              .agg(F.collect_set(F.col("page_no").cast("long")).alias("pages"), F.sum("n").alias("datasets")))
    none = F.array().cast("array<bigint>")
    wanted = F.when(F.col("expected_pages") > 0, F.sequence(F.lit(1).cast("long"), F.col("expected_pages"))).otherwise(none)
    return (announced.join(passed, run, "left")
            .select(*run, "expected_pages", F.array_except(wanted, F.coalesce("pages", none)).alias("missing_pages"),
                    "total_items", F.coalesce("datasets", F.lit(0)).cast("long").alias("datasets"))
            .where(F.size("missing_pages") > 0))


def stale_datasets_by_source(spark: SparkSession, base_dir: str, days: int = STALE_DAYS) -> DataFrame:
    """Datasets last modified more than ``days`` before the fetch of the last page that lists them.

    Within a source, nodes with one identifier, or without any but with one IRI, are one
    dataset.  Times without an offset are local to ``PAGE_ZONE``.
    """
    inp, _, nodes = _all_incoming(spark, base_dir)
    last_type = (inp.statements.where((F.col("p") == RDF_TYPE) & (F.col("o") == DCAT + "Dataset"))
                 .groupBy("doc_id", F.col("s").alias("node")).agg(F.max("ord").alias("last_type")))
    own = F.when(F.col("node").startswith("_:"), F.concat_ws(" ", "doc_id", "node")).otherwise(F.col("node"))
    same = [F.col("source_id"), F.col("identifier").isNull().alias("unnamed"), F.coalesce("identifier", own).alias("dataset")]
    row = F.struct("doc_id", "node", "identifier", "modified", "fetched_at", "_modified")
    # Dates are read before the grouping, so that the condition on the age doesn't repeat their parsing.
    timed = with_iso_instant(nodes, "modified", "_modified", PAGE_ZONE)
    last = (timed.join(last_type, ["doc_id", "node"]).groupBy(*same)
            .agg(F.max_by(row, F.struct("fetched_at", "doc_id", "last_type")).alias("last")).select("source_id", "last.*"))
    fetched = F.call_function("convert_timezone", F.lit(PAGE_ZONE), F.lit("UTC"), F.col("fetched_at"))
    day = 86_400_000_000
    aged = last.withColumn("_fetched", fetched).withColumn("_age", F.expr("timestampdiff(MICROSECOND, _modified, _fetched)"))
    return aged.where(F.col("_age") > days * day).select(
        "source_id", "doc_id", "node", "identifier", "modified", "fetched_at", F.floor(F.col("_age") / day).cast("int").alias("age_days"))
