"""Jobs over fetched pages and the stored catalog: ingest, page checks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.namespaces import HYDRA, RDF_TYPE
from catalogframes.operators import analytics as A
from catalogframes.operators import harvest as H
from catalogframes.operators import records as R
from catalogframes.plans.inputs import crosswalks, harvest_inputs, landed_pages, table
from catalogframes.session import materialize, new_scratch_path
from catalogframes.sources.pages import STATEMENT_COLUMNS

def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a new table of ``folder`` and read back; a table that exists is an error."""
    df.write.mode("error").parquet(f"{folder.rstrip('/')}/{name}")
    return df.sparkSession.read.parquet(f"{folder.rstrip('/')}/{name}")


# ----------------------------------------------------------------------------- pages


def ingest_rdf_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements of every page that decodes (landed as Parquet, partitioned by source)."""
    return landed_pages(spark, base_dir).statements.select(*STATEMENT_COLUMNS)


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the ingest: pages that are empty or do not decode."""
    return landed_pages(spark, base_dir).rejects.select("doc_id", "source_id", "reason", "detail")


def summarize_pagination_of(statements: DataFrame) -> DataFrame:
    """Hydra paging values per page, the last in document order winning."""
    paged = (statements.where((F.col("p") == RDF_TYPE) & (F.col("o") == HYDRA + "PagedCollection"))
             .select("doc_id", "s").distinct())
    keys = {"next": "nextPage", "first": "firstPage", "last": "lastPage", "count": "totalItems",
            "items_per_page": "itemsPerPage"}
    vals = statements.where(F.col("p").isin([HYDRA + v for v in keys.values()])).join(paged, ["doc_id", "s"], "left_semi")
    aggs = [F.max_by("o", F.when(F.col("p") == HYDRA + v, F.col("ord"))).alias(k) for k, v in keys.items()]
    return vals.groupBy("doc_id").agg(*aggs).unionByName(
        paged.select("doc_id").distinct().join(vals.select("doc_id").distinct(), "doc_id", "left_anti")
        .select("doc_id", *[F.lit(None).cast("string").alias(k) for k in keys]))


def summarize_pagination(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize_pagination_of(landed_pages(spark, base_dir).statements)


def reject_bad_pages(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Pages a harvest rejects: no content, parse error, or no dataset (which stops the run).

    Written to ``page_rejects`` under ``target`` (a new scratch folder unless named), with the
    runs that stop in ``stopped_runs``.
    """
    landed = landed_pages(spark, base_dir)
    urls = table(spark, base_dir, "source_pages").select("doc_id", "url")
    bad = landed.rejects.select("doc_id", "source_id", "run_id", "reason", "detail",
                                F.lit(False).alias("stops_run"))
    empty = H.pages_without_datasets(landed.statements, landed.parsed_pages)
    paging = summarize_pagination_of(landed.statements)
    no_ds = (empty.join(urls, "doc_id", "left").join(paging, "doc_id", "left")
             .select("doc_id", "source_id", "run_id", F.lit("no datasets").alias("reason"),
                     F.concat_ws(" ", "url", "next", "first", "last", "count", "items_per_page").alias("detail"),
                     F.lit(True).alias("stops_run")))
    target = target or new_scratch_path(spark, "page-rejects")
    rejects = _written(bad.unionByName(no_ds), target, "page_rejects")
    _written(rejects.where("stops_run").select("source_id", "run_id").distinct(), target, "stopped_runs")
    return rejects


# ----------------------------------------------------------------------------- sources and identity


def validate_source_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.source_configs(table(spark, base_dir, "harvest_sources")).select(
        "source_id", "valid", "error", "excluded_dataset_identifiers", "excluded_license")


def _all_incoming(spark: SparkSession, base_dir: str) -> tuple[H.HarvestInputs, DataFrame, DataFrame]:
    """Every dataset node of every parsed page (whatever its source's configuration), checked."""
    inp = harvest_inputs(spark, base_dir)
    configs = H.source_configs(inp.sources)
    datasets = H.incoming_datasets(inp.statements, inp.parsed_pages)
    checked = materialize(H.assign_guids(H.check_owners(datasets, configs, inp.organizations)), "incoming-checked")
    return inp, configs, checked


def validate_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, d = _all_incoming(spark, base_dir)
    return (d.where(F.col("identifier").contains("@"))
            .select("doc_id", "node", "identifier", "org_name", F.col("owner_status").alias("status")))


def qualify_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, d = _all_incoming(spark, base_dir)
    return (d.where((F.col("source_type") == H.QUALIFYING_SOURCE) & F.col("identifier").isNotNull())
            .select("doc_id", "node", "identifier_out", "identifier_original", F.col("owner_error").alias("error")))


def assign_guids(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, d = _all_incoming(spark, base_dir)
    return d.select("doc_id", "node", "guid", "rejected")


def match_stored_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    inp, _, d = _all_incoming(spark, base_dir)
    keys = d.where(F.col("guid").isNotNull()).select("source_id", "guid").distinct()
    return H.match_stored(keys, inp.stored).select("source_id", "guid", "package_id", "is_update")


def exclude_listed_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    inp, configs, d = _all_incoming(spark, base_dir)
    keys = d.where(F.col("guid").isNotNull()).select("source_id", "guid").distinct()
    matched = H.match_stored(keys, inp.stored).where(F.col("is_update")).select("source_id", "guid")
    new = d.join(matched, ["source_id", "guid"], "left_anti")
    listed = H.identifier_exclusions(new, configs)
    return new.join(listed, ["doc_id", "node"], "left_semi").select("source_id", "doc_id", "node", "identifier")


def exclude_listed_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    inp, configs, d = _all_incoming(spark, base_dir)
    keys = d.where(F.col("guid").isNotNull()).select("source_id", "guid").distinct()
    matched = H.match_stored(keys, inp.stored).where(F.col("is_update")).select("source_id", "guid")
    new = d.join(matched, ["source_id", "guid"], "left_anti")
    lic = H.license_exclusions(new, inp.statements, configs, inp.crosswalks)
    return new.join(lic, ["doc_id", "node"]).select("source_id", "doc_id", "node", "license")


def _update_pairs(spark: SparkSession, base_dir: str) -> tuple[H.HarvestInputs, DataFrame, DataFrame]:
    """Winning incoming node per matched (source, GUID), with its resources."""
    inp, _, d = _all_incoming(spark, base_dir)
    winners = H.winning_nodes(d.where(~F.col("rejected")))
    matched = H.match_stored(winners.select("source_id", "guid").distinct(), inp.stored).where(F.col("is_update"))
    pairs = (winners.join(matched, ["source_id", "guid"])
             .withColumn("n_in", F.size("distributions")))
    res = H.incoming_resources(inp.statements, pairs.select("doc_id", "node", "distributions"))
    return inp, pairs, res


def detect_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    inp, pairs, res = _update_pairs(spark, base_dir)
    return H.detect_changes(pairs, res, inp.stored)


def reuse_resource_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    inp, pairs, res = _update_pairs(spark, base_dir)
    return H.reuse_resource_ids(pairs, res, inp.stored)


def compare_modified_instants(spark: SparkSession, base_dir: str) -> DataFrame:
    from catalogframes.functions.dates import with_instants_differ

    inp, pairs, _ = _update_pairs(spark, base_dir)
    old = inp.stored.select("package_id", F.col("modified").alias("old"))
    p = pairs.join(old, "package_id").withColumn("new", F.col("modified"))
    return with_instants_differ(p, "old", "new", "differs").select("source_id", "guid", "old", "new", "differs")


# ----------------------------------------------------------------------------- harvest


def harvest_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Run the batch harvest over every page (see ``operators.harvest.harvest``)."""
    return H.harvest(harvest_inputs(spark, base_dir))


def harvest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per source and GUID; the snapshot, events and rejects are written alongside."""
    from catalogframes.operators.catalog import write_harvest

    out = harvest_outputs(spark, base_dir)
    target = new_scratch_path(spark, "harvest")
    written = write_harvest(out, table(spark, base_dir, "package_dumps"), target)
    return written["actions"].select("source_id", "guid", "action", "package_id", "changed")


def replay_harvest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record of every package that the runs created or updated, after the last of them.

    The whole catalog, change events and rejects are written alongside.
    """
    from catalogframes.operators.catalog import write_harvest
    from catalogframes.operators.replay import final_records, replay

    out = replay(harvest_inputs(spark, base_dir), table(spark, base_dir, "source_pages"))
    write_harvest(out, table(spark, base_dir, "package_dumps"), new_scratch_path(spark, "replay"))
    return final_records(out)


def catalog_versions_by_run(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each package that the runs wrote, with the time for which it held.

    ``target``, a new scratch folder unless named, then holds the catalog as a
    ``CatalogHistory``: step n is what run n wrote, and ``runs`` tells which run that was.
    """
    from catalogframes.operators.catalog import package_bodies, resource_ids
    from catalogframes.operators.history import CatalogHistory
    from catalogframes.operators.replay import RUN, package_versions, replay
    from catalogframes.operators.sequences import numbered

    inp = harvest_inputs(spark, base_dir)
    out = replay(inp, table(spark, base_dir, "source_pages"), every_version=True)
    target = target or new_scratch_path(spark, "catalog-history")
    runs = _written(numbered(out["accepted"].select(*RUN).distinct(), RUN, "step"), target, "runs")
    ids = resource_ids(out["accepted"].withColumn("action", F.when(F.col("stored"), F.lit("updated"))), out["resources"],
                       H.stored_resources(inp.stored))
    bodies = package_bodies(out["accepted"], out["full"], ids, inp.stored)
    history = CatalogHistory(spark, target)
    history.start(R.latest_package_revisions(table(spark, base_dir, "package_dumps")))
    history.add_steps(bodies.join(runs.drop("run_start"), ["source_id", "run_id"]))
    history.compact(runs.count() - 1)
    return _written(package_versions(out), target, "versions")


def log_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change events of the batch harvest, written to a table partitioned by run and read back."""
    from catalogframes.operators.catalog import write_harvest

    out = harvest_outputs(spark, base_dir)
    written = write_harvest(out, table(spark, base_dir, "package_dumps"), new_scratch_path(spark, "harvest"))
    return written["changes"].select("run_id", "object_id", "user_id", "activity_type", "message")


def assign_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique URL names for created datasets; collisions with stored or other new names get a hash."""
    from catalogframes.operators.catalog import unique_names

    out = harvest_outputs(spark, base_dir)
    created = (out["actions"].where(F.col("action") == "created")
               .join(out["incoming"].select("doc_id", "node", "name"), ["doc_id", "node"]))
    named = unique_names(created, R.stored_packages(table(spark, base_dir, "package_dumps"), active_only=False))
    return named.select("source_id", "guid", F.col("name").alias("base_name"), F.col("unique_name").alias("name"))


# ----------------------------------------------------------------------------- stored catalog


def latest_package_revisions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The latest revision of every package, written to ``latest_revisions`` under ``target``.

    ``target`` is a new scratch folder unless named.
    """
    latest = R.latest_package_revisions(table(spark, base_dir, "package_dumps"))
    return _written(latest, target or new_scratch_path(spark, "portal"), "latest_revisions")


def load_portal_records(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Typed records of the latest revisions, written to ``records`` under ``target``.

    Revisions whose body is no JSON object go to ``quarantine``, and all of them to
    ``latest_revisions``.  ``target`` is a new scratch folder unless named.
    """
    target = target or new_scratch_path(spark, "portal")
    records, quarantine = R.load_portal_records(latest_package_revisions(spark, base_dir, target))
    _written(quarantine, target, "quarantine")
    return _written(records, target, "records")


# Reference SQL for the per-package upsert of the dumps.
LATEST_PACKAGE_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT package_id, revision_at, source_id, body FROM package_dumps),
n AS (SELECT package_id, CAST(count(DISTINCT (revision_at, body)) AS INTEGER) AS n_revisions
      FROM package_dumps GROUP BY package_id),
r AS (SELECT *, row_number() OVER (PARTITION BY package_id
                                   ORDER BY revision_at DESC, length(body) DESC, body DESC) AS k FROM d)
SELECT r.package_id, r.revision_at, r.source_id, r.body, n.n_revisions
FROM r JOIN n USING (package_id) WHERE k = 1
"""


# ----------------------------------------------------------------------------- harvest reports


def reject_counts_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected pages per source and reason, plus datasets whose owner check fails."""
    pages = reject_bad_pages(spark, base_dir).groupBy("source_id", "reason").agg(F.count(F.lit(1)).alias("count"))
    _, _, d = _all_incoming(spark, base_dir)
    owners = (d.where(F.col("owner_status").isin("unknown organization", "wrong owner"))
              .groupBy("source_id", F.col("owner_status").alias("reason")).agg(F.count(F.lit(1)).alias("count")))
    return pages.unionByName(owners).groupBy("source_id", "reason").agg(F.sum("count").cast("long").alias("count"))


def license_coverage_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per harvest source: distributions on its harvested pages and the share whose licence resolves."""
    landed = landed_pages(spark, base_dir)
    pages = H.harvestable_pages(landed.statements, landed.parsed_pages,
                                H.source_configs(table(spark, base_dir, "harvest_sources")))
    return A.license_coverage(landed.statements, pages, crosswalks(spark, base_dir))


def harvest_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source run: pages, rejected pages, harvested datasets and the outcome counts of its GUIDs."""
    keys = ["source_id", "run_id"]
    pages = table(spark, base_dir, "source_pages").groupBy(*keys).agg(F.count(F.lit(1)).alias("pages"))
    rejected = reject_bad_pages(spark, base_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("rejected_pages"))
    out = harvest_outputs(spark, base_dir)
    datasets = out["incoming"].groupBy(*keys).agg(F.count(F.lit(1)).alias("datasets"))
    a = out["actions"]
    outcomes = a.groupBy(*keys).agg(
        *[F.count(F.when(F.col("action") == name, 1)).alias(name)
          for name in ("created", "updated", "excluded", "rejected")],
        F.count(F.when(F.col("changed"), 1)).alias("changed"))
    counts = ["rejected_pages", "datasets", "created", "updated", "excluded", "rejected", "changed"]
    j = (pages.join(rejected, keys, "left").join(datasets, keys, "left").join(outcomes, keys, "left"))
    return j.select(*keys, F.col("pages").cast("long").alias("pages"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def package_revision_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.package_revision_changes(table(spark, base_dir, "package_dumps"))


def import_harvested_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full dataset records of every dataset node of the fetched pages, with the page's source."""
    from catalogframes.namespaces import ORGANIZATION_BASE
    from catalogframes.operators.importer import import_catalog
    from catalogframes.plans.inputs import crosswalks

    landed = landed_pages(spark, base_dir)
    records = import_catalog(landed.statements.select(*STATEMENT_COLUMNS), crosswalks(spark, base_dir),
                             ORGANIZATION_BASE)
    pages = landed.parsed_pages.select("doc_id", "source_id", "run_id", "page_no")
    return records.join(pages, "doc_id", "left")


def _iso_instant_sql(text: str) -> str:
    """SQL for the instant of ISO date or date-time text (local text in Europe/Zurich), else NULL."""
    iso = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$"
    t = f"trim({text})"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{iso}', {i})"

    local = (f"try(make_timestamp(CAST({g(1)} AS BIGINT), CAST({g(2)} AS BIGINT), CAST({g(3)} AS BIGINT), "
             f"coalesce(TRY_CAST({g(4)} AS BIGINT), 0), coalesce(TRY_CAST({g(5)} AS BIGINT), 0), "
             f"CAST(coalesce(TRY_CAST({g(6)} AS BIGINT), 0) AS DOUBLE)) "
             f"+ CAST(left(rpad(substr({g(7)}, 2), 6, '0'), 6) AS BIGINT) * INTERVAL 1 MICROSECOND)")
    off = g(8)
    digits = f"replace({off}, ':', '')"
    minutes = (f"(CASE WHEN substr({digits}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({digits}, 2, 2) AS BIGINT) * 60 + CAST(substr({digits}, 4, 2) AS BIGINT))")
    return (f"CASE WHEN regexp_matches({t}, '{iso}') AND coalesce(TRY_CAST({g(6)} AS BIGINT), 0) < 60 THEN "
            f"CASE WHEN {off} = '' THEN timezone('Europe/Zurich', {local}) "
            f"WHEN {off} = 'Z' THEN timezone('UTC', {local}) "
            f"ELSE timezone('UTC', {local} - {minutes} * INTERVAL 1 MINUTE) END END")


# Reference SQL for consecutive stored revisions of each package: distinct rows ordered by
# revision time (then url, modified, resource count, body hash), compared with the one before.
PACKAGE_REVISION_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT package_id, revision_at, body FROM package_dumps),
typed AS (
  SELECT package_id, revision_at, body,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.url') END AS url0,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.modified') END
      AS modified,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.resources') = 'ARRAY'
         THEN CAST(json_array_length(body, '$.resources') AS BIGINT) ELSE 0 END AS n
  FROM d),
ordered AS (
  SELECT package_id, revision_at, coalesce(url0, '') AS url, modified, n,
    row_number() OVER w AS k, lag(coalesce(url0, '')) OVER w AS prev_url, lag(modified) OVER w AS prev_modified,
    lag(n) OVER w AS prev_n
  FROM typed
  WINDOW w AS (PARTITION BY package_id
               ORDER BY revision_at, coalesce(url0, ''), modified NULLS FIRST, n, sha256(body)))
SELECT package_id, revision_at, url <> prev_url AS url_changed,
  CASE WHEN coalesce(prev_modified, '') = '' AND coalesce(modified, '') = '' THEN false
       WHEN coalesce(prev_modified, '') = '' OR coalesce(modified, '') = '' THEN true
       WHEN ({_iso_instant_sql("prev_modified")}) IS NULL OR ({_iso_instant_sql("modified")}) IS NULL THEN false
       ELSE ({_iso_instant_sql("prev_modified")}) <> ({_iso_instant_sql("modified")}) END AS modified_changed,
  CAST(n - prev_n AS INTEGER) AS resources_delta
FROM ordered WHERE k > 1
"""
