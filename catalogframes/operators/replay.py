"""All harvest runs replayed in time order, without going through them one by one.

A run sees the catalog that the runs before it left, but what it does to a package depends
on that package's GUID alone:

* a stored package belongs to the first GUID that matches it, for good;
* a GUID without a stored package creates one with its first dataset that no exclusion
  list bars, and datasets barred before that leave no trace;
* every later dataset of the GUID replaces the record, so the last one is what remains.

So the runs become aggregations per GUID, and each change event compares a dataset with the
one before it.  No package or run is ever gathered in one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.namespaces import ORGANIZATION_BASE
from catalogframes.operators import harvest as H
from catalogframes.operators.importer import import_catalog
from catalogframes.operators.sequences import with_previous
from catalogframes.session import materialize

#: Runs apply in this order.
RUN = ["run_start", "source_id", "run_id"]


def _run() -> Column:
    return F.struct(*RUN)


def claimed_packages(events: DataFrame, stored: DataFrame) -> DataFrame:
    """``(guid, package_id)``: the stored package that each GUID updates.

    A package whose identifier or ``guid`` extra equals the GUID matches; the identifier
    counts first, then the latest revision, then the smallest id.  If several GUIDs want one
    package, it goes to the one seen first, and the others turn to their next match.
    """
    first = events.groupBy("guid").agg(F.min(_run()).alias("seen"))
    rank = F.struct("by_extra", (-F.unix_micros(F.col("revision_at").cast("timestamp"))).alias("age"), "package_id")
    keys = stored.select("package_id", "revision_at", F.posexplode(F.array("identifier", "guid")).alias("by_extra", "key"))
    wanted = materialize(keys.join(first, F.col("key") == F.col("guid")).groupBy("guid", "seen", "package_id")
                         .agg(F.min(rank).alias("rank")), "wanted-packages")
    while True:
        best = wanted.groupBy("guid", "seen").agg(F.min_by("package_id", "rank").alias("package_id"))
        owner = best.groupBy("package_id").agg(F.min(F.struct("seen", "guid"))["guid"].alias("owner"))
        refused = best.join(owner, "package_id").where(F.col("guid") != F.col("owner"))
        if refused.isEmpty():
            return best.select("guid", "package_id")
        wanted = materialize(wanted.join(refused, ["guid", "package_id"], "left_anti"), "wanted-packages")


def accepted_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """``events`` that reach the catalog, with ``package_id`` and whether it was ``stored`` before.

    ``events`` has one row for each run and GUID: ``guid``, the columns of ``RUN`` and
    ``barred``, whether an exclusion list keeps the dataset out as long as it is new.
    """
    born = (events.where(~F.col("barred")).groupBy("guid")
            .agg(F.min(_run()).alias("born")).select("guid", "born", H.new_package_id(F.col("born.source_id"), F.col("guid")).alias("new_id")))
    fate = claimed_packages(events, stored)
    return (events.join(fate, "guid", "left").join(born, "guid", "left")
            .where(F.col("package_id").isNotNull() | (_run() >= F.col("born")))
            .withColumn("stored", F.col("package_id").isNotNull())
            .withColumn("package_id", F.coalesce("package_id", "new_id")).drop("born", "new_id"))


def run_events(inp: H.HarvestInputs, inc: H.Incoming, run_starts: DataFrame) -> DataFrame:
    """One row for each run and GUID: its last dataset by page and position, and whether it is ``barred``."""
    good = inc.datasets.where(~F.col("rejected"))
    last = (good.groupBy("source_id", "run_id", "guid")
            .agg(F.max_by(F.struct("doc_id", "node"), F.struct("page_no", "node_ord", "fetched_at", "doc_id")).alias("d"))
            .select("d.*"))
    rows = good.join(last, ["doc_id", "node"]).join(run_starts, ["source_id", "run_id"])
    barred = (H.identifier_exclusions(good, inc.configs)
              .unionByName(H.license_exclusions(good, inp.statements, inc.configs, inp.crosswalks).select("doc_id", "node"))
              .distinct().withColumn("barred", F.lit(True)))
    return (rows.join(barred, ["doc_id", "node"], "left")
            .withColumn("barred", F.coalesce("barred", F.lit(False))))


def _change_events(accepted: DataFrame, resources: DataFrame, stored: DataFrame) -> DataFrame:
    """An event for each dataset that differs from the record it replaces."""
    state = F.concat_ws("|", "doc_id", "node")
    linked = with_previous(accepted.withColumn("state", state), "package_id", RUN, ["state"])
    # The record that a dataset replaces: an earlier dataset, or the stored package.
    linked = materialize(linked.withColumn("replaces", F.coalesce(
        "prev_state", F.when(F.col("stored"), F.col("package_id")))).where(F.col("replaces").isNotNull()), "replacements")
    held = (resources.groupBy("doc_id", "node")
            .agg(F.array_sort(F.collect_list(F.struct("position", "url", "download_url", "modified"))).alias("r")))
    fields = ("id", "url", "download_url", "modified")
    earlier = (accepted.join(held, ["doc_id", "node"], "left").select(
        state.alias("package_id"), "url", "modified",
        F.transform(F.coalesce("r", F.array()), lambda e: F.struct(
            F.lit(None).cast("string").alias("id"), *[e[f].alias(f) for f in fields[1:]])).alias("resources")))
    before = stored.select("package_id", "url", "modified", F.transform(
        "resources", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("resources"))
    pairs = linked.select("source_id", "guid", F.col("replaces").alias("package_id"), "doc_id", "node", "url", "modified",
                          F.size("distributions").alias("n_in"))
    found = (H.detect_changes(pairs, resources, before.unionByName(earlier)).where(F.col("changed"))
             .select(F.col("package_id").alias("replaces"), "message"))
    return linked.join(found, "replaces").select(
        "run_id", F.col("package_id").alias("object_id"), F.lit(H.NOTIFICATION_USER).alias("user_id"),
        F.lit(H.CHANGED_PACKAGE).alias("activity_type"), "message", "source_id", "fetched_at")


def replay(inp: H.HarvestInputs, pages: DataFrame, every_version: bool = False) -> dict:
    """What the runs over ``pages`` leave behind, in the form that ``catalog.write_harvest`` takes.

    A run that stops contributes nothing.  ``records`` has the dataset that each created or
    updated package ends up with, and ``full`` all fields of these datasets, or with
    ``every_version`` of all datasets that the runs ``accepted``.
    """
    stopped = H.stopped_runs(inp.statements, inp.parsed_pages)
    inp = replace(inp, parsed_pages=inp.parsed_pages.join(stopped, ["source_id", "run_id"], "left_anti"))
    inc = H.prepare_incoming(inp)
    starts = pages.groupBy("source_id", "run_id").agg(F.min("fetched_at").alias("run_start"))
    events = materialize(run_events(inp, inc, starts), "run-events")
    accepted = materialize(accepted_events(events, inp.stored), "accepted-events")
    resources = materialize(H.incoming_resources(inp.statements, accepted.select("doc_id", "node", "distributions")),
                            "resources")
    changes = materialize(_change_events(accepted, resources, inp.stored), "change-events")

    last = accepted.groupBy("package_id").agg(F.max_by(F.struct("doc_id", "node"), _run()).alias("d")).select("d.*")
    touched = changes.select(F.col("object_id").alias("package_id"), F.lit(True).alias("changed")).distinct()
    records = materialize(
        accepted.join(last, ["doc_id", "node"]).join(touched, "package_id", "left")
        .withColumn("action", F.when(F.col("stored"), F.lit("updated")).otherwise(F.lit("created")))
        .withColumn("changed", F.coalesce("changed", F.lit(False))), "final-records")
    statements = inp.statements.join((accepted if every_version else records).select("doc_id").distinct(), "doc_id", "left_semi")
    full = materialize(import_catalog(statements, inp.crosswalks, ORGANIZATION_BASE), "full-records")

    barred = events.join(accepted.select("doc_id", "node"), ["doc_id", "node"], "left_anti")
    reject = ["source_id", "run_id", "doc_id", "identifier"]
    rejects = (inc.datasets.where(F.col("rejected"))
               .select(*reject, F.col("owner_error").alias("reason"), F.col("org_name").alias("detail"))
               .unionByName(barred.select(*reject, F.lit("excluded").alias("reason"), F.col("guid").alias("detail"))))
    return {"actions": records.select("source_id", "guid", "action", "package_id", "changed", "run_id", "doc_id", "node", "fetched_at"),
            "changes": changes, "rejects": rejects, "records": records, "full": full, "full_records": lambda: full,
            "resources": resources, "accepted": accepted, "runs": starts.select("run_id").distinct()}


#: What ``final_records`` and ``package_versions`` know of a dataset.
RECORD = ["url", "title", "description", "keywords", "groups", "publisher_url", "issued", "modified", "licenses", "formats"]


def _with_record(datasets: DataFrame, full: DataFrame) -> DataFrame:
    """``datasets`` (``doc_id``, ``node``) with the fields of ``RECORD``."""
    taken = full.select("doc_id", "node", "url", "title", "description", "keywords", "groups",
                        F.col("publisher.url").alias("publisher_url"), "issued", "modified",
                        F.transform("resources", lambda r: r["license"]).alias("licenses"),
                        F.transform("resources", lambda r: r["format"]).alias("formats"))
    return datasets.join(taken, ["doc_id", "node"])


def final_records(out: dict) -> DataFrame:
    """The record of each created or updated package after the last run."""
    return _with_record(out["records"].select("doc_id", "node", "guid", "package_id"), out["full"]).select("guid", "package_id", *RECORD)


def package_versions(out: dict) -> DataFrame:
    """Every version of each package, from ``replay`` with ``every_version``.

    ``changed_fields`` names the fields of ``RECORD`` that differ from the version before.  A
    package has at most one version a run, so a window over its versions stays small.
    """
    rows = _with_record(out["accepted"].select("doc_id", "node", "guid", "package_id", "stored", *RUN), out["full"])
    maps = ("title", "description", "keywords")
    marks = [F.xxhash64(F.to_json(F.struct(F.array_sort(F.map_entries(c)) if c in maps else F.col(c)))).alias(c) for c in RECORD]
    of_package = Window.partitionBy("package_id").orderBy(*RUN)
    rows = rows.withColumn("marks", F.struct(*marks)).select(
        "*", F.row_number().over(of_package).cast("long").alias("version"), F.lag("marks").over(of_package).alias("before"),
        F.lead("run_start").over(of_package).alias("valid_to"))
    changed = F.filter(F.array(*[F.when(F.col("before")[c] != F.col("marks")[c], F.lit(c)) for c in sorted(RECORD)]), lambda c: c.isNotNull())
    return rows.select(
        "source_id", "run_id", "guid", "package_id",
        F.when(F.col("stored") | (F.col("version") > 1), F.lit("updated")).otherwise(F.lit("created")).alias("action"), "version",
        F.col("run_start").alias("valid_from"), "valid_to", "title", "modified",
        F.when(F.col("version") > 1, changed).alias("changed_fields"))
