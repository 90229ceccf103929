"""Reports over saved revisions of packages: version series, changed resource lists, unknown formats."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.functions.text import clean_url
from catalogframes.namespaces import DCAT, DCT, RDF_TYPE
from catalogframes.operators.links import trace_origins
from catalogframes.operators.normalize import format_key, media_key
from catalogframes.operators.records import field, latest_package_revisions, parse_bodies
from catalogframes.operators.sequences import with_previous
from catalogframes.operators.vocab import Crosswalks
from catalogframes.session import materialize, ship_package

RESOURCES = "array<struct<id string, url string, format string, modified string, title map<string,string>>>"


def active_packages(archive: DataFrame) -> DataFrame:
    """The latest revision of each package as ``doc``, if its state is active."""
    latest = latest_package_revisions(archive.withColumn("source_id", F.lit(None).cast("string")))
    return parse_bodies(latest).where(field("state") == "active").select("package_id", "doc")


def version_series(archive: DataFrame) -> DataFrame:
    """For each active package the oldest versions that it stems from.

    A package links to every package whose ``uri`` is in its ``is_version_of``.  ``oldest`` has the
    URIs where the ways along these links end, ``depth`` the links on the longest way; both are
    NULL if some way runs in a circle (``loops``).  ``latest``: no other package links here.
    """
    nodes = materialize(active_packages(archive).select(
        F.col("package_id").alias("id"), field("uri").alias("uri"), field("is_version_of", type_="array<string>").alias("older")), "packages")
    named = nodes.select(F.col("uri").alias("entry"), F.col("id").alias("to"))
    links = materialize(nodes.select("id", F.explode("older").alias("entry")).distinct().join(named, "entry").select("id", "to").distinct(), "version-links")
    found = trace_origins(nodes.select("id"), links)
    uris = found.select("id", F.explode("ends").alias("to")).join(named.where("entry IS NOT NULL"), "to").groupBy("id").agg(
        F.array_sort(F.collect_set("entry")).alias("oldest"))
    newer = links.where("id <> to").select(F.col("to").alias("id"), F.lit(False).alias("latest")).distinct()
    return nodes.select("id", "uri").join(found, "id").join(uris, "id", "left").join(newer, "id", "left").select(
        F.col("id").alias("package_id"), "uri", F.when(~F.col("loops"), F.coalesce("oldest", F.array().cast("array<string>"))).alias("oldest"),
        "depth", "loops", F.coalesce("latest", F.lit(True)).alias("latest"))


# ----------------------------------------------------------------------------- resource lists


def fewest_moves(places: list[int]) -> int:
    """How many of ``places`` must move for the rest to stand in ascending order."""
    ends: list[int] = []  # the least last place of an ascending row of each length
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(places) - len(ends)


def _with_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        moved = [fewest_moves(p) for p in batch.column("places").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(moved, pa.int64())], names=[*batch.schema.names[:-1], "moved"])


def resource_list_changes(archive: DataFrame) -> DataFrame:
    """What changed in each package's list of resources from one saved revision to the next.

    Resources are known by their ``id``; entries without one are ignored, and of repeated ones
    the first counts.  ``added``, ``removed`` and ``edited`` list ids in list order, and ``moved`` is
    the least number of resources to move to get from the old order to the new one.
    """
    ship_package(archive.sparkSession)
    content = ("url", "format", "modified")

    def entry(r: Column) -> Column:
        title = F.array_sort(F.filter(F.map_entries(r["title"]), lambda t: t["value"].isNotNull()))
        return F.struct(r["id"].alias("id"), F.sha2(F.to_json(F.struct(*[r[c].alias(c) for c in content], title.alias("title"))), 256).alias("mark"))

    named = F.filter(field("resources", type_=RESOURCES), lambda r: F.coalesce(r["id"], F.lit("")) != "")
    rows = parse_bodies(archive.dropDuplicates(["package_id", "revision_at"])).select(
        "package_id", "revision_at", F.coalesce(F.transform(named, entry), F.array()).alias("list"))
    ids = F.transform("list", lambda r: r["id"])
    rows = rows.withColumn("ids", F.array_distinct(ids)).select(
        "package_id", "revision_at", "ids", F.transform("ids", lambda i: F.get(F.col("list"), (F.array_position(ids, i) - 1).cast("int"))["mark"]).alias("marks"))
    both = with_previous(rows, "package_id", ["revision_at"], ["ids", "marks"]).where(F.col("prev_ids").isNotNull())
    kept = F.array_intersect("ids", "prev_ids")

    def mark(marks: str, ids_: str, i: Column) -> Column:
        return F.get(F.col(marks), (F.array_position(F.col(ids_), i) - 1).cast("int"))

    changes = both.select(
        "package_id", "revision_at", F.array_except("ids", "prev_ids").alias("added"), F.array_except("prev_ids", "ids").alias("removed"),
        F.filter(kept, lambda i: mark("marks", "ids", i) != mark("prev_marks", "prev_ids", i)).alias("edited"),
        F.transform(kept, lambda i: F.array_position(F.col("prev_ids"), i)).alias("places"))
    return changes.mapInArrow(_with_moves, "package_id string, revision_at timestamp_ntz, added array<string>, removed array<string>, "
                                           "edited array<string>, moved long")


# ----------------------------------------------------------------------------- published graph


def published_graph(archive: DataFrame, site_url: str) -> DataFrame:
    """The statements (``s``, ``p``, ``o``, ``o_kind``, ``lang``) that a portal publishes about its active packages.

    Packages without ``uri`` are not published; NULL and empty values give nothing.  The result is
    a set: several packages may make one statement.
    """
    resources = field("resources", type_="array<struct<id string, url string, title map<string,string>>>")
    rows = active_packages(archive).select("package_id", field("uri").alias("s"), field("identifier").alias("identifier"),
                                           field("title", type_="map<string,string>").alias("title"),
                                           field("is_version_of", type_="array<string>").alias("older"), resources.alias("resources")).where("s <> ''")

    def say(s: Column, p: str, o: Column, kind: str = "iri", lang: Column | None = None) -> Column:
        text = F.lit(None).cast("string")
        return F.struct(s.alias("s"), F.lit(p).alias("p"), o.alias("o"), F.lit(kind).alias("o_kind"), (text if lang is None else lang).alias("lang"))

    def titles(s: Column, title: Column) -> Column:
        return F.transform(F.coalesce(F.map_entries(title), F.array()), lambda t: say(s, DCT + "title", t["value"], "literal", t["key"]))

    s = F.col("s")
    own = F.concat(F.array(say(s, RDF_TYPE, F.lit(DCAT + "Dataset")), say(s, DCT + "identifier", F.col("identifier"), "literal")), titles(s, F.col("title")),
                   F.transform(F.coalesce("older", F.array()), lambda o: say(s, DCT + "isVersionOf", o, "literal")))
    listed = rows.select("s", "package_id", F.explode("resources").alias("r")).where("r.id <> ''").withColumn(
        "node", F.concat(F.lit(site_url.rstrip("/") + "/dataset/"), "package_id", F.lit("/resource/"), "r.id"))
    node = F.col("node")
    of_resource = F.concat(F.array(say(s, DCAT + "distribution", node), say(node, RDF_TYPE, F.lit(DCAT + "Distribution")),
                                   say(node, DCAT + "accessURL", clean_url(F.col("r.url")))), titles(node, F.col("r.title")))
    return rows.select(F.inline(own)).unionByName(listed.select(F.inline(of_resource))).where("o <> ''").distinct()


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The statements that only one of two graphs has, with ``change``: ``insert`` or ``delete``."""
    sides = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    found = sides.groupBy(*old.columns).agg(F.bool_and("new").alias("only_new"), F.bool_or("new").alias("in_new"))
    return found.where(F.col("only_new") | ~F.col("in_new")).select(
        F.when(F.col("only_new"), F.lit("insert")).otherwise(F.lit("delete")).alias("change"), *old.columns)


# ----------------------------------------------------------------------------- formats


def _shortened(word: Column, times: int) -> Column:
    """``word`` and all that is left of it after removing up to ``times`` characters."""
    found = F.array(word)
    for _ in range(times):
        found = F.array_distinct(F.flatten(F.array(found, F.flatten(F.transform(found, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(w), F.lit(1))),
            lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1, F.greatest(F.char_length(w), F.lit(1))))))))))
    return found


def suggest_formats(archive: DataFrame, cw: Crosswalks, reach: int = 2) -> DataFrame:
    """For each unknown resource format of the active packages the known file types spelt most alike.

    Two words at most ``reach`` edits apart have a shortened form in common, so known and unknown
    formats meet in a join on such forms and are never all compared.  Words longer than any
    known one by more than ``reach`` can't be near and are not shortened.
    """
    formats = active_packages(archive).select(F.explode(field("resources", type_="array<struct<format string>>")).alias("r")).select("r.format")
    known = materialize(cw.file_types().select(F.col("key").alias("known")).distinct(), "known-formats")
    media = cw.media_types().select(F.col("key").alias("media")).distinct()
    unknown = (formats.join(media, media_key(F.col("format")) == F.col("media"), "left_anti").select(format_key(F.col("format")).alias("format_key"))
               .where(F.col("format_key") != "").groupBy("format_key").agg(F.count("*").alias("resources")))
    unknown = materialize(unknown.join(known, F.col("format_key") == F.col("known"), "left_anti"), "unknown-formats")
    longest = known.agg(F.max(F.char_length("known"))).first()[0] or 0
    short = unknown.where(F.char_length("format_key") <= longest + reach)
    pairs = (short.select("format_key", F.explode(_shortened(F.col("format_key"), reach)).alias("form"))
             .join(known.select("known", F.explode(_shortened(F.col("known"), reach)).alias("form")), "form").select("format_key", "known").distinct())
    near = pairs.withColumn("distance", F.levenshtein("format_key", "known")).where(F.col("distance") <= reach)
    best = near.groupBy("format_key", "distance").agg(F.array_sort(F.collect_list("known")).alias("suggestions")).groupBy("format_key").agg(
        F.min(F.struct("distance", "suggestions")).alias("best"))
    return unknown.join(best, "format_key", "left").select(
        "format_key", "resources", "best.distance", F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions"))
