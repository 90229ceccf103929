"""Reconcile harvested datasets with the stored catalog.

The per-dataset database lookups of a classic harvester become joins over whole tables:

* ``source_configs``: each source's JSON configuration checked and typed (VARIANT).
* ``incoming_datasets``: one row per ``dcat:Dataset`` node of the pages that may be harvested,
  with the fields identity and change detection need, from one aggregation per node.
* ``check_owners`` / ``qualify``: identifier suffixes against organizations (broadcast, size
  checked), ``assign_guids``: the harvest GUID with its fallbacks.
* ``match_stored``: one shuffle join of incoming GUIDs with the keys of active stored packages.
* ``detect_changes`` and ``reuse_resource_ids``: resource lists exploded and joined per
  matched package, with ``min_by`` for "first difference" and ``row_number`` for rank matching.
* ``harvest``: everything above, giving actions, the new catalog snapshot, change events and
  rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.functions.dates import with_date_bounds, with_instants_differ
from catalogframes.functions.text import slug
from catalogframes.namespaces import DCAT, DCT, ORGANIZATION_BASE, RDF_TYPE
from catalogframes.operators.graph import CORE_LANGS, DATASET, text_map_from_entries
from catalogframes.operators.importer import import_catalog
from catalogframes.operators.normalize import normalize_licenses, reconcile_rights
from catalogframes.operators.vocab import Crosswalks, small_table
from catalogframes.session import materialize

QUALIFYING_SOURCE = "dcat_rdf_qualified"
NOTIFICATION_USER = "harvest-notification"
CHANGED_PACKAGE = "changed package"

# ----------------------------------------------------------------------------- sources


def _string_list_ok(value: Column) -> Column:
    """VARIANT that is absent, or a list whose items are all strings."""
    items = F.try_variant_get(value, "$", "array<variant>")
    is_list = F.schema_of_variant(value).startswith("ARRAY")
    all_strings = F.forall(items, lambda e: F.schema_of_variant(e) == "STRING")
    return value.isNull() | (is_list & F.coalesce(all_strings, F.lit(True)))


def source_configs(sources: DataFrame) -> DataFrame:
    """Every harvest source with its configuration checked.

    Columns: source_id, url, owner_org, source_type, active, valid, error,
    excluded_dataset_identifiers, excluded_license.
    """
    text = F.col("config")
    empty = text.isNull() | (text == "")
    doc = F.try_parse_json(text)
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    ids = F.try_variant_get(doc, "$.excluded_dataset_identifiers", "variant")
    lic = F.try_variant_get(doc, "$.excluded_license", "variant")
    error = (F.when(empty, F.lit(None))
             .when(doc.isNull() | ~is_object, F.lit("invalid json"))
             .when(~_string_list_ok(ids), F.lit("excluded_dataset_identifiers must be a list of strings"))
             .when(~_string_list_ok(lic), F.lit("excluded_license must be a list of strings")))
    out = sources.select("source_id", "url", "owner_org", "source_type", "active", "config",
                         error.alias("error"), ids.alias("_ids"), lic.alias("_lic"))
    valid = F.col("error").isNull()

    def as_list(v: str) -> Column:
        return F.when(valid, F.coalesce(F.try_variant_get(F.col(v), "$", "array<string>"),
                                        F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>"))

    return out.select("source_id", "url", "owner_org", "source_type", "active", valid.alias("valid"), "error",
                      as_list("_ids").alias("excluded_dataset_identifiers"),
                      as_list("_lic").alias("excluded_license"))


# ----------------------------------------------------------------------------- pages


def pages_without_datasets(statements: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Parsed pages that hold no node typed ``dcat:Dataset``."""
    has = statements.where((F.col("p") == RDF_TYPE) & (F.col("o") == DATASET)).select("doc_id").distinct()
    return parsed_pages.join(has, "doc_id", "left_anti")


def stopped_runs(statements: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """``(source_id, run_id)``: runs with a page that parses but lists no dataset."""
    return pages_without_datasets(statements, parsed_pages).select("source_id", "run_id").distinct()


def harvestable_pages(statements: DataFrame, parsed_pages: DataFrame, configs: DataFrame,
                      stops: DataFrame | None = None) -> DataFrame:
    """Parsed pages whose source configuration is valid and whose run has not stopped.

    A run stops at a page that parses but lists no dataset, and then none of its pages counts.
    ``stops`` names the stopped runs when they are known from more than these pages.
    """
    stops = stopped_runs(statements, parsed_pages) if stops is None else stops
    valid = configs.where(F.col("valid")).select("source_id")
    return (parsed_pages.join(valid, "source_id", "left_semi")
            .join(stops, ["source_id", "run_id"], "left_anti"))


# ----------------------------------------------------------------------------- incoming


def incoming_datasets(statements: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per ``dcat:Dataset`` node of ``pages``, with harvest fields.

    Columns: source_id, run_id, page_no, fetched_at, doc_id, node, node_ord, identifier, url
    (landing page, '' if none), modified (normalized start instant), title (language map),
    distributions (targets in document order).
    """
    keep = [RDF_TYPE, DCT + "identifier", DCAT + "landingPage", DCT + "modified", DCT + "title",
            DCAT + "distribution"]
    t = statements.where(F.col("p").isin(keep)).join(pages.select("doc_id"), "doc_id", "left_semi")
    t = with_date_bounds(t.withColumn("_dt", F.when(F.col("p") == DCT + "modified", F.col("datatype"))),
                         "o", "_dt", start="_modified")
    is_type = (F.col("p") == RDF_TYPE) & (F.col("o") == DATASET)
    title_entries = F.collect_list(F.when((F.col("p") == DCT + "title") & (F.col("o_kind") == "literal"), F.struct(
        F.col("ord").alias("ord"), F.coalesce(F.lower("lang"), F.lit("de")).alias("lang"), F.col("o").alias("text"))))
    dists = F.collect_list(F.when(F.col("p") == DCAT + "distribution", F.struct("ord", "o")))
    nodes = (t.groupBy("doc_id", "s").agg(
        F.max(is_type).alias("_typed"),
        F.min(F.when(is_type, F.col("ord"))).alias("node_ord"),
        F.min_by("o", F.when(F.col("p") == DCT + "identifier", F.col("ord"))).alias("identifier"),
        F.min_by("o", F.when(F.col("p") == DCAT + "landingPage", F.col("ord"))).alias("url"),
        F.min_by("_modified", F.when(F.col("p") == DCT + "modified", F.col("ord"))).alias("modified"),
        title_entries.alias("_titles"),
        F.array_sort(dists).alias("_dists"))
        .where(F.col("_typed")))
    return (nodes.join(pages, "doc_id")
            .select("source_id", "run_id", "page_no", "fetched_at", "doc_id", F.col("s").alias("node"),
                    "node_ord", "identifier", F.coalesce("url", F.lit("")).alias("url"), "modified",
                    text_map_from_entries(F.col("_titles")).alias("title"),
                    F.transform("_dists", lambda e: e["o"]).alias("distributions")))


def incoming_resources(statements: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per distribution statement of each incoming dataset, in order.

    Columns: doc_id, node, position, target, url ('' when neither access nor download URL),
    download_url, modified (normalized start instant).
    """
    preds = [DCAT + "accessURL", DCAT + "downloadURL", DCT + "modified"]
    t = statements.where(F.col("p").isin(preds))
    t = with_date_bounds(t.withColumn("_dt", F.when(F.col("p") == DCT + "modified", F.col("datatype"))),
                         "o", "_dt", start="_modified")
    fields = (t.groupBy("doc_id", "s").agg(
        F.min_by("o", F.when(F.col("p") == DCAT + "accessURL", F.col("ord"))).alias("access_url"),
        F.min_by("o", F.when(F.col("p") == DCAT + "downloadURL", F.col("ord"))).alias("download_url"),
        F.min_by("_modified", F.when(F.col("p") == DCT + "modified", F.col("ord"))).alias("modified"))
        .withColumnRenamed("s", "target"))
    exploded = datasets.select("doc_id", "node", F.posexplode("distributions").alias("position", "target"))
    return (exploded.join(fields, ["doc_id", "target"], "left")
            .select("doc_id", "node", F.col("position").cast("int").alias("position"), "target",
                    F.coalesce("access_url", "download_url", F.lit("")).alias("url"), "download_url", "modified"))


# ----------------------------------------------------------------------------- owners and GUIDs


def organizations_by_name(organizations: DataFrame) -> DataFrame:
    """``(org_name, org_ids)``: organizations of any state grouped by name, broadcast when small."""
    return small_table(organizations.groupBy(F.col("name").alias("org_name"))
                       .agg(F.collect_set("id").alias("org_ids")))


def organizations_by_id(organizations: DataFrame) -> DataFrame:
    return small_table(organizations.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name")))


def owner_status(identifier: Column, owner_org: Column, org_ids: Column) -> Column:
    """'ok', 'unknown organization' or 'wrong owner' for an identifier with '@' (else NULL, also without identifier)."""
    return (F.when(~F.coalesce(identifier.contains("@"), F.lit(False)), F.lit(None))
            .when(org_ids.isNull(), F.lit("unknown organization"))
            .when(F.array_contains(org_ids, owner_org), F.lit("ok"))
            .otherwise(F.lit("wrong owner")))


def check_owners(datasets: DataFrame, configs: DataFrame, organizations: DataFrame) -> DataFrame:
    """Adds owner_org, source_type, source_url, qualified identifier and the owner check.

    Added columns: ``owner_org``, ``source_type``, ``source_url``, ``org_name`` (text after the
    last '@' of the identifier used), ``identifier_out`` (qualified for qualifying sources),
    ``identifier_original``, ``owner_error`` (NULL, 'unknown organization', 'wrong owner' or
    'unknown owner').
    """
    src = small_table(configs.select("source_id", "owner_org", "source_type", F.col("url").alias("source_url")))
    by_name = organizations_by_name(organizations)
    by_id = organizations_by_id(organizations)
    d = (datasets.join(src, "source_id", "left")
         .join(by_id, F.col("owner_org") == F.col("owner_id"), "left"))
    qualifying = F.col("source_type") == QUALIFYING_SOURCE
    needs_suffix = qualifying & F.col("identifier").isNotNull() & ~F.col("identifier").contains("@")
    d = d.withColumn("_id_used", F.when(needs_suffix & F.col("owner_name").isNotNull(),
                                        F.concat("identifier", F.lit("@"), "owner_name"))
                     .otherwise(F.col("identifier")))
    d = d.withColumn("org_name", F.when(F.col("identifier").contains("@"),
                                        F.substring_index("identifier", "@", -1)))
    d = d.join(by_name, "org_name", "left")
    status = owner_status(F.col("identifier"), F.col("owner_org"), F.col("org_ids"))
    error = (F.when(needs_suffix & F.col("owner_name").isNull(), F.lit("unknown owner"))
             .when(status.isin("unknown organization", "wrong owner"), status))
    return (d.withColumn("owner_status", status).withColumn("owner_error", error)
            .withColumn("identifier_out", F.when(error.isNull(), F.col("_id_used")))
            .withColumn("identifier_original", F.when(needs_suffix, F.col("identifier")))
            .drop("_id_used", "owner_id", "org_ids"))


def url_name(title: Column, doc_id: Column, node: Column) -> Column:
    """URL name from the German-first localized title; a hash of the node when the slug is empty."""
    localized = F.coalesce(*[F.nullif(F.try_element_at(title, F.lit(k)), F.lit("")) for k in ("de", "fr", "en", "it")],
                           F.lit(""))
    s = slug(localized)
    return F.when(s != "", s).otherwise(F.concat(F.lit("dataset-"), F.substring(F.sha2(F.concat_ws("|", doc_id, node), 256), 1, 12)))


def assign_guids(checked: DataFrame) -> DataFrame:
    """Adds ``name`` (URL name), ``guid`` and ``rejected``.

    The GUID is the first non-empty of: the identifier as written, the node IRI, the source
    URL + '/' + name, the name.  A failed owner check gives no GUID and ``rejected`` true.
    """
    name = url_name(F.col("title"), F.col("doc_id"), F.col("node"))
    iri = F.when(~F.col("node").startswith("_:"), F.col("node"))
    with_name = checked.withColumn("name", name)
    guid = F.coalesce(F.nullif(F.col("identifier"), F.lit("")), iri,
                      F.when(F.col("source_url").isNotNull(), F.concat(F.col("source_url"), F.lit("/"), F.col("name"))),
                      F.col("name"))
    rejected = F.col("owner_error").isNotNull()
    return with_name.withColumn("guid", F.when(~rejected, guid)).withColumn("rejected", rejected)


def winning_nodes(guids: DataFrame) -> DataFrame:
    """Per source and GUID, the last node by page number, then document order.

    Rejected nodes take their identifier as key.  Ties between runs go to the later fetch.
    """
    keyed = guids.withColumn("key", F.coalesce("guid", "identifier"))
    w = Window.partitionBy("source_id", "key").orderBy(
        F.desc("page_no"), F.desc("node_ord"), F.desc("fetched_at"), F.desc("doc_id"))
    return keyed.where(F.col("key").isNotNull()).withColumn("_rank", F.row_number().over(w)) \
        .where(F.col("_rank") == 1).drop("_rank")


# ----------------------------------------------------------------------------- stored side


def match_stored(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """For each ``(source_id, guid)`` the active stored package whose identifier, else guid extra, equals it.

    Several matches: the greatest revision_at, then the smallest package_id.
    """
    by_identifier = stored.select(F.col("identifier").alias("match_key"), "package_id", "revision_at",
                                  F.lit(0).alias("prio"))
    by_guid = stored.select(F.col("guid").alias("match_key"), "package_id", "revision_at", F.lit(1).alias("prio"))
    stored_keys = by_identifier.unionByName(by_guid).where(F.col("match_key").isNotNull())
    j = keys.join(stored_keys, keys["guid"] == stored_keys["match_key"], "left")
    order = F.struct(F.col("prio"), (-F.unix_micros(F.col("revision_at").cast("timestamp"))), F.col("package_id"))
    return (j.groupBy("source_id", "guid")
            .agg(F.min_by("package_id", order).alias("package_id"))
            .withColumn("is_update", F.col("package_id").isNotNull()))


def stored_resources(stored: DataFrame) -> DataFrame:
    """``(package_id, s_pos, s_id, s_url, s_download_url, s_modified)`` in list order."""
    return (stored.select("package_id", F.posexplode("resources").alias("s_pos", "r"))
            .select("package_id", F.col("s_pos").cast("int").alias("s_pos"), F.col("r.id").alias("s_id"),
                    F.col("r.url").alias("s_url"), F.col("r.download_url").alias("s_download_url"),
                    F.col("r.modified").alias("s_modified")))


def _none(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def detect_changes(pairs: DataFrame, in_resources: DataFrame, stored: DataFrame) -> DataFrame:
    """First difference between each incoming dataset and its stored package.

    ``pairs`` has source_id, guid, package_id, doc_id, node, url, modified and n_in (resource
    count).  Result: source_id, guid, package_id, changed, reason (step 1-6), message.
    """
    st = stored.select("package_id", F.col("url").alias("s_url"), F.col("modified").alias("s_modified"),
                       F.size("resources").alias("n_stored"))
    p = pairs.join(st, "package_id", "left")
    p = with_instants_differ(p, "s_modified", "modified", "_mod_differs")
    url_differs = F.coalesce(F.col("url"), F.lit("")) != F.coalesce(F.col("s_url"), F.lit(""))
    dataset_step = (F.when(url_differs, F.struct(F.lit(1).alias("reason"), F.format_string(
                        "dataset url value changed from '%s' to '%s'", F.coalesce("s_url", F.lit("")),
                        F.coalesce("url", F.lit(""))).alias("message")))
                    .when(F.col("_mod_differs"), F.struct(F.lit(2).alias("reason"), F.concat(
                        F.lit("dataset modified date changed: "), _none(F.col("modified"))).alias("message")))
                    .when(F.col("n_in") != F.coalesce("n_stored", F.lit(0)), F.struct(F.lit(3).alias("reason"), F.concat(
                        F.lit("resource count changed: "), F.col("n_in").cast("string")).alias("message"))))
    p = p.withColumn("_ds_step", dataset_step)

    # Resource steps: each incoming resource against the first stored resource with its URL.
    # The stored side is reduced to that first resource per (package, URL) before joining, so
    # repeated URLs never multiply rows.
    res = in_resources.join(pairs.select("doc_id", "node", "package_id"), ["doc_id", "node"])
    sres = (stored_resources(stored).join(pairs.select("package_id").distinct(), "package_id", "left_semi")
            .groupBy(F.col("package_id").alias("s_package"), "s_url")
            .agg(F.min_by(F.struct("s_download_url", "s_modified", F.lit(True).alias("hit")), F.col("s_pos")).alias("s")))
    first = res.join(sres, (F.col("package_id") == F.col("s_package")) & F.col("url").eqNullSafe(F.col("s_url")), "left")
    first = first.withColumn("s_mod", F.col("s.s_modified"))
    first = with_instants_differ(first, "s_mod", "modified", "_rmod_differs")
    hit = F.coalesce(F.col("s.hit"), F.lit(False))
    step = (F.when(~hit, F.struct(F.lit(4).alias("reason"), F.concat(
                F.lit("resource access url changed: "), _none(F.col("url"))).alias("message")))
            .when(~F.col("download_url").eqNullSafe(F.col("s.s_download_url")), F.struct(F.lit(5).alias("reason"), F.concat(
                F.lit("resource download url changed: "), _none(F.col("download_url"))).alias("message")))
            .when(F.col("_rmod_differs"), F.struct(F.lit(6).alias("reason"), F.concat(
                F.lit("resource modified date changed: "), _none(F.col("modified"))).alias("message"))))
    # Not filtered by the step: Spark would take the dates apart anew at every place where the condition reads them.
    res_first = (first.withColumn("_step", step).groupBy("package_id", "doc_id", "node")
                 .agg(F.min_by("_step", F.when(F.col("_step").isNotNull(), F.col("position"))).alias("_res_step")))
    out = p.join(res_first, ["package_id", "doc_id", "node"], "left")
    chosen = F.coalesce(F.col("_ds_step"), F.col("_res_step"))
    return out.select("source_id", "guid", "package_id", chosen.isNotNull().alias("changed"),
                      chosen["reason"].alias("reason"), chosen["message"].alias("message"))


def reuse_resource_ids(pairs: DataFrame, in_resources: DataFrame, stored: DataFrame) -> DataFrame:
    """The k-th incoming resource with a URL takes the id of the k-th stored resource with that URL.

    Resources are counted within each incoming dataset, also when several update one package.
    Result: package_id, position, url, resource_id (NULL when no stored resource is left).
    """
    res = in_resources.join(pairs.select("doc_id", "node", "package_id"), ["doc_id", "node"])
    w_in = Window.partitionBy("doc_id", "node", "url").orderBy("position")
    res = res.withColumn("k", F.row_number().over(w_in))
    sres = stored_resources(stored).join(pairs.select("package_id").distinct(), "package_id", "left_semi")
    w_st = Window.partitionBy("package_id", "s_url").orderBy("s_pos")
    sres = sres.withColumn("k", F.row_number().over(w_st))
    j = res.join(sres, (res["package_id"] == sres["package_id"]) & res["url"].eqNullSafe(sres["s_url"])
                 & (res["k"] == sres["k"]), "left")
    return j.select(res["package_id"], "position", "url", F.col("s_id").alias("resource_id"))


# ----------------------------------------------------------------------------- exclusions


def excluded_license_homepages(configs: DataFrame, cw: Crosswalks) -> DataFrame:
    """``(source_id, homepage)`` for every resolvable excluded_license entry of valid sources."""
    entries = configs.select("source_id", F.explode("excluded_license").alias("entry"))
    lic = cw.licenses()
    return (entries.join(lic, entries["entry"] == lic["key"])
            .select("source_id", "homepage").distinct())


def node_licenses(statements: DataFrame, cw: Crosswalks) -> DataFrame:
    """``(doc_id, target, license)``: reconciled licence homepage of each distribution node."""
    rr = reconcile_rights(normalize_licenses(statements, cw))
    return rr.select("doc_id", F.col("node").alias("target"), "license")


def license_exclusions(datasets: DataFrame, statements: DataFrame, configs: DataFrame, cw: Crosswalks) -> DataFrame:
    """``(doc_id, node, license)``: the smallest excluded licence among a dataset's distributions."""
    dist = datasets.select("source_id", "doc_id", "node", F.explode("distributions").alias("target"))
    lic = node_licenses(statements, cw)
    excluded = small_table(excluded_license_homepages(configs, cw).withColumnRenamed("source_id", "ex_source"))
    j = (dist.join(lic, ["doc_id", "target"])
         .join(excluded, (F.col("source_id") == F.col("ex_source")) & (F.col("license") == F.col("homepage"))))
    return j.groupBy("doc_id", "node").agg(F.min("license").alias("license"))


def identifier_exclusions(datasets: DataFrame, configs: DataFrame) -> DataFrame:
    """``(doc_id, node)`` whose identifier its source lists as excluded."""
    listed = small_table(configs.select(F.col("source_id").alias("listed_source"),
                                        F.explode("excluded_dataset_identifiers").alias("listed")).distinct())
    return (datasets.join(listed, (F.col("source_id") == F.col("listed_source"))
                          & (F.col("identifier") == F.col("listed")), "left_semi")
            .select("doc_id", "node"))


# ----------------------------------------------------------------------------- harvest


@dataclass
class HarvestInputs:
    statements: DataFrame      # decoded statements with page keys
    parsed_pages: DataFrame    # pages that decoded: doc_id, source_id, run_id, page_no, fetched_at
    sources: DataFrame         # harvest_sources table
    organizations: DataFrame   # organizations table
    stored: DataFrame          # active stored packages (stored_packages)
    crosswalks: Crosswalks
    stops: DataFrame | None = None  # stopped runs, when earlier pages count too (stopped_runs)


@dataclass
class Incoming:
    configs: DataFrame
    pages: DataFrame
    datasets: DataFrame        # every incoming node with guid, owner check, name


def prepare_incoming(inp: HarvestInputs) -> Incoming:
    configs = source_configs(inp.sources)
    pages = harvestable_pages(inp.statements, inp.parsed_pages, configs, inp.stops)
    datasets = incoming_datasets(inp.statements, pages)
    checked = materialize(assign_guids(check_owners(datasets, configs, inp.organizations)), "incoming")
    return Incoming(configs, pages, checked)


def new_package_id(source_id: Column, guid: Column) -> Column:
    """A stable UUID-shaped id derived from the source and GUID."""
    h = F.sha2(F.concat_ws("\u0001", source_id, guid), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def harvest(inp: HarvestInputs) -> dict:
    """Reconcile every harvestable dataset node with the stored catalog.

    Returns DataFrames ``actions`` (source_id, guid, action, package_id, changed, run_id, doc_id,
    node, fetched_at), ``changes`` (run_id, object_id, user_id, activity_type, message, plus the
    source_id and fetched_at of the page that produced the event),
    ``rejects`` (source_id, run_id, doc_id, identifier, reason, detail), ``records`` (what
    reconciliation knows of every created or updated package), ``runs`` (the ``run_id`` of every
    run looked at) and ``full_records``, a function that imports all fields of the pages that
    ``records`` come from, for those who need them.
    """
    inc = prepare_incoming(inp)
    winners = winning_nodes(inc.datasets)
    accepted = winners.where(~F.col("rejected"))
    matched = match_stored(accepted.select("source_id", "guid").distinct(), inp.stored)
    w = accepted.join(matched, ["source_id", "guid"], "left")

    is_new = ~F.col("is_update")
    id_excl = identifier_exclusions(w.where(is_new), inc.configs).withColumn("_id_excluded", F.lit(True))
    lic_excl = (license_exclusions(w.where(is_new), inp.statements, inc.configs, inp.crosswalks)
                .select("doc_id", "node", F.lit(True).alias("_lic_excluded")))
    w = (w.join(id_excl, ["doc_id", "node"], "left").join(lic_excl, ["doc_id", "node"], "left"))
    excluded = is_new & (F.coalesce("_id_excluded", F.lit(False)) | F.coalesce("_lic_excluded", F.lit(False)))

    w = materialize(w, "accepted")
    res = materialize(incoming_resources(inp.statements, w.select("doc_id", "node", "distributions")), "resources")
    updates = w.where(F.col("is_update")).withColumn("n_in", F.size("distributions"))
    changes = detect_changes(updates.select("source_id", "guid", "package_id", "doc_id", "node", "url",
                                            "modified", "n_in"), res, inp.stored)

    action = (F.when(excluded, F.lit("excluded")).when(is_new, F.lit("created")).otherwise(F.lit("updated")))
    acc = (w.join(changes.select("source_id", "guid", "changed", "message"), ["source_id", "guid"], "left")
           .withColumn("action", action)
           .withColumn("package_id", F.when(F.col("action") == "updated", F.col("package_id"))
                       .when(F.col("action") == "created", new_package_id(F.col("source_id"), F.col("guid"))))
           .withColumn("changed", F.when(F.col("action") == "updated", F.coalesce("changed", F.lit(False)))))
    rej = (winners.where(F.col("rejected"))
           .select("source_id", F.col("key").alias("guid"), F.lit("rejected").alias("action"),
                   F.lit(None).cast("string").alias("package_id"), F.lit(None).cast("boolean").alias("changed"),
                   "run_id", "doc_id", "node", "fetched_at"))
    cols = ["source_id", "guid", "action", "package_id", "changed", "run_id", "doc_id", "node", "fetched_at"]
    acc = materialize(acc, "reconciled")
    actions = acc.select(*cols).unionByName(rej)

    events = (acc.where(F.coalesce(F.col("changed"), F.lit(False)))
              .select("run_id", F.col("package_id").alias("object_id"), F.lit(NOTIFICATION_USER).alias("user_id"),
                      F.lit(CHANGED_PACKAGE).alias("activity_type"), "message", "source_id", "fetched_at"))
    dataset_rejects = (inc.datasets.where(F.col("rejected"))
                       .select("source_id", "run_id", "doc_id", "identifier",
                               F.col("owner_error").alias("reason"), F.col("org_name").alias("detail")))
    records = acc.where(F.col("action").isin("created", "updated"))
    return {"actions": actions, "changes": events, "rejects": dataset_rejects, "records": records,
            "full_records": lambda: import_catalog(
                inp.statements.join(records.select("doc_id").distinct(), "doc_id", "left_semi"), inp.crosswalks, ORGANIZATION_BASE),
            "runs": inp.parsed_pages.select("run_id").distinct(), "resources": res, "incoming": inc.datasets, "configs": inc.configs, "pages": inc.pages}
