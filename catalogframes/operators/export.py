"""Stored packages to RDF statements: the DCAT-AP graph and the schema.org graph.

Every emitter is a projection: a stored record (one row per package, or one row per
resource after a single ``posexplode``) becomes an array of statement structs, and the
arrays of all emitters are concatenated and inlined once.  Vocabulary lookups (languages,
frequencies, licences, formats) are equi-joins with broadcast crosswalks whose size is
proven first.  The only shuffle of an export is the final de-duplication, because an RDF
graph is a set.

New blank nodes are named from a hash of (parent, role, position), so a retried task
produces the same labels.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.functions.text import clean_url
from catalogframes.namespaces import (
    ADMS, DCAT, DCT, EU_AUTHORITY, EU_THEME, FOAF, LEGACY_COMPLETELY_IRREGULAR, OWL, RDF_TYPE, RDFS, SCHEMA, VCARD, XSD,
)
from catalogframes.operators.records import field, latest_package_revisions, object_of, parse_bodies, text_map
from catalogframes.operators.vocab import Crosswalks

STATEMENT_FIELDS = ["s", "p", "o", "o_kind", "lang", "datatype"]
CORE_LANGS = ("en", "de", "fr", "it")

_RESOURCE_FIELDS = ("id", "package_id", "url", "download_url", "modified", "issued", "format", "license",
                    "rights", "media_type", "uri", "coverage", "identifier", "spatial", "status",
                    "temporal_resolution")

# Single texts read from a package's top level or its extras; later names of an entry stand in for its first.
_TEXT_FIELDS = (
    ("version", "dcat_version"), ("version_notes",), ("access_rights",), ("dcat_type",), ("provenance",), ("spatial",),
    ("author", "contact_name", "maintainer"), ("publisher_uri",), ("publisher_url",), ("publisher_name",),
    ("publisher_email", "contact_email", "maintainer_email", "author_email"),
    ("contact_name", "maintainer", "author"),
)

# List fields of a package that give one literal per entry.
_LIST_LITERALS = {
    "alternate_identifier": ADMS + "identifier", "has_version": DCT + "hasVersion",
    "is_version_of": DCT + "isVersionOf", "source": DCT + "source", "sample": ADMS + "sample",
}


# ----------------------------------------------------------------------------- statements


def stmt(s: Column, p: str, o: Column, kind: str = "literal", lang: Column | None = None,
         datatype: str | None = None) -> Column:
    """One statement as a struct; a NULL or empty object gives NULL (dropped later)."""
    value = F.struct(s.alias("s"), F.lit(p).alias("p"), o.cast("string").alias("o"), F.lit(kind).alias("o_kind"),
                     (lang if lang is not None else F.lit(None).cast("string")).alias("lang"),
                     F.lit(datatype).cast("string").alias("datatype"))
    return F.when(s.isNotNull() & o.isNotNull() & (o.cast("string") != ""), value)


def iri(s: Column, p: str, o: Column) -> Column:
    return stmt(s, p, o, "iri")


def bnode(parent: Column, role: str, position: Column | None = None) -> Column:
    """A blank node label derived from its parent, role and position."""
    key = F.concat_ws("|", parent, F.lit(role), position.cast("string") if position is not None else F.lit(""))
    return F.concat(F.lit("_:b"), F.substring(F.sha2(key, 256), 1, 24))


def node_kind(node: Column) -> Column:
    return F.when(node.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def link(s: Column, p: str, node: Column) -> Column:
    """A statement whose object is an IRI or a blank node, by the node's label."""
    value = F.struct(s.alias("s"), F.lit(p).alias("p"), node.alias("o"), node_kind(node).alias("o_kind"),
                     F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("datatype"))
    return F.when(s.isNotNull() & node.isNotNull(), value)


def multilingual(s: Column, p: str, text: Column) -> Column:
    """One tagged literal per non-empty language of a language map; key 'und' gives an untagged literal."""
    entries = F.filter(F.map_entries(F.coalesce(text, F.create_map().cast("map<string,string>"))),
                       lambda e: e["value"].isNotNull() & (e["value"] != ""))
    return F.transform(entries, lambda e: stmt(s, p, e["value"], "literal",
                                               F.when(e["key"] != "und", e["key"])))


def keyword_statements(s: Column, p: str, keywords: Column) -> Column:
    """One literal per keyword of a language → list map; key 'und' gives untagged literals."""
    entries = F.map_entries(F.coalesce(keywords, F.create_map().cast("map<string,array<string>>")))
    pairs = F.flatten(F.transform(entries, lambda e: F.transform(
        F.coalesce(e["value"], F.array().cast("array<string>")),
        lambda k: F.struct(e["key"].alias("lang"), k.alias("k")))))
    return F.transform(F.filter(pairs, lambda x: x["k"].isNotNull() & (x["k"] != "")),
                       lambda x: stmt(s, p, x["k"], "literal", F.when(x["lang"] != "und", x["lang"])))


def statements(df: DataFrame, arrays: Iterable[Column], keep: Iterable[str] = ()) -> DataFrame:
    """Inline the concatenated statement arrays of every row, dropping NULL statements."""
    keep = list(keep)
    merged = F.filter(F.concat(*[F.coalesce(a, F.array().cast(a_type())) for a in arrays]), lambda x: x.isNotNull())
    return df.select(*keep, F.inline(merged)).select(*keep, *STATEMENT_FIELDS)


def a_type() -> str:
    return "array<struct<s:string,p:string,o:string,o_kind:string,lang:string,datatype:string>>"


def as_array(*items: Column) -> Column:
    return F.array(*items)


def graph(df: DataFrame) -> DataFrame:
    """The statements as a set: repeated statements collapse."""
    return df.select(*STATEMENT_FIELDS).distinct()


# ----------------------------------------------------------------------------- stored records


def _contains_any(value: Column, needles: Iterable[str]) -> Column:
    needles = [n for n in needles if n]
    if not needles:
        return F.lit(False)
    return F.coalesce(F.exists(F.array(*[F.lit(n) for n in needles]), lambda n: value.contains(n)), F.lit(False))


def dataset_uri(body_uri: Column, extras: Column, identifier: Column, package_id: Column,
                site_url: str, test_urls: Iterable[str]) -> Column:
    """Public URI of a package: its 'uri', else the first usable extra 'uri', else a permalink.

    A URI holding a test-environment URL is replaced by ``{site_url}/perma/{identifier}``
    (the package id when there is no identifier; NULL when neither exists).
    """
    extra_uri = F.get(F.transform(F.filter(extras, lambda e: (e["key"] == "uri") & (e["value"] != "None")),
                                  lambda e: e["value"]), 0)
    uri = F.coalesce(F.nullif(body_uri, F.lit("")), extra_uri, F.lit(""))
    uri = F.when(_contains_any(uri, test_urls), F.lit("")).otherwise(uri)
    key = F.coalesce(F.nullif(identifier, F.lit("")), F.nullif(package_id, F.lit("")))
    permalink = F.when(key.isNotNull(), F.concat(F.lit(site_url.rstrip("/") + "/perma/"), key))
    return F.when(uri != "", uri).otherwise(permalink)


def resource_uri(uri: Column, package_id: Column, resource_id: Column, site_url: str,
                 test_urls: Iterable[str]) -> Column:
    """Public URI of a resource: its 'uri' unless test-only, else minted from the two ids, else ''."""
    u = F.coalesce(uri, F.lit(""))
    u = F.when(_contains_any(u, test_urls), F.lit("")).otherwise(u)
    minted = F.when(F.coalesce(package_id, F.lit("")) != "", F.when(
        F.coalesce(resource_id, F.lit("")) != "",
        F.concat(F.lit(site_url.rstrip("/") + "/dataset/"), package_id, F.lit("/resource/"), resource_id)))
    return F.when((u == "") | (u == "None"), F.coalesce(minted, F.lit(""))).otherwise(u)


def _extra(name: str) -> Column:
    return F.get(F.transform(F.filter(F.col("extras"), lambda e: e["key"] == name), lambda e: e["value"]), 0)


def _or_extra(name: str) -> Column:
    """A string column of the record, else the extra of that name; '' counts as missing."""
    return F.coalesce(F.nullif(F.col(name), F.lit("")), F.nullif(_extra(name), F.lit("")))


def _list_or_extra(name: str) -> Column:
    """A top-level list of strings, else the extra of that name; either may be JSON text of a list.

    Text that is not a JSON list counts as a list of one.
    """
    def of_text(text: Column) -> Column:
        return F.coalesce(F.try_variant_get(F.try_parse_json(text), "$", "array<string>"),
                          F.when(text != "", F.array(text)))

    lists = [field(name, type_="array<string>"), of_text(field(name)), of_text(_extra(name))]
    return F.coalesce(*[F.when(F.size(values) > 0, values) for values in lists])


def _text_or_extra(name: str) -> Column:
    """A language map of the record, else the extra of that name as JSON text of a map or plain text."""
    text = F.nullif(_extra(name), F.lit(""))
    return F.coalesce(F.when(_has_text(F.col(name)), F.col(name)), F.from_json(text, "map<string,string>"),
                      F.when(text.isNotNull(), F.create_map(F.lit("und"), text)))


def _has_text(texts: Column) -> Column:
    return F.coalesce(F.exists(F.map_values(texts), lambda v: v.isNotNull() & (v != "")), F.lit(False))


def _top_or_extra(name: str, *fallbacks: str) -> Column:
    """A top-level string field, else the extra of that name, else the fallbacks in order."""
    cols = []
    for key in (name, *fallbacks):
        cols += [F.nullif(field(key), F.lit("")), F.nullif(_extra(key), F.lit(""))]
    return F.coalesce(*cols)


def _resource_struct(e: Column) -> Column:
    def s(name: str) -> Column:
        return F.try_variant_get(e, f"$.{name}", "string").alias(name)

    return F.struct(*[s(n) for n in _RESOURCE_FIELDS],
                    text_map(F.try_variant_get(e, "$.title", "variant")).alias("title"),
                    text_map(F.try_variant_get(e, "$.display_name", "variant")).alias("display_name"),
                    text_map(F.try_variant_get(e, "$.description", "variant")).alias("description"),
                    F.try_variant_get(e, "$.byte_size", "string").alias("byte_size"),
                    F.try_variant_get(e, "$.language", "array<string>").alias("language"),
                    F.try_variant_get(e, "$.documentation", "array<string>").alias("documentation"),
                    F.try_variant_get(e, "$.access_services", "array<string>").alias("access_services"))


def export_records(dumps: DataFrame, site_url: str, test_urls: Iterable[str],
                   active_only: bool = True) -> DataFrame:
    """Latest revision of each stored package, typed for export, with canonical URIs.

    The body is parsed once into VARIANT; each field is read with ``try_variant_get`` so a
    field of an unexpected shape is NULL rather than an error.  Resources get their
    canonical URI and keep their list position.
    """
    test_urls = list(test_urls)
    latest = parse_bodies(latest_package_revisions(dumps)).where(F.col("doc").isNotNull())
    extras = F.coalesce(field("extras", type_="array<struct<key string, value string>>"),
                        F.array().cast("array<struct<key:string,value:string>>"))
    base = latest.select("package_id", "revision_at", "source_id", "doc", extras.alias("extras"))
    publisher = object_of(F.try_variant_get(F.col("doc"), "$.publisher", "variant"))
    publisher_name = F.try_variant_get(publisher, "$.name", "variant")
    organization = F.try_variant_get(F.col("doc"), "$.organization", "variant")
    resources = F.coalesce(F.transform(field("resources", type_="array<variant>"), _resource_struct),
                           F.array())
    see_alsos = F.transform(field("see_alsos", type_="array<variant>"),
                            lambda e: F.try_variant_get(e, "$.dataset_identifier", "string"))
    relations = F.transform(field("relations", type_="array<struct<url string, label variant>>"),
                            lambda r: F.struct(r["url"].alias("url"), text_map(r["label"]).alias("label")))
    out = base.select(
        "package_id", "revision_at", "source_id", "extras",
        field("id").alias("id"), field("uri").alias("body_uri"), field("name").alias("name"),
        field("identifier").alias("identifier"),
        field("owner_org").alias("owner_org"), field("state").alias("state"), field("url").alias("url"),
        field("issued").alias("issued"), field("modified").alias("modified"),
        text_map(F.try_variant_get(F.col("doc"), "$.title", "variant")).alias("title"),
        text_map(F.try_variant_get(F.col("doc"), "$.description", "variant")).alias("description"),
        field("keywords", type_="map<string,array<string>>").alias("keywords"),
        F.nullif(F.try_variant_get(publisher, "$.url", "string"), F.lit("")).alias("publisher_url"),
        text_map(publisher_name).alias("publisher_name"),
        F.schema_of_variant(publisher_name).startswith("OBJECT").alias("publisher_multilingual"),
        F.schema_of_variant(organization).rlike("^OBJECT<.+>$").alias("has_organization"),
        text_map(F.try_variant_get(organization, "$.title", "variant")).alias("organization_title"),
        F.try_variant_get(organization, "$.url", "string").alias("organization_url"),
        field("contact_points", type_="array<struct<name string, email string>>").alias("contact_points"),
        F.transform(field("groups", type_="array<struct<name string>>"), lambda g: g["name"]).alias("groups"),
        field("language", type_="array<string>").alias("language"),
        _top_or_extra("frequency").alias("frequency"),
        field("temporals", type_="array<struct<start_date string, end_date string>>").alias("temporals"),
        relations.alias("relations"),
        field("qualified_relations", type_="array<struct<relation string, had_role string>>")
        .alias("qualified_relations"),
        see_alsos.alias("see_alsos"),
        field("documentation", type_="array<string>").alias("documentation"),
        field("conforms_to", type_="array<string>").alias("conforms_to"),
        F.struct(*[_top_or_extra(*names).alias(names[0]) for names in _TEXT_FIELDS]).alias("texts"),
        F.struct(*[_list_or_extra(name).alias(name) for name in ("theme", *_LIST_LITERALS)]).alias("lists"),
        resources.alias("resources"),
    )
    if active_only:
        out = out.where(F.col("state") == "active")
    uri = dataset_uri(F.col("body_uri"), F.col("extras"), F.col("identifier"), F.col("id"),
                      site_url, test_urls)
    with_uri = out.withColumn("uri", uri).drop("body_uri")
    return with_uri.withColumn("resources", F.transform("resources", lambda r: r.withField(
        "canonical_uri", resource_uri(r["uri"], r["package_id"], r["id"], site_url, test_urls))))


def resource_rows(records: DataFrame) -> DataFrame:
    """One row per resource: package columns plus ``position`` and the resource struct ``r``."""
    return records.select("package_id", F.col("uri").alias("dataset_uri"),
                          F.posexplode("resources").alias("position", "r"))


# ----------------------------------------------------------------------------- DCAT: datasets


def _xsd_datetime(s: Column, p: str, value: Column) -> Column:
    return stmt(s, p, value, "literal", None, XSD + "dateTime")


def _iri_list(s: Column, p: str, values: Column) -> Column:
    return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: iri(s, p, v))


def _literal_list(s: Column, p: str, values: Column) -> Column:
    return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: stmt(s, p, v))


def dcat_dataset_arrays() -> list[Column]:
    """Statement arrays of one stored package row (no vocabulary lookups)."""
    s = F.col("uri")
    ident = F.coalesce(F.nullif(F.col("identifier"), F.lit("")), _extra("guid"), F.col("id"))
    literals = as_array(
        iri(s, RDF_TYPE, F.lit(DCAT + "Dataset")),
        stmt(s, DCT + "identifier", ident),
        stmt(s, OWL + "versionInfo", F.col("texts.version")),
        stmt(s, ADMS + "versionNotes", F.col("texts.version_notes")),
        stmt(s, DCT + "accessRights", F.col("texts.access_rights")),
        stmt(s, DCT + "type", F.col("texts.dcat_type")),
        stmt(s, DCT + "provenance", F.col("texts.provenance")),
        stmt(s, DCT + "spatial", F.col("texts.spatial")),
        iri(s, DCAT + "landingPage", clean_url(F.col("url"))),
        _xsd_datetime(s, DCT + "issued", F.col("issued")),
        _xsd_datetime(s, DCT + "modified", F.col("modified")),
    )
    themes = F.transform(F.coalesce(F.col("groups"), F.array().cast("array<string>")),
                         lambda g: iri(s, DCAT + "theme", F.concat(F.lit(EU_THEME), F.upper(g))))
    # Contact points: a vcard:Organization node for each contact with both name and email.
    contacts = F.flatten(F.transform(
        F.coalesce(F.col("contact_points"), F.array().cast("array<struct<name:string,email:string>>")),
        lambda c, i: F.when(
            (F.coalesce(c["name"], F.lit("")) != "") & (F.coalesce(c["email"], F.lit("")) != ""),
            as_array(link(s, DCAT + "contactPoint", bnode(s, "contact", i)),
                     iri(bnode(s, "contact", i), RDF_TYPE, F.lit(VCARD + "Organization")),
                     stmt(bnode(s, "contact", i), VCARD + "fn", c["name"]),
                     iri(bnode(s, "contact", i), VCARD + "hasEmail", F.concat(F.lit("mailto:"), c["email"]))))
        .otherwise(F.array().cast(a_type()))))
    # Periods of time with at least one bound.
    periods = F.flatten(F.transform(
        F.coalesce(F.col("temporals"), F.array().cast("array<struct<start_date:string,end_date:string>>")),
        lambda t, i: F.when(
            (F.coalesce(t["start_date"], F.lit("")) != "") | (F.coalesce(t["end_date"], F.lit("")) != ""),
            as_array(link(s, DCT + "temporal", bnode(s, "temporal", i)),
                     iri(bnode(s, "temporal", i), RDF_TYPE, F.lit(DCT + "PeriodOfTime")),
                     _xsd_datetime(bnode(s, "temporal", i), DCAT + "startDate", t["start_date"]),
                     _xsd_datetime(bnode(s, "temporal", i), DCAT + "endDate", t["end_date"])))
        .otherwise(F.array().cast(a_type()))))
    return [literals, themes, contacts, periods, *dcat_list_arrays(), *_relation_arrays(s),
            multilingual(s, DCT + "title", F.col("title")),
            multilingual(s, DCT + "description", F.col("description")),
            keyword_statements(s, DCAT + "keyword", F.col("keywords")),
            _publisher_arrays(s)]


def dcat_list_arrays() -> list[Column]:
    """Statement arrays of a package's list fields, with every entry as it is written."""
    s = F.col("uri")
    return [_iri_list(s, DCAT + "theme", F.col("lists.theme")),
            *[_literal_list(s, p, F.col(f"lists.{name}")) for name, p in _LIST_LITERALS.items()],
            _literal_list(s, RDFS + "seeAlso", F.col("see_alsos")),
            _iri_list(s, DCT + "conformsTo", F.col("conforms_to")),
            *_page_arrays(s, F.col("documentation"))]


def _page_arrays(s: Column, pages: Column) -> list[Column]:
    """foaf:page links and the type of each page."""
    return [_iri_list(s, FOAF + "page", pages),
            F.transform(pages, lambda page: F.when(page != "", iri(page, RDF_TYPE, F.lit(FOAF + "Document"))))]


def relation_entries() -> Column:
    """The relations a package states: ``array<struct<kind, position, relation, had_role, label>>``.

    Relations keep their labels and need a valid URL; qualified relations keep their role and
    their target as it is written.
    """
    no_text = F.lit(None).cast("string")
    plain = F.transform("relations", lambda r, i: F.struct(
        F.lit("relation").alias("kind"), i.alias("position"), clean_url(r["url"]).alias("relation"),
        no_text.alias("had_role"),
        F.map_filter(F.coalesce(r["label"], F.create_map().cast("map<string,string>")),
                     lambda _, text: text.isNotNull() & (text != "")).alias("label")))
    qualified = F.transform("qualified_relations", lambda r, i: F.struct(
        F.lit("qualified").alias("kind"), i.alias("position"), F.nullif(r["relation"], F.lit("")).alias("relation"),
        F.nullif(r["had_role"], F.lit("")).alias("had_role"), F.lit(None).cast("map<string,string>").alias("label")))
    none = F.array().cast("array<struct<kind:string,position:int,relation:string,had_role:string,label:map<string,string>>>")
    return F.filter(F.concat(F.coalesce(plain, none), F.coalesce(qualified, none)), lambda r: r["relation"].isNotNull())


def _relation_arrays(s: Column) -> list[Column]:
    entries = relation_entries()
    plain = F.filter(entries, lambda r: r["kind"] == "relation")

    def relationship(r: Column) -> Column:
        node = bnode(s, "qualified", r["position"])
        return as_array(link(s, DCAT + "qualifiedRelation", node), iri(node, RDF_TYPE, F.lit(DCAT + "Relationship")),
                        iri(node, DCT + "relation", r["relation"]), iri(node, DCAT + "hadRole", r["had_role"]))

    return [F.transform(plain, lambda r: iri(s, DCT + "relation", r["relation"])),
            F.flatten(F.transform(plain, lambda r: multilingual(r["relation"], RDFS + "label", r["label"]))),
            F.flatten(F.transform(F.filter(entries, lambda r: r["kind"] == "qualified"), relationship))]


def _publisher_arrays(s: Column) -> Column:
    """dct:publisher: a foaf:Agent for a multilingual name, else a foaf:Organization.

    The node is the publisher URL when it passes the URL check, else a blank node; it is
    emitted even when the package names no publisher.
    """
    url = clean_url(F.col("publisher_url"))
    node = F.coalesce(url, bnode(s, "publisher"))
    kind = F.when(F.coalesce(F.col("publisher_multilingual"), F.lit(False)), F.lit(FOAF + "Agent")) \
        .otherwise(F.lit(FOAF + "Organization"))
    names = F.when(F.coalesce(F.col("publisher_multilingual"), F.lit(False)),
                   multilingual(node, FOAF + "name", F.col("publisher_name"))) \
        .otherwise(F.array(stmt(node, FOAF + "name", F.try_element_at(F.col("publisher_name"), F.lit("und")))))
    return F.concat(as_array(link(s, DCT + "publisher", node), iri(node, RDF_TYPE, kind)), names)


# ----------------------------------------------------------------------------- DCAT: resources


def _byte_size(r: Column) -> Column:
    """A resource's size as written, unless it is 0."""
    return F.when(F.coalesce(r["byte_size"].try_cast("double") != 0, F.lit(True)), F.nullif(r["byte_size"], F.lit("")))


def _shown_title(r: Column) -> Column:
    return F.when(_has_text(r["display_name"]), r["display_name"]).otherwise(r["title"])


def dcat_resource_arrays() -> list[Column]:
    """Statement arrays of one resource row (``resource_rows``), without vocabulary lookups."""
    r = F.col("r")
    s = r["canonical_uri"]
    ds = F.col("dataset_uri")
    access = clean_url(r["url"])
    download = clean_url(r["download_url"])
    # accessURL: the URL when valid; the download URL only when the URL is empty.
    access_out = F.when(access.isNotNull(), access).when(F.coalesce(r["url"], F.lit("")) == "", download)
    size = _byte_size(r)
    whole = size.rlike(r"^[+-]?\d+$")
    basics = as_array(
        link(ds, DCAT + "distribution", s),
        iri(s, RDF_TYPE, F.lit(DCAT + "Distribution")),
        stmt(s, ADMS + "status", r["status"]),
        stmt(s, DCT + "coverage", r["coverage"]),
        stmt(s, DCT + "identifier", r["identifier"]),
        stmt(s, DCT + "spatial", r["spatial"]),
        stmt(s, DCAT + "temporalResolution", r["temporal_resolution"], "literal", None, XSD + "duration"),
        stmt(s, DCAT + "byteSize", F.when(whole, size), "literal", None, XSD + "integer"),
        stmt(s, DCAT + "byteSize", F.when(~whole, size)),
        _xsd_datetime(s, DCT + "issued", r["issued"]),
        _xsd_datetime(s, DCT + "modified", r["modified"]),
        iri(s, DCAT + "downloadURL", download),
        iri(s, DCAT + "accessURL", access_out),
    )
    return [basics,
            multilingual(s, DCT + "title", _shown_title(r)),
            multilingual(s, DCT + "description", r["description"]),
            *_page_arrays(s, r["documentation"]),
            _iri_list(s, DCAT + "accessService", r["access_services"])]


# ----------------------------------------------------------------------------- vocabulary lookups


def schemaorg_language_statements(res: DataFrame, cw: Crosswalks) -> DataFrame:
    """dct:language of resources: EU authority URIs as written, known codes as their EU URI."""
    codes = res.select(F.col("r.canonical_uri").alias("s"), F.explode("r.language").alias("code"))
    known = codes.join(cw.language_uri_by_code(), "code", "left")
    uri = F.when(F.contains("code", F.lit(EU_AUTHORITY.rstrip("/"))), F.col("code")).otherwise(F.col("uri"))
    return statements(known, [as_array(iri(F.col("s"), DCT + "language", uri))])


def language_statements(records: DataFrame, res: DataFrame, cw: Crosswalks, keep: Iterable[str] = ()) -> DataFrame:
    """dct:language with the EU URI of each known code, for packages and resources."""
    keep = list(keep)
    codes = (records.select(*keep, F.col("uri").alias("s"), F.explode("language").alias("code"))
             .unionByName(res.select(*keep, F.col("r.canonical_uri").alias("s"), F.explode("r.language").alias("code"))))
    lang = cw.language_uri_by_code()
    return (codes.join(lang, "code")
            .select(*keep, "s", F.lit(DCT + "language").alias("p"), F.col("uri").alias("o"), F.lit("iri").alias("o_kind"),
                    F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("datatype")))


def frequency_statements(records: DataFrame, cw: Crosswalks, keep: Iterable[str] = ()) -> DataFrame:
    """dct:accrualPeriodicity for known EU or legacy frequency URIs, unchanged; never completelyIrregular."""
    known = cw.frequency().select(F.col("key").alias("frequency"))
    return (records.where(F.col("frequency") != LEGACY_COMPLETELY_IRREGULAR)
            .join(known, "frequency", "left_semi")
            .select(*keep, F.col("uri").alias("s"), F.lit(DCT + "accrualPeriodicity").alias("p"),
                    F.col("frequency").alias("o"), F.lit("iri").alias("o_kind"),
                    F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("datatype")))


def license_statements(res: DataFrame, cw: Crosswalks, keep: Iterable[str] = ()) -> DataFrame:
    """dct:license / dct:rights: homepage → licence concept, with the concept's type."""
    kinds = F.array(
        F.struct(F.lit(DCT + "license").alias("p"), F.col("r.license").alias("homepage"),
                 F.lit(DCT + "LicenseDocument").alias("type")),
        F.struct(F.lit(DCT + "rights").alias("p"), F.col("r.rights").alias("homepage"),
                 F.lit(DCT + "RightsStatement").alias("type")))
    keep = list(keep)
    vals = res.select(*keep, F.col("r.canonical_uri").alias("s"), F.inline(kinds))
    j = vals.join(cw.license_concepts(), "homepage")
    link_rows = j.select(*keep, "s", "p", F.col("concept").alias("o"))
    type_rows = j.select(*keep, F.col("concept").alias("s"), F.lit(RDF_TYPE).alias("p"), F.col("type").alias("o"))
    return link_rows.unionByName(type_rows).select(
        *keep, "s", "p", "o", F.lit("iri").alias("o_kind"), F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("string").alias("datatype"))


def format_statements(res: DataFrame, cw: Crosswalks, keep: Iterable[str] = ()) -> DataFrame:
    """dct:format (EU file type, else IANA media type by the format's keys) and dcat:mediaType (exact key)."""
    from catalogframes.operators.normalize import format_key, media_key

    ft = cw.file_types().select(F.col("key").alias("ft_key"), F.col("canonical").alias("ft_uri"))
    mt = cw.media_types().select(F.col("key").alias("mt_key"), F.col("canonical").alias("mt_uri"))
    mt_exact = cw.media_types().select(F.col("key").alias("mx_key"), F.col("canonical").alias("mx_uri"))
    keep = list(keep)
    base = res.select(*keep, F.col("r.canonical_uri").alias("s"), F.col("r.format").alias("fmt"),
                      F.col("r.media_type").alias("media"))
    j = (base.join(ft, format_key(F.col("fmt")) == F.col("ft_key"), "left")
         .join(mt, media_key(F.col("fmt")) == F.col("mt_key"), "left")
         .join(mt_exact, F.col("media") == F.col("mx_key"), "left"))
    arr = as_array(iri(F.col("s"), DCT + "format", F.coalesce("ft_uri", "mt_uri")),
                   iri(F.col("s"), DCAT + "mediaType", F.col("mx_uri")))
    return statements(j, [arr], keep)


def catalog_statements(records: DataFrame, catalog_uri: str) -> DataFrame:
    """The dcat:Catalog node and one dcat:dataset link per package."""
    cat = F.lit(catalog_uri)
    return statements(records, [as_array(iri(cat, RDF_TYPE, F.lit(DCAT + "Catalog")),
                                         link(cat, DCAT + "dataset", F.col("uri")))])


def export_dcat(records: DataFrame, cw: Crosswalks, catalog_uri: str) -> DataFrame:
    """The DCAT-AP graph of the stored packages, as a set of statements."""
    res = resource_rows(records)
    parts = [
        statements(records, dcat_dataset_arrays()),
        statements(res, dcat_resource_arrays()),
        language_statements(records, res, cw),
        frequency_statements(records, cw),
        license_statements(res, cw),
        format_statements(res, cw),
        catalog_statements(records, catalog_uri),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return graph(out)


def export_dcat_by_package(records: DataFrame, cw: Crosswalks) -> DataFrame:
    """The DCAT-AP statements of each stored package and its resources, keyed by ``package_id``.

    The same statements as ``export_dcat`` without the catalog node; a statement shared by
    several packages (a licence concept's type) appears once for each of them.
    """
    keep = ["package_id"]
    res = resource_rows(records)
    parts = [
        statements(records, dcat_dataset_arrays(), keep),
        statements(res, dcat_resource_arrays(), keep),
        language_statements(records, res, cw, keep),
        frequency_statements(records, cw, keep),
        license_statements(res, cw, keep),
        format_statements(res, cw, keep),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("package_id", *STATEMENT_FIELDS).distinct()


# ----------------------------------------------------------------------------- schema.org


def schemaorg_coverage(temporals: Column) -> Column:
    """temporalCoverage of the first period: 'start/end', or the single bound.

    Of a single bound that starts with a date only the date stays; other text is kept as written.
    """
    first = F.get(temporals, 0)
    start = F.coalesce(first["start_date"], F.lit(""))
    end = F.coalesce(first["end_date"], F.lit(""))

    def date_part(bound: Column) -> Column:
        return F.when(bound.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(bound, 1, 10)).otherwise(bound)

    return (F.when((start != "") & (end != ""), F.concat(start, F.lit("/"), end))
            .when(start != "", date_part(start))
            .when(end != "", date_part(end)))


def schemaorg_field_arrays() -> list[Column]:
    """Statement arrays of a package's own schema.org fields, with dates and texts as written."""
    s = F.col("uri")
    keywords = F.coalesce(F.when(F.exists(F.map_values("keywords"), lambda words: F.size(words) > 0), F.col("keywords")),
                          F.from_json(_extra("keywords"), "map<string,array<string>>"))
    language = F.coalesce(F.when(F.size("language") > 0, F.col("language")),
                          F.from_json(_extra("language"), "array<string>"))
    basics = as_array(
        iri(s, RDF_TYPE, F.lit(SCHEMA + "Dataset")),
        stmt(s, SCHEMA + "identifier", _or_extra("identifier")),
        stmt(s, SCHEMA + "version", F.col("texts.version")),
        stmt(s, SCHEMA + "datePublished", _or_extra("issued")),
        stmt(s, SCHEMA + "dateModified", _or_extra("modified")),
        stmt(s, SCHEMA + "author", F.col("texts.author")),
        stmt(s, SCHEMA + "sameAs", _or_extra("url")),
    )
    return [basics,
            multilingual(s, SCHEMA + "name", _text_or_extra("title")),
            multilingual(s, SCHEMA + "description", _text_or_extra("description")),
            keyword_statements(s, SCHEMA + "keywords", keywords),
            _literal_list(s, SCHEMA + "inLanguage", language)]


def schemaorg_dataset_arrays(site_url: str) -> list[Column]:
    s = F.col("uri")
    coverage = as_array(stmt(s, SCHEMA + "temporalCoverage", schemaorg_coverage(F.col("temporals"))))
    contacts = F.flatten(F.transform(
        F.coalesce(F.col("contact_points"), F.array().cast("array<struct<name:string,email:string>>")),
        lambda c, i: F.when(
            (F.coalesce(c["name"], F.lit("")) != "") & (F.coalesce(c["email"], F.lit("")) != ""),
            as_array(link(s, SCHEMA + "contactPoint", bnode(s, "contact", i)),
                     iri(bnode(s, "contact", i), RDF_TYPE, F.lit(VCARD + "Organization")),
                     stmt(bnode(s, "contact", i), VCARD + "fn", c["name"]),
                     iri(bnode(s, "contact", i), VCARD + "hasEmail", F.concat(F.lit("mailto:"), c["email"]))))
        .otherwise(F.array().cast(a_type()))))
    return [*schemaorg_field_arrays(), coverage, contacts, _schemaorg_publisher(s, site_url)]


def schemaorg_publisher(site_url: str) -> Column:
    """The publisher of a package for schema.org: ``struct<url, name, contact_url, contact_email, contact_name>``.

    NULL when the package names neither a publisher nor an organization.  The name falls back
    to the organization's title; the contact's page to the organization's page, then the site.
    """
    no_text = F.create_map().cast("map<string,string>")
    named = F.coalesce((F.size("publisher_name") > 0) & (F.try_element_at("publisher_name", F.lit("und")).isNull()
                       | (F.try_element_at("publisher_name", F.lit("und")) != "")), F.lit(False))
    in_organization = F.coalesce(F.col("has_organization"), F.lit(False))
    name = F.when(named, F.col("publisher_name")).when(in_organization, F.col("organization_title"))
    page = F.coalesce("texts.publisher_url", F.when(
        in_organization, F.coalesce(F.nullif("organization_url", F.lit("")), F.lit(site_url))))
    wanted = in_organization | F.col("texts.publisher_uri").isNotNull() | F.col("texts.publisher_name").isNotNull()
    return F.when(wanted, F.struct(
        F.col("publisher_url").alias("url"),
        F.map_filter(F.coalesce(name, no_text), lambda _, text: text.isNotNull() & (text != "")).alias("name"),
        page.alias("contact_url"), F.col("texts.publisher_email").alias("contact_email"),
        F.coalesce("texts.publisher_name", "texts.contact_name").alias("contact_name")))


def _schemaorg_publisher(s: Column, site_url: str) -> Column:
    """schema:publisher and schema:sourceOrganization with a 'customer service' contact."""
    p = schemaorg_publisher(site_url)
    node = F.coalesce(clean_url(p["url"]), bnode(s, "schema-publisher"))
    contact = bnode(s, "schema-publisher-contact")
    stmts = F.concat(as_array(
        iri(node, RDF_TYPE, F.lit(SCHEMA + "Organization")),
        link(s, SCHEMA + "publisher", node),
        link(s, SCHEMA + "sourceOrganization", node),
        link(node, SCHEMA + "contactPoint", contact),
        stmt(contact, SCHEMA + "contactType", F.lit("customer service")),
        stmt(contact, SCHEMA + "url", p["contact_url"]),
        stmt(contact, SCHEMA + "email", p["contact_email"]),
        stmt(contact, SCHEMA + "name", p["contact_name"])), multilingual(node, SCHEMA + "name", p["name"]))
    return F.when(p.isNotNull(), stmts)


def schemaorg_resource_arrays() -> list[Column]:
    r = F.col("r")
    s = r["canonical_uri"]
    ds = F.col("dataset_uri")
    access = clean_url(r["url"])
    download = clean_url(r["download_url"])
    access_out = F.when(access.isNotNull(), access).when(F.coalesce(r["url"], F.lit("")) == "", download)
    basics = as_array(
        link(ds, SCHEMA + "distribution", s),
        iri(s, RDF_TYPE, F.lit(SCHEMA + "Distribution")),
        stmt(s, DCT + "identifier", r["identifier"]),
        stmt(s, DCT + "coverage", r["coverage"]),
        stmt(s, DCT + "spatial", r["spatial"]),
        stmt(s, ADMS + "status", r["status"]),
        _xsd_datetime(s, DCT + "issued", r["issued"]),
        _xsd_datetime(s, DCT + "modified", r["modified"]),
        stmt(s, SCHEMA + "datePublished", r["issued"]),
        stmt(s, SCHEMA + "dateModified", r["modified"]),
        stmt(s, SCHEMA + "byteSize", _byte_size(r)),
        iri(s, SCHEMA + "accessURL", access_out),
        iri(s, SCHEMA + "downloadURL", download),
    )
    return [basics,
            multilingual(s, DCT + "title", _shown_title(r)), multilingual(s, SCHEMA + "name", r["title"]),
            multilingual(s, DCT + "description", r["description"]),
            multilingual(s, SCHEMA + "description", r["description"])]


def export_schemaorg(records: DataFrame, organizations: DataFrame, cw: Crosswalks, site_url: str) -> DataFrame:
    """The schema.org graph of the stored packages, as a set of statements.

    Organizations are joined on ``owner_org`` (broadcast when their count is proven small).
    """
    from catalogframes.operators.vocab import small_table

    orgs = small_table(organizations.select(F.col("id").alias("owner_org"), F.lit(True).alias("_known"),
                                            F.col("title").alias("_title"), F.col("url").alias("_url")))
    with_org = records.join(orgs, "owner_org", "left").withColumns({
        "organization_title": F.coalesce("organization_title", "_title"),
        "organization_url": F.coalesce("organization_url", "_url"),
        "has_organization": F.coalesce("has_organization", F.lit(False)) | F.col("_known").isNotNull()})
    res = resource_rows(records)
    parts = [statements(with_org, schemaorg_dataset_arrays(site_url)),
             statements(res, schemaorg_resource_arrays()),
             schemaorg_language_statements(res, cw)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return graph(out)
