"""Operators over the statement table ``(doc_id, ord, s, p, o, o_kind, lang, datatype)``.

Blank nodes are local to a document, so every node is keyed by ``(doc_id, s)``.  "First"
and "last" follow ``ord``, the statement position in its document.  Per-node fields are
read with one conditional aggregation per node (``min_by(o, when(p = X, ord))``) instead of
one self-join per field, and a hop from a node to the nodes it points at is one equi-join on
``(doc_id, o) = (doc_id, s)``.  Keying on the document as well as the subject keeps popular
IRIs (publishers, licences) from collapsing into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.namespaces import DCAT, DCT, FOAF, RDF_TYPE, RDFS, SCHEMA, VCARD
from catalogframes.functions.dates import with_date_bounds
from catalogframes.functions.text import slug

DATASET = DCAT + "Dataset"
CORE_LANGS = ("en", "de", "fr", "it")
KEYS = ["doc_id", "s"]


def first_of(pred: str, value: str | Column = "o") -> Column:
    """Aggregate: the value of the smallest-``ord`` statement with predicate ``pred``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min_by(value, F.when(F.col("p") == pred, F.col("ord")))


def last_of(pred: str, value: str | Column = "o") -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.max_by(value, F.when(F.col("p") == pred, F.col("ord")))


def has_type(type_iri: str) -> Column:
    """Aggregate: whether the group holds an ``rdf:type type_iri`` statement."""
    return F.max((F.col("p") == RDF_TYPE) & (F.col("o") == type_iri))


def ordered_objects(pred: str, value: Column | None = None) -> Column:
    """Aggregate: objects of ``pred`` in ``ord`` order (repeats kept)."""
    value = F.col("o") if value is None else value
    entries = F.collect_list(F.when(F.col("p") == pred, F.struct(F.col("ord").alias("ord"), value.alias("v"))))
    return F.transform(F.array_sort(entries), lambda e: e["v"])


def node_table(triples: DataFrame, predicates: Iterable[str], aggs: dict[str, Column],
               type_iri: str | None = None, types: Iterable[str] = ()) -> DataFrame:
    """One row per ``(doc_id, s)`` with the given aggregates over its statements.

    Only statements whose predicate is in ``predicates``, and ``rdf:type`` statements naming
    ``type_iri`` or one of ``types``, are read, so the filter reaches the Parquet scan.
    With ``type_iri`` only nodes typed so are kept.
    """
    wanted_types = sorted(set(types) | ({type_iri} if type_iri else set()))
    cond = F.col("p").isin(sorted(set(predicates)))
    if wanted_types:
        cond = cond | ((F.col("p") == RDF_TYPE) & F.col("o").isin(wanted_types))
    cols = [agg.alias(name) for name, agg in aggs.items()]
    if type_iri is not None:
        cols.append(has_type(type_iri).alias("_typed"))
    out = triples.where(cond).groupBy(*KEYS).agg(*cols)
    if type_iri is not None:
        out = out.where(F.col("_typed")).drop("_typed")
    return out


def dataset_nodes(triples: DataFrame) -> DataFrame:
    """``(doc_id, node)`` of every node typed ``dcat:Dataset`` (repeats count once)."""
    return (triples.where((F.col("p") == RDF_TYPE) & (F.col("o") == DATASET))
            .select("doc_id", F.col("s").alias("node")).distinct())


def select_dataset_nodes(triples: DataFrame) -> DataFrame:
    """Dataset nodes with identifier, landing page and spatial coverage ('' when missing)."""
    fields = {"identifier": DCT + "identifier", "url": DCAT + "landingPage", "spatial": DCT + "spatial"}
    out = node_table(triples, fields.values(),
                     {k: F.coalesce(first_of(p), F.lit("")) for k, p in fields.items()}, DATASET)
    return out.select("doc_id", F.col("s").alias("node"), "identifier", "url", "spatial",
                      F.col("spatial").alias("spatial_uri"))


# ----------------------------------------------------------------------------- pivots

SINGLE_VALUED = [
    DCT + "identifier", DCT + "issued", DCT + "modified", DCAT + "landingPage",
    DCT + "accrualPeriodicity", DCAT + "accessURL", DCAT + "downloadURL", DCT + "format",
    DCAT + "mediaType", DCAT + "byteSize", DCAT + "temporalResolution",
]
MULTI_VALUED = [RDFS + "seeAlso", FOAF + "page", DCT + "conformsTo", DCAT + "accessService"]
MULTILINGUAL = [DCT + "title", DCT + "description", RDFS + "label", FOAF + "name"]


def pivot_first_values(triples: DataFrame, predicates: Iterable[str] = SINGLE_VALUED) -> DataFrame:
    """First object (and its datatype) per subject and predicate."""
    return (triples.where(F.col("p").isin(list(predicates)))
            .groupBy("doc_id", "s", "p")
            .agg(F.min_by(F.struct("o", "datatype"), F.col("ord")).alias("first"))
            .select("doc_id", "s", "p", F.col("first.o").alias("value"), F.col("first.datatype").alias("datatype")))


def pivot_value_lists(triples: DataFrame, predicates: Iterable[str] = MULTI_VALUED) -> DataFrame:
    """All objects per subject and predicate, in document order, repeats kept."""
    return (triples.where(F.col("p").isin(list(predicates)))
            .groupBy("doc_id", "s", "p")
            .agg(F.array_sort(F.collect_list(F.struct("ord", "o"))).alias("entries"))
            .select("doc_id", "s", "p", F.transform("entries", lambda e: e["o"]).alias("values")))


def _lang_key() -> Column:
    return F.coalesce(F.lower(F.col("lang")), F.lit("de"))


def text_map_from_entries(entries: Column, core: tuple[str, ...] = CORE_LANGS) -> Column:
    """Language map from an array of ``struct(ord, lang, text)``: last text per language wins.

    The core languages are always present (``''`` when missing).
    """
    last = F.filter(entries, lambda e: ~F.exists(entries, lambda x: (x["lang"] == e["lang"]) & (x["ord"] > e["ord"])))
    present = F.transform(last, lambda e: e["lang"])
    defaults = F.filter(F.array(*[F.struct(F.lit(c).alias("lang"), F.lit("").alias("text")) for c in core]),
                        lambda d: ~F.array_contains(present, d["lang"]))
    kept = F.transform(last, lambda e: F.struct(e["lang"].alias("lang"), e["text"].alias("text")))
    return F.map_from_entries(F.concat(kept, defaults))


def text_entries(pred: str) -> Column:
    """Aggregate: ``struct(ord, lang, text)`` of the literals of ``pred`` (untagged as 'de')."""
    cond = (F.col("p") == pred) & (F.col("o_kind") == "literal")
    return F.collect_list(F.when(cond, F.struct(F.col("ord").alias("ord"), _lang_key().alias("lang"),
                                                F.col("o").alias("text"))))


def pivot_multilingual(triples: DataFrame, predicates: Iterable[str] = MULTILINGUAL) -> DataFrame:
    """Language → text per subject and predicate, from literal objects only."""
    entries = F.collect_list(F.struct(F.col("ord").alias("ord"), _lang_key().alias("lang"), F.col("o").alias("text")))
    return (triples.where(F.col("p").isin(list(predicates)) & (F.col("o_kind") == "literal"))
            .groupBy("doc_id", "s", "p").agg(entries.alias("entries"))
            .select("doc_id", "s", "p", text_map_from_entries(F.col("entries")).alias("text")))


# ----------------------------------------------------------------------------- keywords

def _keyword_entries() -> Column:
    cond = (F.col("p") == DCAT + "keyword") & (F.col("o_kind") == "literal")
    return F.collect_list(F.when(cond, F.struct(
        F.col("ord").alias("ord"),
        F.coalesce(F.lower(F.col("lang")), F.lit("und")).alias("lang"),
        slug(F.col("o")).alias("slug"))))


def keyword_map(entries: Column) -> Column:
    """Language → ordered slugs from ``struct(ord, lang, slug)`` entries; core languages default to []."""
    ordered = F.array_sort(entries)
    langs = F.array_distinct(F.concat(F.array(*[F.lit(c) for c in CORE_LANGS]),
                                      F.transform(ordered, lambda e: e["lang"])))
    return F.map_from_arrays(langs, F.transform(langs, lambda lg: F.transform(
        F.filter(ordered, lambda e: e["lang"] == lg), lambda e: e["slug"])))


def group_keywords(triples: DataFrame) -> DataFrame:
    """Per dataset node: language → slugged keywords in document order."""
    out = node_table(triples, [DCAT + "keyword"], {"entries": _keyword_entries()}, DATASET)
    return out.select("doc_id", F.col("s").alias("node"), keyword_map(F.col("entries")).alias("keywords"))


def collect_tags(triples: DataFrame) -> DataFrame:
    """Per dataset node: all keyword slugs in document order, duplicates kept."""
    out = node_table(triples, [DCAT + "keyword"], {"entries": _keyword_entries()}, DATASET)
    return out.select("doc_id", F.col("s").alias("node"),
                      F.transform(F.array_sort("entries"), lambda e: e["slug"]).alias("tags"))


# ----------------------------------------------------------------------------- hops

def attach_distributions(triples: DataFrame) -> DataFrame:
    """Per dataset node: its ``dcat:distribution`` objects in document order, and their count."""
    out = node_table(triples, [DCAT + "distribution"],
                     {"distributions": ordered_objects(DCAT + "distribution")}, DATASET)
    return out.select("doc_id", F.col("s").alias("node"), "distributions",
                      F.size("distributions").cast("int").alias("n"))


def links(triples: DataFrame, pred: str) -> DataFrame:
    """``(doc_id, node, position, target, ord)`` for each ``pred`` statement of a dataset node.

    ``position`` is the 0-based rank of the statement among the node's ``pred`` statements.
    The type check and the ranking share one aggregation per node.
    """
    entries = F.collect_list(F.when(F.col("p") == pred, F.struct(F.col("ord").alias("ord"), F.col("o").alias("target"))))
    nodes = node_table(triples, [pred], {"entries": F.array_sort(entries)}, DATASET)
    return (nodes.select("doc_id", F.col("s").alias("node"), F.posexplode("entries").alias("position", "e"))
            .select("doc_id", "node", F.col("position").cast("int").alias("position"),
                    F.col("e.target").alias("target"), F.col("e.ord").alias("ord")))


def target_fields(triples: DataFrame, predicates: Iterable[str], aggs: dict[str, Column],
                  types: Iterable[str] = ()) -> DataFrame:
    """Per-node aggregates renamed for joining as hop targets: ``(doc_id, target, ...)``."""
    return node_table(triples, predicates, aggs, types=types).withColumnRenamed("s", "target")


def distribution_nodes(triples: DataFrame) -> DataFrame:
    """``(doc_id, node)`` of every object of ``dcat:distribution``."""
    return (triples.where(F.col("p") == DCAT + "distribution")
            .select("doc_id", F.col("o").alias("node")).distinct())


_INTEGER_RE = r"^[+-]?\d+$"


def project_distributions(triples: DataFrame) -> DataFrame:
    """Scalar fields of every distribution node."""
    fields = {
        "identifier": DCT + "identifier", "access_url": DCAT + "accessURL",
        "download_url": DCAT + "downloadURL", "coverage": DCT + "coverage",
        "temporal_resolution": DCAT + "temporalResolution", "byte_size_text": DCAT + "byteSize",
    }
    values = node_table(triples, fields.values(), {k: first_of(p) for k, p in fields.items()})
    nodes = distribution_nodes(triples)
    joined = nodes.join(values.withColumnRenamed("s", "node"), ["doc_id", "node"], "left")
    size = F.when(F.col("byte_size_text").rlike(_INTEGER_RE), F.col("byte_size_text").try_cast("long"))
    return joined.select(
        "doc_id", "node", "identifier",
        F.coalesce("access_url", "download_url", F.lit("")).alias("url"),
        "download_url", "coverage", "temporal_resolution", size.alias("byte_size"))


def resolve_publishers(triples: DataFrame, organization_base: str) -> DataFrame:
    """One publisher URL and name per dataset node having a ``dct:publisher`` (the last wins)."""
    ds = node_table(triples, [DCT + "publisher", DCT + "identifier"], {
        "publisher": last_of(DCT + "publisher", F.struct("o", "o_kind")),
        "identifier": first_of(DCT + "identifier"),
    }, DATASET).where(F.col("publisher").isNotNull())
    pub = target_fields(triples, [FOAF + "homepage", FOAF + "name", RDFS + "label"], {
        "homepage": first_of(FOAF + "homepage"),
        "is_agent": has_type(FOAF + "Agent"),
        "is_org": has_type(FOAF + "Organization"),
        "names": text_entries(FOAF + "name"),
        "first_name": first_of(FOAF + "name"),
        "first_label": first_of(RDFS + "label"),
    }, types=[FOAF + "Agent", FOAF + "Organization"])
    j = ds.join(pub, (ds["doc_id"] == pub["doc_id"]) & (ds["publisher"]["o"] == pub["target"]), "left")
    id_parts = F.split(F.col("identifier"), "@")
    org_part = F.when(F.size(id_parts) >= 2, F.get(id_parts, 1))
    url = F.coalesce(
        F.col("homepage"),
        F.when(F.col("publisher.o_kind") == "iri", F.col("publisher.o")),
        F.when(org_part.isNotNull(), F.concat(F.lit(organization_base), org_part)),
        F.lit(""))
    name = (F.when(F.col("is_agent"), text_map_from_entries(F.col("names")))
            .when(F.col("is_org"), F.create_map(F.lit("und"), F.coalesce("first_name", F.lit(""))))
            .otherwise(F.create_map(F.lit("und"), F.coalesce("first_label", F.lit("")))))
    return j.select(ds["doc_id"], F.col("s").alias("node"), url.alias("url"), name.alias("name"))


def resolve_relations(triples: DataFrame) -> DataFrame:
    """``dct:relation`` targets of dataset nodes with labels filled from other languages."""
    edges = links(triples, DCT + "relation")
    labels = target_fields(triples, [RDFS + "label"], {"entries": text_entries(RDFS + "label")})
    j = edges.join(labels, ["doc_id", "target"], "left")
    m = text_map_from_entries(F.coalesce(F.col("entries"), F.array()))
    fill = F.coalesce(*[F.nullif(F.element_at(m, F.lit(c)), F.lit("")) for c in CORE_LANGS], F.col("target"))
    label = F.create_map(*[x for c in CORE_LANGS for x in (
        F.lit(c), F.coalesce(F.nullif(F.element_at(m, F.lit(c)), F.lit("")), fill))])
    return j.select("doc_id", "node", "position", F.col("target").alias("url"), label.alias("label"))


def resolve_qualified_relations(triples: DataFrame) -> DataFrame:
    """(relation, role) of each ``dcat:qualifiedRelation`` of a dataset node; incomplete pairs kept."""
    edges = links(triples, DCAT + "qualifiedRelation")
    t = target_fields(triples, [DCT + "relation", DCAT + "hadRole"], {
        "relation": first_of(DCT + "relation"), "had_role": first_of(DCAT + "hadRole")})
    return (edges.join(t, ["doc_id", "target"], "left")
            .select("doc_id", "node", "position", "relation", "had_role"))


def resolve_contact_points(triples: DataFrame) -> DataFrame:
    """Name and email (``mailto:`` removed, '' when missing) of each contact point."""
    edges = links(triples, DCAT + "contactPoint")
    t = target_fields(triples, [VCARD + "fn", VCARD + "hasEmail"], {
        "name": first_of(VCARD + "fn"), "email": first_of(VCARD + "hasEmail")})
    return (edges.join(t, ["doc_id", "target"], "left")
            .select("doc_id", "node", "position", "name",
                    F.coalesce(F.replace(F.col("email"), F.lit("mailto:"), F.lit("")), F.lit("")).alias("email")))


def resolve_temporal_coverage(triples: DataFrame) -> DataFrame:
    """Normalized (start, end) of each surviving ``dct:temporal`` period of a dataset node.

    Date literals are normalized on the statement rows, before the per-node aggregation, so
    later filters on the bounds stop at the aggregate instead of re-inlining the parsing.
    """
    edges = links(triples, DCT + "temporal")
    preds = [DCAT + "startDate", DCAT + "endDate", SCHEMA + "startDate", SCHEMA + "endDate"]
    dates = with_date_bounds(triples.where(F.col("p").isin(preds)), "o", "datatype", start="sv", end="ev")
    t = target_fields(dates, preds, {
        "dcat_start": first_of(DCAT + "startDate", F.struct(F.col("sv").alias("v"))),
        "dcat_end": first_of(DCAT + "endDate", F.struct(F.col("ev").alias("v"))),
        "schema_start": first_of(SCHEMA + "startDate", F.struct(F.col("sv").alias("v"))),
        "schema_end": first_of(SCHEMA + "endDate", F.struct(F.col("ev").alias("v"))),
    })
    j = edges.join(t, ["doc_id", "target"], "left")
    use_dcat = F.col("dcat_start").isNotNull() & F.col("dcat_end").isNotNull()
    start = F.when(use_dcat, F.col("dcat_start.v")).otherwise(F.col("schema_start.v"))
    end = F.when(use_dcat, F.col("dcat_end.v")).otherwise(F.col("schema_end.v"))
    out = j.select("doc_id", "node", "position", start.alias("start_date"), end.alias("end_date"))
    return out.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())


# ----------------------------------------------------------------------------- set semantics

#: Statements that one task compares to find repeats.
STATEMENTS_PER_TASK = 500_000


def dedupe_statements(triples: DataFrame) -> DataFrame:
    """One row per distinct statement of each document, at its first position.

    Language tags compare and come out lower-cased; NULLs compare equal (grouping does).  Few
    statements repeat, so they are dealt out before they are grouped, to more tasks the more
    there are; grouping a whole file split first would hold nearly all of it in memory.
    """
    tasks = max(int(triples.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-triples.count() // STATEMENTS_PER_TASK))
    t = triples.withColumn("lang", F.lower("lang")).repartition(tasks, "doc_id", "s", "p", "o")
    return (t.groupBy("doc_id", "s", "p", "o", "o_kind", "lang", "datatype")
            .agg(F.min("ord").alias("ord"))
            .select("doc_id", "ord", "s", "p", "o", "o_kind", "lang", "datatype"))


DATE_PREDICATES = [DCT + "issued", DCT + "modified", DCAT + "startDate", SCHEMA + "startDate",
                   DCAT + "endDate", SCHEMA + "endDate"]


def normalize_date_literals(triples: DataFrame, end: bool) -> DataFrame:
    """``(doc_id, ord, value)`` for every date literal: its earliest (or latest) instant."""
    lits = triples.where(F.col("p").isin(DATE_PREDICATES) & (F.col("o_kind") == "literal"))
    bounds = with_date_bounds(lits, "o", "datatype", **({"end": "value"} if end else {"start": "value"}))
    return bounds.select("doc_id", "ord", "value")
