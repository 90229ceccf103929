"""Catalog reports over the landed graph: counts per publisher, theme, licence and format,
field completeness, translation coverage, keyword rankings and date spans.

Each report is built from the normalizing operators and ends in one or two grouped
aggregations; Spark combines partial aggregates before the shuffle, so a publisher or
source holding a large share of the datasets costs a partial row per task, not a hot task.
Distinct counts use exact two-level aggregation (distinct keys first, then counting),
which stays within any error bound and shuffles only distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.functions.dates import with_iso_instant
from catalogframes.functions.text import slug
from catalogframes.namespaces import DCAT, DCT, RDF_TYPE
from catalogframes.operators import graph, normalize
from catalogframes.operators.vocab import Crosswalks

REPORT_LANGS = ("de", "fr", "it", "en", "rm")


def dataset_keys(triples: DataFrame) -> DataFrame:
    """``(doc_id, node)`` of every dataset node."""
    return graph.dataset_nodes(triples)


def dataset_distributions(triples: DataFrame) -> DataFrame:
    """``(doc_id, node, target)``: each distinct distribution target of a dataset node."""
    return graph.links(triples, DCAT + "distribution").select("doc_id", "node", "target").distinct()


def dataset_publishers(triples: DataFrame, organization_base: str) -> DataFrame:
    """``(doc_id, node, publisher_url)`` for every dataset node ('' without publisher)."""
    pubs = graph.resolve_publishers(triples, organization_base).select("doc_id", "node", F.col("url").alias("_u"))
    return (dataset_keys(triples).join(pubs, ["doc_id", "node"], "left")
            .select("doc_id", "node", F.coalesce("_u", F.lit("")).alias("publisher_url")))


def dataset_themes(triples: DataFrame, cw: Crosswalks, empty_as: str | None = "") -> DataFrame:
    """``(doc_id, node, theme)``, one row per EU theme code; ``empty_as`` for nodes without theme (None drops them)."""
    themes = normalize.normalize_themes(triples, cw)
    if empty_as is None:
        return themes.select("doc_id", "node", F.explode("groups").alias("theme"))
    return themes.select("doc_id", "node", F.explode_outer("groups").alias("theme")) \
        .withColumn("theme", F.coalesce("theme", F.lit(empty_as)))


def publisher_theme_license_counts(triples: DataFrame, cw: Crosswalks, organization_base: str) -> DataFrame:
    """Datasets and distributions per (publisher URL, EU theme, reconciled licence)."""
    lic = (normalize.reconcile_rights(normalize.normalize_licenses(triples, cw))
           .select("doc_id", F.col("node").alias("target"), "license"))
    dists = dataset_distributions(triples).join(lic, ["doc_id", "target"], "left")
    ds = dataset_publishers(triples, organization_base).join(dataset_themes(triples, cw), ["doc_id", "node"])
    rows = (ds.join(dists, ["doc_id", "node"], "left")
            .withColumn("license", F.coalesce("license", F.lit(""))))
    keys = ["publisher_url", "theme", "license"]
    datasets = rows.select(*keys, "doc_id", "node").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("datasets"))
    distributions = (rows.where(F.col("target").isNotNull()).select(*keys, "doc_id", "target").distinct()
                     .groupBy(*keys).agg(F.count(F.lit(1)).alias("distributions")))
    return (datasets.join(distributions, keys, "full")
            .select(*keys, F.coalesce("datasets", F.lit(0)).cast("long").alias("datasets"),
                    F.coalesce("distributions", F.lit(0)).cast("long").alias("distributions")))


def distribution_formats(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """``(doc_id, target, format)`` for each distribution of a dataset node ('' when unknown)."""
    fmt = normalize.normalize_formats(triples, cw).select("doc_id", F.col("node").alias("target"), "format")
    targets = dataset_distributions(triples).select("doc_id", "target").distinct()
    return (targets.join(fmt, ["doc_id", "target"], "left")
            .select("doc_id", "target", F.coalesce("format", F.lit("")).alias("format")))


def format_counts_by_publisher(triples: DataFrame, cw: Crosswalks, organization_base: str) -> DataFrame:
    """Distinct distribution nodes per (publisher URL, normalized format)."""
    pubs = dataset_publishers(triples, organization_base)
    rows = (dataset_distributions(triples).join(pubs, ["doc_id", "node"])
            .join(distribution_formats(triples, cw), ["doc_id", "target"]))
    return (rows.select("publisher_url", "format", "doc_id", "target").distinct()
            .groupBy("publisher_url", "format").agg(F.count(F.lit(1)).alias("distributions")))


def distribution_sizes(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """``(doc_id, target, format, byte_size)`` for each distribution of a dataset node."""
    sizes = graph.project_distributions(triples).select("doc_id", F.col("node").alias("target"), "byte_size")
    return distribution_formats(triples, cw).join(sizes, ["doc_id", "target"], "left")


def resource_bytes_by_format(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Per format: distributions, those with a byte size, and the sum of sizes."""
    return distribution_sizes(triples, cw).groupBy("format").agg(
        F.count(F.lit(1)).alias("distributions"),
        F.count("byte_size").alias("sized"),
        F.coalesce(F.sum("byte_size"), F.lit(0)).cast("long").alias("total_bytes"))


def byte_size_quantiles_by_format(triples: DataFrame, cw: Crosswalks, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of byte sizes per format (rank error at most 1/``accuracy``)."""
    q = F.percentile_approx("byte_size", [0.5, 0.95], accuracy)
    return (distribution_sizes(triples, cw).where(F.col("byte_size").isNotNull())
            .groupBy("format").agg(q.alias("q"))
            .select("format", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95")))


def keyword_slugs(triples: DataFrame) -> DataFrame:
    """``(doc_id, node, lang, slug)`` for every keyword literal of a dataset node (repeats kept)."""
    kw = triples.where((F.col("p") == DCAT + "keyword") & (F.col("o_kind") == "literal"))
    return (kw.join(dataset_keys(triples).withColumnRenamed("node", "s"), ["doc_id", "s"], "left_semi")
            .select("doc_id", F.col("s").alias("node"), F.coalesce(F.lower("lang"), F.lit("und")).alias("lang"),
                    slug(F.col("o")).alias("slug")))


def distinct_keywords_by_theme(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Number of distinct keyword slugs per EU theme (exact, two-level distinct)."""
    pairs = (dataset_themes(triples, cw, empty_as=None)
             .join(keyword_slugs(triples).select("doc_id", "node", "slug"), ["doc_id", "node"])
             .select("theme", "slug").distinct())
    return pairs.groupBy("theme").agg(F.count(F.lit(1)).alias("distinct_slugs"))


def top_keywords_by_language(triples: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keyword slugs used by most dataset nodes per language (ties: slug ascending).

    The rank filter lets Spark keep only the top rows per language in each task before the
    shuffle (window group limit), so a popular language does not send all its slugs.
    """
    counts = (keyword_slugs(triples).select("doc_id", "node", "lang", "slug").distinct()
              .groupBy("lang", "slug").agg(F.count(F.lit(1)).alias("datasets")))
    w = Window.partitionBy("lang").orderBy(F.desc("datasets"), F.asc("slug"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("lang", F.col("rank").cast("int").alias("rank"), "slug", "datasets"))


def temporal_span_by_theme(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Earliest start, latest end (compared as instants, local text as UTC) and period count per theme."""
    periods = graph.resolve_temporal_coverage(triples)
    periods = with_iso_instant(with_iso_instant(periods, "start_date", "_si", "UTC"), "end_date", "_ei", "UTC")
    rows = periods.join(dataset_themes(triples, cw, empty_as=None), ["doc_id", "node"])
    return rows.groupBy("theme").agg(
        F.min_by("start_date", F.struct("_si", "start_date")).alias("first_start"),
        F.max_by("end_date", F.struct("_ei", "end_date")).alias("last_end"),
        F.count(F.lit(1)).alias("periods"))


CORE_FIELDS = {
    "identifier": DCT + "identifier", "title": DCT + "title", "description": DCT + "description",
    "issued": DCT + "issued", "modified": DCT + "modified", "landing_page": DCAT + "landingPage",
    "publisher": DCT + "publisher", "contact_point": DCAT + "contactPoint", "theme": DCAT + "theme",
    "distribution": DCAT + "distribution",
}


def field_completeness_by_source(statements: DataFrame) -> DataFrame:
    """Per source and core field: dataset nodes, and those with a non-blank value for it.

    ``statements`` carries ``source_id``.  One aggregation per node computes all flags, a
    second per source sums them, and the result is unpivoted to one row per field.
    """
    preds = list(CORE_FIELDS.values())
    t = statements.where(F.col("p").isin(preds) | ((F.col("p") == RDF_TYPE) & (F.col("o") == graph.DATASET)))
    flags = [F.max((F.col("p") == p) & (F.trim(F.col("o")) != "")).alias(name) for name, p in CORE_FIELDS.items()]
    nodes = (t.groupBy("source_id", "doc_id", "s")
             .agg(graph.has_type(graph.DATASET).alias("_typed"), *flags).where(F.col("_typed")))
    per_source = nodes.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("datasets"),
        *[F.sum(F.col(name).cast("long")).alias(name) for name in CORE_FIELDS])
    stack = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("filled"))
                               for name in CORE_FIELDS]))
    return per_source.select("source_id", "datasets", stack).select(
        "source_id", "field", "datasets", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"))


def translation_coverage(triples: DataFrame, langs: tuple[str, ...] = REPORT_LANGS) -> DataFrame:
    """Per organization suffix and language: dataset nodes, and those with a title / description."""
    t = triples.where(F.col("p").isin(DCT + "identifier", DCT + "title", DCT + "description")
                      | ((F.col("p") == RDF_TYPE) & (F.col("o") == graph.DATASET)))
    nodes = graph.node_table(t, [DCT + "identifier", DCT + "title", DCT + "description"], {
        "identifier": graph.first_of(DCT + "identifier"),
        "titles": graph.text_entries(DCT + "title"),
        "descriptions": graph.text_entries(DCT + "description"),
    }, graph.DATASET)
    org = F.when(F.col("identifier").contains("@"), F.substring_index("identifier", "@", -1)).otherwise(F.lit(""))
    titles = graph.text_map_from_entries(F.col("titles"))
    descs = graph.text_map_from_entries(F.col("descriptions"))

    def filled(m: Column, lang: str) -> Column:
        return (F.trim(F.coalesce(F.try_element_at(m, F.lit(lang)), F.lit(""))) != "").cast("long")

    per_node = nodes.select(org.alias("org"), F.array(*[F.struct(
        F.lit(lang).alias("lang"), filled(titles, lang).alias("t"), filled(descs, lang).alias("d"))
        for lang in langs]).alias("x"))
    return (per_node.select("org", F.inline("x")).groupBy("org", "lang")
            .agg(F.count(F.lit(1)).alias("datasets"), F.sum("t").alias("titled"), F.sum("d").alias("described")))


def incoming_identifiers(statements: DataFrame) -> DataFrame:
    """``(source_id, doc_id, node, identifier)``: first identifier of each dataset node of the pages."""
    t = statements.where((F.col("p") == DCT + "identifier") | ((F.col("p") == RDF_TYPE) & (F.col("o") == graph.DATASET)))
    nodes = (t.groupBy("source_id", "doc_id", "s")
             .agg(graph.has_type(graph.DATASET).alias("_typed"), graph.first_of(DCT + "identifier").alias("identifier"))
             .where(F.col("_typed")))
    return nodes.select("source_id", "doc_id", F.col("s").alias("node"), "identifier")


def identifiers_on_several_sources(statements: DataFrame) -> DataFrame:
    """Identifiers carried by nodes of two or more sources, or by two nodes of one page."""
    ids = incoming_identifiers(statements).where(F.col("identifier").isNotNull())
    per_page = ids.groupBy("identifier", "source_id", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_page.groupBy("identifier").agg(
        F.sort_array(F.collect_set("source_id")).alias("sources"),
        F.sum("n").alias("nodes"), F.max("n").alias("_max_on_page"))
    return (per_id.where((F.size("sources") > 1) | (F.col("_max_on_page") > 1))
            .select("identifier", "sources", F.col("nodes").cast("long").alias("nodes")))


def license_coverage(statements: DataFrame, pages: DataFrame, cw: Crosswalks) -> DataFrame:
    """Per source: distributions of the dataset nodes on ``pages`` and how their licences resolve.

    ``statements`` are decoded page statements and ``pages`` the harvested pages
    (``doc_id, source_id``).  A distribution counts once per page, however many datasets
    list it.  Columns: source_id, distributions, stated (a non-blank ``dct:license`` or
    ``dct:rights`` object), resolved (the licence or rights statement names an entry of the
    licence vocabulary, after the Creative Commons rule), share (resolved / distributions).
    Sources whose pages hold no distribution give no row.
    """
    page_sources = pages.select("doc_id", "source_id").distinct()
    st = statements.join(page_sources.select("doc_id"), "doc_id", "left_semi")
    dists = dataset_distributions(st).select("doc_id", F.col("target").alias("node")).distinct()
    stated = (st.where(F.col("p").isin(DCT + "license", DCT + "rights") & (F.col("o_kind") != "bnode"))
              .select("doc_id", F.col("s").alias("node")).distinct().withColumn("_stated", F.lit(True)))
    resolved = (normalize.reconcile_rights(normalize.normalize_licenses(st, cw))
                .where(F.col("rights").isNotNull() | F.col("license").isNotNull())
                .select("doc_id", "node", F.lit(True).alias("_resolved")))
    rows = (dists.join(page_sources, "doc_id")
            .join(stated, ["doc_id", "node"], "left").join(resolved, ["doc_id", "node"], "left"))
    counts = rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("distributions"), F.count("_stated").alias("stated"),
        F.count("_resolved").alias("resolved"))
    return counts.select("source_id", *[F.col(c).cast("long").alias(c) for c in ("distributions", "stated", "resolved")],
                         (F.col("resolved") / F.col("distributions")).cast("double").alias("share"))
