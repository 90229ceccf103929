"""Normalization of dataset and distribution fields against the controlled vocabularies.

Each lookup joins statements to a broadcast crosswalk (a narrow join, no shuffle of the
statement table) before the single per-node aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.namespaces import DCAT, DCT, EU_THEME, RDF_TYPE, THEME_DEPRECATED, THEME_SWISS
from catalogframes.operators.graph import (
    DATASET, distribution_nodes, first_of, node_table, text_entries, text_map_from_entries,
)
from catalogframes.operators.vocab import Crosswalks
from catalogframes.functions.text import clean_url


def normalize_frequencies(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """First ``dct:accrualPeriodicity`` per dataset node and its EU frequency URI ('' if unknown)."""
    nodes = node_table(triples, [DCT + "accrualPeriodicity"], {"value": first_of(DCT + "accrualPeriodicity")}, DATASET)
    freq = cw.frequency()
    j = nodes.join(freq, nodes["value"] == freq["key"], "left")
    return j.select("doc_id", F.col("s").alias("node"), "value",
                    F.coalesce(F.col("canonical"), F.lit("")).alias("frequency"))


def theme_codes(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Statements with a ``code`` column: the lower-cased EU theme code of each ``dcat:theme`` object."""
    rewritten = F.when(F.col("o").startswith(THEME_DEPRECATED),
                       F.concat(F.lit(THEME_SWISS), F.substring(F.col("o"), len(THEME_DEPRECATED) + 1, 1 << 20))
                       ).otherwise(F.col("o"))
    t = triples.withColumn("theme_key", F.when(F.col("p") == DCAT + "theme", rewritten))
    themes = cw.themes()
    j = t.join(themes, t["theme_key"] == themes["key"], "left")
    target = F.when(F.col("theme_key").startswith(EU_THEME), F.col("theme_key")).otherwise(F.col("canonical"))
    code = F.lower(F.substring_index(target, "/", -1))
    return j.withColumn("code", F.when(F.col("p") == DCAT + "theme", code)).drop("key", "canonical")


def normalize_themes(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Sorted distinct lower-case EU data-theme codes per dataset node ([] when none)."""
    t = triples.where((F.col("p") == DCAT + "theme") | ((F.col("p") == RDF_TYPE) & (F.col("o") == DATASET)))
    nodes = node_table(theme_codes(t, cw), [DCAT + "theme"], {"codes": F.collect_set("code")}, DATASET)
    return nodes.select("doc_id", F.col("s").alias("node"), F.array_sort("codes").alias("groups"))


def language_codes(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """``dct:language`` statements with ``code``: the two-letter code, NULL when unknown."""
    t = triples.where(F.col("p") == DCT + "language")
    by_concept = cw.language_concepts().withColumnRenamed("canonical", "by_concept")
    by_code = cw.language_codes().withColumnRenamed("canonical", "by_code").withColumnRenamed("key", "code_key")
    j = (t.join(by_concept, t["o"] == by_concept["key"], "left")
         .join(by_code, F.lower(F.trim(t["o"])) == by_code["code_key"], "left"))
    return j.withColumn("code", F.coalesce("by_concept", "by_code")).drop("key", "code_key", "by_concept", "by_code")


def normalize_languages(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Per subject with ``dct:language`` statements: known codes in document order, repeats kept."""
    t = language_codes(triples, cw)
    entries = F.collect_list(F.when(F.col("code").isNotNull(), F.struct("ord", "code")))
    return (t.groupBy("doc_id", "s").agg(F.array_sort(entries).alias("e"))
            .select("doc_id", "s", F.transform("e", lambda x: x["code"]).alias("languages")))


def normalize_licenses(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Per distribution node: homepage URI of its first non-blank ``dct:rights`` and ``dct:license``."""
    vals = node_table(triples.where(F.col("o_kind") != "bnode"), [DCT + "rights", DCT + "license"], {
        "r": first_of(DCT + "rights", F.struct("o", "o_kind")),
        "l": first_of(DCT + "license", F.struct("o", "o_kind")),
    }).withColumnRenamed("s", "node")
    lic = cw.licenses()
    r_lic = lic.select(F.col("key").alias("r_key"), F.col("for_literal").alias("r_lit"),
                       F.col("for_iri").alias("r_iri"), F.col("homepage").alias("rights"))
    l_lic = lic.select(F.col("key").alias("l_key"), F.col("for_literal").alias("l_lit"),
                       F.col("for_iri").alias("l_iri"), F.col("homepage").alias("license"))

    def cond(first: str, key: str, for_lit: str, for_iri: str) -> Column:
        kind_ok = F.when(F.col(first)["o_kind"] == "literal", F.col(for_lit)).otherwise(F.col(for_iri))
        return (F.col(first)["o"] == F.col(key)) & kind_ok

    j = (distribution_nodes(triples).join(vals, ["doc_id", "node"], "left")
         .join(r_lic, cond("r", "r_key", "r_lit", "r_iri"), "left")
         .join(l_lic, cond("l", "l_key", "l_lit", "l_iri"), "left"))
    return j.select("doc_id", "node", "rights", "license")


def is_cc(homepage: Column) -> Column:
    return homepage.contains("cc")


def reconcile_rights_columns(r: Column, lic: Column) -> tuple[Column, Column]:
    """(rights, license) after the Creative Commons fill-in and swap rule."""
    r_cc, l_cc = is_cc(r), is_cc(lic)
    rights = (F.when(r.isNull() & lic.isNull(), F.lit(None))
              .when(r.isNull(), lic)
              .when(lic.isNull(), r)
              .when(~l_cc, r)
              .when(~r_cc & l_cc, lic)
              .otherwise(r))
    license_ = (F.when(r.isNull() & lic.isNull(), F.lit(None))
                .when(r.isNull(), lic)
                .when(lic.isNull(), F.when(r_cc, F.lit(None)).otherwise(r))
                .when(~l_cc, lic)
                .when(~r_cc & l_cc, r)
                .otherwise(F.lit(None)))
    return rights.cast("string"), license_.cast("string")


def reconcile_rights(licenses: DataFrame) -> DataFrame:
    """Apply the fill-in and swap rule to ``normalize_licenses`` output."""
    rights, license_ = reconcile_rights_columns(F.col("rights"), F.col("license"))
    return licenses.select("doc_id", "node", rights.alias("rights"), license_.alias("license"))


def format_key(value: Column) -> Column:
    """Lower-cased text after the last '/', spaces and hyphens turned into '_'."""
    return F.translate(F.lower(F.substring_index(value, "/", -1)), " -", "__")


def media_key(value: Column) -> Column:
    """Lower-cased last two '/' segments, or the whole value."""
    return F.lower(F.when(value.contains("/"), F.substring_index(value, "/", -2)).otherwise(value))


def normalize_formats(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """Per distribution node: validated format and media type, each filling in for the other."""
    vals = node_table(triples, [DCT + "format", DCAT + "mediaType"], {
        "fmt": first_of(DCT + "format"), "media": first_of(DCAT + "mediaType"),
    }).withColumnRenamed("s", "node")
    ft = cw.file_types().select(F.col("key").alias("ft_key"))
    mt1 = cw.media_types().select(F.col("key").alias("mt1_key"))
    mt2 = cw.media_types().select(F.col("key").alias("mt2_key"))
    j = (distribution_nodes(triples).join(vals, ["doc_id", "node"], "left")
         .join(ft, format_key(F.col("fmt")) == F.col("ft_key"), "left")
         .join(mt1, media_key(F.col("fmt")) == F.col("mt1_key"), "left")
         .join(mt2, media_key(F.col("media")) == F.col("mt2_key"), "left"))
    fmt = F.when(F.col("ft_key").isNotNull() | F.col("mt1_key").isNotNull(), format_key(F.col("fmt")))
    media = F.when(F.col("mt2_key").isNotNull(), media_key(F.col("media")))
    return j.select("doc_id", "node", F.coalesce(fmt, media).alias("format"), F.coalesce(media, fmt).alias("media_type"))


def localize_titles(triples: DataFrame, priority: tuple[str, ...] = ("de", "fr", "en", "it")) -> DataFrame:
    """One display title per dataset node: the first non-empty of ``priority``, else ''."""
    nodes = node_table(triples, [DCT + "title"], {"entries": text_entries(DCT + "title")}, DATASET)
    m = text_map_from_entries(F.col("entries"))
    title = F.coalesce(*[F.nullif(F.element_at(m, F.lit(lg)), F.lit("")) for lg in priority], F.lit(""))
    return nodes.select("doc_id", F.col("s").alias("node"), title.alias("title"))


URL_PREDICATES = [DCAT + "landingPage", DCAT + "accessURL", DCAT + "downloadURL",
                  "http://xmlns.com/foaf/0.1/page", DCT + "relation"]


def clean_urls(triples: DataFrame) -> DataFrame:
    """``(doc_id, ord, url)``: each URL-valued object as an IRI, or NULL when it fails the check."""
    return (triples.where(F.col("p").isin(URL_PREDICATES))
            .select("doc_id", "ord", clean_url(F.col("o")).alias("url")))


def invalid_url_report(triples: DataFrame) -> DataFrame:
    """Per document, predicate and value: how many URL statements fail the URL check."""
    return (triples.where(F.col("p").isin(URL_PREDICATES) & clean_url(F.col("o")).isNull())
            .groupBy("doc_id", "p", F.col("o").alias("value")).agg(F.count(F.lit(1)).alias("count")))
