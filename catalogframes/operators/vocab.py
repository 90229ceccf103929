"""Controlled vocabularies as crosswalk tables ``(vocabulary, key, key_kind, canonical)``.

Concept schemes in Turtle or RDF/XML go through the page decoder and become statements;
the crosswalk rows are then plain filters and one self-join on the subject.  The file-type
and media-type registries are plain XML and are read with ``from_xml``.

Crosswalks are small (one row per spelling of a term), and ``small_table`` proves that
before they are broadcast; every lookup is an equi-join on ``key`` so Spark never falls back
to a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.namespaces import (EU_THEME, FOAF, IANA_MEDIA_TYPES, RDF_TYPE, SKOS, SKOSXL)
from catalogframes.session import materialize
from catalogframes.sources.pages import decode_pages, statements_of

# Largest table that is broadcast to every task, measured as JSON text.  Far above any real vocabulary.
MAX_BROADCAST_BYTES = 128 << 20

CROSSWALK_COLUMNS = ["vocabulary", "key", "key_kind", "canonical"]


def vocabulary_statements(vocab_docs: DataFrame) -> DataFrame:
    """Statements of the RDF vocabularies, with ``doc_id`` set to the vocabulary name."""
    pages = (vocab_docs.where(F.col("content_type").isin("text/turtle", "application/rdf+xml", "application/n-triples"))
             .select(F.col("vocabulary").alias("doc_id"), F.lit(None).cast("string").alias("source_id"),
                     F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("int").alias("page_no"),
                     F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "content_type", "content"))
    return statements_of(decode_pages(pages)).drop("source_id", "run_id", "page_no", "fetched_at")


def _rows(df: DataFrame, vocabulary: str, kind: str, key, canonical) -> DataFrame:
    return df.select(F.lit(vocabulary).alias("vocabulary"), key.alias("key"), F.lit(kind).alias("key_kind"),
                     canonical.alias("canonical"))


def build_crosswalks(vocab_docs: DataFrame) -> DataFrame:
    """Every known spelling of every vocabulary term, mapped to its canonical form.

    * frequency: EU concept → itself ('concept'), its ``skos:exactMatch`` alias → concept ('legacy')
    * license: concept, ``foaf:homepage`` and prefLabel literalForm ('concept', 'homepage',
      'name') → homepage
    * theme: Swiss theme ('concept') → its ``skos:mappingRelation`` in the EU data-theme scheme
    * language: trimmed lower-cased ``skos:notation`` ('code') and concept ('concept') → code
    * file_type: lower-cased last URI segment ('code') and aliases ('alias') → file-type URI
    * media_type: ``top/lower(name)`` ('code') → IANA URI ending in the record's file
    """
    # Decoded once and landed: every vocabulary below reads these statements.
    t = materialize(vocabulary_statements(vocab_docs), "vocabulary-statements")
    concept = t.where((F.col("p") == RDF_TYPE) & (F.col("o") == SKOS + "Concept")).select("doc_id", "s").distinct()

    freq = t.where(F.col("doc_id") == "frequency")
    freq_concepts = concept.where(F.col("doc_id") == "frequency")
    frequency = _rows(freq_concepts, "frequency", "concept", F.col("s"), F.col("s")).unionByName(
        _rows(freq.where(F.col("p") == SKOS + "exactMatch"), "frequency", "legacy", F.col("o"), F.col("s")))

    lic = t.where(F.col("doc_id") == "license")
    homepage = (lic.where(F.col("p") == FOAF + "homepage")
                .groupBy("s").agg(F.min_by("o", "ord").alias("homepage")))
    label_node = lic.where(F.col("p") == SKOSXL + "prefLabel").select("s", F.col("o").alias("label_node"))
    literal = lic.where(F.col("p") == SKOSXL + "literalForm").select(F.col("s").alias("label_node"), F.col("o").alias("name"))
    names = label_node.join(literal, "label_node").select("s", "name")
    lic_concepts = concept.where(F.col("doc_id") == "license").select("s").join(homepage, "s")
    license_ = (_rows(lic_concepts, "license", "concept", F.col("s"), F.col("homepage"))
                .unionByName(_rows(lic_concepts, "license", "homepage", F.col("homepage"), F.col("homepage")))
                .unionByName(_rows(names.join(homepage, "s"), "license", "name", F.col("name"), F.col("homepage"))))

    theme = _rows(t.where((F.col("doc_id") == "theme") & (F.col("p") == SKOS + "mappingRelation")
                          & F.col("o").startswith(EU_THEME)),
                  "theme", "concept", F.col("s"), F.col("o"))

    lang = t.where((F.col("doc_id") == "language") & (F.col("p") == SKOS + "notation"))
    code = F.lower(F.trim(F.col("o")))
    language = (_rows(lang, "language", "code", code, code)
                .unionByName(_rows(lang, "language", "concept", F.col("s"), code)))

    ft_schema = "record array<struct<_uri string, code string>>, alias array<struct<_key string, _uri string>>"
    ft = vocab_docs.where(F.col("vocabulary") == "file_type").select(F.from_xml("content", ft_schema).alias("x"))
    records = ft.select(F.explode("x.record").alias("r")).where(F.col("r._uri").isNotNull())
    aliases = ft.select(F.explode("x.alias").alias("a")).where(F.col("a._uri").isNotNull())
    file_type = (_rows(records, "file_type", "code", F.lower(F.substring_index("r._uri", "/", -1)), F.col("r._uri"))
                 .unionByName(_rows(aliases, "file_type", "alias", F.col("a._key"), F.col("a._uri"))))

    mt_schema = "registry array<struct<_id string, record array<struct<name string, file string>>>>"
    mt = vocab_docs.where(F.col("vocabulary") == "media_type").select(F.from_xml("content", mt_schema).alias("x"))
    recs = (mt.select(F.explode("x.registry").alias("g"))
            .select(F.col("g._id").alias("top"), F.explode("g.record").alias("r"))
            .where(F.col("top").isNotNull() & F.col("r.name").isNotNull()))
    media_type = _rows(recs, "media_type", "code", F.concat_ws("/", "top", F.lower("r.name")),
                       F.concat(F.lit(IANA_MEDIA_TYPES), F.coalesce(F.col("r.file"), F.concat_ws("/", "top", "r.name"))))

    all_rows = (frequency.unionByName(license_).unionByName(theme).unionByName(language)
                .unionByName(file_type).unionByName(media_type)).where(F.col("key").isNotNull())
    return (all_rows.groupBy("vocabulary", "key", "key_kind").agg(F.min("canonical").alias("canonical"))
            .select(*CROSSWALK_COLUMNS))


def _is_small(df: DataFrame, max_bytes: int) -> bool:
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0]
    return (size or 0) <= max_bytes


def small_table(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` cached and marked for broadcast once its size is proven to be at most ``max_bytes``.

    Above the bound the table is returned unmarked and joins fall back to shuffled joins.
    """
    cached = df.cache()
    if _is_small(cached, max_bytes):
        return F.broadcast(cached)
    return cached


class Crosswalks:
    """The crosswalk table with per-vocabulary lookups.

    The table is cached and its size checked once.  Every lookup is a filter and
    grouping of it, so it is at most as large: when the table is within the broadcast
    bound, each lookup is marked for broadcast without a count of its own; otherwise each
    lookup is measured on its own (see ``small_table``).  Lookups are built once per object.
    """

    def __init__(self, vocab_docs: DataFrame | None = None, table: DataFrame | None = None,
                 max_bytes: int = MAX_BROADCAST_BYTES):
        source = table if table is not None else build_crosswalks(vocab_docs)
        cached = source.cache()
        self.bounded = _is_small(cached, max_bytes)
        self.table = F.broadcast(cached) if self.bounded else cached
        self._lookups: dict[tuple, DataFrame] = {}

    @classmethod
    def from_table(cls, table: DataFrame) -> "Crosswalks":
        """Crosswalks from an already built ``(vocabulary, key, key_kind, canonical)`` table."""
        return cls(table=table.select(*CROSSWALK_COLUMNS))

    def _small(self, name: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._lookups:
            self._lookups[name] = F.broadcast(build()) if self.bounded else small_table(build())
        return self._lookups[name]

    def lookup(self, vocabulary: str, kinds: tuple[str, ...] | None = None) -> DataFrame:
        def build() -> DataFrame:
            t = self.table.where(F.col("vocabulary") == vocabulary)
            if kinds is not None:
                t = t.where(F.col("key_kind").isin(list(kinds)))
            return t.groupBy("key").agg(F.min("canonical").alias("canonical"))

        return self._small(("lookup", vocabulary, kinds), build)

    def frequency(self) -> DataFrame:
        return self.lookup("frequency")

    def themes(self) -> DataFrame:
        return self.lookup("theme")

    def language_codes(self) -> DataFrame:
        return self.lookup("language", ("code",))

    def language_concepts(self) -> DataFrame:
        return self.lookup("language", ("concept",))

    def language_uri_by_code(self) -> DataFrame:
        def build() -> DataFrame:
            t = self.table.where((F.col("vocabulary") == "language") & (F.col("key_kind") == "concept"))
            return t.groupBy(F.col("canonical").alias("code")).agg(F.min("key").alias("uri"))

        return self._small(("language_uri_by_code",), build)

    def file_types(self) -> DataFrame:
        return self.lookup("file_type")

    def media_types(self) -> DataFrame:
        return self.lookup("media_type")

    def licenses(self) -> DataFrame:
        """``(key, for_literal, for_iri, homepage)``: names match only literals."""
        def build() -> DataFrame:
            t = self.table.where(F.col("vocabulary") == "license")
            return t.groupBy("key").agg(
                F.lit(True).alias("for_literal"),
                F.max(F.col("key_kind") != "name").alias("for_iri"),
                F.min("canonical").alias("homepage"))

        return self._small(("licenses",), build)

    def license_concepts(self) -> DataFrame:
        """``(homepage, concept)`` for export."""
        def build() -> DataFrame:
            t = self.table.where((F.col("vocabulary") == "license") & (F.col("key_kind") == "concept"))
            return t.groupBy(F.col("canonical").alias("homepage")).agg(F.min("key").alias("concept"))

        return self._small(("license_concepts",), build)
