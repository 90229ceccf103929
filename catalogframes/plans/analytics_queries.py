"""Report jobs over the landed graph, the fetched pages and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogframes.namespaces import ORGANIZATION_BASE
from catalogframes.operators import analytics as A
from catalogframes.plans.graph_queries import KEYWORD_ROWS_SQL
from catalogframes.plans.inputs import crosswalks, landed_pages, table


def _triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "triples")


def publisher_theme_license_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.publisher_theme_license_counts(_triples(spark, base_dir), crosswalks(spark, base_dir), ORGANIZATION_BASE)


def format_counts_by_publisher(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.format_counts_by_publisher(_triples(spark, base_dir), crosswalks(spark, base_dir), ORGANIZATION_BASE)


def resource_bytes_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.resource_bytes_by_format(_triples(spark, base_dir), crosswalks(spark, base_dir))


def byte_size_quantiles_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.byte_size_quantiles_by_format(_triples(spark, base_dir), crosswalks(spark, base_dir))


def approx_distinct_keywords_by_theme(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.distinct_keywords_by_theme(_triples(spark, base_dir), crosswalks(spark, base_dir))


def top_keywords_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_keywords_by_language(_triples(spark, base_dir))


def temporal_span_by_theme(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.temporal_span_by_theme(_triples(spark, base_dir), crosswalks(spark, base_dir))


def translation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.translation_coverage(_triples(spark, base_dir))


def field_completeness_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.field_completeness_by_source(landed_pages(spark, base_dir).statements)


def identifiers_on_several_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.identifiers_on_several_sources(landed_pages(spark, base_dir).statements)


_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_DATASET = "http://www.w3.org/ns/dcat#Dataset"

# Reference SQL for the title and description coverage per organization suffix and language.
TRANSLATION_COVERAGE_SQL = f"""
WITH nodes AS (SELECT DISTINCT doc_id, s FROM triples WHERE p = '{_TYPE}' AND o = '{_DATASET}'),
ident AS (SELECT doc_id, s, arg_min(o, ord) AS identifier FROM triples
          WHERE p = 'http://purl.org/dc/terms/identifier' GROUP BY doc_id, s),
texts AS (SELECT doc_id, s, p, coalesce(lower(lang), 'de') AS lang, arg_max(o, ord) AS text FROM triples
          WHERE p IN ('http://purl.org/dc/terms/title', 'http://purl.org/dc/terms/description')
            AND o_kind = 'literal' GROUP BY doc_id, s, p, coalesce(lower(lang), 'de')),
langs AS (SELECT unnest(['de', 'fr', 'it', 'en', 'rm']) AS lang),
per AS (
  SELECT n.doc_id, n.s, l.lang,
         CASE WHEN i.identifier LIKE '%@%' THEN regexp_extract(i.identifier, '[^@]*$') ELSE '' END AS org
  FROM nodes n CROSS JOIN langs l LEFT JOIN ident i ON i.doc_id = n.doc_id AND i.s = n.s)
SELECT per.org, per.lang, count(*) AS datasets,
       sum(CASE WHEN trim(coalesce(t.text, '')) <> '' THEN 1 ELSE 0 END) AS titled,
       sum(CASE WHEN trim(coalesce(d.text, '')) <> '' THEN 1 ELSE 0 END) AS described
FROM per
LEFT JOIN texts t ON t.doc_id = per.doc_id AND t.s = per.s AND t.lang = per.lang AND t.p = 'http://purl.org/dc/terms/title'
LEFT JOIN texts d ON d.doc_id = per.doc_id AND d.s = per.s AND d.lang = per.lang
  AND d.p = 'http://purl.org/dc/terms/description'
GROUP BY per.org, per.lang
"""


# Reference SQL for the ten keyword slugs used by most dataset nodes per language
# (ties: slug ascending).
TOP_KEYWORDS_BY_LANGUAGE_SQL = KEYWORD_ROWS_SQL + """
, counts AS (
  SELECT kw.lang, kw.slug, count(DISTINCT (kw.doc_id, kw.s)) AS datasets
  FROM kw JOIN ds ON kw.doc_id = ds.doc_id AND kw.s = ds.s
  GROUP BY kw.lang, kw.slug),
ranked AS (
  SELECT lang, slug, datasets, row_number() OVER (PARTITION BY lang ORDER BY datasets DESC, slug ASC) AS rank
  FROM counts)
SELECT lang, CAST(rank AS INTEGER) AS rank, slug, datasets FROM ranked WHERE rank <= 10
"""
