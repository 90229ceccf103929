"""Jobs over the landed statement table (``triples``) and the vocabularies.

Each function takes a session and the folder holding the catalog tables and returns the
result DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogframes.namespaces import ORGANIZATION_BASE
from catalogframes.operators import graph, normalize
from catalogframes.operators.upgrade import upgrade_statements
from catalogframes.operators.vocab import build_crosswalks
from catalogframes.plans.inputs import crosswalks, table
from catalogframes.session import materialize


def _triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "triples")


def select_dataset_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.select_dataset_nodes(_triples(spark, base_dir))


def pivot_first_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.pivot_first_values(_triples(spark, base_dir))


def pivot_value_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.pivot_value_lists(_triples(spark, base_dir))


def pivot_multilingual_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.pivot_multilingual(_triples(spark, base_dir))


def group_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.group_keywords(_triples(spark, base_dir))


def collect_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.collect_tags(_triples(spark, base_dir))


def attach_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.attach_distributions(_triples(spark, base_dir))


def project_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.project_distributions(_triples(spark, base_dir))


def resolve_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.resolve_publishers(_triples(spark, base_dir), ORGANIZATION_BASE)


def resolve_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.resolve_relations(_triples(spark, base_dir))


def resolve_qualified_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.resolve_qualified_relations(_triples(spark, base_dir))


def resolve_contact_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.resolve_contact_points(_triples(spark, base_dir))


def resolve_temporal_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.resolve_temporal_coverage(_triples(spark, base_dir))


def dedupe_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.dedupe_statements(_triples(spark, base_dir))


def upgrade_landed_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed statements with the terms in force, written as a table."""
    return materialize(upgrade_statements(_triples(spark, base_dir), crosswalks(spark, base_dir)), "upgraded-statements")


def normalize_start_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.normalize_date_literals(_triples(spark, base_dir), end=False)


def normalize_end_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.normalize_date_literals(_triples(spark, base_dir), end=True)


def build_vocabulary_crosswalks(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_crosswalks(table(spark, base_dir, "vocab_docs"))


def normalize_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_frequencies(_triples(spark, base_dir), crosswalks(spark, base_dir))


def normalize_themes(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_themes(_triples(spark, base_dir), crosswalks(spark, base_dir))


def normalize_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_languages(_triples(spark, base_dir), crosswalks(spark, base_dir))


def normalize_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_licenses(_triples(spark, base_dir), crosswalks(spark, base_dir))


def reconcile_rights(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _triples(spark, base_dir)
    return normalize.reconcile_rights(normalize.normalize_licenses(t, crosswalks(spark, base_dir)))


def normalize_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.normalize_formats(_triples(spark, base_dir), crosswalks(spark, base_dir))


def localize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.localize_titles(_triples(spark, base_dir))


def clean_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.clean_urls(_triples(spark, base_dir))


def invalid_url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.invalid_url_report(_triples(spark, base_dir))


# Reference SQL for the dataset-node listing, over the ``triples`` table.
SELECT_DATASET_NODES_SQL = """
WITH nodes AS (
  SELECT DISTINCT doc_id, s FROM triples
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://www.w3.org/ns/dcat#Dataset'
),
firsts AS (
  SELECT doc_id, s, p, arg_min(o, ord) AS o FROM triples
  WHERE p IN ('http://purl.org/dc/terms/identifier', 'http://www.w3.org/ns/dcat#landingPage',
              'http://purl.org/dc/terms/spatial')
  GROUP BY doc_id, s, p
)
SELECT n.doc_id, n.s AS node,
       coalesce(max(CASE WHEN f.p = 'http://purl.org/dc/terms/identifier' THEN f.o END), '') AS identifier,
       coalesce(max(CASE WHEN f.p = 'http://www.w3.org/ns/dcat#landingPage' THEN f.o END), '') AS url,
       coalesce(max(CASE WHEN f.p = 'http://purl.org/dc/terms/spatial' THEN f.o END), '') AS spatial,
       coalesce(max(CASE WHEN f.p = 'http://purl.org/dc/terms/spatial' THEN f.o END), '') AS spatial_uri
FROM nodes n LEFT JOIN firsts f ON f.doc_id = n.doc_id AND f.s = n.s
GROUP BY n.doc_id, n.s
"""

# Reference SQL for the first value per subject and single-valued predicate.
PIVOT_FIRST_VALUES_SQL = """
SELECT doc_id, s, p, arg_min(o, ord) AS value, arg_min(datatype, ord) AS datatype
FROM triples
WHERE p IN ('http://purl.org/dc/terms/identifier', 'http://purl.org/dc/terms/issued',
            'http://purl.org/dc/terms/modified', 'http://www.w3.org/ns/dcat#landingPage',
            'http://purl.org/dc/terms/accrualPeriodicity', 'http://www.w3.org/ns/dcat#accessURL',
            'http://www.w3.org/ns/dcat#downloadURL', 'http://purl.org/dc/terms/format',
            'http://www.w3.org/ns/dcat#mediaType', 'http://www.w3.org/ns/dcat#byteSize',
            'http://www.w3.org/ns/dcat#temporalResolution')
GROUP BY doc_id, s, p
"""

# Reference SQL for collapsing repeated statements (tags compared lower-cased).
DEDUPE_STATEMENTS_SQL = """
SELECT doc_id, min(ord) AS ord, s, p, o, o_kind, lower(lang) AS lang, datatype
FROM triples
GROUP BY doc_id, s, p, o, o_kind, lower(lang), datatype
"""

# Reference SQL for the distribution list of each dataset node.
ATTACH_DISTRIBUTIONS_SQL = """
WITH nodes AS (
  SELECT DISTINCT doc_id, s FROM triples
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://www.w3.org/ns/dcat#Dataset'
)
SELECT n.doc_id, n.s AS node,
       coalesce(list(t.o ORDER BY t.ord) FILTER (WHERE t.o IS NOT NULL), []) AS distributions,
       CAST(count(t.o) AS INTEGER) AS n
FROM nodes n LEFT JOIN triples t
  ON t.doc_id = n.doc_id AND t.s = n.s AND t.p = 'http://www.w3.org/ns/dcat#distribution'
GROUP BY n.doc_id, n.s
"""

# Reference SQL for URL values that fail the URL check, counted per document and predicate.
INVALID_URL_REPORT_SQL = r"""
SELECT doc_id, p, o AS value, count(*) AS count
FROM triples
WHERE p IN ('http://www.w3.org/ns/dcat#landingPage', 'http://www.w3.org/ns/dcat#accessURL',
            'http://www.w3.org/ns/dcat#downloadURL', 'http://xmlns.com/foaf/0.1/page',
            'http://purl.org/dc/terms/relation')
  AND NOT (regexp_matches(o, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]')
           AND regexp_extract(o, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) <> '-')
GROUP BY doc_id, p, o
"""


def dataset_relation_components(spark: SparkSession, base_dir: str) -> DataFrame:
    from catalogframes.operators.families import relation_components

    return relation_components(_triples(spark, base_dir))


def near_duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    from catalogframes.operators.families import near_duplicate_titles as find

    return find(_triples(spark, base_dir))


def import_landed_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    from catalogframes.operators.importer import import_catalog

    return import_catalog(_triples(spark, base_dir), crosswalks(spark, base_dir), ORGANIZATION_BASE)


_T = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_DS = "http://www.w3.org/ns/dcat#Dataset"

# Reference SQL for all objects of the multi-valued link predicates, in document order.
PIVOT_VALUE_LISTS_SQL = """
SELECT doc_id, s, p, list(o ORDER BY ord) AS values
FROM triples
WHERE p IN ('http://www.w3.org/2000/01/rdf-schema#seeAlso', 'http://xmlns.com/foaf/0.1/page',
            'http://purl.org/dc/terms/conformsTo', 'http://www.w3.org/ns/dcat#accessService')
GROUP BY doc_id, s, p
"""

# Reference SQL for the scalar fields of every distribution node.
PROJECT_DISTRIBUTIONS_SQL = r"""
WITH nodes AS (SELECT DISTINCT doc_id, o AS node FROM triples WHERE p = 'http://www.w3.org/ns/dcat#distribution'),
f AS (
  SELECT doc_id, s,
    arg_min(o, ord) FILTER (WHERE p = 'http://purl.org/dc/terms/identifier') AS identifier,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/ns/dcat#accessURL') AS access_url,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/ns/dcat#downloadURL') AS download_url,
    arg_min(o, ord) FILTER (WHERE p = 'http://purl.org/dc/terms/coverage') AS coverage,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/ns/dcat#temporalResolution') AS temporal_resolution,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/ns/dcat#byteSize') AS byte_size_text
  FROM triples GROUP BY doc_id, s)
SELECT n.doc_id, n.node, f.identifier, coalesce(f.access_url, f.download_url, '') AS url, f.download_url,
       f.coverage, f.temporal_resolution,
       CASE WHEN regexp_full_match(f.byte_size_text, '[+-]?[0-9]+') THEN TRY_CAST(f.byte_size_text AS BIGINT) END
         AS byte_size
FROM nodes n LEFT JOIN f ON f.doc_id = n.doc_id AND f.s = n.node
"""

_EDGES = """
WITH nodes AS (SELECT DISTINCT doc_id, s FROM triples WHERE p = '{t}' AND o = '{ds}'),
e AS (
  SELECT t.doc_id, t.s AS node, t.o AS target,
         CAST(row_number() OVER (PARTITION BY t.doc_id, t.s ORDER BY t.ord) - 1 AS INTEGER) AS position
  FROM triples t JOIN nodes n ON n.doc_id = t.doc_id AND n.s = t.s
  WHERE t.p = '{edge}')
"""

# Reference SQL for the (relation, role) pairs of each dataset's qualified relations.
RESOLVE_QUALIFIED_RELATIONS_SQL = _EDGES.format(t=_T, ds=_DS, edge="http://www.w3.org/ns/dcat#qualifiedRelation") + """
, f AS (
  SELECT doc_id, s,
    arg_min(o, ord) FILTER (WHERE p = 'http://purl.org/dc/terms/relation') AS relation,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/ns/dcat#hadRole') AS had_role
  FROM triples GROUP BY doc_id, s)
SELECT e.doc_id, e.node, e.position, f.relation, f.had_role
FROM e LEFT JOIN f ON f.doc_id = e.doc_id AND f.s = e.target
"""

# Reference SQL for the contact points of each dataset.
RESOLVE_CONTACT_POINTS_SQL = _EDGES.format(t=_T, ds=_DS, edge="http://www.w3.org/ns/dcat#contactPoint") + """
, f AS (
  SELECT doc_id, s,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/2006/vcard/ns#fn') AS name,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/2006/vcard/ns#hasEmail') AS email
  FROM triples GROUP BY doc_id, s)
SELECT e.doc_id, e.node, e.position, f.name, coalesce(replace(f.email, 'mailto:', ''), '') AS email
FROM e LEFT JOIN f ON f.doc_id = e.doc_id AND f.s = e.target
"""

# Reference SQL for URL values kept as IRIs (forbidden characters percent-encoded) or nulled.
CLEAN_URLS_SQL = r"""
SELECT doc_id, ord,
  CASE WHEN regexp_matches(o, '^[A-Za-z][A-Za-z0-9+.\-]*://')
        AND regexp_extract(o, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) NOT IN ('', '-')
  THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
         o, ' ', '%20'), '<', '%3C'), '>', '%3E'), '"', '%22'), '{', '%7B'), '}', '%7D'), '|', '%7C'), '^', '%5E'),
         '`', '%60'), '\', '%5C'), chr(9), '%09'), chr(10), '%0A'), chr(13), '%0D')
  END AS url
FROM triples
WHERE p IN ('http://www.w3.org/ns/dcat#landingPage', 'http://www.w3.org/ns/dcat#accessURL',
            'http://www.w3.org/ns/dcat#downloadURL', 'http://xmlns.com/foaf/0.1/page',
            'http://purl.org/dc/terms/relation')
"""

# Reference SQL for a keyword slug: accents stripped, lower-cased, trimmed, white space runs
# to '-', characters outside [a-z0-9-] dropped, at most 100 characters.
KEYWORD_SLUG_SQL = r"""left(regexp_replace(regexp_replace(regexp_replace(lower(strip_accents(o)),
  '^\s+|\s+$', '', 'g'), '\s+', '-', 'g'), '[^a-z0-9-]', '', 'g'), 100)"""

# Reference SQL (common part): dataset nodes, and the keyword rows with language and slug.
KEYWORD_ROWS_SQL = f"""
WITH ds AS (
  SELECT DISTINCT doc_id, s FROM triples
  WHERE p = '{_T}' AND o = '{_DS}'),
kw AS (
  SELECT doc_id, s, ord, coalesce(lower(lang), 'und') AS lang, {KEYWORD_SLUG_SQL} AS slug
  FROM triples WHERE p = 'http://www.w3.org/ns/dcat#keyword' AND o_kind = 'literal')
"""

# Reference SQL for every keyword slug of each dataset node in document order, all languages.
COLLECT_TAGS_SQL = KEYWORD_ROWS_SQL + """
SELECT ds.doc_id, ds.s AS node,
  coalesce(list(kw.slug ORDER BY kw.ord) FILTER (WHERE kw.slug IS NOT NULL), []::VARCHAR[]) AS tags
FROM ds LEFT JOIN kw ON kw.doc_id = ds.doc_id AND kw.s = ds.s
GROUP BY ds.doc_id, ds.s
"""

# Reference SQL for the slugged keywords of each dataset node per language; en, de, fr and it
# are always present.
GROUP_KEYWORDS_SQL = KEYWORD_ROWS_SQL + """
, per_lang AS (
  SELECT kw.doc_id, kw.s, kw.lang, list(kw.slug ORDER BY kw.ord) AS slugs
  FROM kw JOIN ds ON kw.doc_id = ds.doc_id AND kw.s = ds.s
  GROUP BY kw.doc_id, kw.s, kw.lang),
core AS (
  SELECT ds.doc_id, ds.s, c.lang, []::VARCHAR[] AS slugs
  FROM ds CROSS JOIN (VALUES ('en'), ('de'), ('fr'), ('it')) AS c(lang)
  WHERE NOT EXISTS (SELECT 1 FROM per_lang q WHERE q.doc_id = ds.doc_id AND q.s = ds.s AND q.lang = c.lang)),
all_langs AS (SELECT * FROM per_lang UNION ALL SELECT * FROM core)
SELECT doc_id, s AS node, map_from_entries(list(struct_pack(k := lang, v := slugs))) AS keywords
FROM all_langs GROUP BY doc_id, s
"""

# Reference SQL for one display title per dataset node: the last title per language
# (untagged as de), then the first non-empty of de, fr, en, it, else ''.
LOCALIZE_TITLES_SQL = f"""
WITH ds AS (SELECT DISTINCT doc_id, s FROM triples WHERE p = '{_T}' AND o = '{_DS}'),
t AS (
  SELECT doc_id, s, coalesce(lower(lang), 'de') AS lang, arg_max(o, ord) AS text
  FROM triples WHERE p = 'http://purl.org/dc/terms/title' AND o_kind = 'literal'
  GROUP BY doc_id, s, coalesce(lower(lang), 'de')),
w AS (
  SELECT ds.doc_id, ds.s,
    max(t.text) FILTER (WHERE t.lang = 'de') AS de, max(t.text) FILTER (WHERE t.lang = 'fr') AS fr,
    max(t.text) FILTER (WHERE t.lang = 'en') AS en, max(t.text) FILTER (WHERE t.lang = 'it') AS it
  FROM ds LEFT JOIN t ON t.doc_id = ds.doc_id AND t.s = ds.s
  GROUP BY ds.doc_id, ds.s)
SELECT doc_id, s AS node, coalesce(nullif(de, ''), nullif(fr, ''), nullif(en, ''), nullif(it, ''), '') AS title
FROM w
"""

# Reference SQL for the related resources of each dataset with labels in en, de, fr and it:
# the target's last label per language, an empty one filled from the first non-empty of
# en, de, fr, it, else the URL.
RESOLVE_RELATIONS_SQL = _EDGES.format(t=_T, ds=_DS, edge="http://purl.org/dc/terms/relation") + """
, l AS (
  SELECT doc_id, s, coalesce(lower(lang), 'de') AS lang, arg_max(o, ord) AS text
  FROM triples WHERE p = 'http://www.w3.org/2000/01/rdf-schema#label' AND o_kind = 'literal'
  GROUP BY doc_id, s, coalesce(lower(lang), 'de')),
lw AS (
  SELECT doc_id, s,
    nullif(max(text) FILTER (WHERE lang = 'en'), '') AS en, nullif(max(text) FILTER (WHERE lang = 'de'), '') AS de,
    nullif(max(text) FILTER (WHERE lang = 'fr'), '') AS fr, nullif(max(text) FILTER (WHERE lang = 'it'), '') AS it
  FROM l GROUP BY doc_id, s),
j AS (
  SELECT e.doc_id, e.node, e.position, e.target AS url, lw.en, lw.de, lw.fr, lw.it,
         coalesce(lw.en, lw.de, lw.fr, lw.it, e.target) AS fill
  FROM e LEFT JOIN lw ON lw.doc_id = e.doc_id AND lw.s = e.target)
SELECT doc_id, node, position, url,
  MAP {'en': coalesce(en, fill), 'de': coalesce(de, fill), 'fr': coalesce(fr, fill), 'it': coalesce(it, fill)} AS label
FROM j
"""

# Reference SQL for one publisher per dataset node having dct:publisher (the last wins): URL
# from foaf:homepage, the node IRI or the organization suffix of the identifier; name by the
# publisher node's type.
RESOLVE_PUBLISHERS_SQL = f"""
WITH ds AS (SELECT DISTINCT doc_id, s FROM triples WHERE p = '{_T}' AND o = '{_DS}'),
pub AS (
  SELECT t.doc_id, t.s, arg_max(struct_pack(o := t.o, kind := t.o_kind), t.ord) AS publisher
  FROM triples t JOIN ds ON ds.doc_id = t.doc_id AND ds.s = t.s
  WHERE t.p = 'http://purl.org/dc/terms/publisher'
  GROUP BY t.doc_id, t.s),
ident AS (
  SELECT doc_id, s, arg_min(o, ord) AS identifier
  FROM triples WHERE p = 'http://purl.org/dc/terms/identifier' GROUP BY doc_id, s),
tgt AS (
  SELECT doc_id, s,
    arg_min(o, ord) FILTER (WHERE p = 'http://xmlns.com/foaf/0.1/homepage') AS homepage,
    bool_or(p = '{_T}' AND o = 'http://xmlns.com/foaf/0.1/Agent') AS is_agent,
    bool_or(p = '{_T}' AND o = 'http://xmlns.com/foaf/0.1/Organization') AS is_org,
    arg_min(o, ord) FILTER (WHERE p = 'http://xmlns.com/foaf/0.1/name') AS first_name,
    arg_min(o, ord) FILTER (WHERE p = 'http://www.w3.org/2000/01/rdf-schema#label') AS first_label
  FROM triples GROUP BY doc_id, s),
names AS (
  SELECT doc_id, s, coalesce(lower(lang), 'de') AS lang, arg_max(o, ord) AS text
  FROM triples WHERE p = 'http://xmlns.com/foaf/0.1/name' AND o_kind = 'literal'
  GROUP BY doc_id, s, coalesce(lower(lang), 'de')),
named AS (SELECT DISTINCT doc_id, s FROM names),
name_maps AS (
  SELECT doc_id, s, map_from_entries(list(struct_pack(k := lang, v := text))) AS m
  FROM (
    SELECT doc_id, s, lang, text FROM names
    UNION ALL
    SELECT n.doc_id, n.s, c.lang, '' FROM named n CROSS JOIN (VALUES ('en'), ('de'), ('fr'), ('it')) AS c(lang)
    WHERE NOT EXISTS (SELECT 1 FROM names x WHERE x.doc_id = n.doc_id AND x.s = n.s AND x.lang = c.lang))
  GROUP BY doc_id, s)
SELECT pub.doc_id, pub.s AS node,
  coalesce(tgt.homepage,
           CASE WHEN pub.publisher.kind = 'iri' THEN pub.publisher.o END,
           CASE WHEN len(string_split(ident.identifier, '@')) >= 2
                THEN 'https://opendata.swiss/organization/' || string_split(ident.identifier, '@')[2] END,
           '') AS url,
  CASE WHEN tgt.is_agent THEN coalesce(name_maps.m, MAP {{'en': '', 'de': '', 'fr': '', 'it': ''}})
       WHEN tgt.is_org THEN MAP {{'und': coalesce(tgt.first_name, '')}}
       ELSE MAP {{'und': coalesce(tgt.first_label, '')}} END AS name
FROM pub
LEFT JOIN ident ON ident.doc_id = pub.doc_id AND ident.s = pub.s
LEFT JOIN tgt ON tgt.doc_id = pub.doc_id AND tgt.s = pub.publisher.o
LEFT JOIN name_maps ON name_maps.doc_id = pub.doc_id AND name_maps.s = pub.publisher.o
"""

# Reference SQL for language-to-text maps of titles, descriptions, labels and names: literals
# only, untagged as de, the last per language winning, en, de, fr and it always present.
PIVOT_MULTILINGUAL_TEXT_SQL = """
WITH texts AS (
  SELECT doc_id, s, p, coalesce(lower(lang), 'de') AS lang, arg_max(o, ord) AS text
  FROM triples
  WHERE o_kind = 'literal' AND p IN ('http://purl.org/dc/terms/title', 'http://purl.org/dc/terms/description',
                                     'http://www.w3.org/2000/01/rdf-schema#label', 'http://xmlns.com/foaf/0.1/name')
  GROUP BY doc_id, s, p, coalesce(lower(lang), 'de')),
keys AS (SELECT DISTINCT doc_id, s, p FROM texts),
filled AS (
  SELECT doc_id, s, p, lang, text FROM texts
  UNION ALL
  SELECT k.doc_id, k.s, k.p, c.lang, '' FROM keys k CROSS JOIN (VALUES ('en'), ('de'), ('fr'), ('it')) AS c(lang)
  WHERE NOT EXISTS (SELECT 1 FROM texts x WHERE x.doc_id = k.doc_id AND x.s = k.s AND x.p = k.p AND x.lang = c.lang))
SELECT doc_id, s, p, map_from_entries(list(struct_pack(k := lang, v := text))) AS text
FROM filled GROUP BY doc_id, s, p
"""
