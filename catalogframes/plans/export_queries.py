"""Jobs that export the stored catalog (``package_dumps``) as DCAT-AP or schema.org statements.

Each takes a session and the folder holding the catalog tables.  The portal settings
(public site URL, test-environment URLs, catalog node) are module constants that a
deployment overrides by calling the operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.namespaces import DCAT, DCT, EU_THEME
from catalogframes.operators import export as X
from catalogframes.plans.inputs import crosswalks, table
from catalogframes.operators.graph_roundtrip import roundtrip_report
from catalogframes.session import materialize, new_scratch_path
from catalogframes.sources.ntriples import read_ntriples, write_ntriples
from catalogframes.sources.rdfxml import rdfxml_documents

# Portal settings: the public site, test environments whose URIs are replaced, the catalog node.
SITE_URL = "https://catalog.portal.example"
TEST_URLS = ("https://test.catalog.portal.example",)
CATALOG_URI = SITE_URL + "/catalog"


def _edited_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active packages that editors keep by hand in the portal."""
    edited = table(spark, base_dir, "edited_packages").withColumn("source_id", F.lit(None).cast("string"))
    return X.export_records(edited, SITE_URL, TEST_URLS)


def _records(spark: SparkSession, base_dir: str, active_only: bool = True) -> DataFrame:
    return X.export_records(table(spark, base_dir, "package_dumps"), SITE_URL, TEST_URLS, active_only)


def _spo(df: DataFrame) -> DataFrame:
    return df.select("s", "p", "o").distinct()


def canonicalize_dataset_uris(spark: SparkSession, base_dir: str) -> DataFrame:
    return _records(spark, base_dir, active_only=False).select("package_id", "uri")


def canonicalize_resource_uris(spark: SparkSession, base_dir: str) -> DataFrame:
    res = X.resource_rows(_records(spark, base_dir, active_only=False))
    return res.select("package_id", F.col("position").cast("int").alias("position"),
                      F.col("r.canonical_uri").alias("uri"))


def emit_dcat_themes(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    return (recs.select(F.col("uri").alias("s"), F.explode("groups").alias("g"))
            .where(F.col("g").isNotNull() & F.col("s").isNotNull())
            .select("s", F.lit(DCAT + "theme").alias("p"), F.concat(F.lit(EU_THEME), F.upper("g")).alias("o"))
            .distinct())


def emit_dcat_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    no_resources = recs.limit(0).select(F.col("uri").alias("dataset_uri"), F.lit(0).alias("position"),
                                        F.struct(F.lit(None).cast("string").alias("canonical_uri"),
                                                 F.lit(None).cast("array<string>").alias("language")).alias("r"))
    return _spo(X.language_statements(recs, no_resources, crosswalks(spark, base_dir))
                .where(F.col("s").isNotNull()))


def emit_dcat_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _spo(X.frequency_statements(_records(spark, base_dir), crosswalks(spark, base_dir))
                .where(F.col("s").isNotNull()))


def emit_dcat_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    res = X.resource_rows(_records(spark, base_dir))
    return _spo(X.license_statements(res, crosswalks(spark, base_dir)).where(F.col("s") != ""))


def emit_dcat_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    res = X.resource_rows(_records(spark, base_dir))
    return _spo(X.format_statements(res, crosswalks(spark, base_dir)).where(F.col("s") != ""))


def emit_distribution_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    res = X.resource_rows(_records(spark, base_dir))
    urls = X.statements(res, X.dcat_resource_arrays()).where(
        F.col("p").isin(DCAT + "accessURL", DCAT + "downloadURL") & (F.col("s") != ""))
    return _spo(urls)


def emit_dcat_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    c = recs.select("package_id", F.posexplode("contact_points").alias("position", "c"))
    ok = (F.coalesce(F.col("c.name"), F.lit("")) != "") & (F.coalesce(F.col("c.email"), F.lit("")) != "")
    return c.where(ok).select("package_id", F.col("position").cast("int").alias("position"),
                              F.col("c.name").alias("name"),
                              F.concat(F.lit("mailto:"), F.col("c.email")).alias("email_iri"))


def emit_schemaorg_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _records(spark, base_dir)
    return (recs.where(F.size(F.coalesce("temporals", F.array())) > 0)
            .select("package_id", X.schemaorg_coverage(F.col("temporals")).alias("coverage"))
            .where(F.col("coverage").isNotNull()))


def emit_dcat_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Themes, versions, sources, samples, other identifiers, references, pages and standards of edited packages."""
    return X.statements(_edited_records(spark, base_dir), X.dcat_list_arrays()).select("s", "p", "o", "o_kind").distinct()


def emit_dcat_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relations of edited packages with their labels, and qualified relations with their roles."""
    return _edited_records(spark, base_dir).select("package_id", F.inline(X.relation_entries()))


# What the distribution reports leave to the reports on dates, URLs, formats and licences.
_DATES = [DCT + "issued", DCT + "modified"]


def emit_dcat_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution nodes of edited packages with texts, coverage, status, pages, services, resolution and size."""
    found = X.statements(X.resource_rows(_edited_records(spark, base_dir)), X.dcat_resource_arrays())
    return X.graph(found.where(~F.col("p").isin(*_DATES, DCAT + "accessURL", DCAT + "downloadURL") & (F.col("s") != "")))


def emit_schemaorg_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema.org description of edited packages."""
    found = X.statements(_edited_records(spark, base_dir), X.schemaorg_field_arrays())
    return found.select("s", "p", "o", "o_kind", "lang").distinct()


def emit_schemaorg_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema.org publisher of edited packages with its names and customer-service contact."""
    found = _edited_records(spark, base_dir).select("package_id", X.schemaorg_publisher(SITE_URL).alias("p"))
    return found.where(F.col("p").isNotNull()).select("package_id", "p.*")


def emit_schemaorg_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema.org distributions of edited packages."""
    res = X.resource_rows(_edited_records(spark, base_dir))
    found = (X.statements(res, X.schemaorg_resource_arrays()).where(~F.col("p").isin(_DATES))
             .unionByName(X.schemaorg_language_statements(res, crosswalks(spark, base_dir))))
    return found.where(F.col("s") != "").select("s", "p", "o", "o_kind", "lang").distinct()


def export_dcat_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    records = materialize(_records(spark, base_dir, active_only=False), "export-records")
    return X.export_dcat(records, crosswalks(spark, base_dir), CATALOG_URI)


def export_schemaorg_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    records = materialize(_records(spark, base_dir, active_only=False), "export-records")
    return X.export_schemaorg(records, table(spark, base_dir, "organizations"), crosswalks(spark, base_dir), SITE_URL)


def publish_rdf_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the DCAT export as N-Triples shards under the scratch folder; the lines read back."""
    return write_ntriples(export_dcat_graph(spark, base_dir), new_scratch_path(spark, "published-ntriples"))


def publish_rdfxml_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One RDF/XML document per active stored package, written as a table and read back."""
    records = materialize(_records(spark, base_dir), "export-records")
    by_package = X.export_dcat_by_package(records, crosswalks(spark, base_dir))
    path = new_scratch_path(spark, "published-rdfxml")
    rdfxml_documents(by_package, "package_id").write.parquet(path)
    return spark.read.parquet(path)


def export_graph_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the DCAT export as N-Triples, decode the files again and compare statement by statement.

    The export is landed once so that publishing and comparing read the same statements.
    """
    graph = materialize(export_dcat_graph(spark, base_dir), "exported-graph")
    path = new_scratch_path(spark, "roundtrip-ntriples")
    write_ntriples(graph, path)
    return roundtrip_report(graph, *read_ntriples(spark, path))



_LATEST = """
WITH ranked AS (
  SELECT package_id, body, row_number() OVER (PARTITION BY package_id
                                              ORDER BY revision_at DESC, length(body) DESC, body DESC) AS k
  FROM package_dumps),
latest AS (SELECT package_id, body FROM ranked WHERE k = 1 AND json_valid(body) AND json_type(body) = 'OBJECT'),
uris AS (
  SELECT package_id, body, json_extract_string(body, '$.state') AS state,
    coalesce(nullif(json_extract_string(body, '$.uri'), ''),
             list_filter(TRY_CAST(json_extract(body, '$.extras') AS STRUCT("key" VARCHAR, "value" VARCHAR)[]),
                         lambda x: x."key" = 'uri' AND x."value" <> 'None')[1]."value", '') AS uri0,
    coalesce(nullif(json_extract_string(body, '$.identifier'), ''), nullif(json_extract_string(body, '$.id'), ''))
      AS perma_key
  FROM latest),
canonical AS (
  SELECT package_id, body, state,
    CASE WHEN uri0 <> '' AND NOT contains(uri0, 'https://test.catalog.portal.example') THEN uri0
         WHEN perma_key IS NOT NULL THEN 'https://catalog.portal.example/perma/' || perma_key END AS uri
  FROM uris)
"""

# Reference SQL for the public URI of every stored package (latest revision).
CANONICALIZE_DATASET_URIS_SQL = _LATEST + "SELECT package_id, uri FROM canonical"

# Reference SQL for the public URI of every stored resource: its 'uri' unless test-only,
# else minted from the resource's package id and id, else ''.
CANONICALIZE_RESOURCE_URIS_SQL = _LATEST + """
, lists AS (
  SELECT package_id,
    TRY_CAST(json_extract(body, '$.resources') AS STRUCT(id VARCHAR, package_id VARCHAR, uri VARCHAR)[]) AS rs
  FROM canonical),
res AS (
  SELECT package_id, unnest(rs) AS r, CAST(generate_subscripts(rs, 1) - 1 AS INTEGER) AS position
  FROM lists),
u AS (
  SELECT package_id, position, r,
    CASE WHEN contains(coalesce(r.uri, ''), 'https://test.catalog.portal.example') THEN ''
         ELSE coalesce(r.uri, '') END AS u
  FROM res)
SELECT package_id, position,
  CASE WHEN u NOT IN ('', 'None') THEN u
       WHEN coalesce(r.package_id, '') <> '' AND coalesce(r.id, '') <> ''
         THEN 'https://catalog.portal.example/dataset/' || r.package_id || '/resource/' || r.id
       ELSE '' END AS uri
FROM u
"""



def _clean_url_sql(value: str) -> str:
    """SQL for a value kept as an IRI (scheme, '://', authority other than '' or '-'), else NULL."""
    forbidden = [(" ", "%20"), ("<", "%3C"), (">", "%3E"), ('"', "%22"), ("{", "%7B"), ("}", "%7D"),
                 ("|", "%7C"), ("^", "%5E"), ("`", "%60"), ("\\", "%5C"), ("' || chr(9) || '", "%09"),
                 ("' || chr(10) || '", "%0A"), ("' || chr(13) || '", "%0D")]
    escaped = value
    for ch, enc in forbidden:
        escaped = f"replace({escaped}, '{ch}', '{enc}')"
    return (f"CASE WHEN regexp_matches({value}, '^[A-Za-z][A-Za-z0-9+.\\-]*://') "
            f"AND regexp_extract({value}, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1) NOT IN ('', '-') "
            f"THEN {escaped} END")


# Reference SQL for the access and download URLs of the resources of active stored packages:
# downloadURL when valid; accessURL the URL when valid, else the download URL when the URL is empty.
EMIT_DISTRIBUTION_URLS_SQL = _LATEST + f"""
, lists AS (
  SELECT TRY_CAST(json_extract(body, '$.resources')
                  AS STRUCT(id VARCHAR, package_id VARCHAR, uri VARCHAR, url VARCHAR, download_url VARCHAR)[]) AS rs
  FROM canonical WHERE state = 'active'),
res AS (SELECT unnest(rs) AS r FROM lists),
u AS (
  SELECT r, CASE WHEN contains(coalesce(r.uri, ''), 'https://test.catalog.portal.example') THEN ''
                 ELSE coalesce(r.uri, '') END AS u
  FROM res),
c AS (
  SELECT CASE WHEN u NOT IN ('', 'None') THEN u
              WHEN coalesce(r.package_id, '') <> '' AND coalesce(r.id, '') <> ''
                THEN 'https://catalog.portal.example/dataset/' || r.package_id || '/resource/' || r.id
              ELSE '' END AS s,
         r.url AS url, {_clean_url_sql("r.url")} AS clean_access, {_clean_url_sql("r.download_url")} AS clean_download
  FROM u)
SELECT DISTINCT s, p, o FROM (
  SELECT s, 'http://www.w3.org/ns/dcat#downloadURL' AS p, clean_download AS o FROM c
  UNION ALL
  SELECT s, 'http://www.w3.org/ns/dcat#accessURL' AS p,
         CASE WHEN clean_access IS NOT NULL THEN clean_access WHEN coalesce(url, '') = '' THEN clean_download END AS o
  FROM c)
WHERE o IS NOT NULL AND s <> ''
"""

# Reference SQL for schema.org temporalCoverage of active stored packages: their first period
# as 'start/end', or the single non-empty bound's first ten characters.
EMIT_SCHEMAORG_COVERAGE_SQL = _LATEST + """
, periods AS (
  SELECT package_id,
    TRY_CAST(json_extract(body, '$.temporals') AS STRUCT(start_date VARCHAR, end_date VARCHAR)[]) AS ts
  FROM canonical WHERE state = 'active'),
first_period AS (
  SELECT package_id, coalesce(ts[1].start_date, '') AS start_date, coalesce(ts[1].end_date, '') AS end_date
  FROM periods WHERE len(ts) > 0)
SELECT package_id,
  CASE WHEN start_date <> '' AND end_date <> '' THEN start_date || '/' || end_date
       ELSE regexp_replace(start_date || end_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2}).*$', '\\1', 's') END AS coverage
FROM first_period WHERE start_date <> '' OR end_date <> ''
"""

# Reference SQL for the dcat:theme statements of active stored packages.
EMIT_DCAT_THEMES_SQL = _LATEST + """
, groups AS (
  SELECT uri, unnest(TRY_CAST(json_extract(body, '$.groups') AS STRUCT(name VARCHAR)[])) AS g
  FROM canonical WHERE state = 'active')
SELECT DISTINCT uri AS s, 'http://www.w3.org/ns/dcat#theme' AS p,
       'http://publications.europa.eu/resource/authority/data-theme/' || upper(g.name) AS o
FROM groups WHERE g.name IS NOT NULL AND uri IS NOT NULL
"""

# Reference SQL for the contact points exported with both name and email.
EMIT_DCAT_CONTACTS_SQL = _LATEST + """
, contacts AS (
  SELECT package_id,
    unnest(TRY_CAST(json_extract(body, '$.contact_points') AS STRUCT(name VARCHAR, email VARCHAR)[])) AS c,
    CAST(generate_subscripts(TRY_CAST(json_extract(body, '$.contact_points')
                                      AS STRUCT(name VARCHAR, email VARCHAR)[]), 1) - 1 AS INTEGER) AS position
  FROM canonical WHERE state = 'active')
SELECT package_id, position, c.name AS name, 'mailto:' || c.email AS email_iri
FROM contacts WHERE coalesce(c.name, '') <> '' AND coalesce(c.email, '') <> ''
"""
