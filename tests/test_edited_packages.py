"""Exports of packages edited by hand, compared with a plain-Python reading of the same JSON."""

import json
import re

import pyarrow.parquet as pq
import pytest

from catalogframes.plans import export_queries as X
from helpers import norm

SITE = "https://catalog.portal.example"
TEST_SITE = "https://test.catalog.portal.example"
DCAT, DCT, SCHEMA = "http://www.w3.org/ns/dcat#", "http://purl.org/dc/terms/", "http://schema.org/"
ADMS, FOAF = "http://www.w3.org/ns/adms#", "http://xmlns.com/foaf/0.1/"
XSD, TYPE = "http://www.w3.org/2001/XMLSchema#", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def extra(body, key):
    return next((e["value"] for e in body.get("extras") or [] if e["key"] == key), None)


def value(body, *keys):
    """The first field that is filled at the top level or in the extras."""
    return next((v for k in keys for v in (body.get(k), extra(body, k)) if v), None)


def items(body, key):
    found = value(body, key) or []
    return [x for x in (json.loads(found) if isinstance(found, str) else found) if x]


def texts(found):
    if isinstance(found, str) and found.startswith("{"):
        found = json.loads(found)
    found = {None: found} if isinstance(found, str) else found or {}
    return [(lang, text) for lang, text in found.items() if text]


def valid_url(text):
    found = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", text or "")
    return text.replace(" ", "%20") if found and found[1] not in ("", "-") else None


def uri_of(body):
    uri = body.get("uri") or extra(body, "uri") or ""
    if not uri or uri == "None" or TEST_SITE in uri:
        uri = f"{SITE}/perma/{body.get('identifier') or body['id']}"
    return uri


def resources(body):
    for r in body.get("resources") or []:
        uri = r.get("uri") or ""
        yield r, uri if uri and TEST_SITE not in uri else f"{SITE}/dataset/{r['package_id']}/resource/{r['id']}"


def lists(body):
    s = uri_of(body)
    yield from ((s, DCAT + "theme", v, "iri") for v in items(body, "theme"))
    for key, p in {"alternate_identifier": ADMS + "identifier", "has_version": DCT + "hasVersion", "source": DCT + "source",
                   "is_version_of": DCT + "isVersionOf", "sample": ADMS + "sample"}.items():
        yield from ((s, p, v, "literal") for v in items(body, key))
    for page in filter(None, body.get("documentation") or []):
        yield from ((s, FOAF + "page", page, "iri"), (page, TYPE, FOAF + "Document", "iri"))
    yield from ((s, DCT + "conformsTo", v, "iri") for v in body.get("conforms_to") or [] if v)
    yield from ((s, "http://www.w3.org/2000/01/rdf-schema#seeAlso", e["dataset_identifier"], "literal")
                for e in body.get("see_alsos") or [] if isinstance(e, dict) and e.get("dataset_identifier"))


def relations(body):
    for i, r in enumerate(body.get("relations") or []):
        if valid_url(r.get("url")):
            label = {lang or "und": text for lang, text in texts(r.get("label"))}
            yield body["id"], "relation", i, valid_url(r["url"]), None, label
    for i, r in enumerate(body.get("qualified_relations") or []):
        if r.get("relation"):
            yield body["id"], "qualified", i, r["relation"], r.get("had_role") or None, None


def resource_texts(r, s):
    yield from ((s, p, r[k], "literal", None) for k, p in {
        "status": ADMS + "status", "coverage": DCT + "coverage", "identifier": DCT + "identifier",
        "spatial": DCT + "spatial"}.items() if r.get(k))
    for p, found in ((DCT + "title", texts(r.get("display_name")) or texts(r.get("title"))),
                     (DCT + "description", texts(r.get("description")))):
        yield from ((s, p, text, "literal", lang) for lang, text in found)


def distributions(body):
    for r, s in resources(body):
        yield uri_of(body), DCAT + "distribution", s, "iri", None, None
        yield s, TYPE, DCAT + "Distribution", "iri", None, None
        yield from ((*row, None) for row in resource_texts(r, s))
        if r.get("temporal_resolution"):
            yield s, DCAT + "temporalResolution", r["temporal_resolution"], "literal", None, XSD + "duration"
        if r.get("byte_size"):
            yield s, DCAT + "byteSize", str(r["byte_size"]), "literal", None, XSD + "integer"
        for page in filter(None, r.get("documentation") or []):
            yield from ((s, FOAF + "page", page, "iri", None, None), (page, TYPE, FOAF + "Document", "iri", None, None))
        yield from ((s, DCAT + "accessService", v, "iri", None, None) for v in r.get("access_services") or [] if v)


def schema_fields(body):
    s = uri_of(body)
    yield s, TYPE, SCHEMA + "Dataset", "iri", None
    for name, keys in {"identifier": ["identifier"], "version": ["version", "dcat_version"], "datePublished": ["issued"],
                       "dateModified": ["modified"], "author": ["author", "contact_name", "maintainer"],
                       "sameAs": ["url"]}.items():
        if value(body, *keys):
            yield s, SCHEMA + name, value(body, *keys), "literal", None
    yield from ((s, SCHEMA + "inLanguage", v, "literal", None) for v in items(body, "language"))
    yield from ((s, SCHEMA + "name", text, "literal", lang) for lang, text in texts(value(body, "title")))
    yield from ((s, SCHEMA + "description", text, "literal", lang) for lang, text in texts(value(body, "description")))
    yield from ((s, SCHEMA + "keywords", word, "literal", lang)
                for lang, words in (value(body, "keywords") or {}).items() for word in words if word)


def publishers(body):
    organization = body.get("organization")
    if value(body, "publisher_uri") or value(body, "publisher_name") or organization:
        publisher = body.get("publisher") or {}
        publisher = json.loads(publisher) if isinstance(publisher, str) else publisher
        name = publisher.get("name") or (organization or {}).get("title")
        page = value(body, "publisher_url") or (organization and (organization.get("url") or SITE)) or None
        yield (body["id"], publisher.get("url") or None, {lang or "und": text for lang, text in texts(name)}, page,
               value(body, "publisher_email", "contact_email", "maintainer_email", "author_email"),
               value(body, "publisher_name", "contact_name", "maintainer", "author"))


def schema_distributions(body):
    """All but languages given as codes, which need the vocabulary."""
    for r, s in resources(body):
        yield uri_of(body), SCHEMA + "distribution", s, "iri", None
        yield s, TYPE, SCHEMA + "Distribution", "iri", None
        yield from resource_texts(r, s)
        download = valid_url(r.get("download_url"))
        access = valid_url(r["url"]) if r.get("url") else download
        yield from ((s, SCHEMA + p, v, "iri", None) for p, v in (("downloadURL", download), ("accessURL", access)) if v)
        yield from ((s, SCHEMA + p, str(r[k]), "literal", None) for k, p in {
            "byte_size": "byteSize", "issued": "datePublished", "modified": "dateModified"}.items() if r.get(k))
        for p in ("title", "description"):
            yield from ((s, SCHEMA + {"title": "name"}.get(p, p), text, "literal", lang) for lang, text in texts(r.get(p)))
        yield from ((s, DCT + "language", v, "iri", None) for v in r.get("language") or [] if "/authority/" in v)


@pytest.mark.parametrize("query, expected", [
    (X.emit_dcat_lists, lists), (X.emit_dcat_relations, relations), (X.emit_dcat_distributions, distributions),
    (X.emit_schemaorg_fields, schema_fields), (X.emit_schemaorg_publishers, publishers),
    (X.emit_schemaorg_distributions, schema_distributions)], ids=lambda f: f.__name__)
def test_same_as_reading_the_json(spark, sf_mid, query, expected):
    bodies = []
    for text in pq.read_table(f"{sf_mid}/edited_packages.parquet")["body"].to_pylist():
        try:
            bodies.append(json.loads(text))
        except ValueError:
            pass
    want = {norm(row) for body in bodies if body.get("state") == "active" for row in expected(body)}
    rows = [norm(tuple(row)) for row in query(spark, sf_mid).collect()]
    assert len(rows) == len(set(rows))
    got = set(rows)
    if expected is schema_distributions:
        coded = {row for row in got - want if row[1] == DCT + "language"}
        assert coded and all("/authority/language/" in row[2] for row in coded)
        got -= coded
    assert want and got == want, (sorted(got - want, key=repr)[:3], sorted(want - got, key=repr)[:3])
