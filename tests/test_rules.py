"""Rule tables on rows the tests build: dates, rights, configs, instants, decoding, changes."""

from __future__ import annotations

import calendar
import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from catalogframes.functions.dates import with_date_bounds, with_instants_differ
from catalogframes.functions.text import slug
from catalogframes.namespaces import DCAT, DCT, RDF_TYPE, SCHEMA, XSD
from catalogframes.operators.export import schemaorg_coverage
from catalogframes.operators.harvest import detect_changes, reuse_resource_ids, source_configs
from catalogframes.operators.normalize import reconcile_rights_columns
from catalogframes.sources.ntriples import write_ntriples
from catalogframes.sources.rdf_text import parse_document, parse_ntriples

DAY_START, DAY_END = "T00:00:00", "T23:59:59.999999"


def read_date(datatype, text):
    """The earliest and latest instant of a typed date, or two times None, from the rule read word by word."""
    kind = (datatype or "").replace(XSD, "xsd:").replace(SCHEMA, "schema:")
    if kind in ("xsd:dateTime", "schema:DateTime"):
        found = re.fullmatch(r"(\d{4}-\d\d-\d\d)T(\d\d:\d\d)(:\d\d)?(?:\.(\d+))?(Z|[+-]\d\d:?\d\d)?", text)
        if not found or found[4] and not found[3]:
            return None, None
        day, minute, second, fraction, offset = found.groups("")
        try:
            moment = datetime.datetime.strptime(f"{day} {minute}{second or ':00'}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None, None
        if moment.second != int((second or ":0")[1:]):
            return None, None
        given = moment.isoformat() + (f".{fraction:0<6}" if fraction.strip("0") else "")
        given += "+00:00" if offset == "Z" else offset[:3] + ":" + offset[-2:] if offset else ""
        return given, given
    if kind == "xsd:date":
        text = text.split("T")[0]
        text = text + "-1" if re.fullmatch(r"\d{4}-\d\d", text) else text
    if kind in ("xsd:date", "schema:Date"):
        parts = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text)
    elif kind == "xsd:gYearMonth":
        parts = re.fullmatch(r"(\d{4})-(\d\d?)", text[:7])
    else:
        parts = re.fullmatch(r"(\d{4})", text[:4]) if kind == "xsd:gYear" else None
    try:
        year, month, day = (*map(int, parts.groups()), 1, 1)[:3]
        first = datetime.date(year, month, day)
    except (AttributeError, ValueError):
        return None, None
    last = {1: datetime.date(year, 12, 31), 2: datetime.date(year, month, calendar.monthrange(year, month)[1]), 3: first}[len(parts.groups())]
    return f"{first}{DAY_START}", f"{last}{DAY_END}"


def test_date_bounds(spark):
    rng = random.Random(12)

    def number(low, high, width):
        return str(rng.randint(low, high)).zfill(rng.choice([width, width, width, 1]))

    rows = []
    for i in range(6000):
        text = "-".join([number(1, 2999, 4), number(0, 13, 2), number(0, 32, 2)][:rng.choice([1, 2, 3, 3, 3])])
        if rng.random() < 0.5:
            text += rng.choice("TTTTT ") + ":".join([number(0, 24, 2), number(0, 60, 2), number(0, 61, 2)][:rng.choice([1, 2, 3, 3])])
            text += rng.choice(["", "", ".5", ".000", ".120340"]) + rng.choice(["", "", "Z", "+02:00", "-0330", "+1"])
        kind = rng.choice([XSD + "dateTime", SCHEMA + "DateTime", XSD + "date", SCHEMA + "Date", XSD + "gYearMonth", XSD + "gYear", XSD + "string", None])
        rows.append((i, kind, text))
    found = with_date_bounds(spark.createDataFrame(rows, "i int, datatype string, o string"), "o", "datatype", start="s", end="e").collect()
    wrong = [(rows[r.i], (r.s, r.e), read_date(*rows[r.i][1:])) for r in found if (r.s, r.e) != read_date(*rows[r.i][1:])]
    assert len(found) == len(rows) and not wrong, wrong[:5]
    assert sum(r.s is not None for r in found) > 1000


def test_coverage_of_a_single_bound_and_slugs(spark):
    periods = [[("2031-02-30T10:00", None)], [("", "2031")], [("unknown to us", "")], [("2031-02", "2032")], [("", None)], []]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(periods)], "i int, t array<struct<start_date:string,end_date:string>>")
    found = {r.i: r.c for r in table.select("i", schemaorg_coverage(F.col("t")).alias("c")).collect()}
    assert found == {0: "2031-02-30", 1: "2031", 2: "unknown to us", 3: "2031-02/2032", 4: None, 5: None}
    words = spark.createDataFrame([("  Việt  Nam m² ",), ("Ÿçéñ-Ǻ",)], "t string")
    assert [r[0] for r in words.select(slug(F.col("t"))).collect()] == ["viet-nam-m", "ycen-a"]


# Licence homepages as the licence vocabulary writes them; the Creative Commons ones contain 'cc'.
CC_BY = "http://www.opendefinition.org/licenses/cc-by/"
CC_ZERO = "http://www.opendefinition.org/licenses/cc-zero"
OPEN = "https://opendata.swiss/terms-of-use#terms_open"
BY = "https://opendata.swiss/terms-of-use#terms_by"

# (rights in, licence in, rights out, licence out)
RIGHTS_CASES = [
    (None, None, None, None),
    (None, CC_BY, CC_BY, CC_BY),
    (None, OPEN, OPEN, OPEN),
    (OPEN, None, OPEN, OPEN),
    (CC_BY, None, CC_BY, None),
    (OPEN, BY, OPEN, BY),
    (CC_BY, BY, CC_BY, BY),
    (OPEN, CC_BY, CC_BY, OPEN),
    (CC_BY, CC_ZERO, CC_BY, None),
]


def test_rights_and_licence(spark):
    df = spark.createDataFrame([(i, r, lic) for i, (r, lic, _, _) in enumerate(RIGHTS_CASES)],
                               "i int, r string, l string")
    rights, license_ = reconcile_rights_columns(F.col("r"), F.col("l"))
    got = {row["i"]: (row["ro"], row["lo"]) for row in df.select("i", rights.alias("ro"), license_.alias("lo")).collect()}
    assert got == {i: (ro, lo) for i, (_, _, ro, lo) in enumerate(RIGHTS_CASES)}


CONFIG_CASES = [
    (None, True, None, [], []),
    ("", True, None, [], []),
    ("{}", True, None, [], []),
    ('{"excluded_dataset_identifiers": ["a@x", " b"], "other": 1}', True, None, ["a@x", " b"], []),
    ('{"excluded_license": ["CC BY 4.0"]}', True, None, [], ["CC BY 4.0"]),
    ("{not json", False, "invalid json", [], []),
    ("[1, 2]", False, "invalid json", [], []),
    ('{"excluded_dataset_identifiers": "a"}', False, "excluded_dataset_identifiers must be a list of strings", [], []),
    ('{"excluded_dataset_identifiers": ["a", 2]}', False,
     "excluded_dataset_identifiers must be a list of strings", [], []),
    ('{"excluded_dataset_identifiers": 3, "excluded_license": 4}', False,
     "excluded_dataset_identifiers must be a list of strings", [], []),
    ('{"excluded_license": {"a": 1}}', False, "excluded_license must be a list of strings", [], []),
]


def test_source_configs(spark):
    rows = [(f"src-{i}", "http://h.example", "org", "dcat_rdf", cfg, True) for i, (cfg, *_rest) in enumerate(CONFIG_CASES)]
    df = spark.createDataFrame(rows, "source_id string, url string, owner_org string, source_type string, "
                                     "config string, active boolean")
    got = {r["source_id"]: (r["valid"], r["error"], list(r["excluded_dataset_identifiers"]), list(r["excluded_license"]))
           for r in source_configs(df).collect()}
    assert got == {f"src-{i}": tuple(rest) for i, (_cfg, *rest) in enumerate(CONFIG_CASES)}


# (old, new, differs)
INSTANT_CASES = [
    (None, None, False), ("", None, False), ("", "2020-01-01T00:00:00", True), ("2020-01-01T00:00:00", None, True),
    ("2020-01-01T00:00:00", "2020-01-01T00:00:00", False),
    ("2020-01-01T01:00:00", "2020-01-01T00:00:00+00:00", False),   # Zurich winter time is UTC+1
    ("2020-07-01T02:00:00", "2020-07-01T00:00:00Z", False),        # summer time is UTC+2
    ("2020-01-01T00:00:00+01:00", "2019-12-31T23:00:00Z", False),
    ("2020-01-01T00:00:00", "2020-01-01T00:00:01", True),
    ("01.02.2020", "2020-02-01T00:00:00", False),                  # not ISO text: treated as the same
    ("2020-01-01T00:00:00", "garbage", False),
]


def test_compare_instants(spark):
    df = spark.createDataFrame([(i, o, n) for i, (o, n, _) in enumerate(INSTANT_CASES)], "i int, old string, new string")
    got = {r["i"]: r["d"] for r in with_instants_differ(df, "old", "new", "d").collect()}
    assert got == {i: d for i, (_, _, d) in enumerate(INSTANT_CASES)}


RDF_XML = """<?xml version="1.0" encoding="utf-8"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:dct="http://purl.org/dc/terms/"
         xmlns:dcterms="http://purl.org/dc/terms/" xmlns:dcat="http://www.w3.org/ns/dcat#">
  <dcat:Catalog rdf:about="http://cat.example/">
    <dcat:dataset>
      <dcat:Dataset rdf:about="http://cat.example/ds/1">
        <dct:identifier>ds1@office</dct:identifier>
        <dcterms:title xml:lang="DE">Titel</dcterms:title>
        <dct:issued rdf:datatype="http://www.w3.org/2001/XMLSchema#date">2020-01-02</dct:issued>
        <dcat:distribution rdf:resource="http://cat.example/dist/1"/>
        <dcat:distribution><dcat:Distribution><dcat:accessURL rdf:resource="http://x.example/a"/></dcat:Distribution></dcat:distribution>
      </dcat:Dataset>
    </dcat:dataset>
  </dcat:Catalog>
</rdf:RDF>"""

TURTLE = """@prefix dct: <http://purl.org/dc/terms/> .
@prefix dcterms: <http://purl.org/dc/terms/> .
@prefix dcat: <http://www.w3.org/ns/dcat#> .
<http://cat.example/ds/1> a dcat:Dataset ;
    dct:identifier "ds1@office" ;
    dcterms:title "Titel"@DE, "Title"@en ;
    dcat:distribution [ dcat:accessURL <http://x.example/a> ] .
"""


def test_decode_rdfxml_and_turtle():
    xml, err = parse_document(RDF_XML, "application/rdf+xml")
    assert err is None
    preds = [(s, p, o) for s, p, o, *_ in xml]
    assert ("http://cat.example/ds/1", RDF_TYPE, DCAT + "Dataset") in preds
    assert ("http://cat.example/ds/1", DCT + "identifier", "ds1@office") in preds
    title = [st for st in xml if st[1] == DCT + "title"][0]
    assert title[2:] == ("Titel", "literal", "de", None)
    issued = [st for st in xml if st[1] == DCT + "issued"][0]
    assert issued[5] == XSD + "date"
    nested = [st for st in xml if st[1] == DCAT + "accessURL"][0]
    assert nested[0].startswith("_:") and nested[3] == "iri"

    ttl, err = parse_document(TURTLE, "text/turtle")
    assert err is None
    titles = sorted((st[2], st[4]) for st in ttl if st[1] == DCT + "title")
    assert titles == [("Titel", "de"), ("Title", "en")]
    dist = [st for st in ttl if st[1] == DCAT + "distribution"][0]
    assert dist[3] == "bnode" and any(st[0] == dist[2] and st[1] == DCAT + "accessURL" for st in ttl)


@pytest.mark.parametrize("content,ctype,reason", [
    (None, "text/turtle", "no content"), ("   \n", "application/rdf+xml", "no content"),
    ("<html><body>Error 500</body></html>", "text/html", "parse error"),
    ('<?xml version="1.0"?><!DOCTYPE rdf:RDF [<!ENTITY x "y">]><rdf:RDF '
     'xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#"/>', "application/rdf+xml", "parse error"),
    (RDF_XML[: len(RDF_XML) // 2], "application/rdf+xml", "parse error"),
    ("<http://a> <http://b> .", "text/turtle", "parse error"),
])
def test_decode_rejects(content, ctype, reason):
    statements, err = parse_document(content, ctype)
    assert statements == [] and err[0] == reason


def test_ntriples_round_trip(spark, tmp_path):
    rows = [
        ("http://s.example/1", DCT + "title", 'Quote " and \\ back\nslash\r', "literal", "de", None),
        ("http://s.example/1", DCT + "issued", "2020-01-01T00:00:00", "literal", None, XSD + "dateTime"),
        ("http://s.example/1", DCAT + "landingPage", "http://x.example/a b", "iri", None, None),
        ("_:b1", DCT + "title", "plain", "literal", None, None),
        ("http://s.example/1", DCT + "relation", "_:b1", "bnode", None, None),
        ("http://s.example/1", DCT + "title", "Ünïcödé", "literal", "fr", None),
    ]
    df = spark.createDataFrame(rows, "s string, p string, o string, o_kind string, lang string, datatype string")
    lines = [r["line"] for r in write_ntriples(df, str(tmp_path / "nt")).collect()]
    assert len(lines) == len(rows)
    back = set(parse_ntriples("\n".join(lines)))
    want = {(s, p, o.replace(" ", "%20") if k == "iri" else o, k, lang, dt) for s, p, o, k, lang, dt in rows}
    assert back == want


def _pairs(spark, url, modified, n_in):
    return spark.createDataFrame([("src", "g1", "pkg", "doc", "node", url, modified, n_in)],
                                 "source_id string, guid string, package_id string, doc_id string, node string, "
                                 "url string, modified string, n_in int")


def _in_res(spark, resources):
    return spark.createDataFrame([("doc", "node", i, f"t{i}", u, d, m) for i, (u, d, m) in enumerate(resources)],
                                 "doc_id string, node string, position int, target string, url string, "
                                 "download_url string, modified string")


def _stored(spark, url, modified, resources):
    res = [(f"r{i}", "pkg", u, d, m, None, None, None, None, None) for i, (u, d, m) in enumerate(resources)]
    return spark.createDataFrame([("pkg", url, modified, res)],
                                 "package_id string, url string, modified string, resources array<struct<id string, "
                                 "package_id string, url string, download_url string, modified string, format string, "
                                 "license string, rights string, media_type string, uri string>>")


M = "2020-01-01T00:00:00"
A = ("http://f.example/a", None, M)
B = ("http://f.example/b", "http://f.example/b.csv", M)

# (incoming url, modified, resources; stored url, modified, resources; reason, message)
CHANGE_CASES = [
    ("http://u", M, [A, B], "http://u", M, [A, B], None, None),
    ("", M, [A], "http://u", M, [A], 1, "dataset url value changed from 'http://u' to ''"),
    ("http://u", "2021-01-01T00:00:00", [A], "http://u", M, [A], 2, "dataset modified date changed: 2021-01-01T00:00:00"),
    ("http://u", M, [A], "http://u", M, [A, B], 3, "resource count changed: 1"),
    ("http://u", M, [("http://f.example/c", None, M), B], "http://u", M, [A, B], 4,
     "resource access url changed: http://f.example/c"),
    ("http://u", M, [(None, "http://f.example/new.csv", M)], "http://u", M, [(None, "http://f.example/old.csv", M)], 5,
     "resource download url changed: http://f.example/new.csv"),
    ("http://u", M, [(None, None, "2022-01-01T00:00:00")], "http://u", M, [(None, None, M)], 6,
     "resource modified date changed: 2022-01-01T00:00:00"),
    ("http://u", M, [A, ("http://f.example/b", None, None)], "http://u", M, [A, B], 5,
     "resource download url changed: None"),
]


@pytest.mark.parametrize("case", CHANGE_CASES, ids=[str(i) for i in range(len(CHANGE_CASES))])
def test_detect_changes(spark, case):
    url, mod, res, s_url, s_mod, s_res, reason, message = case
    out = detect_changes(_pairs(spark, url, mod, len(res)), _in_res(spark, res), _stored(spark, s_url, s_mod, s_res))
    row = out.collect()[0]
    assert (row["changed"], row["reason"], row["message"]) == (reason is not None, reason, message)


def test_reuse_resource_ids(spark):
    stored = _stored(spark, "http://u", M, [A, B, A, (None, None, None)])
    incoming = _in_res(spark, [B, A, A, A, (None, None, None), ("", None, None)])
    out = reuse_resource_ids(_pairs(spark, "http://u", M, 6), incoming, stored)
    got = {r["position"]: r["resource_id"] for r in out.collect()}
    assert got == {0: "r1", 1: "r0", 2: "r2", 3: None, 4: "r3", 5: None}
