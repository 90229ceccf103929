"""Identity, ownership, exclusions, paging, periods, formats and exported codes on made-up rows.

What is expected is worked out by plain Python that reads each rule row by row.
"""

import random

import pytest
from pyspark.sql import functions as F

from catalogframes.namespaces import DCAT, DCT, HYDRA, RDF_TYPE, SCHEMA, XSD
from catalogframes.operators import export as X
from catalogframes.operators import graph as G
from catalogframes.operators import harvest as H
from catalogframes.operators.normalize import normalize_formats
from catalogframes.operators.vocab import Crosswalks
from catalogframes.plans.harvest_queries import summarize_pagination_of

TRIPLES = "doc_id string, s string, p string, o string, o_kind string, lang string, datatype string, ord long"
CODES = [
    ("license", "http://l.example/by", "concept", "http://home.example/by"), ("license", "By", "name", "http://home.example/by"),
    ("license", "http://home.example/by", "homepage", "http://home.example/by"),
    ("license", "http://l.example/ask", "concept", "http://home.example/ask"),
    ("file_type", "csv", "code", "http://ft.example/CSV"), ("file_type", "geo_json", "alias", "http://ft.example/GEOJSON"),
    ("media_type", "text/csv", "code", "http://iana.example/text/csv"), ("media_type", "image/png", "code", "http://iana.example/image/png"),
    ("language", "http://lang.example/DEU", "concept", "de"), ("language", "de", "code", "de"),
]


@pytest.fixture(scope="module")
def codes(spark):
    return Crosswalks.from_table(spark.createDataFrame(CODES, "vocabulary string, key string, key_kind string, canonical string"))


def triples(spark, rows):
    """Statements (doc, subject, predicate, object[, datatype]) in the order given."""
    return spark.createDataFrame([(d, s, p, o, "bnode" if o.startswith("_:") else "iri" if o.startswith("http") else "literal",
                                   None, dt[0] if dt else None, i) for i, (d, s, p, o, *dt) in enumerate(rows)], TRIPLES)


SOURCES = {"plain": ("dcat_rdf", "o1"), "qualified": ("dcat_rdf_qualified", "o1"), "orphan": ("dcat_rdf_qualified", "gone")}
ORGANIZATIONS = [("o1", "office"), ("o2", "bureau"), ("o3", "twin"), ("o1b", "twin")]


def test_owners_identifiers_and_guids(spark):
    identifiers = [None, "", "7", " 7", "7@office", "7@Office", "7@office ", "a@bureau@office", "7@bureau", "7@nobody", "7@", "7@twin"]
    rows = [(s, f"d{i}", node, x, {"de": "Ein Titel"}) for s in SOURCES for i, x in enumerate(identifiers)
            for node in (f"http://n.example/{i}", f"_:b{i}")]
    datasets = spark.createDataFrame(rows, "source_id string, doc_id string, node string, identifier string, title map<string,string>")
    configs = spark.createDataFrame([(s, o, t, f"http://{s}.example") for s, (t, o) in SOURCES.items()],
                                    "source_id string, owner_org string, source_type string, url string")
    organizations = spark.createDataFrame(ORGANIZATIONS, "id string, name string")
    found = {(r.source_id, r.node): r for r in H.assign_guids(H.check_owners(datasets, configs, organizations)).collect()}
    assert len(found) == len(rows)
    for source, _, node, identifier, _ in rows:
        kind, owner = SOURCES[source]
        status = out = original = error = None
        if "@" in (identifier or ""):
            owners = [i for i, name in ORGANIZATIONS if name == identifier.split("@")[-1]]
            status = "ok" if owner in owners else "wrong owner" if owners else "unknown organization"
            error = None if status == "ok" else status
            out = None if error else identifier
        elif kind == "dcat_rdf_qualified" and identifier is not None:
            name = dict(ORGANIZATIONS).get(owner)
            original, error, out = identifier, None if name else "unknown owner", name and f"{identifier}@{name}"
        row = found[source, node]
        assert row.owner_status == status, (source, identifier)
        if kind == "dcat_rdf_qualified" and identifier is not None:
            assert (row.identifier_out, row.identifier_original, row.owner_error) == (out, original, error), (source, identifier)
        if status in (None, "ok") and error is None:
            guid = identifier or (node if node[0] != "_" else f"http://{source}.example/ein-titel")
            assert (row.guid, row.rejected) == (guid, False), (source, identifier)
        elif status is not None:
            assert (row.guid, row.rejected) == (None, True), (source, identifier)


def test_stored_matches(spark):
    rng = random.Random(5)
    stored = [(f"p{i:03}", rng.choice([None, *"abcdefgh"]), rng.choice([None, *"efghijkl"]), f"2031-01-{rng.randint(1, 4):02} 00:00:00")
              for i in range(40)]
    table = spark.createDataFrame(stored, "package_id string, identifier string, guid string, t string").withColumn(
        "revision_at", F.col("t").cast("timestamp_ntz"))
    keys = [(s, k) for s in ("s1", "s2") for k in "abcdefghijklmnA"]
    found = {(r.source_id, r.guid): (r.package_id, r.is_update) for r in
             H.match_stored(spark.createDataFrame(keys, "source_id string, guid string"), table).collect()}
    for source, key in keys:
        same = [p for p in stored if p[1] == key] or [p for p in stored if p[2] == key]
        newest = max((p[3] for p in same), default=None)
        package = min((p[0] for p in same if p[3] == newest), default=None)
        assert found.pop((source, key)) == (package, package is not None)
    assert not found


def test_exclusions(spark, codes):
    lists = [("s1", ["7", "8 "], ["By", "unheard of"]), ("s2", [], ["http://l.example/ask"]), ("s3", ["7"], [])]
    configs = spark.createDataFrame(lists, "source_id string, excluded_dataset_identifiers array<string>, excluded_license array<string>")
    targets = {"by": "http://l.example/by", "name": "By", "ask": "http://home.example/ask", "other": "http://l.example/other", "none": None}
    pages = [("d", t, DCT + "license", v) for t, v in targets.items() if v]
    pages += [("d", "node", DCAT + "distribution", t) for t in targets]
    rows = [(s, "d", f"{s}-{i}", i, t) for s, *_ in lists for i, t in
            [("7", ["by", "none"]), ("8", ["name"]), ("8 ", []), ("9", ["other", "ask"]), (None, ["none"])]]
    datasets = spark.createDataFrame(rows, "source_id string, doc_id string, node string, identifier string, distributions array<string>")
    assert {r.node for r in H.identifier_exclusions(datasets, configs).collect()} == {"s1-7", "s1-8 ", "s3-7"}
    found = {r.node: r.license for r in H.license_exclusions(datasets, triples(spark, pages), configs, codes).collect()}
    # "ask" is not in the list by that spelling, so its homepage is not known as a licence of a distribution.
    assert found == {"s1-7": "http://home.example/by", "s1-8": "http://home.example/by"}


def test_paging_data(spark):
    rows = [("a", "_:p", RDF_TYPE, HYDRA + "PagedCollection"), ("a", "_:p", HYDRA + "nextPage", "http://n.example/2"),
            ("a", "_:p", HYDRA + "totalItems", "007"), ("a", "_:q", HYDRA + "totalItems", "9"),
            ("a", "_:p", HYDRA + "nextPage", "http://n.example/3"), ("b", "_:p", RDF_TYPE, HYDRA + "PagedCollection"),
            ("c", "_:p", HYDRA + "nextPage", "http://n.example/2")]
    found = {tuple(r) for r in summarize_pagination_of(triples(spark, rows)).select(
        "doc_id", "next", "first", "last", "count", "items_per_page").collect()}
    assert found == {("a", "http://n.example/3", None, None, "007", None), ("b", None, None, None, None, None)}


def test_periods(spark):
    date, year = XSD + "date", XSD + "gYear"
    periods = [  # (statements of the period, start and end or None)
        ([(DCAT + "startDate", "2031-02-03", date), (DCAT + "endDate", "2032", year)], ("2031-02-03T00:00:00", "2032-12-31T23:59:59.999999")),
        ([(DCAT + "startDate", "2031", year), (SCHEMA + "startDate", "2029", year), (SCHEMA + "endDate", "2028", year)],
         ("2029-01-01T00:00:00", "2028-12-31T23:59:59.999999")),
        ([(DCAT + "startDate", "soon", date), (DCAT + "endDate", "2032", year), (SCHEMA + "startDate", "2029", year),
          (SCHEMA + "endDate", "2030", year)], None),
        ([(DCAT + "startDate", "2031", year)], None), ([], None),
        ([(SCHEMA + "startDate", "2031", year), (SCHEMA + "endDate", "2031", year)], ("2031-01-01T00:00:00", "2031-12-31T23:59:59.999999"))]
    rows = [("d", "http://n.example/1", RDF_TYPE, DCAT + "Dataset")]
    rows += [("d", "http://n.example/1", DCT + "temporal", f"_:t{i}") for i in range(len(periods))]
    rows += [("d", f"_:t{i}", *statement) for i, (period, _) in enumerate(periods) for statement in period]
    found = {r.position: (r.start_date, r.end_date) for r in G.resolve_temporal_coverage(triples(spark, rows)).collect()}
    assert found == {i: bounds for i, (_, bounds) in enumerate(periods) if bounds}


def test_formats(spark, codes):
    cases = [("http://x.example/CSV", None, "csv", "csv"), ("Geo-JSON", "text/csv", "geo_json", "text/csv"), ("text/csv", "nothing", "csv", "csv"),
             ("http://iana.example/image/PNG", None, "png", "png"), ("unheard of", "http://iana.example/text/CSV", "text/csv", "text/csv"),
             ("unheard of", "csv", None, None), (None, None, None, None)]
    rows = [("d", "n", RDF_TYPE, DCAT + "Dataset")]
    for i, (fmt, media, *_) in enumerate(cases):
        rows += [("d", "n", DCAT + "distribution", f"_:r{i}")]
        rows += [("d", f"_:r{i}", p, v) for p, v in ((DCT + "format", fmt), (DCT + "format", "csv" if fmt else None), (DCAT + "mediaType", media)) if v]
    found = {r.node: (r.format, r.media_type) for r in normalize_formats(triples(spark, rows), codes).collect()}
    assert found == {f"_:r{i}": (fmt, media) for i, (_, _, fmt, media) in enumerate(cases)}


def test_exported_codes(spark, codes):
    records = spark.createDataFrame([("u1", ["de", "DE", "xx"]), ("u2", [])], "uri string, language array<string>")
    resources = [("r1", ["de"], "http://home.example/by", "http://l.example/by", "csv", "text/csv"),
                 ("r2", None, None, "http://home.example/ask", "image/PNG", "image/PNG"), ("r3", [], "", None, "unheard of", None)]
    res = spark.createDataFrame([(r,) for r in resources], "r struct<canonical_uri string, language array<string>, license string, "
                                                         "rights string, format string, media_type string>")

    def emitted(df):
        return {(r.s, r.p, r.o) for r in df.collect()}

    assert emitted(X.language_statements(records, res, codes)) == {(s, DCT + "language", "http://lang.example/DEU") for s in ("u1", "r1")}
    assert emitted(X.license_statements(res, codes)) == {
        ("r1", DCT + "license", "http://l.example/by"), ("http://l.example/by", RDF_TYPE, DCT + "LicenseDocument"),
        ("r2", DCT + "rights", "http://l.example/ask"), ("http://l.example/ask", RDF_TYPE, DCT + "RightsStatement")}
    assert emitted(X.format_statements(res, codes)) == {
        ("r1", DCT + "format", "http://ft.example/CSV"), ("r1", DCAT + "mediaType", "http://iana.example/text/csv"),
        ("r2", DCT + "format", "http://iana.example/image/png")}
