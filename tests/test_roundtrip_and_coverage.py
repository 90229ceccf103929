"""Publishing and reading back N-Triples, and the licence coverage report, on rows the tests build."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from catalogframes.namespaces import DCAT, DCT, RDF_TYPE
from catalogframes.operators.analytics import license_coverage
from catalogframes.operators.graph_roundtrip import roundtrip_report
from catalogframes.operators.vocab import Crosswalks
from catalogframes.sources.ntriples import read_ntriples, write_ntriples
from catalogframes.sources.tables import read_table

GRAPH_SCHEMA = "s string, p string, o string, o_kind string, lang string, datatype string"

# Odd statements: quotes, backslashes, line breaks, non-ASCII text, an IRI with a space,
# upper-case language tags, a typed literal, blank nodes, and a statement given twice.
ODD_GRAPH = [
    ("http://ex.org/d/1", DCT + "title", 'say "hi" \\ there', "literal", "de", None),
    ("http://ex.org/d/1", DCT + "description", "line one\nline two\r\nend", "literal", "EN", None),
    ("http://ex.org/d/1", DCT + "title", "Zürich – Übersicht", "literal", "de", None),
    ("http://ex.org/d/1", DCAT + "landingPage", "http://ex.org/a page", "iri", None, None),
    ("http://ex.org/d/1", DCT + "issued", "2020-01-01T00:00:00", "literal", None,
     "http://www.w3.org/2001/XMLSchema#dateTime"),
    ("http://ex.org/d/1", DCT + "temporal", "_:b0", "bnode", None, None),
    ("_:b0", DCAT + "startDate", "2020", "literal", "", ""),
    ("http://ex.org/d/1", DCT + "title", 'say "hi" \\ there', "literal", "de", None),
]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="roundtrip-")


def test_roundtrip_of_odd_statements_is_exact(spark):
    graph = spark.createDataFrame(ODD_GRAPH, GRAPH_SCHEMA)
    path = os.path.join(_scratch(), "nt")
    write_ntriples(graph, path)
    report = roundtrip_report(graph, *read_ntriples(spark, path)).collect()[0].asDict()
    distinct = len(set(ODD_GRAPH))
    assert report == {"exported": distinct, "written_lines": distinct, "decoded": distinct, "rejected_lines": 0,
                      "missing": 0, "extra": 0, "repeated": 0}


def test_roundtrip_reports_lost_repeated_and_broken_lines(spark):
    graph = spark.createDataFrame(ODD_GRAPH, GRAPH_SCHEMA)
    path = os.path.join(_scratch(), "nt")
    lines = sorted(r["line"] for r in write_ntriples(graph, path).collect())
    # A damaged copy of the published files: the first line lost, the second written twice,
    # a statement that was never exported, and a line that is not N-Triples.
    damaged = os.path.join(_scratch(), "damaged")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-0.txt"), "w", encoding="utf-8") as fh:
        extra = '<http://ex.org/d/9> <http://purl.org/dc/terms/title> "not exported" .'
        fh.write("\n".join(lines[1:] + [lines[1], extra, "<http://ex.org/broken> ."]) + "\n")
    report = roundtrip_report(graph, *read_ntriples(spark, damaged)).collect()[0].asDict()
    distinct = len(set(ODD_GRAPH))
    assert report == {"exported": distinct, "written_lines": distinct + 2, "decoded": distinct + 1,
                      "rejected_lines": 1, "missing": 1, "extra": 1, "repeated": 1}


def test_read_ntriples_keeps_terms(spark, tmp_path):
    path = tmp_path / "one.nt"
    path.write_text('# a comment\n\n<http://ex.org/s> <http://ex.org/p> "v"@DE .\n_:x <http://ex.org/p> <http://ex.org/o> .\n',
                    encoding="utf-8")
    rows = sorted(tuple(r) for r in read_ntriples(spark, str(path))[0].collect())
    assert rows == [("_:x", "http://ex.org/p", "http://ex.org/o", "iri", None, None),
                    ("http://ex.org/s", "http://ex.org/p", "v", "literal", "de", None)]


def _license_keys(spark, sf_small):
    lic = Crosswalks(read_table(spark, sf_small, "vocab_docs")).licenses()
    iri = lic.where(F.col("for_iri") & F.col("key").startswith("http")).orderBy("key").first()["key"]
    return iri


def test_license_coverage_matches_a_count_by_hand(spark, sf_small):
    known = _license_keys(spark, sf_small)
    ds = DCAT + "Dataset"
    rows = [
        # source a, page a1: d1 lists x1 (known licence), x2 (unknown literal), x3 (nothing);
        # d2 lists x1 again; x4 has only a blank-node licence.
        ("a1", 0, "http://ex.org/d1", RDF_TYPE, ds, "iri"),
        ("a1", 1, "http://ex.org/d1", DCAT + "distribution", "http://ex.org/x1", "iri"),
        ("a1", 2, "http://ex.org/d1", DCAT + "distribution", "_:x2", "bnode"),
        ("a1", 3, "http://ex.org/d1", DCAT + "distribution", "_:x3", "bnode"),
        ("a1", 4, "http://ex.org/d2", RDF_TYPE, ds, "iri"),
        ("a1", 5, "http://ex.org/d2", DCAT + "distribution", "http://ex.org/x1", "iri"),
        ("a1", 6, "http://ex.org/d2", DCAT + "distribution", "_:x4", "bnode"),
        ("a1", 7, "http://ex.org/x1", DCT + "license", known, "iri"),
        ("a1", 8, "_:x2", DCT + "license", "some licence nobody knows", "literal"),
        ("a1", 9, "_:x4", DCT + "license", "_:lic", "bnode"),
        # source b, page b1: one distribution whose rights name the known licence.
        ("b1", 0, "http://ex.org/d3", RDF_TYPE, ds, "iri"),
        ("b1", 1, "http://ex.org/d3", DCAT + "distribution", "_:y1", "bnode"),
        ("b1", 2, "_:y1", DCT + "rights", known, "iri"),
        # source c, page c1: no dataset, so no row; page a9 is not a harvested page.
        ("c1", 0, "http://ex.org/c", DCT + "title", "x", "literal"),
        ("a9", 0, "http://ex.org/d9", RDF_TYPE, ds, "iri"),
        ("a9", 1, "http://ex.org/d9", DCAT + "distribution", "_:z", "bnode"),
    ]
    statements = (spark.createDataFrame(rows, "doc_id string, ord long, s string, p string, o string, o_kind string")
                  .withColumn("lang", F.lit(None).cast("string")).withColumn("datatype", F.lit(None).cast("string")))
    pages = spark.createDataFrame([("a1", "a"), ("b1", "b"), ("c1", "c")], "doc_id string, source_id string")
    cw = Crosswalks(read_table(spark, sf_small, "vocab_docs"))
    got = {r["source_id"]: tuple(r)[1:] for r in license_coverage(statements, pages, cw).collect()}
    assert got == {"a": (4, 2, 1, 0.25), "b": (1, 1, 1, 1.0)}


def test_rdfxml_documents_decode_to_their_statements(spark):
    from catalogframes.sources.pages import decode_pages, statements_of
    from catalogframes.sources.rdfxml import rdfxml_documents

    rows = [("pkg-1", *r) for r in ODD_GRAPH] + [("pkg-2", "http://ex.org/d/2", DCT + "title", "a < b & c", "literal",
                                                  "fr", None)]
    graph = spark.createDataFrame(rows, "package_id string, " + GRAPH_SCHEMA)
    docs = rdfxml_documents(graph, "package_id")
    assert docs.count() == 2
    pages = docs.select(F.col("package_id").alias("doc_id"), F.lit(None).cast("string").alias("source_id"),
                        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("int").alias("page_no"),
                        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                        F.lit("application/rdf+xml").alias("content_type"), F.col("document").alias("content"))
    got = {(r["doc_id"], r["s"], r["p"], r["o"], r["o_kind"], r["lang"] or None, r["datatype"] or None)
           for r in statements_of(decode_pages(pages)).collect()}
    want = {(k, s, p, o, kind, (lang or "").lower() or None, None if lang else (dt or None))
            for k, s, p, o, kind, lang, dt in rows}
    assert got == want
