"""Landed statements rewritten to the terms in force."""

from catalogframes.namespaces import DCAT, DCT, EU_FREQUENCY, EU_LANGUAGE, EU_THEME, RDF_TYPE, THEME_DEPRECATED, THEME_SWISS, XSD
from catalogframes.operators.graph import DATASET
from catalogframes.operators.upgrade import upgrade_statements
from catalogframes.operators.vocab import Crosswalks

TERMS = [("frequency", "http://old/weekly", "legacy", EU_FREQUENCY + "WEEKLY"), ("theme", THEME_SWISS + "money", "concept", EU_THEME + "ECON"),
         ("language", "de", "code", "de"), ("language", EU_LANGUAGE + "DEU", "concept", "de"),
         ("license", "http://lic/open", "concept", "http://terms/open"), ("license", "Open", "name", "http://terms/open")]


def test_upgrade(spark):
    cw = Crosswalks(table=spark.createDataFrame(TERMS, "vocabulary string, key string, key_kind string, canonical string"))
    date = XSD + "date"
    rows = [
        ("d", RDF_TYPE, DATASET, "iri", None, None),
        ("d", DCT + "accrualPeriodicity", "http://old/weekly", "iri", None, None),
        ("d", DCAT + "theme", THEME_DEPRECATED + "money", "iri", None, None),
        ("d", DCAT + "theme", EU_THEME + "econ", "iri", None, None),
        ("d", DCT + "language", "DE ", "literal", "DE", None),
        ("d", DCT + "language", EU_LANGUAGE + "DEU", "iri", None, None),
        ("d", DCT + "language", "xx", "literal", None, None),
        ("d", DCT + "issued", "2020-3-4", "literal", None, date),
        ("d", DCT + "modified", "2020-02-31", "literal", None, date),
        ("d", DCT + "title", "A", "literal", "DE", None),
        ("d", DCT + "title", "A", "literal", "de", None),
        ("d", DCT + "license", "kept: no distribution", "literal", None, None),
        ("d", DCAT + "distribution", "_:b", "bnode", None, None),
        ("_:b", DCT + "rights", "Open", "literal", None, None),
        ("_:b", DCAT + "theme", "kept: no dataset", "literal", None, None),
    ]
    triples = spark.createDataFrame([("x", i, *r) for i, r in enumerate(rows)],
                                    "doc_id string, ord long, s string, p string, o string, o_kind string, lang string, datatype string")
    found = sorted((tuple(r)[1:] for r in upgrade_statements(triples, cw).collect()), key=str)
    expected = [rows[0], ("d", DCT + "title", "A", "literal", "de", None), *rows[11:13], rows[14],
                ("d", DCT + "accrualPeriodicity", EU_FREQUENCY + "WEEKLY", "iri", None, None),
                ("d", DCAT + "theme", EU_THEME + "ECON", "iri", None, None),
                ("d", DCT + "language", EU_LANGUAGE + "DEU", "iri", None, None),
                ("d", DCT + "issued", "2020-03-04T00:00:00", "literal", None, XSD + "dateTime"),
                ("_:b", DCT + "license", "http://lic/open", "iri", None, None),
                ("_:b", DCT + "rights", "http://lic/open", "iri", None, None)]
    assert found == sorted(expected, key=str)
