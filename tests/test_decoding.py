"""Forms of RDF text that pages may use; all documents are made up."""

from catalogframes.functions.text import escape_iri
from catalogframes.namespaces import RDF, XSD
from catalogframes.sources.rdf_text import parse_document


def turtle(text):
    found, error = parse_document(text, "text/turtle")
    assert error is None, error
    return found


def test_turtle_forms():
    assert turtle("<http://x/a> <http://x/p> 1024.")[0][2:] == ("1024", "literal", None, XSD + "integer")
    assert turtle("<http://x/a> <http://x/p> 10.5, 1.e3 .")[1][2:] == ("1.e3", "literal", None, XSD + "double")
    assert turtle(r"<http://x/café> <http://x/p> 'v' .")[0][0] == "http://x/café"
    assert turtle("prefix x: <http://x/>\nx:a x:p x:b .") == [("http://x/a", "http://x/p", "http://x/b", "iri", None, None)]


def test_relative_iris_stay_as_written():
    assert turtle("@base <http://x/> . <a> <http://x/p> <b> .")[0][:3] == ("a", "http://x/p", "b")


def test_generated_labels_differ_from_the_documents_own():
    found = turtle("_:genid1 <http://x/p> [ <http://x/q> 'v' ] .")
    assert len({row[0] for row in found}) == 2


def test_nested_node_with_id_is_an_iri():
    text = (f'<r:RDF xmlns:r="{RDF}" xmlns:x="http://x/"><x:A r:about="http://x/a"><x:p><x:B r:ID="b"/></x:p></x:A></r:RDF>')
    found, error = parse_document(text, "application/rdf+xml")
    assert error is None and ("http://x/a", "http://x/p", "#b", "iri", None, None) in found


def test_iris_are_written_without_forbidden_characters(spark):
    text = "http://x/ä 😀\x07<\\>"
    row = spark.createDataFrame([(text,), ("http://x/ä",)], "t string")
    got = [r[0] for r in row.select(escape_iri(row["t"])).collect()]
    assert got == ["http://x/ä%20😀%07%3C%5C%3E", "http://x/ä"]
