"""What a harvest leaves in the stored catalog."""
from catalogframes.operators.export import export_records
from catalogframes.operators.records import latest_package_revisions
from catalogframes.plans.inputs import table
from catalogframes.sources.rdf_text import parse_document


def test_no_page_breaks_the_decoder():
    """The escapes are broken on purpose."""
    for text in (r'<http://a> <http://b> "\UFFFFFFFF" .', r'<http://a> <http://b> "\uD800" .'):
        statements, problem = parse_document(text, "text/turtle")
        assert statements == [] and problem[0] == "parse error"
        problem[1].encode()
    # A base that is no real address doesn't matter: relative references stay as written.
    assert parse_document("@base <http://[x> . <y> <z> <w> .", "text/turtle")[0] == [("y", "z", "w", "iri", None, None)]
