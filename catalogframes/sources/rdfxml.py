"""Serialize statement tables as RDF/XML documents, one per key (for example one per dataset).

Every statement becomes a property element built with built-in string expressions; the
elements of one subject are joined into an ``rdf:Description``, and the descriptions of one
key into an ``rdf:RDF`` document.  Both steps are groupings by key, so a document holds
only the statements of its own key and no data passes through one task.  Each property
element declares its own namespace, so any predicate whose IRI ends in an XML name can be
written without a prefix table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.namespaces import RDF

XML_HEADER = '<?xml version="1.0" encoding="utf-8"?>\n'

# The local name of a predicate: the longest XML name at the end of its IRI.
_LOCAL_NAME = r"([A-Za-z_][A-Za-z0-9_.\-]*)$"


def xml_escape(text: Column) -> Column:
    """Escape the characters XML reserves in text and attribute values."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\r", "&#13;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def _node_attr(name: str, value: Column) -> Column:
    """``rdf:about``/``rdf:resource`` for an IRI, ``rdf:nodeID`` for a blank node."""
    return F.when(value.startswith("_:"), F.concat(F.lit(' rdf:nodeID="'), F.substring(value, 3, 1 << 30), F.lit('"'))) \
        .otherwise(F.concat(F.lit(f' rdf:{name}="'), xml_escape(value), F.lit('"')))


def property_element(p: Column, o: Column, o_kind: Column, lang: Column, datatype: Column) -> Column:
    """The property element of one statement (an error when the predicate ends in no XML name)."""
    local = F.regexp_extract(p, _LOCAL_NAME, 1)
    ns = F.substring(p, F.lit(1), F.length(p) - F.length(local))
    open_tag = F.concat(F.lit("<ns0:"), local, F.lit(' xmlns:ns0="'), xml_escape(ns), F.lit('"'))
    literal_attrs = (F.when(F.coalesce(lang, F.lit("")) != "", F.concat(F.lit(' xml:lang="'), xml_escape(lang), F.lit('"')))
                     .when(F.coalesce(datatype, F.lit("")) != "",
                           F.concat(F.lit(' rdf:datatype="'), xml_escape(datatype), F.lit('"')))
                     .otherwise(F.lit("")))
    element = (F.when(o_kind == "literal", F.concat(open_tag, literal_attrs, F.lit(">"), xml_escape(o),
                                                   F.lit("</ns0:"), local, F.lit(">")))
               .otherwise(F.concat(open_tag, _node_attr("resource", o), F.lit("/>"))))
    return F.when(local != "", element).otherwise(F.raise_error(F.concat(F.lit("RDF/XML cannot write the predicate "), p)))


def rdfxml_documents(statements: DataFrame, key: str) -> DataFrame:
    """``(key, document)``: one RDF/XML document per value of ``key``.

    ``statements`` has ``key`` and the statement columns ``s, p, o, o_kind, lang, datatype``.
    Within a document, descriptions and their elements are sorted, so the same statements
    always give the same text.
    """
    elements = statements.select(
        key, "s", property_element(F.col("p"), F.col("o"), F.col("o_kind"), F.col("lang"),
                                   F.col("datatype")).alias("e"))
    descriptions = (elements.groupBy(key, "s")
                    .agg(F.array_join(F.array_sort(F.collect_list("e")), "").alias("body"))
                    .select(key, F.concat(F.lit("<rdf:Description"), _node_attr("about", F.col("s")), F.lit(">"),
                                          F.col("body"), F.lit("</rdf:Description>\n")).alias("d")))
    return (descriptions.groupBy(key)
            .agg(F.array_join(F.array_sort(F.collect_list("d")), "").alias("body"))
            .select(key, F.concat(F.lit(XML_HEADER + f'<rdf:RDF xmlns:rdf="{RDF}">\n'), F.col("body"),
                                  F.lit("</rdf:RDF>\n")).alias("document")))
