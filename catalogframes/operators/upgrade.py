"""Landed statements rewritten to the terms in force.

Statements of the landed dumps use retired frequencies, themes, language codes, licence
names and date forms.  Each kind is normalized by its own operator and put back as
statements; everything else is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.functions.dates import with_date_bounds
from catalogframes.namespaces import DCAT, DCT, EU_THEME, RDF_TYPE, XSD
from catalogframes.operators import normalize
from catalogframes.operators.graph import DATASET, dedupe_statements, distribution_nodes
from catalogframes.operators.vocab import Crosswalks
from catalogframes.session import materialize

STATEMENT = ["doc_id", "s", "p", "o", "o_kind", "lang", "datatype"]
OF_DATASETS = [DCT + "accrualPeriodicity", DCAT + "theme"]
OF_DISTRIBUTIONS = [DCT + "license", DCT + "rights"]
DATES = [DCT + "issued", DCT + "modified"]


def upgrade_statements(triples: DataFrame, cw: Crosswalks) -> DataFrame:
    """The distinct statements of each document, with normalized terms in place of old ones.

    Replaced are frequencies and themes of dataset nodes, licences and rights of
    distribution nodes, and the languages and the issued and modified dates of any node.  A
    value without a term in force loses its statement.  The Creative Commons rule may give a
    distribution a licence or rights statement that it did not have.
    """
    t = materialize(dedupe_statements(triples), "distinct-statements")
    datasets = (t.where((F.col("p") == RDF_TYPE) & (F.col("o") == DATASET)).select("doc_id", "s").distinct())
    distributions = distribution_nodes(t).withColumnRenamed("node", "s")
    is_date = F.col("p").isin(DATES) & (F.col("o_kind") == "literal")
    p = F.col("p")
    kept = (t.where(~p.isin(OF_DATASETS + OF_DISTRIBUTIONS + [DCT + "language"]) & ~is_date)
            .unionByName(t.where(p.isin(OF_DATASETS)).join(datasets, ["doc_id", "s"], "left_anti"))
            .unionByName(t.where(p.isin(OF_DISTRIBUTIONS)).join(distributions, ["doc_id", "s"], "left_anti")))

    def iris(found: DataFrame, node: str, predicate: str, value: Column) -> DataFrame:
        return _statements(found, node, F.lit(predicate), value, "iri")

    frequencies = normalize.normalize_frequencies(t, cw).where(F.col("frequency") != "")
    themes = normalize.normalize_themes(t, cw).withColumn("group", F.explode("groups"))
    languages = (normalize.language_codes(t, cw).where(F.col("code").isNotNull()).select("doc_id", "s", "code")
                 .join(cw.language_uri_by_code(), "code"))
    reconciled = normalize.reconcile_rights(normalize.normalize_licenses(t, cw))
    rights = (reconciled.select("doc_id", "node", F.explode(F.create_map(
        F.lit(DCT + "license"), F.col("license"), F.lit(DCT + "rights"), F.col("rights"))).alias("p", "homepage"))
        .join(cw.license_concepts(), "homepage"))
    dates = with_date_bounds(t.where(is_date), "o", "datatype", start="start").where(F.col("start").isNotNull())

    new = (iris(frequencies, "node", DCT + "accrualPeriodicity", F.col("frequency"))
           .unionByName(iris(themes, "node", DCAT + "theme", F.concat(F.lit(EU_THEME), F.upper("group"))))
           .unionByName(iris(languages, "s", DCT + "language", F.col("uri")))
           .unionByName(_statements(rights, "node", F.col("p"), F.col("concept"), "iri"))
           .unionByName(_statements(dates, "s", F.col("p"), F.col("start"), "literal", XSD + "dateTime")))
    # Kept statements are distinct already, and no new one equals any of them.
    return kept.select(*STATEMENT).unionByName(new.distinct())


def _statements(found: DataFrame, node: str, predicate: Column, value: Column, kind: str,
                datatype: str | None = None) -> DataFrame:
    return found.select("doc_id", F.col(node).alias("s"), predicate.alias("p"), value.alias("o"),
                        F.lit(kind).alias("o_kind"), F.lit(None).cast("string").alias("lang"),
                        F.lit(datatype).cast("string").alias("datatype"))
