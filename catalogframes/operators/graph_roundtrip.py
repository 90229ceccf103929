"""Check that a published graph reads back as the statements that were exported.

The exported statements are first put in the form N-Triples keeps them (IRIs with the
characters N-Triples forbids percent-encoded, language tags lower-cased); the lines read
back from the files are decoded on their own.  Both sides are then tagged and grouped once
by statement, so the comparison is a single shuffle with partial aggregation and no join,
and its totals are one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.functions.text import escape_iri

TERMS = ["s", "p", "o", "o_kind", "lang", "datatype"]


def as_written(graph: DataFrame) -> DataFrame:
    """The statements of ``graph`` as an N-Triples file states them."""
    s = F.when(F.col("s").startswith("_:"), F.col("s")).otherwise(escape_iri(F.col("s")))
    o = F.when(F.col("o_kind") == "iri", escape_iri(F.col("o"))).otherwise(F.col("o"))
    literal = F.col("o_kind") == "literal"
    lang = F.when(literal & (F.coalesce(F.col("lang"), F.lit("")) != ""), F.lower("lang"))
    datatype = F.when(literal & lang.isNull() & (F.coalesce(F.col("datatype"), F.lit("")) != ""), F.col("datatype"))
    return graph.select(s.alias("s"), escape_iri(F.col("p")).alias("p"), o.alias("o"), "o_kind",
                        lang.alias("lang"), datatype.alias("datatype"))


def roundtrip_report(graph: DataFrame, decoded: DataFrame, refused: DataFrame) -> DataFrame:
    """One row comparing the distinct statements of ``graph`` with what its files hold.

    ``decoded`` and ``refused`` are ``read_ntriples`` output.  Columns: exported (distinct statements),
    written_lines, decoded (lines that gave a statement), rejected_lines, missing (exported
    but not read back), extra (read back but not exported), repeated (statements on more
    than one line).  A faithful round trip has missing, extra, repeated and rejected_lines 0.
    """
    lit_or_none = [F.when(F.col("o_kind") == "literal", F.col(c)).alias(c) for c in ("lang", "datatype")]
    exported = as_written(graph).select("s", "p", "o", "o_kind", *lit_or_none,
                                        F.lit(1).alias("side"), F.lit(False).alias("refused"))
    read_back = decoded.select("s", "p", "o", "o_kind", *lit_or_none,
                               F.lit(2).alias("side"), F.lit(False).alias("refused"))
    none = [F.lit(None).cast("string").alias(c) for c in TERMS]
    read_back = read_back.unionByName(refused.select(*none, F.lit(2).alias("side"), F.lit(True).alias("refused")))
    per_statement = (exported.unionByName(read_back).groupBy(*TERMS).agg(
        F.count(F.when(F.col("side") == 1, 1)).alias("n_exported"),
        F.count(F.when((F.col("side") == 2) & ~F.col("refused"), 1)).alias("n_read"),
        F.count(F.when(F.col("refused"), 1)).alias("n_refused")))
    exp, got = F.col("n_exported") > 0, F.col("n_read") > 0
    return per_statement.agg(
        F.count(F.when(exp, 1)).cast("long").alias("exported"),
        F.coalesce(F.sum(F.col("n_read") + F.col("n_refused")), F.lit(0)).cast("long").alias("written_lines"),
        F.coalesce(F.sum("n_read"), F.lit(0)).cast("long").alias("decoded"),
        F.coalesce(F.sum("n_refused"), F.lit(0)).cast("long").alias("rejected_lines"),
        F.count(F.when(exp & ~got, 1)).cast("long").alias("missing"),
        F.count(F.when(~exp & got, 1)).cast("long").alias("extra"),
        F.count(F.when(F.col("n_read") > 1, 1)).cast("long").alias("repeated"))
