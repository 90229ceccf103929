"""One graph from many documents, in which blank nodes of equal content are one node.

Blank nodes are coloured: at first by their statements about IRIs and literals, then, round by
round, also by the colours of the blank nodes that they point to.  When a round tells no more
nodes apart, nodes of one colour are equal, circles included.

A colour is a pair of 64-bit hashes over a set of statements.  The set's hash is the XOR of its
members' hashes, so it is summed up in parts and a node with very many statements meets in no task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.session import materialize

TERMS = ["s", "p", "o", "o_kind", "lang", "datatype"]


def _hashes(*cols) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *cols).alias(f"h{seed}") for seed in (1, 2)]


def _set_colour(of: DataFrame) -> DataFrame:
    """``colour`` for each (``doc_id``, ``s``): the hash of its set of distinct (``h1``, ``h2``)."""
    return of.select("doc_id", "s", "h1", "h2").distinct().groupBy("doc_id", "s").agg(
        F.struct(F.bit_xor("h1").alias("a"), F.bit_xor("h2").alias("b"), F.count("*").alias("n")).alias("colour"))


def blank_node_colours(statements: DataFrame) -> DataFrame:
    """``doc_id``, ``s`` and ``colour`` for every blank node that is a subject; equal nodes have one colour."""
    own = materialize(statements.where(F.col("s").startswith("_:")), "blank-node-statements")
    subjects = own.select("doc_id", F.col("s").alias("o")).distinct()
    points = F.col("o_kind") == "bnode"
    inner = materialize(own.where(points).select("doc_id", "s", "p", "o").join(subjects, ["doc_id", "o"]).distinct(), "blank-node-links")
    # A blank node without statements is like no other one.
    foreign = own.where(points).join(subjects, ["doc_id", "o"], "left_anti").withColumn("o", F.concat_ws("/", "doc_id", "o"))
    ground = own.where(~points).unionByName(foreign.select(*own.columns))
    # NULL has no hash of its own, so that a missing language differs from a missing datatype by its place.
    marked = ground.select("doc_id", "s", *_hashes(F.to_json(F.struct("p", "o", "o_kind", "lang", "datatype"))))
    base = materialize(subjects.withColumnRenamed("o", "s").join(_set_colour(marked), ["doc_id", "s"], "left"), "colours")
    now, kinds = base, -1
    while (found := now.select("colour").distinct().count()) != kinds:
        kinds = found
        target = now.select("doc_id", F.col("s").alias("o"), F.col("colour").alias("seen"))
        ahead = _set_colour(inner.join(target, ["doc_id", "o"]).select("doc_id", "s", *_hashes("p", F.coalesce(F.to_json("seen"), F.lit("")))))
        colour = F.struct(*_hashes(F.to_json(F.struct("colour", "links"))), F.lit(0).alias("n"))
        now = materialize(base.join(ahead.withColumnRenamed("colour", "links"), ["doc_id", "s"], "left").select("doc_id", "s", colour.alias("colour")), "colours")
    return now


def merge_documents(statements: DataFrame) -> DataFrame:
    """The distinct statements (``TERMS``) of all documents, with equal blank nodes merged.

    Blank nodes are equal if they are the subjects of the same set of statements, blank nodes in
    these compared in the same way.  A node is named after the document and label of the first
    of its equals.  A blank node that is no subject equals no other one.
    """
    name = F.concat(F.lit("_:"), F.col("doc_id"), F.lit("/"), F.substring("s", 3, 1 << 30))
    coloured = blank_node_colours(statements)
    first = coloured.groupBy("colour").agg(F.min_by(name, F.struct("doc_id", "s")).alias("name"))
    names = materialize(coloured.join(first, "colour").select("doc_id", F.col("s").alias("node"), "name"), "blank-node-names")

    def named(rows: DataFrame, term: str) -> DataFrame:
        own = F.concat(F.lit("_:"), F.col("doc_id"), F.lit("/"), F.substring(term, 3, 1 << 30))
        return (rows.withColumnRenamed(term, "node").join(names, ["doc_id", "node"], "left")
                .withColumnRenamed("node", term).withColumn(term, F.coalesce("name", own)).drop("name"))

    rows = statements.select("doc_id", *TERMS)
    blank_s, blank_o = F.col("s").startswith("_:"), F.col("o_kind") == "bnode"
    subjects = rows.where(~blank_s).unionByName(named(rows.where(blank_s), "s").select(*rows.columns))
    return subjects.where(~blank_o).unionByName(named(subjects.where(blank_o), "o").select(*rows.columns)).select(*TERMS).distinct()
