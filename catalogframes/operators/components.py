"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``edges``.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't
    matter, and edges with a NULL end are left out.  Rounds of large-star and small-star
    steps (Kiveris and others, 2014) turn every component into a star around its root.
    Each step keeps at most as many edges as before, and each round is a written table.
    The driver sees one row of counts a round.  A hub with very many edges meets only its
    own smallest neighbour in a join, which adaptive execution can split.
    """
    a, b = edges.columns
    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    now = materialize(now, "edges")
    seen = None
    while (state := _state(now)) != seen:
        seen = state
        now = materialize(_small_star(_large_star(now)), "edges")
    roots = now.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    mark = F.xxhash64("hi", "lo")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mark), F.sum(F.pmod(mark, F.lit(1 << 31)))).first())


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest one."""
    return (edges.join(_smallest(edges), F.col("lo") == F.col("of"), "left")
            .select("hi", F.coalesce("least", "lo").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest one."""
    least = _smallest(edges)
    return (edges.join(least, F.col("hi") == F.col("of")).where(F.col("lo") != F.col("least"))
            .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .unionByName(least.select(F.col("of").alias("hi"), F.col("least").alias("lo"))).distinct())
