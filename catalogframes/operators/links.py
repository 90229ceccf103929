"""Where links lead: chains of pages, and version series with several older versions each.

Both are solved by doubling.  After round k every node knows where it stands 2^k links on, so
chains of any length take few rounds, and each round is one join on a written table.  A round
that brings no further node to an end shows that the rest run in circles: of the nodes of an
endless way none ends, while on a way that ends the nodes behind end one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.session import materialize


def follow_to_end(nodes: DataFrame) -> DataFrame:
    """Follows each node's single link until it ends.

    ``nodes`` has ``id``, ``next`` (the id of another row, or NULL where a way ends) and
    ``outcome``, what to say of ways that end there.  Gives ``id``, ``outcome``, ``last`` (the
    last node) and ``steps`` (links followed); all but ``id`` are NULL for ways in circles.
    """
    open_ = F.col("outcome").isNull()
    now = nodes.select("id", F.coalesce("next", "id").alias("last"), F.when(F.col("next").isNull(), F.col("outcome")).alias("outcome"),
                       F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("steps"))
    left = None
    while True:
        now = materialize(now, "ways")
        still = now.where(open_).count()
        if still in (0, left):
            break
        left = still
        ahead = now.select(F.col("id").alias("last"), F.col("last").alias("a_last"), F.col("outcome").alias("a_outcome"), F.col("steps").alias("a_steps"))
        moved = now.where(open_).join(ahead, "last").select(
            "id", F.col("a_last").alias("last"), F.col("a_outcome").alias("outcome"), (F.col("steps") + F.col("a_steps")).alias("steps"))
        now = now.where(~open_).unionByName(moved)
    return now.select("id", "outcome", F.when(~open_, F.col("last")).alias("last"), F.when(~open_, F.col("steps")).alias("steps"))


def trace_origins(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Where the ways from each node end, if it has several links.

    ``nodes`` has ``id``, ``links`` has ``id`` and ``to``, both ids of nodes.  Gives ``id``, ``ends``
    (all nodes without links that can be reached, itself if it has none), ``depth`` (links on the
    longest way) and ``loops``: whether some way comes to a node twice; then the others are NULL.
    """
    links = links.select("id", "to").distinct()
    ends = nodes.join(links, "id", "left_anti").select("id", F.col("id").alias("to"), F.lit(0).cast("long").alias("steps"), F.lit(True).alias("ended"))
    # A row says that ``to`` is an end, or the node that some way reaches after exactly 2^k links.
    now = ends.unionByName(links.select("id", "to", F.lit(1).cast("long").alias("steps"), F.lit(False).alias("ended")))
    left = None
    while True:
        now = materialize(now, "ways")
        still = now.where(~F.col("ended")).select("id").distinct().count()
        if still in (0, left):
            break
        left = still
        ahead = now.select(F.col("id").alias("to"), F.col("to").alias("a_to"), F.col("steps").alias("a_steps"), F.col("ended").alias("a_ended"))
        moved = now.where(~F.col("ended")).join(ahead, "to").select(
            "id", F.col("a_to").alias("to"), (F.col("steps") + F.col("a_steps")).alias("steps"), F.col("a_ended").alias("ended"))
        now = now.where("ended").unionByName(moved).groupBy("id", "to", "ended").agg(F.max("steps").alias("steps"))
    found = now.groupBy("id").agg(F.bool_or(~F.col("ended")).alias("loops"), F.collect_set("to").alias("ends"), F.max("steps").alias("depth"))
    return found.select("id", F.when(~F.col("loops"), F.col("ends")).alias("ends"), F.when(~F.col("loops"), F.col("depth")).alias("depth"), "loops")
