"""The previous row within a key, without gathering a whole key in one task.

A window partitioned by the key alone sends every row of a key to one task, which stalls
when one key (a package with very many revisions) holds a large share of the rows.  Here
the rows are range-partitioned on the key and the order columns, so a hot key is split
into several consecutive chunks; each chunk takes its previous rows with a window over
``(key, chunk)``, and the first row of a chunk takes the last row of the key's preceding
chunk, found with a window over one summary row per chunk.

The chunked rows are written before they are used.  Rows and summary would otherwise be dealt
out apart, each with borders from its own sample, and chunks would not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.session import materialize


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str], prefix: str = "prev_",
                  chunks: int | None = None) -> DataFrame:
    """Adds ``prefix + v`` for each of ``values``: its value on the previous row of the same ``key``.

    Rows are ordered by ``order`` ascending (NULLs first); the order should be total (end it
    with a unique column) so that the previous row is well defined.  The first row of a
    key gets NULLs.  ``chunks`` is the number of range partitions (default: the session's
    shuffle partitions).
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order])
              .withColumn("_chunk", F.spark_partition_id()))
    ranged = materialize(ranged, "ordered-chunks")
    w = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    lagged = ranged.select("*", F.row_number().over(w).alias("_pos"),
                           *[F.lag(v).over(w).alias(prefix + v) for v in values])
    last = F.max_by(F.struct(*values), F.struct(*order))
    summary = lagged.groupBy(key, "_chunk").agg(last.alias("_last"))
    before = summary.select(key, "_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk"))
                            .alias("_before"))
    heads = (lagged.where(F.col("_pos") == 1).drop(*[prefix + v for v in values])
             .join(before, [key, "_chunk"], "left")
             .select(*df.columns, *[F.col("_before")[v].alias(prefix + v) for v in values]))
    rest = lagged.where(F.col("_pos") > 1).select(*df.columns, *[prefix + v for v in values])
    return rest.unionByName(heads)


def numbered(df: DataFrame, order: list[str], name: str = "number") -> DataFrame:
    """``df`` with ``name``: each row's place, from 0, in the order of ``order`` (NULLs first), which should be total."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c).asc_nulls_first() for c in order]
    ranged = materialize(df.repartitionByRange(n, *by).withColumn("_chunk", F.spark_partition_id()), "ordered-chunks")
    sizes = ranged.groupBy("_chunk").agg(F.count("*").alias("_size"))  # one row a partition
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_chunk").orderBy(*by)) - 1
    return ranged.join(starts, "_chunk").select(*df.columns, (F.col("_start") + place).cast("long").alias(name))
