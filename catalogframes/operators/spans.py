"""Periods merged into spans of covered time, with the gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.session import materialize


def covered_spans(periods: DataFrame, key: str, joined: int = 1_000_000) -> DataFrame:
    """The spans that the periods of each ``key`` cover.

    ``periods`` has ``key`` and whole numbers ``start`` and ``end``; those that end before they
    start, or lack a bound, are left out.  Periods up to ``joined`` apart belong to one span.  Gives
    ``key``, ``start``, ``end``, ``next`` (the start of the key's next span, or NULL) and ``periods``.

    Periods are sorted over range partitions.  Each partition hands on how far its periods reach
    and how many spans it begins, so a key with most of the periods is swept by many tasks.
    """
    same = periods.where(F.col("start") <= F.col("end")).groupBy(key, "start", "end").agg(F.count("*").alias("n"))
    parts = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(same.repartitionByRange(parts, key, "start", "end").withColumn("chunk", F.spark_partition_id()), "period-chunks")
    earlier = Window.partitionBy(key, "chunk").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)

    reach = rows.groupBy(key, "chunk").agg(F.max("end").alias("reach"))
    rows = rows.join(reach.select(key, "chunk", F.max("reach").over(before).alias("reached")), [key, "chunk"])
    reached = F.greatest("reached", F.max("end").over(earlier))
    rows = materialize(rows.withColumn("opens", F.coalesce((F.col("start") > reached + joined).cast("int"), F.lit(1))).drop("reached"), "period-openings")

    begun = rows.groupBy(key, "chunk").agg(F.sum("opens").alias("begun"))
    rows = rows.join(begun.select(key, "chunk", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("begun")), [key, "chunk"])
    number = F.col("begun") + F.sum("opens").over(Window.partitionBy(key, "chunk").orderBy("start", "end"))
    spans = materialize(rows.withColumn("span", number).groupBy(key, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("periods")), "spans")
    following = spans.select(key, (F.col("span") - 1).alias("span"), F.col("start").alias("next"))
    return spans.join(following, [key, "span"], "left").select(key, "start", "end", "next", "periods")
