"""Mixing sources to target weights with Pareto order sampling.

Every document has an expected number of copies.  Its whole part is certain; the fraction
is the document's inclusion probability in a sample without replacement.  For that sample
the documents of a source are ranked by their random odds divided by their inclusion odds
(Rosen's Pareto order sampling), and the lowest ranks are taken until the source has the
words that it still needs.

Ranking runs over range partitions: each sums its words per source, the sums of the
partitions before it carry over, and so a source that holds most of the corpus is ranked
by many tasks.  Everything runs in built-in expressions; texts are read once for their
sizes and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.llm.text import free_prefix, word_count
from catalogframes.session import materialize

#: Relative weights are rounded to this many steps, so a source has few distinct ones.
WEIGHT_STEPS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words that each source should give.

    ``sizes`` has a row for each source with its ``source_size``.  Sources in code-point
    order, NULL last, take ``weights`` in turn and share ``share`` times all words.  No
    target passes ``most`` times its source's size; what is cut off goes to the others by
    weight, until none is above.  Sources without words get nothing.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    lists = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(lists, ((F.row_number().over(turn) - 1) % len(weights)).cast("int")))
    # A source is full if the shared level, in words a unit of weight, reaches its bound.  In the order
    # of bound / weight the full ones come first, so one pass over running sums finds the level.
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = ranked.withColumn("bound", F.col("source_size") * F.lit(float(most)))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = ranked.withColumn("level", level)
    free = F.min(F.when(F.col("level") * F.col("weight") < F.col("bound"), F.struct(F.col("bound") / F.col("weight"), "level")))
    ranked = ranked.withColumn("shared", free.over(everything)["level"])
    return ranked.select("source", "source_size",
                         F.coalesce(F.least("bound", F.col("shared") * F.col("weight")), "bound").alias("target"))


def length_weight(size: Column) -> Column:
    """Relative weight of a document: fragments under 200 words are repeated less readily."""
    return F.greatest(F.lit(0.25), F.least(F.lit(1.0), size / 200.0))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 42, weight: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    Gives ``doc_id``, ``version`` (the text's hash), ``source``, ``size`` (words between
    blanks), ``source_size``, ``target`` and ``copies``.  ``weight`` is a document's
    relative weight within its source, above 0 and up to 1, and may use ``size``; by
    default ``length_weight``.  No document is taken more than ``most`` times (rounded
    up to whole copies).  The random numbers come from ``seed``, id and text, so reruns
    agree, and repeated rows share one decision, which counts for each of them.

    A NULL text has size 0; documents of size 0 have 0 copies.  NULL is a source like any
    other, and an empty table gives no rows.
    """
    size = word_count(F.col("text"))
    weigh = length_weight(F.col("size")) if weight is None else weight
    docs = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("version"))
    docs = materialize(docs.withColumn("w", F.greatest(F.lit(1), F.ceil(weigh * WEIGHT_STEPS)).cast("int")), "mix-sizes")

    classes = docs.groupBy("source", "w").agg(F.sum("size").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    plan = materialize(_expected_copies(classes, targets, most), "mix-plan")
    same = F.col("source").eqNullSafe(F.col("p_source")) & (F.col("w") == F.col("p_w"))
    planned = docs.join(plan.select(*[F.col(c).alias(f"p_{c}") for c in ("source", "w")], "source_size", "target",
                                    "expected", "rest"), same).drop("p_source", "p_w")

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "version"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.col("expected") - F.floor("expected")
    planned = planned.withColumn("rank", F.when(
        (part > 0) & (F.col("size") > 0), uniform / (1 - uniform) / (part / (1 - part))))
    order = [F.col("source").asc_nulls_first(), F.col("rank").asc_nulls_last(), F.col("doc_id").asc_nulls_first(), "version"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = materialize(planned.repartitionByRange(parts, *order).withColumn("task", F.spark_partition_id()), "mix-ranks")

    words = F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)
    sums = ranked.groupBy("source", "task").agg(F.sum(words).alias("words"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(F.col("source").alias("c_source"), F.col("task").alias("c_task"),
                        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("source", "task").orderBy(*order[1:])  # repeated rows share their sum
    chosen = (ranked.withColumn("run", F.sum(words).over(so_far))
              .join(carry, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("task") == F.col("c_task"))))
    # The last document is taken if that brings the source closer to its target.
    more = F.col("rank").isNotNull() & (F.col("carried") + F.col("run") - F.col("size") / 2 <= F.col("rest"))
    copies = F.when(F.col("size") > 0, F.floor("expected") + more.cast("int")).otherwise(0)
    return chosen.select("doc_id", "version", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _expected_copies(classes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Expected copies for each source and weight, and the words left to the sample (``rest``).

    Copies are in proportion to weight, up to ``most``, and add up to the target.  The
    heaviest classes reach ``most`` first, so running sums over a source's classes (at most
    ``WEIGHT_STEPS``) find how many do.
    """
    heavier = Window.partitionBy("source").orderBy(F.desc("w")).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.partitionBy("source").orderBy(F.desc("w")).rowsBetween(0, Window.unboundedFollowing)
    source = Window.partitionBy("source")
    full = F.coalesce(F.sum("words").over(heavier), F.lit(0)) * F.lit(float(most))
    unit = F.try_divide(F.col("target") - full, F.sum(F.col("words") * F.col("w")).over(onward))
    t = targets.select(F.col("source").alias("t_source"), "source_size", "target")
    out = classes.join(t, F.col("source").eqNullSafe(F.col("t_source"))).withColumn("unit", unit)
    fits = F.max(F.when(F.col("unit") * F.col("w") < most, F.struct("w", "unit"))).over(source)["unit"]
    expected = F.least(F.lit(float(most)), F.coalesce(fits * F.col("w"), F.lit(float(most))))
    # Within rounding of a whole number, a fraction would have no odds.
    expected = F.when(F.abs(expected - F.round(expected)) < 1e-9, F.round(expected)).otherwise(expected)
    out = out.withColumn("expected", expected)
    return out.withColumn("rest", F.sum(F.col("words") * (F.col("expected") - F.floor("expected"))).over(source)).select(
        "source", "w", "source_size", "target", "expected", "rest")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as ``mix_sources`` takes them: each row once for each of its copies.

    ``copy`` numbers them from 1 and replaces a column of that name.
    """
    p = free_prefix(docs)
    mix = mix_sources(docs, **settings).where(F.col("copies") > 0).select(
        F.col("doc_id").alias(f"{p}id"), F.col("version").alias(f"{p}version"), F.col("copies").alias(f"{p}copies")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(f"{p}id")) & (F.xxhash64("text") == F.col(f"{p}version"))
    rest = [c for c in docs.columns if c != "copy"]
    return docs.join(mix, same).select(
        *rest, F.explode(F.sequence(F.lit(1), F.col(f"{p}copies"))).alias("copy"))
