"""Training examples from a dialogue, one for each participant's point of view.

For every speaker the whole dialogue is rendered with that speaker as the assistant and the
others as named users.  The mask marks what the assistant says, so that one dialogue of
several people trains each of their parts.  Everything runs in built-in expressions.

A dialogue of any length is rendered whole.  Running sums over range partitions tell where each
turn stands in its dialogue, and a text that no single row should hold comes in parts of bounded
size, to be read one after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogframes.session import materialize

#: A rendered dialogue longer than this comes in several rows.
PART_CHARS = 1 << 20
END = "<|end|>\n"
ASSISTANT = "<|assistant|>\n"


def _plain(text: Column) -> Column:
    """``text`` in which nothing reads as a marker of the template."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, narrators: Sequence[str] = ("system",), part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and ``mask``: the dialogue for each speaker.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``; other columns don't
    matter.  Roles among ``narrators`` keep their own marker and get no example of their own.
    ``mask`` lists the spans of ``text``, as start and end in characters, that the assistant says,
    each with its end marker.

    Nearly always ``part`` is 0 and ``text`` the whole dialogue.  Longer ones than ``part_chars``
    go on in parts 1, 2 and so on, cut between turns; their texts in order make up the dialogue,
    also for speakers who are silent in a part.  ``n_turns`` counts a part's turns.

    Rows that repeat another exactly count once; rows that share a turn number follow in the
    order of role, the text's first 100 characters and a hash.  A turn without a number comes
    first.  A NULL role is a user without a name and gets no example, a NULL text says nothing,
    and a dialogue of narrators alone, like an empty table, gives no rows.  Dialogues without an
    id count as one.
    """
    role = F.col("role")
    head = (F.when(role.isNull(), F.lit("<|user|>\n")).when(role.isin(*narrators), F.concat(F.lit("<|"), role, F.lit("|>\n")))
            .otherwise(F.concat(F.lit("<|user name="), _plain(role), F.lit("|>\n"))))
    said = turns.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", "turn", "role", F.substring("text", 1, 100).alias("opening"), F.xxhash64("text").alias("hash"),
        head.alias("head"), F.concat(_plain(F.col("text")), F.lit(END)).alias("body"))
    said = said.withColumn("size", (F.char_length("head") + F.char_length("body")).cast("long"))
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "opening", "hash")]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    said = materialize(said.repartitionByRange(tasks, F.col("conv_id").asc_nulls_first(), *order).withColumn("task", F.spark_partition_id()), "turns")

    sums = said.groupBy("conv_id", "task").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(F.col("conv_id").alias("of"), F.col("task").alias("in_task"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("conv_id", "task").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (said.withColumn("until", F.sum("size").over(within))
              .join(carried, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("task") == F.col("in_task")))
              .withColumn("at", F.col("carried") + F.col("until") - F.col("size"))
              .withColumn("part", F.floor(F.col("at") / part_chars).cast("int")))
    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("at", "role", "head", "body"))).alias("said"))

    speakers = said.where(role.isNotNull() & ~role.isin(*narrators)).select(
        F.col("conv_id").alias("of"), role.alias("speaker"), F.char_length("head").alias("named")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def own(turn: Column) -> Column:
        return turn["role"].eqNullSafe(F.col("speaker"))

    def span(turn: Column, before: Column) -> Column:
        # ``at`` counts the speaker's turns before this one with their names instead of the assistant's marker.
        start = turn["at"] - F.get("said", F.lit(0))["at"] + (before + 1) * len(ASSISTANT) - before * F.col("named")
        return F.struct(start.cast("int").alias("start"), (start + F.char_length(turn["body"])).cast("int").alias("end"))

    return views.select(
        "conv_id", "speaker", "part", F.size("said").alias("n_turns"),
        F.array_join(F.transform("said", lambda m: F.concat(F.when(own(m), F.lit(ASSISTANT)).otherwise(m["head"]), m["body"])), "").alias("text"),
        F.transform(F.filter("said", own), span).alias("mask"))
