"""The previous row within a key, split over range chunks, against a plain window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from catalogframes.operators.sequences import with_previous
from catalogframes.session import discard, fs_exists, materialize


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot key holding most rows, a few small keys, a key with one row, and NULLs in
    # the first order column and in the values.
    for i in range(900):
        rows.append(("hot", rnd.choice([None, rnd.randint(0, 50)]), f"u{i:04d}", rnd.choice([None, i])))
    for k in range(20):
        for i in range(rnd.randint(1, 6)):
            rows.append((f"k{k:02d}", rnd.randint(0, 3), f"v{k}-{i}", i))
    rows.append(("single", 1, "only", None))
    return rows


def test_with_previous_equals_a_window_over_each_key(spark):
    df = spark.createDataFrame(_rows(), "key string, t int, tie string, v int")
    order = ["t", "tie"]
    w = Window.partitionBy("key").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = sorted((tuple(r) for r in df.select("*", F.lag("tie").over(w).alias("prev_tie"),
                                                F.lag("v").over(w).alias("prev_v")).collect()), key=repr)
    for chunks in (1, 3, 16):
        got = with_previous(df, "key", order, ["tie", "v"], chunks=chunks)
        assert sorted((tuple(r) for r in got.select("key", "t", "tie", "v", "prev_tie", "prev_v").collect()),
                      key=repr) == want


def test_large_table_with_columns_that_are_not_needed(spark):
    rows = spark.range(500_000).selectExpr(
        "if(id % 3 = 0, 'hot', concat('k', id % 9000)) AS key", "xxhash64(id) AS t", "id AS v", "repeat(md5(string(id)), 3) AS more")
    found = with_previous(rows.repartition(7), "key", ["t"], ["v"])
    w = Window.partitionBy("key").orderBy("t")
    wrong = found.withColumn("want", F.lag("v").over(w)).where(~F.col("want").eqNullSafe(F.col("prev_v")))
    assert found.count() == 500_000 and wrong.count() == 0


def test_only_tables_made_in_the_run_are_discarded(spark, tmp_path):
    made, other = materialize(spark.range(3), "made"), str(tmp_path / "other")
    spark.range(3).write.parquet(other)
    folder = made.inputFiles()[0].rsplit("/", 1)[0]
    for table in (made, spark.read.parquet(other)):
        discard(table)
    assert not fs_exists(spark, folder) and fs_exists(spark, other)


def test_hot_key_is_split_over_several_chunks(spark):
    df = spark.createDataFrame(_rows(), "key string, t int, tie string, v int")
    ranged = df.repartitionByRange(8, "key", "t", "tie").withColumn("chunk", F.spark_partition_id())
    assert ranged.where(F.col("key") == "hot").select("chunk").distinct().count() > 1
