"""The catalog as its stored state plus the packages that each later step wrote.

A step (a harvest run or a batch of a stream) writes only the packages that it touches, each
to the step's own folder, so writing costs what changed and not what is stored.  Reading takes
each package's newest version up to the step asked for, so the catalog stays readable as it
stood after any step.  Steps that turn out to be void can be left out when reading.

Many steps mean many small files.  ``compact`` writes all versions so far once more, sorted by
package in few files; since no version is dropped, every earlier state reads as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogframes.session import fs_exists

VERSION = ["package_id", "revision_at", "source_id", "run_id", "body"]
_SCHEMA = T.StructType([T.StructField("package_id", T.StringType()), T.StructField("revision_at", T.TimestampNTZType()),
                        *[T.StructField(c, T.StringType()) for c in VERSION[2:]], T.StructField("step", T.LongType())])
#: The step of what was stored before the first one.
BASE = -1


class CatalogHistory:
    """Versions of packages under ``folder``; steps are whole numbers from 0 in the order of time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def start(self, stored: DataFrame) -> None:
        """Writes the latest revisions of the stored packages as the state before the first step."""
        self.add(stored.select("package_id", "revision_at", "source_id", F.lit(None).cast("string").alias("run_id"), "body",
                               F.lit(BASE).cast("long").alias("step")))

    def add(self, versions: DataFrame) -> None:
        """Writes ``versions`` (``VERSION`` and ``step``), one a step and package; a step written before is replaced."""
        (versions.select(*VERSION, "step").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("step").parquet(f"{self.folder}/steps"))

    def add_steps(self, versions: DataFrame) -> None:
        """As ``add``, for many steps at once: each gets one file, or several if it is large, not one a task."""
        self.add(versions.hint("rebalance", "step"))

    def compact(self, through: int) -> None:
        """Lays out all versions up to step ``through`` anew."""
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (self.versions(through).repartitionByRange(parts, "package_id", "step").sortWithinPartitions("package_id", "step")
         .write.mode("overwrite").parquet(f"{self.folder}/compacted/through={through}"))

    def versions(self, step: int) -> DataFrame:
        """All versions up to ``step``, with their ``step``."""
        done = BASE - 1
        rows = self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/steps").where(F.col("step") <= step)
        if fs_exists(self.spark, f"{self.folder}/compacted"):
            done = self._compacted(step)
        if done < BASE:
            return rows
        compacted = self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/compacted/through={done}")
        return compacted.where(F.col("step") <= step).unionByName(rows.where(F.col("step") > done))

    def _compacted(self, step: int) -> int:
        """The last compaction that ends at ``step`` or before; one row per compaction is looked at."""
        found = self.spark.read.schema("through long").parquet(f"{self.folder}/compacted")
        last = found.where(F.col("through") <= step).agg(F.max("through")).first()[0]
        return BASE - 1 if last is None else last

    def as_of(self, step: int, void_runs: DataFrame | None = None) -> DataFrame:
        """The whole catalog after ``step``: every package's newest version, with its ``step``.

        Versions from ``void_runs`` (``source_id``, ``run_id``) count as never written.
        """
        rows = self.versions(step)
        if void_runs is not None:
            rows = rows.join(void_runs.select("source_id", "run_id"), ["source_id", "run_id"], "left_anti")
        newest = F.max_by(F.struct(*VERSION[1:], "step"), F.struct("step", F.xxhash64("body")))
        return rows.groupBy("package_id").agg(newest.alias("v")).select("package_id", "v.*")
