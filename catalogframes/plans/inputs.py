"""Inputs shared by the query plans: the tables of a catalog folder and the landed pages.

Fetched pages are decoded once per version of the page table and written to Parquet under
the shared scratch folder (``spark.checkpoint.dir``).  Every later job reads that landed
statement table, with filter pushdown and column pruning, instead of decoding again.  The
folder name carries a fingerprint of the input files, so a changed input lands afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogframes.operators.harvest import HarvestInputs
from catalogframes.operators.records import stored_packages
from catalogframes.operators.vocab import Crosswalks, build_crosswalks
from catalogframes.session import fs_exists, fs_signature, fs_touch, materialize, scratch_root
from catalogframes.sources.pages import LandedPages, land_pages
from catalogframes.sources.tables import read_table, table_path

_DONE = "_LANDED"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def landed_pages(spark: SparkSession, base_dir: str) -> LandedPages:
    """The decoded ``source_pages`` of ``base_dir``, landing them first when needed."""
    source = table_path(base_dir, "source_pages")
    target = f"{scratch_root(spark)}/landed-pages/{fs_signature(spark, source)}"
    if not fs_exists(spark, f"{target}/{_DONE}"):
        land_pages(read_table(spark, base_dir, "source_pages", spread=False), target)
        fs_touch(spark, f"{target}/{_DONE}")
    return LandedPages(spark, target)


# Crosswalks already loaded in a running application, by landed folder: their cached
# lookup tables are shared by every job of that application.
_LOADED: dict[tuple[str, str], Crosswalks] = {}


def crosswalks(spark: SparkSession, base_dir: str) -> Crosswalks:
    """The vocabulary crosswalks of ``base_dir``, built once per version of ``vocab_docs``."""
    source = table_path(base_dir, "vocab_docs")
    target = f"{scratch_root(spark)}/crosswalks/{fs_signature(spark, source)}"
    key = (spark.sparkContext.applicationId, target)
    if key not in _LOADED:
        if not fs_exists(spark, f"{target}/_SUCCESS"):
            build_crosswalks(read_table(spark, base_dir, "vocab_docs")).write.mode("overwrite").parquet(target)
        _LOADED[key] = Crosswalks.from_table(spark.read.parquet(target))
    return _LOADED[key]


def harvest_inputs(spark: SparkSession, base_dir: str, cw: Crosswalks | None = None) -> HarvestInputs:
    landed = landed_pages(spark, base_dir)
    return HarvestInputs(
        statements=landed.statements,
        parsed_pages=landed.parsed_pages,
        sources=read_table(spark, base_dir, "harvest_sources"),
        organizations=read_table(spark, base_dir, "organizations"),
        stored=materialize(stored_packages(read_table(spark, base_dir, "package_dumps")).drop("doc"),
                           "stored-packages"),
        crosswalks=cw if cw is not None else crosswalks(spark, base_dir),
    )
