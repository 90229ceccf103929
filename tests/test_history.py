"""The catalog stays readable as it stood after any step; a harvest's versions follow its runs."""

import datetime
import os
import random

from pyspark.sql import functions as F
from catalogframes.operators.history import CatalogHistory
from catalogframes.operators.sequences import numbered
from catalogframes.plans import harvest_queries as H
from catalogframes.session import new_scratch_path

DAY = datetime.datetime(2026, 1, 1)
VERSIONS = "package_id string, revision_at timestamp_ntz, source_id string, run_id string, body string, step long"


def test_every_state_stays_readable(spark):
    rng = random.Random(3)
    history = CatalogHistory(spark, new_scratch_path(spark, "history"))
    state = {f"p{i}": f"stored {i}" for i in range(6)}
    history.start(spark.createDataFrame([(p, DAY, "s", b) for p, b in state.items()], "package_id string, revision_at timestamp_ntz, source_id string, body string"))
    states, without_odd = {-1: dict(state)}, {-1: dict(state)}
    for step in range(7):
        written = {f"p{i}": f"step {step}" for i in rng.sample(range(9), 3)}
        history.add(spark.createDataFrame([("p0", DAY, "s", "r", "to be replaced", step)], VERSIONS))
        history.add(spark.createDataFrame([(p, DAY, "s", f"r{step % 2}", b, step) for p, b in written.items()], VERSIONS))
        states[step] = states[step - 1] | written
        without_odd[step] = without_odd[step - 1] | ({} if step % 2 else written)
        if step in (2, 5):
            history.compact(step)
        void = spark.createDataFrame([("s", "r1")], "source_id string, run_id string")
        for s in states:
            assert {r.package_id: r.body for r in history.as_of(s).collect()} == states[s]
        assert {r.package_id: r.body for r in history.as_of(step, void).collect()} == without_odd[step]
    assert len(list(history.versions(4).where("step = 4").collect())) == 3


def test_numbers_follow_the_order(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("x"), (F.col("id") % 3).alias("y"))
    found = numbered(rows, ["y", "x"]).orderBy("number").collect()
    assert [r.number for r in found] == list(range(5000)) and found == sorted(found, key=lambda r: (r.y, r.x))


def test_versions_of_packages(spark, sf_small):
    target = new_scratch_path(spark, "versions")
    versions = H.catalog_versions_by_run(spark, sf_small, target).collect()
    final = {r.package_id: r for r in H.replay_harvest_runs(spark, sf_small).collect()}
    runs = spark.read.parquet(f"{target}/runs").collect()
    steps = {(r.source_id, r.run_id): r.step for r in runs}
    assert sorted(steps.values()) == list(range(len(runs)))
    by_package = {}
    for v in sorted(versions, key=lambda v: steps[v.source_id, v.run_id]):
        by_package.setdefault(v.package_id, []).append(v)
    assert by_package.keys() == final.keys()
    history = CatalogHistory(spark, target)
    stored = {r.package_id for r in history.as_of(-1).collect()}
    for package, rows in by_package.items():
        assert [v.version for v in rows] == list(range(1, len(rows) + 1))
        assert [v.valid_to for v in rows] == [v.valid_from for v in rows[1:]] + [None]
        assert (rows[-1].title, rows[-1].modified) == (final[package].title, final[package].modified)
        assert rows[0].changed_fields is None and rows[0].action == ("updated" if package in stored else "created")
        for old, new in zip(rows, rows[1:]):
            assert ("title" in new.changed_fields) == (old.title != new.title)
            assert ("modified" in new.changed_fields) == (old.modified != new.modified)
    middle = len(runs) // 2
    reached = {p: [v for v in rows if steps[v.source_id, v.run_id] <= middle] for p, rows in by_package.items()}
    found = {r.package_id: (r.source_id, r.run_id, r.step) for r in history.as_of(middle).collect()}
    assert found.keys() == stored | {p for p, rows in reached.items() if rows}
    assert all(found[p] == (rows[-1].source_id, rows[-1].run_id, steps[rows[-1].source_id, rows[-1].run_id])
               for p, rows in reached.items() if rows)


def _files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def test_steps_added_together_have_few_files(spark):
    versions = spark.range(0, 400, 1, 8).select(
        F.concat(F.lit("p"), F.col("id")).alias("package_id"), F.lit(DAY).cast("timestamp_ntz").alias("revision_at"), F.lit("s").alias("source_id"),
        F.lit("r").alias("run_id"), F.lit("{}").alias("body"), (F.col("id") % 20).alias("step"))
    history = CatalogHistory(spark, new_scratch_path(spark, "history"))
    history.add_steps(versions)
    assert history.versions(19).count() == 400
    assert len(_files(history.folder)) == 20
