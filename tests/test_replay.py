"""All runs at once against the runs applied one after another."""

import random
from dataclasses import replace

from pyspark.sql import functions as F
from catalogframes.operators.records import stored_packages
from catalogframes.operators.replay import accepted_events
from catalogframes.plans.inputs import table


def _one_by_one(events, stored):
    """(guid, run) of accepted datasets with the stored package they update, if any."""
    catalog = {p: dict(ids=[i, g], rev=rev) for p, i, g, rev in stored}
    found = []
    for guid, start, source, run, barred in sorted(events, key=lambda e: (e[1:4], e[0])):
        hits = [(c["ids"].index(guid), -c["rev"], p) for p, c in catalog.items() if guid in c["ids"]]
        package = min(hits)[2] if hits else None
        if package is None:
            if barred:
                continue
            package = f"new {guid}"
        # Any revision made by a run is newer than all stored ones.
        catalog[package] = dict(ids=[guid, guid], rev=1000 + start)
        found.append((guid, run, None if package.startswith("new") else package))
    return sorted(found, key=str)


def test_accepted_events_equal_runs_in_turn(spark):
    rnd = random.Random(5)
    for _ in range(3):
        guids = [f"g{i}" for i in range(12)]
        stored = [(f"p{i}", rnd.choice(guids + [None]), rnd.choice(guids + [None]), rnd.randrange(3)) for i in range(8)]
        events = [(g, start, "s", f"r{start}", rnd.random() < 0.5) for start in range(5) for g in guids if rnd.random() < 0.5]
        left = spark.createDataFrame(events, "guid string, run_start int, source_id string, run_id string, barred boolean")
        right = (spark.createDataFrame(stored, "package_id string, identifier string, guid string, rev int")
                 .withColumn("revision_at", F.timestamp_seconds("rev")))
        got = accepted_events(left, right).collect()
        assert sorted(((r.guid, r.run_id, r.package_id if r.stored else None) for r in got), key=str) == _one_by_one(events, stored)
