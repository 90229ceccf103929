"""Results do not depend on how rows are partitioned or on the session time zone."""

from __future__ import annotations

import os

import pytest

from catalogframes.plans import export_queries as X
from catalogframes.plans import graph_queries as G
from tests.helpers import rows_of_spark

QUERIES = [G.import_landed_triples, X.export_dcat_graph, G.resolve_temporal_coverage]


def _rows(df):
    return rows_of_spark(df, df.columns)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows_under_other_partitioning_and_time_zone(spark, data_root, query):
    base = os.path.join(data_root, "odd")
    conf = spark.conf
    before = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    want = _rows(query(spark, base))
    try:
        conf.set("spark.sql.shuffle.partitions", "3")
        conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _rows(query(spark, base))
    finally:
        for k, v in before.items():
            conf.set(k, v)
    assert got == want
