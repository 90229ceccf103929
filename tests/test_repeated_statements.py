"""Repeated statements of a document; all statements are made up for the test."""

from pyspark.sql import functions as F

from catalogframes.operators.graph import dedupe_statements
from catalogframes.sources.tables import TRIPLES


def test_more_statements_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("catalogframes.operators.graph.STATEMENTS_PER_TASK", 100)
    rows = [("d", n, "s", "p", str(n % 2000), "literal", "DE", None) for n in range(4000)]
    found = dedupe_statements(spark.createDataFrame(rows, TRIPLES))
    assert found.rdd.getNumPartitions() == 40
    assert found.agg(F.count("*"), F.max("ord"), F.min("lang")).first()[:] == (2000, 1999, "de")
