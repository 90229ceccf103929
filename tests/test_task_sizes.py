"""Tasks and files stay small when the page table grows.  All pages are made up for the test."""

import datetime
import os

from pyspark.sql import functions as F

from catalogframes.session import new_scratch_path
from catalogframes.sources import pages as P
from catalogframes.sources.tables import SOURCE_PAGES

DAY = datetime.datetime(2026, 1, 1)


def _files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


def _pages(spark, sources, pages, text):
    rows = [(f"d{s}-{n}", f"s{s:02}", f"r{s}", n, "http://x/", "application/n-triples", text, DAY)
            for n in range(pages) for s in range(sources)]
    return spark.createDataFrame(rows, SOURCE_PAGES).repartition(8)


def test_tasks_decode_bounded_text(spark, monkeypatch):
    monkeypatch.setattr(P, "TEXT_PER_TASK", 1000)
    dealt = P.by_source(_pages(spark, 2, 200, "x" * 100))
    sizes = [r[0] for r in dealt.groupBy(F.spark_partition_id()).agg(F.sum(F.length("content"))).select("sum(length(content))").collect()]
    assert sum(sizes) == 40_000 and max(sizes) <= 4000


def test_landed_sources_have_few_files(spark):
    target = new_scratch_path(spark, "landed")
    landed = P.land_pages(_pages(spark, 20, 10, "<http://x/a> <http://x/p> 'v' ."), target)
    assert landed.statements.count() == 200
    assert len(_files(f"{target}/statements")) <= 20 + 2 * 8


def test_statements_are_written_by_the_tasks_that_decode(spark, monkeypatch):
    monkeypatch.setattr(P, "TEXT_PER_TASK", 1000)
    text = "<http://x/a> <http://x/p> 'v' ."
    landed = P.land_pages(_pages(spark, 1, 1200, text), new_scratch_path(spark, "landed"))
    pages = [r["count"] for r in landed.statements.groupBy(F.input_file_name()).count().collect()]
    assert sum(pages) == 1200 and max(pages) <= 4 * 1000 / len(text)


def test_pages_without_statements_are_no_statements(spark):
    pages = _pages(spark, 2, 3, "<http://x/a> <http://x/p> 'v' .")
    pages = pages.withColumn("content", F.expr("CASE page_no WHEN 1 THEN '# nothing' WHEN 2 THEN '?' ELSE content END"))
    landed = P.land_pages(pages, new_scratch_path(spark, "landed"))
    assert sorted(r.doc_id for r in landed.statements.collect()) == ["d0-0", "d1-0"]
    assert sorted(r.doc_id for r in landed.parsed_pages.collect()) == ["d0-0", "d0-1", "d1-0", "d1-1"]
    assert sorted((r.doc_id, r.reason) for r in landed.rejects.collect()) == [("d0-2", "parse error"), ("d1-2", "parse error")]
