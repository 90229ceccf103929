"""Jobs over stored packages and pages leave their tables in the folder that the caller names."""

import datetime

from catalogframes.namespaces import DCAT
from catalogframes.plans import harvest_queries as H
from catalogframes.session import new_scratch_path
from catalogframes.sources.tables import PACKAGE_DUMPS, SOURCE_PAGES


def test_damaged_bodies_are_quarantined(spark):
    base, target = new_scratch_path(spark, "base"), new_scratch_path(spark, "target")
    # Made up for the test; the last two bodies are damaged on purpose.
    bodies = {"p1": '{"name": "one", "title": "One"}', "p2": '{"name": "tw', "p3": "[1]"}
    rows = [{"package_id": k, "revision_at": datetime.datetime(2026, 1, 1), "source_id": "s", "body": v} for k, v in bodies.items()]
    spark.createDataFrame(rows, PACKAGE_DUMPS).write.parquet(f"{base}/package_dumps.parquet")
    records = H.load_portal_records(spark, base, target).collect()
    assert [(r["package_id"], r["name"]) for r in records] == [("p1", "one")]
    read = lambda name: spark.read.parquet(f"{target}/{name}").collect()
    assert read("records") == records and {r["package_id"]: r["body"] for r in read("latest_revisions")} == bodies
    assert {r["package_id"]: r["body"] for r in read("quarantine")} == {k: bodies[k] for k in ("p2", "p3")}


def test_page_rejects_name_the_stopped_runs(spark):
    base, target = new_scratch_path(spark, "base"), new_scratch_path(spark, "target")
    # Made up for the test; the second page is damaged on purpose.
    bodies = [f"<http://x/c> a <{DCAT}Catalog> .", "<http://x/c> a <", f"<http://x/d> a <{DCAT}Dataset> ."]
    pages = [(f"d{i}", "s", f"run{i}", 1, f"https://pages.example/{i}", "text/turtle", body, datetime.datetime(2026, 1, 1))
             for i, body in enumerate(bodies)]
    spark.createDataFrame(pages, SOURCE_PAGES).write.parquet(f"{base}/source_pages.parquet")
    rejects = H.reject_bad_pages(spark, base, target).collect()
    assert {(r["doc_id"], r["stops_run"]) for r in rejects} == {("d0", True), ("d1", False)}
    assert sorted(spark.read.parquet(f"{target}/page_rejects").collect()) == sorted(rejects)
    assert [tuple(r) for r in spark.read.parquet(f"{target}/stopped_runs").collect()] == [("s", "run0")]
