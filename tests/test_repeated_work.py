"""Costly steps are planned once, however many fields read their result."""

from __future__ import annotations

from datetime import datetime

from catalogframes.functions.dates import with_date_bounds
from catalogframes.namespaces import XSD
from catalogframes.operators.harvest import detect_changes
from catalogframes.operators.records import typed_packages
from catalogframes.plans.upkeep_queries import stale_datasets_by_source


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stored_body_is_parsed_once(spark):
    rows = [("a", '{"state": "active", "identifier": "x@org"}'), ("b", '{"state": "deleted"}'), ("c", "[1]"), ("d", "no json")]
    latest = spark.createDataFrame([(package, datetime(2026, 1, 1), "src", body) for package, body in rows],
                                   "package_id string, revision_at timestamp, source_id string, body string")
    stored = typed_packages(latest, active_only=False)
    assert sorted((r.package_id, r.identifier, r.state) for r in stored.collect()) == [("a", "x@org", "active"), ("b", None, "deleted")]
    assert [r.package_id for r in typed_packages(latest).collect()] == ["a"]
    assert _plan(typed_packages(latest).drop("doc")).lower().count("parsejson") == 1


def test_date_text_is_taken_apart_once(spark):
    rows = [("2024-02", XSD + "gYearMonth"), ("2024-05-06T07:08:09Z", XSD + "dateTime"), ("2024-05-06T07:08:60Z", XSD + "dateTime")]
    dated = with_date_bounds(spark.createDataFrame(rows, "o string, dt string"), "o", "dt", start="first", end="last")
    assert [(r.first, r.last) for r in dated.select("first", "last").collect()] == [
        ("2024-02-01T00:00:00", "2024-02-29T23:59:59.999999"), ("2024-05-06T07:08:09+00:00",) * 2, (None, None)]
    plan = _plan(dated)
    assert plan.count("regexp_extract(") == 0 and plan.count("$1|$2") == 1 and "format_string(" not in plan


def test_changes_take_each_date_apart_once(spark):
    pairs = spark.createDataFrame([("src", g, p, "d", g, "u", None, 2) for g, p in (("a", "p"), ("b", "q"))],
                                  "source_id string, guid string, package_id string, doc_id string, node string, url string, modified string, n_in int")
    resources = spark.createDataFrame(
        [("d", g, i, "t", f"u{i}", None, day) for g, days in (("a", ("2026-01-01", "2026-01-03")), ("b", ("2026-01-01", "2026-01-02T00:00:00")))
         for i, day in enumerate(days)],
        "doc_id string, node string, position int, target string, url string, download_url string, modified string")
    stored = spark.createDataFrame([(p, "u", None, [(f"r{i}", f"u{i}", None, f"2026-01-0{i + 1}") for i in range(2)]) for p in ("p", "q")],
                                   "package_id string, url string, modified string, "
                                   "resources array<struct<id:string,url:string,download_url:string,modified:string>>")
    found = detect_changes(pairs, resources, stored)
    assert sorted((r.guid, r.changed, r.reason, r.message) for r in found.collect()) == [
        ("a", True, 6, "resource modified date changed: 2026-01-03"), ("b", False, None, None)]
    assert _plan(found).count("$1|$2") == 4


def test_stale_datasets_take_each_date_apart_once(spark, sf_small):
    assert _plan(stale_datasets_by_source(spark, sf_small)).count("$1|$2") == 1
