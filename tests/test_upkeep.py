"""Upkeep reports against plain loops over the same small tables."""

from collections import defaultdict

from catalogframes.plans import harvest_queries as H
from catalogframes.plans import upkeep_queries as U
from catalogframes.plans.inputs import landed_pages, table
from catalogframes.operators.records import stored_packages


def test_incomplete_runs(spark, sf_mid):
    pages = {r.doc_id: r for r in table(spark, sf_mid, "source_pages").drop("content").collect()}
    bad = {r.doc_id: r.reason for r in H.reject_bad_pages(spark, sf_mid).collect()}
    expected, passed = defaultdict(int), defaultdict(set)
    for r in H.summarize_pagination(spark, sf_mid).collect():
        if (r["count"] or "").isdigit() and (r["items_per_page"] or "").isdigit() and int(r["items_per_page"]):
            p = pages[r.doc_id]
            expected[p.source_id, p.run_id] = max(expected[p.source_id, p.run_id], -(-int(r["count"]) // int(r["items_per_page"])))
    for p in pages.values():
        if p.doc_id not in bad:
            passed[p.source_id, p.run_id].add(p.page_no)
    missing = {run: [n for n in range(1, most + 1) if n not in passed[run]] for run, most in expected.items()}
    found = {(r.source_id, r.run_id): r.missing_pages for r in U.incomplete_harvest_runs(spark, sf_mid).collect()}
    assert found == {run: pages for run, pages in missing.items() if pages}


def test_orphaned_packages(spark, sf_mid):
    _, _, nodes = H._all_incoming(spark, sf_mid)
    keys = {k for r in nodes.select("identifier", "identifier_out", "guid").collect() for k in r if k is not None}
    heard = {r.source_id for r in landed_pages(spark, sf_mid).parsed_pages.select("source_id").distinct().collect()}
    stored = stored_packages(table(spark, sf_mid, "package_dumps")).select("package_id", "source_id", "identifier", "guid").collect()
    expected = {p.package_id for p in stored if p.source_id in heard and p.identifier not in keys and p.guid not in keys}
    assert {r.package_id for r in U.orphaned_packages(spark, sf_mid).collect()} == expected


def test_stale_datasets_grow_fewer_with_more_days(spark, sf_mid):
    rows = U.stale_datasets_by_source(spark, sf_mid, 30).collect()
    assert all(r.age_days >= 30 for r in rows) and len({(r.doc_id, r.node) for r in rows}) == len(rows)
    later = {(r.doc_id, r.node) for r in U.stale_datasets_by_source(spark, sf_mid, 60).collect()}
    assert later == {(r.doc_id, r.node) for r in rows if r.age_days >= 60}


def test_barred_packages_are_listed_once_a_reason(spark, sf_mid):
    rows = U.packages_barred_by_exclusions(spark, sf_mid).collect()
    assert len({(r.package_id, r.reason) for r in rows}) == len(rows) and all(r.match for r in rows)
