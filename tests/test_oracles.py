"""Queries whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from catalogframes.plans import analytics_queries as A
from catalogframes.plans import export_queries as X
from catalogframes.plans import graph_queries as G
from catalogframes.plans import harvest_queries as H
from tests.helpers import duck, rows_of_duck, rows_of_spark

CASES = [
    (G.select_dataset_nodes, G.SELECT_DATASET_NODES_SQL),
    (G.pivot_first_values, G.PIVOT_FIRST_VALUES_SQL),
    (G.dedupe_statements, G.DEDUPE_STATEMENTS_SQL),
    (G.attach_distributions, G.ATTACH_DISTRIBUTIONS_SQL),
    (G.invalid_url_report, G.INVALID_URL_REPORT_SQL),
    (H.latest_package_revisions, H.LATEST_PACKAGE_REVISIONS_SQL),
    (A.translation_coverage, A.TRANSLATION_COVERAGE_SQL),
    (G.pivot_value_lists, G.PIVOT_VALUE_LISTS_SQL),
    (G.project_distributions, G.PROJECT_DISTRIBUTIONS_SQL),
    (G.resolve_qualified_relations, G.RESOLVE_QUALIFIED_RELATIONS_SQL),
    (G.resolve_contact_points, G.RESOLVE_CONTACT_POINTS_SQL),
    (G.clean_urls, G.CLEAN_URLS_SQL),
    (X.canonicalize_dataset_uris, X.CANONICALIZE_DATASET_URIS_SQL),
    (X.emit_dcat_themes, X.EMIT_DCAT_THEMES_SQL),
    (X.emit_dcat_contacts, X.EMIT_DCAT_CONTACTS_SQL),
    (G.group_keywords, G.GROUP_KEYWORDS_SQL),
    (G.collect_tags, G.COLLECT_TAGS_SQL),
    (A.top_keywords_by_language, A.TOP_KEYWORDS_BY_LANGUAGE_SQL),
    (G.localize_titles, G.LOCALIZE_TITLES_SQL),
    (G.resolve_relations, G.RESOLVE_RELATIONS_SQL),
    (X.canonicalize_resource_uris, X.CANONICALIZE_RESOURCE_URIS_SQL),
    (X.emit_distribution_urls, X.EMIT_DISTRIBUTION_URLS_SQL),
    (X.emit_schemaorg_coverage, X.EMIT_SCHEMAORG_COVERAGE_SQL),
    (G.resolve_publishers, G.RESOLVE_PUBLISHERS_SQL),
    (G.pivot_multilingual_text, G.PIVOT_MULTILINGUAL_TEXT_SQL),
    (H.package_revision_changes, H.PACKAGE_REVISION_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", [c for c in CASES if c[1] is not None], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    base = f"{data_root}/{scale}"
    df = query(spark, base)
    cols = df.columns
    assert rows_of_spark(df, cols) == rows_of_duck(duck(base), sql, cols)


@pytest.mark.parametrize("query,sql", [c for c in CASES if c[1] is not None], ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    base = f"{data_root}/odd"
    df = query(spark, base)
    cols = df.columns
    assert rows_of_spark(df, cols) == rows_of_duck(duck(base), sql, cols)
