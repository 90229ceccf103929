"""A harvest run that meets a page without datasets leaves nothing behind, whenever its pages arrive."""

import datetime

from catalogframes.namespaces import DCAT, DCT
from catalogframes.session import new_scratch_path
from catalogframes.sources.tables import SOURCE_PAGES, read_table
from catalogframes.streaming import harvest_stream as HS


def test_stopped_run_is_undone(spark, sf_small):
    tables = [read_table(spark, sf_small, name) for name in
              ("package_dumps", "harvest_sources", "organizations", "vocab_docs")]
    source = tables[1].where("coalesce(config, '') = ''").orderBy("source_id").first()["source_id"]

    def page(number, body):
        return (f"made-up-{number}", source, "made-up-run", number, f"https://pages.example/?page={number}",
                "text/turtle", body, datetime.datetime(2026, 1, number))

    def dataset(name):
        return f'<http://x/{name}> a <{DCAT}Dataset> ; <{DCT}identifier> "{name}" .'

    pages = [page(1, dataset("zz1")), page(2, f"<http://x/c> a <{DCAT}Catalog> ."), page(3, dataset("zz3"))]
    later = [("later", source, "later-run", 1, "https://pages.example/", "text/turtle", dataset("zz1"), datetime.datetime(2026, 2, 1))]

    def harvested(*batches):
        landing, state = new_scratch_path(spark, "landing"), new_scratch_path(spark, "state")
        for i, batch in enumerate(batches):
            spark.createDataFrame(batch, SOURCE_PAGES).coalesce(1).write.parquet(f"{landing}/{i}")
            HS.harvest_stream(spark, f"{landing}/*", state, f"{state}/_checkpoint", *tables)
        last = HS.catalog_history(spark, state).as_of(len(batches) - 1, HS.void_runs(spark, state))
        made = {r["run_id"] for r in last.where("run_id IS NOT NULL").collect()}
        return {(r["guid"], r["action"]) for r in HS.stream_actions(spark, state).collect()}, made

    assert harvested(pages[:1], pages[1:]) == harvested(pages) == (set(), set())
    assert harvested(pages[:1], later, pages[1:]) == ({("zz1", "created")}, {"later-run"})
