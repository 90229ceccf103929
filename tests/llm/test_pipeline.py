"""Every stage on made-up documents: odd rows, clashing column names, and empty tables."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, words):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i * 3, int(i % 5 != 0), 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(words[:12])), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_survive_odd_rows(spark, docs, no_docs, folder, words):
    clashing = docs.selectExpr("*", "7 AS score", "8 AS n_lines", "9 AS _id", "'x' AS _version", "5 AS n_dropped", "6 AS __found")
    leak = clashing.where("doc_id = 3").limit(1).selectExpr("999L AS doc_id", f"'{' '.join(words[:12])}' AS text", *clashing.columns[2:])
    given = clashing.unionByName(leak)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        last = number == len(corpus_pipeline.STAGES) - 1
        found = stage(spark, given, folder)
        assert found.columns == given.columns + (["copy"] if last else []), name
        rows = found.collect()
        assert 0 < len(rows) <= 2 * given.count()
        assert {(r.score, r.n_lines, r["_id"], r["_version"], r.n_dropped, r["__found"]) for r in rows} == {(7, 8, 9, "x", 5, 6)}, name
        if name == "benchmark decontamination":
            assert {r.doc_id for r in given.collect()} - {r.doc_id for r in rows} == {999}
        if name == "line dedup":
            assert len(rows) == given.count() and all(r.n_chars == len(r.text) for r in rows)
        assert stage(spark, no_docs, folder).count() == 0


def test_all_stages_in_turn(spark, docs, folder):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"] and mix.count() > 20
