"""The texts and labels are made up: shouted texts count as bad ones."""

from pyspark.sql import functions as F

from catalogframes.llm import quality


def test_held_out_documents_are_told_apart(spark, docs, words):
    plain = [(i, " ".join(words[i % 90:i % 90 + 30]), 1) for i in range(0, 600, 2)]
    loud = [(i, " ".join(words[i % 90:i % 90 + 30]).upper() + "!!", 0) for i in range(1, 600, 2)]
    table = spark.createDataFrame(plain + loud, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").unionByName(spark.createDataFrame([(9999, 1), (4, None)], "doc_id long, quality int"))
    model = quality.train(table.where(~quality.held_out()), labels, rows_per_label=150, steps=600)
    found = quality.score(table, model).where(quality.held_out())
    right = found.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count()
    assert right >= 0.95 * found.count() > 50
    odd = quality.score(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_no_labels_and_no_documents(spark, docs, no_docs):
    model = quality.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, model).collect()} == {0.5}
    assert quality.score(no_docs, model).count() == 0


def test_scores_do_not_depend_on_the_order_of_rows(spark, words):
    rows = [(i % 150, " ".join(words[i % 90:i % 90 + 25]), "x") for i in range(180)]  # some ids have two texts
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(3, 0)], "doc_id long, quality int")
    found = []
    for parts, some in ((1, rows), (7, rows[::-1])):
        table = spark.createDataFrame(some, "doc_id long, text string, score string").repartition(parts)
        found.append(sorted(map(tuple, quality.score(table, quality.train(table, labels, steps=50)).collect())))
    assert found[0] == found[1]
