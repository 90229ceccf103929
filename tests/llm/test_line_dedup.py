from collections import defaultdict

from catalogframes.llm.line_dedup import drop_shared_lines, line_bitmaps

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, min_docs=3):
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(-1e9 if r[0] is None else r[0])
    gone = lambda r, line: len(h := holders.get(key(line), ())) >= min_docs and max(h) != r[0]
    return sorted(((r[0], "\n".join(x for x in (r[1] or "").split("\n") if not gone(r, x))) for r in rows), key=str)


def test_shared_lines_stay_in_one_document(docs, rows):
    for min_docs in (2, 3, 5):
        found = drop_shared_lines(docs, min_docs=min_docs)
        assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == expected(rows, min_docs)
    assert set(docs.columns) <= set(found.columns)


def test_bitmaps_mark_dropped_lines_of_long_documents(spark):
    text = "\n".join("a line that three documents share" if i in (0, 64, 700) else f"own {i}" for i in range(900))
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string")
    maps = line_bitmaps(docs).collect()
    assert sorted(m.doc_id for m in maps) == [0, 1, 2] and {m.n_dropped for m in maps} == {3}
    assert len(maps[0].dropped) == 3  # words without a dropped line are only counted


def test_no_documents(no_docs):
    assert drop_shared_lines(no_docs).count() == 0
