import re

from catalogframes.llm import decontaminate
from catalogframes.llm.decontaminate import benchmark_hits, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def test_hits_match_brute_force(spark, rows, words, monkeypatch):
    passage, short = " ".join(words[:25]), "Kurze, Frage"
    items = [(1, passage), (2, short), (3, None), (4, " ?! "), (5, " ".join(words[10:22])), (6, " ".join(["na"] * 14)), (7, passage)]
    texts = [*[r[1] for r in rows], "x " + passage.upper() + " y " + passage, "kurze frage kurze: FRAGE", " ".join(words[3:12]),
             " ".join(words[3:13]), " ".join(["na"] * 40), "kurze\0frage", " ".join(words[:5]) + " - " + " ".join(words[5:11])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "number")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 24, 150):  # in one block and in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = {r.number: r for r in benchmark_hits(docs, benchmark).collect()}
        for number, text in enumerate(texts):
            own, hit, held = words_of(text), set(), set()
            for item, wanted in items:
                want = words_of(wanted)
                n = min(10, len(want))
                for i in range(len(want) - n + 1 if n else 0):
                    for j in range(len(own) - n + 1):
                        if own[j:j + n] == want[i:i + n]:
                            hit.update(range(j, j + n))
                            held.add(str(item))
            r = found[number]
            assert (r.n_words, r.n_hit, {h.item_id for h in r.hits}) == (len(own), len(hit), held)
    longest = max(found[len(rows)].hits, key=lambda h: h.n_words)
    assert (longest.n_words, longest.item_word) == (25, 0)
    assert drop_contaminated(docs, benchmark).count() == sum(not r.n_hit for r in found.values())


def test_empty_tables(spark, docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(no_docs, nothing).count() == 0
    assert drop_contaminated(docs, nothing).count() == docs.count()
