import random
from collections import Counter

from catalogframes.llm import spelling


def one_edit(word, letters):
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts} | {word[:i] + c + word[i:] for i in cuts for c in letters}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in letters}) - {word}


def plain_variants(words, min_length, min_count, factor):
    n = {w: k for w, k in Counter(w for w in words if w and len(w) >= min_length).items() if k >= min_count}
    letters, rows, forms = set("".join(n)), [], {}
    near = {w: sorted((v for v in one_edit(w, letters) if v in n), key=lambda v: (-n[v], v)) for w in n}
    for w in n:
        forms[w] = near[w][0] if near[w] and n[near[w][0]] >= factor * n[w] else None
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n[w], len(near[w]), n[forms[w]] if forms[w] else None))
    return sorted(rows)


def test_variants_match_brute_force(spark):
    rng = random.Random(11)
    stems = ["".join(rng.choices("abé", k=rng.randint(3, 9))) for _ in range(150)] + ["aaaaaaa", "a", "é" * 150]
    words = []
    for i, stem in enumerate(stems):
        words += [stem] * (40 if i % 5 == 0 else 2)
        variants = sorted(one_edit(stem, "abé"))
        words += [v for v in rng.sample(variants, 4) for _ in range(rng.randint(1, 3))]
    words += [None, "", "lonely"] + ["aaaaaaa"] * 500
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    for length, count, factor in ((4, 2, 3), (1, 1, 10)):
        found = spelling.spelling_variants(table, length, count, factor)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted(map(tuple, found.collect())) == plain_variants(words, length, count, factor)
    assert spelling.spelling_variants(table.where("word = 'nowhere'")).count() == 0


def test_words_of_texts(spark, no_docs):
    docs = spark.createDataFrame([(1, "Été ÉTÉ l'Hôtel-2x ñandú"), (2, None), (3, ""), (None, "a×b")], "doc_id long, text string")
    found = [tuple(r) for r in spelling.words_in(docs).collect()]
    assert found == [(1, "Été"), (1, "ÉtÉ"), (1, "l"), (1, "hôtel"), (1, "x"), (1, "ñandú"), (None, "a×b")]
    assert spelling.words_in(no_docs).count() == 0
