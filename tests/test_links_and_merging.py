"""Chains, version series, merged graphs and covered time against plain Python on random rows."""

import random

from catalogframes.operators.links import follow_to_end, trace_origins
from catalogframes.operators.merging import merge_documents
from catalogframes.operators.spans import covered_spans


def test_single_links(spark):
    rng = random.Random(1)
    follow = {i: rng.choice([None, rng.randrange(300), i + 1 if i < 299 else None, i + 1 if i < 299 else None]) for i in range(300)}
    follow |= {i: i + 1 for i in range(300, 1300)} | {1300: None, 1400: 1400}
    expected = {}
    for i in follow:
        at, seen = i, set()
        while follow[at] is not None and at not in seen:
            seen.add(at)
            at = follow[at]
        expected[i] = (None, None, None) if follow[at] is not None else (f"end of {at}", at, len(seen))
    rows = [(i, n, f"end of {i}" if n is None else None) for i, n in follow.items()]
    found = follow_to_end(spark.createDataFrame(rows, "id long, next long, outcome string"))
    assert {r.id: (r.outcome, r.last, r.steps) for r in found.collect()} == expected


def test_several_links(spark):
    rng = random.Random(2)
    links = {i: {rng.randrange(max(1, i - 9), i) for _ in range(rng.randint(0, 2))} if i > 1 else set() for i in range(200)}
    links[50] |= {53}
    links[53] |= {50}
    links[120] |= {120}
    reach = {i: set(to) for i, to in links.items()}
    for _ in range(8):
        reach = {i: to.union(*(reach[t] for t in to)) for i, to in reach.items()}
    circle = {i for i in links if i in reach[i]}
    depth = {}

    def deep(i):
        if i not in depth:
            depth[i] = 1 + max(map(deep, links[i])) if links[i] else 0
        return depth[i]

    expected = {}
    for i in links:
        loops = bool((reach[i] | {i}) & circle)
        expected[i] = (None, None, True) if loops else (sorted(t for t in reach[i] | {i} if not links[t]), deep(i), False)
    found = trace_origins(spark.createDataFrame([(i,) for i in links], "id long"),
                          spark.createDataFrame([(i, t) for i, to in links.items() for t in to] * 2, "id long, to long"))
    assert {r.id: (r.ends and sorted(r.ends), r.depth, r.loops) for r in found.collect()} == expected


def plain_merge(rows):
    """Refines classes of blank nodes until they are stable."""
    subjects = {(d, s) for d, s, *_ in rows if s.startswith("_:")}
    colour = dict.fromkeys(subjects, 0)
    while True:
        content = {n: set() for n in subjects}
        for d, s, p, o, kind, lang, datatype in rows:
            if (d, s) in subjects:
                content[d, s].add((p, colour.get((d, o), (d, o)) if kind == "bnode" else o, kind, lang, datatype))
        ids = {}
        new = {n: ids.setdefault(frozenset(c), len(ids)) for n, c in content.items()}
        if len(set(new.values())) == len(set(colour.values())):
            break
        colour = new
    first = {}
    for n in sorted(subjects):
        first.setdefault(colour[n], n)

    def name(d, x):
        d, x = first[colour[d, x]] if (d, x) in subjects else (d, x)
        return f"_:{d}/{x[2:]}"

    return {(name(d, s) if s.startswith("_:") else s, p, name(d, o) if kind == "bnode" else o, kind, lang, datatype)
            for d, s, p, o, kind, lang, datatype in rows}


def test_equal_blank_nodes_become_one(spark):
    rng = random.Random(3)
    schema = "doc_id string, s string, p string, o string, o_kind string, lang string, datatype string"
    for trial in range(3):
        rows = []
        for d in range(12):
            for _ in range(rng.randint(1, 14)):
                s = rng.choice(["x", "_:a", "_:b", "_:c", "_:d"])
                o, kind = rng.choice([("v", "literal"), ("v", "iri"), ("_:a", "bnode"), ("_:b", "bnode"), ("_:c", "bnode"), ("_:e", "bnode")])
                rows.append((f"d{d}", s, rng.choice("pq"), o, kind, *(rng.choice([(None, None), ("de", None), (None, "de")]) if kind == "literal" else (None, None))))
        rows += [(f"z{d}", f"_:{d}{i}", "next", f"_:{d}{(i + 1) % (3 + trial)}", "bnode", None, None) for d in "kl" for i in range(3 + trial)]  # circles
        found = merge_documents(spark.createDataFrame(rows, schema)).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_merge(rows)


def test_spans_of_covered_time(spark):
    rng = random.Random(4)
    rows = [("hot", a := rng.randrange(100_000), a + rng.randrange(-5, 120)) for _ in range(1500)]
    rows += [("hot", 5, 90_000)] * 0 + [("rare", 10, 20), ("rare", 31, 31), ("rare", 0, 50), ("late", 7, 7), ("none", None, 4), ("none", 9, 8), ("late", 18, 30), ("late", 41, 42)]
    expected = []
    for key in {k for k, *_ in rows}:
        spans = []
        for a, b in sorted((a, b) for k, a, b in rows if k == key and a is not None and a <= b):
            if spans and a <= spans[-1][1] + 10:
                spans[-1] = [spans[-1][0], max(b, spans[-1][1]), spans[-1][2] + 1]
            else:
                spans.append([a, b, 1])
        expected += [(key, a, b, after, n) for (a, b, n), after in zip(spans, [s[0] for s in spans[1:]] + [None])]
    found = covered_spans(spark.createDataFrame(rows, "theme string, start long, end long"), "theme", joined=10)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
