"""Reports over package revisions against plain Python.  All packages are made up."""

import datetime
import json
import random

from catalogframes.operators import archive
from catalogframes.operators.vocab import Crosswalks
from catalogframes.sources.tables import read_table

SCHEMA = "package_id string, revision_at timestamp_ntz, body string"
DAY = datetime.datetime(2026, 1, 1)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_resource_lists(spark):
    rng = random.Random(5)

    def resource(i):
        return {"id": i, "url": rng.choice(["u", "v", None]), "title": rng.choice([{"de": "a", "fr": "b"}, {"fr": "b", "de": "a"}, None])} | rng.choice([{}, {"format": None}])

    bodies, rows = {}, []
    for p in range(20):
        held = []
        for day in range(6):
            held = [r for r in held if rng.random() > 0.2] + [resource(f"r{rng.randrange(30)}") for _ in range(rng.randint(0, 4))]
            if rng.random() < 0.5:
                held.insert(0, held.pop()) if held else None
            listed = held + [resource(None), resource("")]
            bodies[p, day] = {"resources": listed} if p else rng.choice([{}, {"resources": None}])
            rows += [(f"p{p}", DAY + datetime.timedelta(day), json.dumps(bodies[p, day]))] * rng.choice([1, 1, 2])

    def first_of_each(body):
        known = {}
        for r in body.get("resources") or []:
            if r["id"]:
                known.setdefault(r["id"], (r.get("url"), r.get("format"), r.get("title")))
        return known

    expected = {}
    for (p, day), body in bodies.items():
        if day:
            old, new = first_of_each(bodies[p, day - 1]), first_of_each(body)
            places = [list(old).index(i) for i in new if i in old]
            longest = [1] * len(places)
            for i in range(len(places)):
                longest[i] = 1 + max((longest[j] for j in range(i) if places[j] < places[i]), default=0)
            expected[f"p{p}", DAY + datetime.timedelta(day)] = (
                [i for i in new if i not in old], [i for i in old if i not in new], [i for i in new if i in old and old[i] != new[i]],
                len(places) - max(longest, default=0))
    found = archive.resource_list_changes(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(expected) and {(r.package_id, r.revision_at): (r.added, r.removed, r.edited, r.moved) for r in found} == expected
    assert archive.fewest_moves([4, 0, 1, 2, 3]) == 1 and archive.fewest_moves([]) == 0


def test_version_series(spark):
    packages = {"a": ("u/a", []), "b": ("u/b", ["u/a", "u/a", "u/gone"]), "c": ("u/c", ["u/b", "u/a"]), "same": ("u/a", None),
                "none": (None, []), "self": ("u/s", ["u/s"]), "after": ("u/t", ["u/s", "u/a"])}
    rows = [(p, DAY, json.dumps({"state": "active", "uri": u, "is_version_of": older})) for p, (u, older) in packages.items()]
    rows += [("gone", DAY, json.dumps({"state": "deleted", "uri": "u/gone"})), ("a", DAY - datetime.timedelta(1), "{}"), ("broken", DAY, "{")]
    found = {r.package_id: tuple(r)[1:] for r in archive.version_series(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"a": ("u/a", ["u/a"], 0, False, False), "same": ("u/a", ["u/a"], 0, False, False), "b": ("u/b", ["u/a"], 1, False, False),
                     "c": ("u/c", ["u/a"], 2, False, True), "none": (None, [], 0, False, True), "self": ("u/s", None, None, True, False),
                     "after": ("u/t", None, None, True, True)}


def test_suggested_formats(spark, sf_small):
    cw = Crosswalks(read_table(spark, sf_small, "vocab_docs"))
    known = sorted({r.key for r in cw.file_types().collect()})
    media = cw.media_types().first()["key"]
    rng = random.Random(6)
    formats = ["CVS", "a/b/J-son", "", None, media, known[0].upper(), "x" * 5000, "PDF file", "c", "ab"]
    for word in rng.sample(known, min(12, len(known))):
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "é", "q"]) + word[at + 1:]
        formats.append(word)
    rows = [("p", DAY, json.dumps({"state": "active", "resources": [{"format": f} for f in formats + ["CVS"]]}))]
    found = {r.format_key: (r.resources, r.distance, r.suggestions) for r in archive.suggest_formats(spark.createDataFrame(rows, SCHEMA), cw).collect()}
    expected = {}
    for f in formats + ["CVS"]:
        key = (f or "").split("/")[-1].lower().replace(" ", "_").replace("-", "_")
        if key and key not in known and f != media:
            near = {k: distance(key[:200], k) for k in known}
            least = min(near.values())
            expected[key] = (expected.get(key, (0,))[0] + 1, *((least, [k for k in known if near[k] == least]) if least <= 2 else (None, [])))
    assert found == expected


def test_graph_changes(spark):
    def package(p, uri, **more):
        return json.dumps({"state": "active", "uri": uri, "identifier": p, "title": {"de": "T", "fr": ""}} | more)

    site = "https://portal.example"
    res = [{"id": "r1", "url": "http://f.example/a b", "title": {"en": "R"}}, {"id": None, "url": "http://lost.example"}, {"id": "r2", "url": "-"}]
    old = [("p", DAY, package("p", "u/1", is_version_of=["u/0", ""])), ("q", DAY, package("p", "u/1")), ("gone", DAY, package("g", "u/g")), ("none", DAY, package("n", ""))]
    later = DAY + datetime.timedelta(1)
    new = old + [("p", later, package("p", "u/1", resources=res)), ("gone", later, json.dumps({"state": "deleted", "uri": "u/g"}))]
    graphs = [archive.published_graph(spark.createDataFrame(rows, SCHEMA), site) for rows in (old, new)]
    before, after = ({tuple(r) for r in g.collect()} for g in graphs)
    changes = archive.graph_changes(*graphs).collect()
    inserted, deleted = ({tuple(r)[1:] for r in changes if r.change == c} for c in ("insert", "delete"))
    assert len(changes) == len(inserted) + len(deleted) and inserted == after - before and deleted == before - after
    short = {(s.rsplit("/", 1)[-1], p.rsplit("/", 1)[-1].rsplit("#", 1)[-1], o.rsplit("/", 1)[-1], kind, lang) for s, p, o, kind, lang in inserted}
    assert short == {("1", "distribution", "r1", "iri", None), ("1", "distribution", "r2", "iri", None), ("r1", "type", "dcat#Distribution", "iri", None),
                     ("r2", "type", "dcat#Distribution", "iri", None), ("r1", "accessURL", "a%20b", "iri", None), ("r1", "title", "R", "literal", "en")}
    assert {(s, p.rsplit("/", 1)[-1].rsplit("#", 1)[-1], o) for s, p, o, *_ in deleted} == {
        ("u/1", "isVersionOf", "u/0"), ("u/g", "type", "http://www.w3.org/ns/dcat#Dataset"), ("u/g", "identifier", "g"), ("u/g", "title", "T")}
