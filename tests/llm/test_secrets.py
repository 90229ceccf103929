"""All credentials here are made up from random numbers."""

import random

from pyspark.sql import functions as F

from catalogframes.llm import secrets


def made_up(rng, words):
    value = "".join(rng.choices("0123456789abcdef", k=40))
    if rng.random() < 0.5:
        return "a/config.ini", " ".join(rng.sample(words, 3)) + ' token = "', value, '" ' + rng.choice(words), True
    kind = rng.choice(["commit ", "path "])
    return "a/notes.txt", " ".join(rng.sample(words, 3)) + " " + kind, value if kind == "commit " else "/".join(rng.sample(words, 5)) + "/index", " x", False


def test_held_out_findings_are_told_apart(spark, docs, words):
    rng = random.Random(2)
    rows = [made_up(rng, [w for w in words if w.isascii()]) for _ in range(900)]
    columns = "path string, before string, candidate string, after string, is_secret boolean"
    odd = [(None, None, None, None, True), ("p", "b", "c" * 20, None, None), (None, None, "d" * 20, None, False)]
    forest = secrets.train(spark.createDataFrame(rows[:600] + odd, columns), trees=15)
    right = sum((forest.score(*r[:4]) >= 0.5) == r[4] for r in rows[600:])
    assert right >= 0.95 * 300

    secret = next(r for r in rows[600:] if r[4])
    texts = [(1, "é " + secret[1] + secret[2] + secret[3]), (2, None), (3, ""), (1, "nothing")]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), forest).where("is_secret").collect()
    (hit,) = found
    assert texts[0][1][hit.start:hit.end] == secret[2] and hit.preview == secret[2][:4]
    assert secrets.find_secrets(docs.limit(0), forest).count() == 0


def test_short_passwords_are_found(spark):
    rng = random.Random(3)
    signs = "abcdefghkmnpqrstuvwxyzABCDEFGHKLMNPQRSTUVWXYZ23456789!#$%"
    make = lambda: "".join(rng.choices(signs, k=rng.randint(7, 12))) + rng.choice("!#$%7")
    plain = "reset manager policy field bucket ring page form settings strength".split()
    rows = []
    for _ in range(150):
        rows += [("a", "set password: ", make(), " now", True), ("a", 'the secret = "', make(), '" now', True),
                 ("a", "at db://app:", make(), "@db.example.com/x", True), ("a", "the password ", rng.choice(plain), " is here", False),
                 ("a", "a token ", rng.choice(plain), " was here", False)]
    forest = secrets.train(spark.createDataFrame(rows, "path string, before string, candidate string, after string, is_secret boolean"), trees=15)
    texts = [("set password: ", "k7$Rm!x9", " now"), ('the secret = "', "Zp4#vT2%q", '" now'), ("at db://app:", "w8Kd!3", "@db.example.com/x")]
    docs = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)] + [(9, "the password policy is here")], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end): r for r in secrets.find_secrets(docs, forest, F.lit("a")).collect() if r.is_secret}
    assert set(found) == {(i, len(a), len(a + b)) for i, (a, b, _) in enumerate(texts)}
    assert all(len(r.preview) < 3 for r in found.values())


def test_values_after_key_words_are_candidates():
    for text, value in (("PASSWORD=hunter2", "hunter2"), ('{"db_password": "a b!c"}', "a b!c"), ("Passwort ist geheim1!, ja", "geheim1!"),
                        ("secret token: x1", "x1"), ("redis://:p@ss@host/0", "p@ss")):
        assert value in [text[a:b] for a, b in secrets.candidates(text)]
    assert secrets.candidates("nothing to see") == []


def test_nothing_to_learn_from(spark, no_docs):
    none = spark.createDataFrame([], "path string, before string, candidate string, after string, is_secret boolean")
    forest = secrets.train(none)
    text = spark.createDataFrame([(1, "password = 'Zx81kqPl0v!7'")], "doc_id long, text string")
    assert {r.score for r in secrets.find_secrets(text, forest).collect()} == {0.0}
    assert secrets.find_secrets(no_docs, forest).count() == 0
