"""Replaces personal data by made-up data of the same kind.

Each distinct entity gets one surrogate in the whole corpus, made from a secret key, so
texts still agree with each other on who is who.  Surrogates are unlike one another and
unlike every entity that really occurs: those that collide are made anew, in rounds, until
none do.  Names keep their gender and script, numbers their grouping and leading digits,
and everything its letter case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogframes.llm.text import free_prefix, map_batches
from catalogframes.session import materialize, ship_package

#: Given names by script and gender: they tell a name in a text, and surrogates come from them.
GIVEN = {
    "latin-f": ("Anna Maria Laura Julia Sophie Claire Emma Elena Carmen Lucia Ingrid Petra Alice Helen Sarah Ruth Nina Paula "
                "Sabine Monika Ursula Claudia Susanne Katharina Birgit Heike Renate Stefanie Christine Nicole Martina Andrea Johanna "
                "Marie Isabelle Nathalie Sylvie Camille Chloé Hélène Céline Valérie Françoise Monique Brigitte Juliette Élodie Manon "
                "Mary Jennifer Elizabeth Linda Barbara Susan Jessica Karen Emily Rebecca Margaret Catherine Hannah Olivia Charlotte "
                "Giulia Francesca Chiara Paola Isabel Teresa Marta Cristina Beatriz Lucía Sofía Agnieszka Katarzyna").split(),
    "latin-m": ("Peter Thomas Martin Paul David Daniel Jean Pierre Carlos Miguel Hans Stefan James Robert George Oscar Felix Hugo "
                "Michael Andreas Klaus Jürgen Wolfgang Werner Dieter Markus Matthias Tobias Sebastian Florian Lukas Jonas Heinrich "
                "Jacques François Philippe Nicolas Laurent Olivier Julien Antoine Étienne Guillaume Mathieu Thierry Pascal Luc Benoît "
                "John William Richard Joseph Charles Christopher Matthew Anthony Andrew Steven Kevin Brian Edward Henry Benjamin "
                "Marco Giovanni Giuseppe Antonio José Juan Javier Fernando Alejandro Pablo Luis Piotr Krzysztof").split(),
    "cyrillic-f": "Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана Екатерина Юлия Людмила Галина Дарья".split(),
    "cyrillic-m": "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил Александр Владимир Павел Виктор Юрий".split(),
}
TITLES = {
    "latin": "Dr Prof".split(),
    "latin-f": "Mrs Ms Miss Frau Madame Mme Mademoiselle Mlle Señora Sra".split(),
    "latin-m": "Mr Herr Herrn Monsieur Señor Sr".split(),
    "cyrillic-f": ["Госпожа", "госпожа"],
    "cyrillic-m": ["Господин", "господин"],
}
#: Syllables of invented surnames.
SYLLABLES = {"latin": "bar den fol gar hem jor kel lin mor nas pel rud sol tav ver wen".split(),
             "cyrillic": "бар ден фол гар хем жор кел лин мор нас пел руд сол тав вер вен".split()}

_GENDER = {word: kind for table in (GIVEN, TITLES) for kind, words in table.items() for word in words}
_WORD = re.compile(r"[^\W\d_]+")
_NAME = r"[^\W\d_a-zа-я][^\W\d_]+(?:-[^\W\d_]+)?"
_TITLE = "|".join(word for words in TITLES.values() for word in words)
_PERSON = re.compile(rf"\b(?:(?P<title>{_TITLE})\.?|(?P<given>{'|'.join(w for words in GIVEN.values() for w in words)}))"
                     rf"[ ](?!(?:{_TITLE})\b)(?P<second>{_NAME})(?:[ ](?P<third>{_NAME}))?")
_CAPITALIZED = re.compile(rf"\b{_NAME}")
#: Phone numbers: with a country code; by pairs; an area code and a long group; in one piece; or in groups of three and four.
_PHONE = (r"(?:(?<![\w+])\+|(?<![\w.,+-])00(?=[1-9]))\d(?:[ ./-]?(?:\(0\)[ ]?)?\(?\d\)?){6,13}"
          r"|(?<![\w.,+-])(?:0[1-9]|[6-9]\d\d(?=(?:[ .-]\d\d){3}(?![ .-]?\d)))(?P<gap>[ .-])\d\d(?:(?P=gap)\d\d){2,3}(?![.-]?\d)"
          r"|(?<![\w.,+-])(?:\(0[1-9]\d{0,3}\)[ ]?|0[1-9]\d{0,3}(?:[ ]?[/-][ ]?|[ ]))(?:\d{5,8}|\d{2,4}(?:[ -]\d{2,4}){1,3})(?:-\d{1,4})?"
          r"|(?<![\w.,+-])0[1-9]\d{7,10}"
          r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<!\w)\d{2,4})[ .-]\d{3,4}(?:[ .-]\d{2,4}){1,3}")
_DIRECT = re.compile(
    r"(?P<email>[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<![\w.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"
    r"|(?<!\w)(?P<card>(?!00)\d(?:[ -]?\d){12,18})(?!\w)"
    r"|(?P<date>(?<!\w)\d\d(?P<cut>[./-])\d\d(?P=cut)(?:19|20)\d\d(?!\w))"
    rf"|(?P<phone>{_PHONE})(?!\w)")


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, entity) of all personal data in order; ``entity`` is the same for all spellings.

    A name that the text gives once with a title or given name is found wherever it stands.
    """
    found = []
    if "@" in text or any(map(text.__contains__, "0123456789")):
        for m in _DIRECT.finditer(text):
            kind = next(k for k in ("email", "ip", "card", "date", "phone") if m[k] is not None)
            value = m.group()
            if kind != "date":
                entity = value.lower() if kind == "email" else value if kind == "ip" else re.sub(r"\D", "", value)
                found.append((m.start(), m.end(), kind, entity))
    if not _GENDER.keys().isdisjoint(_WORD.findall(text)):
        found += _names(text)
    found.sort()
    apart, end = [], 0
    for m in found:
        if m[0] >= end:
            apart.append(m)
            end = m[1]
    return apart


def _names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Names after a title or given name, then all other places where the same names stand."""
    known, seen = {}, set()
    for m in _PERSON.finditer(text):
        kind = _GENDER[m["title"] or m["given"]]
        script = kind.partition("-")[0]
        second = script if m["given"] or not m["third"] else _GENDER.get(m["second"], kind)
        for group, what in (("given", kind), ("second", second), ("third", script)):
            if m[group]:
                known.setdefault(m[group].lower(), what)
                seen.add(m.start(group))
                yield m.start(group), m.end(group), what, m[group].lower()
    if not known:
        return
    for m in _CAPITALIZED.finditer(text):
        # A name in a compound or with the s of a genitive is that name too.
        for part in [m] if m.group().lower() in known else _WORD.finditer(text, m.start(), m.end()):
            name, end = part.group().lower(), part.end()
            if name not in known and name.endswith("s"):
                name, end = name[:-1], end - 1
            if name in known and part.start() not in seen and not part.group()[0].islower():
                yield part.start(), end, known[name], name


def invent(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """The surrogate of an entity; later attempts give others, from ever larger pools."""
    noise = int.from_bytes(blake2b(f"{kind}\0{entity}\0{attempt}".encode(), key=key, digest_size=64).digest(), "big")

    def draw(n: int) -> int:
        nonlocal noise
        noise, out = divmod(noise, n)
        return out

    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    if kind == "email":
        user = entity.partition("@")[0]
        user = "".join(digits[draw(10)] if c.isdigit() else letters[draw(26)] if c.isalpha() else c for c in user[:24])
        return f"{user}@{''.join(letters[draw(26)] for _ in range(6))}.example.com"
    if kind == "ip":
        # Private addresses, then reserved ones, then those kept for documentation.
        if attempt < 16:
            return f"{10 if attempt < 8 else 240 + draw(15)}.{draw(256)}.{draw(256)}.{draw(256)}"
        return "2001:db8:" + ":".join(f"{draw(1 << 16):x}" for _ in range(6))
    if kind in ("card", "phone"):
        # The first digit, with the next one after a zero, tells a phone number; many collisions free them.
        first = 0 if attempt >= 32 else 2 if entity[0] == "0" else 1
        kept = 1 if kind == "card" else max(first, len(entity) - 9)
        made = entity[:kept] + "".join(digits[draw(10)] for _ in range(len(entity) - kept + attempt // 48))
        if kind == "card" and _luhn(entity) == 0:
            made = made[:-1] + "0"
            made = made[:-1] + str(-_luhn(made) % 10)
        return made
    if kind in GIVEN:
        names = [GIVEN[kind][draw(len(GIVEN[kind]))] for _ in range(1 + attempt // 8)]
        return "-".join(names).lower()
    return "".join(SYLLABLES[kind][draw(16)] for _ in range(3 + attempt // 8))


def _luhn(number: str) -> int:
    """0 for card numbers with a right check digit."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10


def dress(mention: str, kind: str, surrogate: str) -> str:
    """``surrogate`` in the grouping or letter case of ``mention``."""
    if kind in ("card", "phone"):
        digits = iter(surrogate)
        return "".join([next(digits) if c.isdigit() else c for c in mention] + list(digits))
    if mention.isupper():
        return surrogate.upper()
    return surrogate if kind in ("email", "ip") or mention.islower() else surrogate.title()


def assign(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``entity`` and ``surrogate`` for distinct entities; no surrogate occurs twice.

    None is an entity of the corpus either, but for given names, which many people share;
    even those never stand for themselves.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [invent(key, *row) for row in zip(*(batch.column(c).to_pylist() for c in ("kind", "entity", "attempt")))]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], [*batch.schema.names, "surrogate"])

    real = entities.where(~F.col("kind").isin(*GIVEN)).select("kind", F.col("entity").alias("surrogate"))
    done, waiting = None, entities.withColumn("attempt", F.lit(0))
    while True:
        tried = materialize(map_batches(waiting, run, "kind string, entity string, attempt int, surrogate string"), "surrogates")
        taken = real if done is None else real.unionByName(done.select("kind", "surrogate"))
        first = tried.where("surrogate <> entity").groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(taken, ["kind", "surrogate"], "left_anti")
        first = materialize(first.select("kind", "entity", "surrogate"), "surrogates")
        done = first if done is None else done.unionByName(first)
        waiting = (tried.join(first.select("kind", "entity"), ["kind", "entity"], "left_anti")
                   .select("kind", "entity", (F.col("attempt") + 1).alias("attempt")))
        if waiting.isEmpty():
            return done


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, plus ``n_replaced``, the number of replaced mentions.

    Finds e-mail and IP addresses, phone and card numbers, and names that follow a title or
    begin with a known given name, with all their other mentions in the text.  The same ``key`` gives the same surrogates for the
    same corpus.  A NULL text stays NULL and an empty one empty, both with 0 mentions;
    repeated rows are replaced alike.  Other columns stay; ``n_replaced`` is replaced.
    """
    ship_package(docs.sparkSession)
    p = free_prefix(docs)
    places_, row_, given_ = f"{p}found", f"{p}row", f"{p}given"
    docs = docs.drop("n_replaced").withColumn(places_, F.array().cast("array<struct<start:int,end:int,kind:string,entity:string>>"))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[dict(zip(("start", "end", "kind", "entity"), m)) for m in mentions(t or "")] for t in batch.column("text").to_pylist()]
        at = batch.schema.get_field_index(places_)
        return batch.set_column(at, batch.schema.field(at), pa.array(found, batch.schema.field(at).type))

    found = map_batches(docs, find, docs.schema)
    some = materialize(found.where(F.size(places_) > 0).withColumn(row_, F.expr("uuid()")), "personal-data")
    named = some.select(row_, F.explode(places_).alias("m")).select(row_, "m.kind", "m.entity").distinct()
    given = assign(materialize(named.select("kind", "entity").distinct(), "entities"), key)
    own = (named.join(given, ["kind", "entity"]).groupBy(row_)
           .agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias(given_)))

    def put(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, places, pairs in zip(*(batch.column(c).to_pylist() for c in ("text", places_, given_))):
            surrogate, pieces, end = {(p["kind"], p["entity"]): p["surrogate"] for p in pairs}, [], 0
            for m in sorted(places, key=lambda m: m["start"]):
                if m["start"] >= end:
                    pieces += [text[end:m["start"]], dress(text[m["start"]:m["end"]], m["kind"], surrogate[m["kind"], m["entity"]])]
                    end = m["end"]
            out.append("".join([*pieces, text[end:]]))
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    joined = some.join(own, row_).drop(row_)
    columns = [c for c in docs.columns if c != places_]
    replaced = map_batches(joined, put, joined.schema).select(*columns, F.size(places_).alias("n_replaced"))
    return found.where(F.size(places_) == 0).select(*columns, F.lit(0).alias("n_replaced")).unionByName(replaced)
