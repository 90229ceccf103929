"""N-Triples lines read with built-in expressions, against a reader that goes through them by hand."""

import random
import re

from catalogframes.sources.ntriples import statements_of_lines
from catalogframes.sources.rdf_text import parse_ntriples

GOOD = [
    ("<s><p><o>.", ("s", "p", "o", "iri", None, None)),
    ("\t_:a.b  <p> _:0-· . # more", ("_:a.b", "p", "_:0-·", "bnode", None, None)),
    (r'<s\u0020x> <> "a\\u0041B\U0001F600\t\"\n\r\f\b\' é"@DE-ch .', ("s x", "", 'a\\u0041B\U0001F600\t"\n\r\f\b\' é', "literal", "de-ch", None)),
    ('<s> <p> ""^^<t> .', ("s", "p", "", "literal", None, "t")),
    ('<s> <p> " a . <b> # c " .', ("s", "p", " a . <b> # c ", "literal", None, None)),
    ('<s> <p> "%s" .' % ("long \\t" * 50_000), ("s", "p", "long \t" * 50_000, "literal", None, None)),
]
NOTHING = ["", "  \t", "# <s> <p> <o> .", None]
BAD = ["<s> <p> <o>", "<s> <p> <o> . <s> <p> <o> .", '"s" <p> <o> .', "<s> _:p <o> .", "<s> <p> <o x> .", r'<s> <p> "\x" .',
       r'<s> <p> "\uD83D\uDE00" .', r'<s> <p> "\U0000DC00" .', r'<s> <p> "\U00110000" .', r'<s> <p> "\u12" .', '<s> <p> "a"@ .',
       '<s> <p> "a"b" .', "<s> <p> _:a. .", "<s> <p> 'a' .", '<s> <p> "a" ^^<t> .', "<s> <p> _:-a ."]


def test_terms_escapes_and_bad_lines(spark):
    lines = [line for line, _ in GOOD] + NOTHING + BAD
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").repartition(3)
    good, bad = statements_of_lines(table)
    assert {r.line_id: tuple(r)[1:] for r in good.collect()} == dict(enumerate(terms for _, terms in GOOD))
    assert sorted(r.line for r in bad.collect()) == sorted(BAD)


def test_damaged_lines_are_judged_as_by_the_page_decoder(spark):
    rng = random.Random(9)
    lines = []
    for _ in range(3000):
        line = GOOD[rng.choice([0, 2, 3, 4])][0]
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "", " ", '"', "<", ">", ".", "_", "@", "é"]) + line[at + rng.randint(0, 1):]
        if not re.search(r'" +[@^]|\^ *\^ +<', line):  # the page decoder lets blanks stand within a literal's term
            lines.append(line)
    expected = {}
    for i, line in enumerate(lines):
        try:
            found = parse_ntriples(line)
        except (ValueError, OverflowError):
            continue
        if len(found) == 1:
            expected[i] = tuple(found[0])
    good, _ = statements_of_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    found = {r.line_id: tuple(r)[1:] for r in good.collect()}
    different = [(lines[i], found.get(i), expected.get(i)) for i in range(len(lines)) if found.get(i) != expected.get(i)]
    assert not different, different[:5]
