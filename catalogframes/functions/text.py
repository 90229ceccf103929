"""Text cleaning expressions: slugs, URL checks and localized picks."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and their ASCII base letters.

    Built by rule from canonical decomposition over the blocks that hold such letters: a
    letter folds to its base when it is one ASCII letter followed only by combining marks.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and base.isascii() and base.isalpha() and all(unicodedata.combining(c) for c in marks):
            src.append(chr(code))
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTS_FROM, _ACCENTS_TO = _accent_table()
SLUG_MAX = 100


def slug(text: Column) -> Column:
    """URL slug: fold Latin accents, lower-case, trim, white space runs to '-', keep [a-z0-9-], 100 chars."""
    folded = F.lower(F.translate(text, _ACCENTS_FROM, _ACCENTS_TO))
    trimmed = F.regexp_replace(folded, r"^\s+|\s+$", "")
    dashed = F.regexp_replace(trimmed, r"\s+", "-")
    return F.substring(F.regexp_replace(dashed, r"[^a-z0-9-]", ""), 1, SLUG_MAX)


# Characters that N-Triples forbids inside an IRI; all are ASCII.
_IRI_FORBIDDEN = r'[\x00-\x20<>"{}|^`\\]'

_URL_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def escape_iri(text: Column) -> Column:
    """Percent-encode the characters N-Triples forbids in IRIs; Unicode letters are kept."""
    encoded = F.transform(F.split(text, ""), lambda c: F.when(c.rlike(_IRI_FORBIDDEN), F.concat(F.lit("%"), F.hex(c)))
                          .otherwise(c))
    return F.when(text.rlike(_IRI_FORBIDDEN), F.array_join(encoded, "")).otherwise(text)


def clean_url(text: Column) -> Column:
    """The value as an IRI when it has a scheme, '://' and an authority other than '' or '-'; else NULL."""
    authority = F.regexp_extract(text, _URL_RE, 1)
    ok = text.rlike(_URL_RE) & (authority != "") & (authority != "-")
    return F.when(ok, escape_iri(text))


def first_non_empty(values: list[Column]) -> Column:
    """First value that is neither NULL nor ''; '' when none."""
    return F.coalesce(*[F.nullif(v, F.lit("")) for v in values], F.lit(""))


def localized(text_map: Column, priority: tuple[str, ...] = ("de", "fr", "en", "it")) -> Column:
    """First non-empty translation of a language map in the given language order, else ''."""
    return first_non_empty([F.try_element_at(text_map, F.lit(lang)) for lang in priority])
