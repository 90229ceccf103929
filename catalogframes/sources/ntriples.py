"""Write statement tables as sharded N-Triples text files (one statement per line), and read
such files back.

Each line is built with built-in string expressions, so the write is a narrow projection
followed by ``write.text``: every task writes its own shard and no data passes through
one place.  IRIs percent-encode the characters N-Triples forbids; literals escape
backslash, quote, newline and carriage return and carry their tag or datatype.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.functions.text import escape_iri


def _literal(text: Column) -> Column:
    escaped = F.replace(F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')),
                                  F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _term(value: Column, kind: Column, lang: Column | None = None, datatype: Column | None = None) -> Column:
    iri = F.concat(F.lit("<"), escape_iri(value), F.lit(">"))
    if lang is None:
        return F.when(value.startswith("_:"), value).otherwise(iri)
    lit = F.concat(_literal(value),
                   F.when(lang.isNotNull() & (lang != ""), F.concat(F.lit("@"), lang))
                   .when(datatype.isNotNull() & (datatype != ""), F.concat(F.lit("^^<"), datatype, F.lit(">")))
                   .otherwise(F.lit("")))
    return F.when(kind == "literal", lit).when(kind == "bnode", value).otherwise(iri)


def ntriples_line(s: str = "s", p: str = "p", o: str = "o", o_kind: str = "o_kind", lang: str = "lang",
                  datatype: str = "datatype") -> Column:
    """The N-Triples line of a statement row."""
    return F.concat_ws(" ", _term(F.col(s), F.lit("iri")), F.concat(F.lit("<"), escape_iri(F.col(p)), F.lit(">")),
                       _term(F.col(o), F.col(o_kind), F.col(lang), F.col(datatype)), F.lit("."))


def write_ntriples(statements: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write one line per distinct statement under ``path`` and return the lines read back."""
    lines = statements.select(ntriples_line().alias("value")).distinct()
    writer = lines.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return statements.sparkSession.read.text(path).withColumnRenamed("value", "line")


# ----------------------------------------------------------------------------- reading

# The line grammar of N-Triples 1.1 as regular expressions.  Possessive quantifiers keep long
# literals from being tried again and again.  Escapes of surrogates name no character.
_UCHAR = r"\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}|\\U00(?:0[0-9a-fA-F]|10)(?<!\\U0000(?=[dD][89a-fA-F]))[0-9a-fA-F]{4}"
_IRI = rf"<[^\x00-\x20<>\"{{}}|^`\\]*+(?:(?:{_UCHAR})[^\x00-\x20<>\"{{}}|^`\\]*+)*+>"
_QUOTED = rf"\"[^\"\\\n\r]*+(?:(?:\\[tbnrf\"'\\]|{_UCHAR})[^\"\\\n\r]*+)*+\""
_LETTER = (r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}-\x{200D}\x{2070}-\x{218F}"
           r"\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}_:0-9")
_INNER = rf"{_LETTER}\-\x{{B7}}\x{{300}}-\x{{36F}}\x{{203F}}-\x{{2040}}"
_BLANK_NODE = rf"_:[{_LETTER}](?:[{_INNER}.]*[{_INNER}])?"
_STATEMENT = (rf"^[ \t]*({_IRI}|{_BLANK_NODE})[ \t]*({_IRI})[ \t]*(?:({_IRI}|{_BLANK_NODE})|({_QUOTED})"
              rf"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^({_IRI}))?)[ \t]*\.[ \t]*(?:#[^\n\r]*)?$")
_NOTHING = r"^[ \t]*(?:#[^\n\r]*)?$"

_NAMED = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}


def _unescaped(text: Column) -> Column:
    """``text`` with its escapes replaced by the characters that they name."""
    parts = F.regexp_extract_all(text, F.lit(r"[^\\]+|\\u.{4}|\\U.{8}|\\."), F.lit(0))

    def plain(piece: Column) -> Column:
        number = F.lpad(F.substring(piece, 3, 8), 8, "0")
        named = F.translate(F.substring(piece, 2, 1), "".join(_NAMED), "".join(_NAMED.values()))
        return (F.when(~piece.startswith("\\"), piece)
                .when(F.lower(F.substring(piece, 2, 1)) == "u", F.decode(F.unhex(number), "UTF-32")).otherwise(named))

    return F.when(text.contains("\\"), F.array_join(F.transform(parts, plain), "")).otherwise(text)


def statements_of_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """The statements on ``lines``, and the lines that are neither a statement nor empty nor a comment.

    Each row is judged alone.  Statements have the other columns of ``lines`` and ``s``, ``p``,
    ``o``, ``o_kind`` (``iri``, ``bnode`` or ``literal``), ``lang`` (in lower case) and
    ``datatype``, with all escapes decoded; they replace columns of these names.  Relative IRIs
    are accepted.  NULL counts as empty.  Only built-in expressions take part.
    """
    names = ["s", "p", "o", "o_kind", "lang", "datatype"]
    kept = lines.where(~F.col(line).rlike(_NOTHING))
    # One match for all terms: no term can hold a line feed, so it parts them.
    judged = kept.withColumn("_terms", F.when(F.col(line).rlike(_STATEMENT), F.split(F.regexp_replace(
        line, _STATEMENT, "$1\n$2\n$3\n$4\n$5\n$6"), "\n")))

    def term(i: int) -> Column:
        return F.nullif(F.get("_terms", F.lit(i)), F.lit(""))

    def inner(c: Column) -> Column:  # without the brackets of an IRI or the quotes of a literal
        return _unescaped(F.when(c.startswith("_:"), c).otherwise(F.substr(c, F.lit(2), F.char_length(c) - 2)))

    kind = F.when(term(3).isNotNull(), F.lit("literal")).when(term(2).startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))
    good = judged.where(F.col("_terms").isNotNull()).select(
        *[c for c in lines.columns if c != line and c not in names], inner(term(0)).alias("s"), inner(term(1)).alias("p"),
        inner(F.coalesce(term(2), term(3))).alias("o"), kind.alias("o_kind"), F.lower(term(4)).alias("lang"),
        inner(term(5)).alias("datatype"))
    return good, judged.where(F.col("_terms").isNull()).drop("_terms")


def read_ntriples(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The statements of N-Triples text files, and the lines that are none (see ``statements_of_lines``)."""
    return statements_of_lines(spark.read.text(path).withColumnRenamed("value", "line"))
