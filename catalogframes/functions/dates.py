"""Typed date literals to normalized instants, as built-in column expressions.

A literal is read by its datatype:

=================================  =========================================================
datatype                           accepted text
=================================  =========================================================
xsd:dateTime, schema:DateTime      ``YYYY-MM-DDTHH:MM:SS[.f][Z|±HH:MM]``
xsd:date                           cut at ``T``; then ``YYYY-M-D`` or ``YYYY-MM`` (day 1)
schema:Date                        ``YYYY-M-D`` only
xsd:gYearMonth                     the first 7 characters are ``YYYY-MM``
xsd:gYear                          the first 4 characters are digits
=================================  =========================================================

Anything else, and impossible dates or times (second 60 included), give NULL.  The start
of a value is its earliest instant, the end its latest (23:59:59.999999 of the day, of the
month's last day, or of 31 December).  Output text is ``YYYY-MM-DDTHH:MM:SS`` with six
fraction digits only when they are not all zero, and the offset only when one was given,
``Z`` written as ``+00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogframes.namespaces import SCHEMA, XSD

DATETIME_TYPES = (XSD + "dateTime", SCHEMA + "DateTime")
XSD_DATE = XSD + "date"
SCHEMA_DATE = SCHEMA + "Date"
G_YEAR_MONTH = XSD + "gYearMonth"
G_YEAR = XSD + "gYear"

_DATETIME_RE = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
_YMD_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_YM_RE = r"^(\d{4})-(\d{2})$"
_G_YM_RE = r"^(\d{4})-(\d{1,2})$"


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _fraction(frac: Column) -> Column:
    """Six fraction digits with the leading dot, or '' when absent or zero."""
    digits = F.substring(F.rpad(F.substring(frac, 2, 64), 6, "0"), 1, 6)
    return F.when((frac == "") | (digits == "000000"), F.lit("")).otherwise(F.concat(F.lit("."), digits))


def _digits(number: Column, width: int = 2) -> Column:
    """``number`` with leading zeros; far faster than ``format_string``."""
    return F.lpad(number.cast("string"), width, "0")


def _day(y, m, d) -> Column:
    return F.concat(_digits(y, 4), F.lit("-"), _digits(m), F.lit("-"), _digits(d))


def _stamp(y, m, d, hh, mi, ss) -> Column:
    return F.concat(_day(y, m, d), F.lit("T"), _digits(hh), F.lit(":"), _digits(mi), F.lit(":"), _digits(ss))


def _valid(y, m, d, hh=None, mi=None, ss=None) -> Column:
    hh, mi, ss = (F.lit(0) if c is None else c for c in (hh, mi, ss))
    return F.call_function("try_make_timestamp_ntz", y, m, d, hh, mi, ss).isNotNull() & (ss < 60)


_PARTS_RE = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:T(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
_ISO_RE = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$"


def _with_parts(df: DataFrame, text: str, regex: str, out: str) -> DataFrame:
    """Add ``out``: struct of the integer parts, fraction and offset of ``text``, which is NULL or matches ``regex``.

    The text is matched once, and its groups are then split; absent ones are never cast, as a
    failing cast costs far more than a test.
    """
    groups = f"{out}_groups"
    joined = F.regexp_replace(text, regex.removesuffix("$") + r"\R?$", "|".join(f"${i}" for i in range(1, 9)))
    g = [F.get(groups, F.lit(i)) for i in range(8)]

    def number(i: int, absent: int | None = None) -> Column:
        return F.when(g[i] != "", _int(g[i])).otherwise(F.lit(absent).cast("int"))

    parts = F.struct(number(0).alias("y"), number(1, 1).alias("m"), number(2, 1).alias("d"), number(3, 0).alias("hh"),
                     number(4, 0).alias("mi"), number(5, 0).alias("ss"), g[6].alias("frac"), g[7].alias("off"))
    return (df.withColumn(groups, F.when(F.col(text).isNotNull(), F.split(joined, r"\|")))
            .withColumn(out, F.when(F.col(groups).isNotNull(), parts)).drop(groups))


def with_date_bounds(df: DataFrame, value: str, datatype: str,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Add the earliest (``start``) and/or latest (``end``) instant of a typed date literal.

    The parts are parsed once in their own projection so both bounds share them.
    """
    v, dt = F.col(value), F.col(datatype)
    date_part = F.substring_index(v, "T", 1)
    head7, head4 = F.substring(v, 1, 7), F.substring(v, 1, 4)
    # The text that carries the value, NULL when its shape does not fit the datatype.
    text = (F.when(dt.isin(*DATETIME_TYPES), F.when(v.rlike(_DATETIME_RE), v))
            .when(dt == XSD_DATE, F.when(date_part.rlike(_YMD_RE) | date_part.rlike(_YM_RE), date_part))
            .when(dt == SCHEMA_DATE, F.when(v.rlike(_YMD_RE), v))
            .when(dt == G_YEAR_MONTH, F.when(head7.rlike(_G_YM_RE), head7))
            .when(dt == G_YEAR, F.when(head4.rlike(r"^\d{4}$"), head4)))
    grain = (F.when(dt.isin(*DATETIME_TYPES), F.lit("t"))
             .when(dt.isin(XSD_DATE, SCHEMA_DATE), F.lit("d"))
             .when(dt == G_YEAR_MONTH, F.lit("m"))
             .otherwise(F.lit("y")))
    tmp_text, tmp_grain, tmp_parts = "__date_text", "__date_grain", "__date_parts"
    out = df.withColumn(tmp_text, text).withColumn(tmp_grain, grain)
    out = _with_parts(out, tmp_text, _PARTS_RE, tmp_parts)
    p = F.col(tmp_parts)
    y, m, d, hh, mi, ss = (p[k] for k in ("y", "m", "d", "hh", "mi", "ss"))
    valid = p.isNotNull() & _valid(y, m, d, hh, mi, ss)
    off_text = F.when(p["off"] == "Z", F.lit("+00:00")).otherwise(
        F.regexp_replace(p["off"], r"^(...)(\d\d)$", "$1:$2"))
    as_given = F.concat(_stamp(y, m, d, hh, mi, ss), _fraction(p["frac"]), off_text)
    g = F.col(tmp_grain)
    if start:
        first = F.concat(_day(y, m, d), F.lit("T00:00:00"))
        out = out.withColumn(start, F.when(valid, F.when(g == "t", as_given).otherwise(first)))
    if end:
        month_end = F.dayofmonth(F.last_day(F.call_function(
            "try_make_timestamp_ntz", y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")))
        end_day = (F.when(g == "m", _day(y, m, month_end))
                   .when(g == "y", F.concat(_digits(y, 4), F.lit("-12-31")))
                   .otherwise(_day(y, m, d)))
        last = F.concat(end_day, F.lit("T23:59:59.999999"))
        out = out.withColumn(end, F.when(valid, F.when(g == "t", as_given).otherwise(last)))
    return out.drop(tmp_text, tmp_grain, tmp_parts)


# ------------------------------------------------------------------ instants of ISO text

def with_iso_instant(df: DataFrame, text: str, out: str, default_zone: str = "Europe/Zurich") -> DataFrame:
    """Add ``out``: the UTC instant (TIMESTAMP_NTZ) of ISO date or date-time text, else NULL.

    Text without an offset is local time in ``default_zone``.
    """
    tmp, tmp_text = f"__iso_{out}", f"__iso_text_{out}"
    t = F.trim(F.col(text))
    staged = _with_parts(df.withColumn(tmp_text, F.when(t.rlike(_ISO_RE), t)), tmp_text, _ISO_RE, tmp).drop(tmp_text)
    p = F.col(tmp)
    micros = F.coalesce(_int(F.substring(F.rpad(F.substring(p["frac"], 2, 64), 6, "0"), 1, 6)), F.lit(0))
    local = F.timestamp_add("MICROSECOND", micros, F.call_function(
        "try_make_timestamp_ntz", p["y"], p["m"], p["d"], p["hh"], p["mi"], p["ss"]))
    off_digits = F.regexp_replace(p["off"], ":", "")
    off_minutes = (F.when(F.substring(off_digits, 1, 1) == "-", -1).otherwise(1)
                   * (_int(F.substring(off_digits, 2, 2)) * 60 + _int(F.substring(off_digits, 4, 2))))
    utc = (F.when(p["off"] == "", F.call_function("convert_timezone", F.lit(default_zone), F.lit("UTC"), local))
           .when(p["off"] == "Z", local)
           .otherwise(F.timestamp_add("MINUTE", -off_minutes, local)))
    return staged.withColumn(out, F.when(p.isNotNull() & (p["ss"] < 60), utc)).drop(tmp)


def with_instants_differ(df: DataFrame, old: str, new: str, out: str,
                         default_zone: str = "Europe/Zurich") -> DataFrame:
    """Add ``out``: whether two date strings denote different instants.

    Both empty or NULL: false.  Exactly one empty or NULL: true.  Otherwise false when either
    is not ISO date-time text, else whether the instants differ (local text in
    ``default_zone``).
    """
    oi, ni = f"__old_{out}", f"__new_{out}"
    staged = with_iso_instant(with_iso_instant(df, old, oi, default_zone), new, ni, default_zone)
    o, n = F.col(old), F.col(new)
    old_empty = o.isNull() | (o == "")
    new_empty = n.isNull() | (n == "")
    differ = (F.when(old_empty & new_empty, F.lit(False))
              .when(old_empty | new_empty, F.lit(True))
              .when(F.col(oi).isNull() | F.col(ni).isNull(), F.lit(False))
              .otherwise(F.col(oi) != F.col(ni)))
    return staged.withColumn(out, differ).drop(oi, ni)
