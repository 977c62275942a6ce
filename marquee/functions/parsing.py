"""Lenient parsing of the text columns of a raw catalog export.

Every function maps malformed text to null instead of raising, under either
setting of ``spark.sql.ansi.enabled``: text is first checked against a regular
expression and only well-formed text reaches a ``try_cast``.

The parsers take text that is already trimmed (see ``trimmed``); callers that
parse several columns trim them in one projection and parse in the next, so
that each regular expression runs once per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"
# Decimal text with optional sign, fraction and exponent, or a NaN/Infinity literal.
FLOAT_TEXT = (
    r"^(?:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:[+-]?infinity|nan))$"
)
# Optional sign and digits, optionally followed by a point and dropped digits.
INTEGER_TEXT = r"^([+-]?[0-9]+)(?:[.][0-9]+)?$"
# YYYY, YYYY-M or YYYY-M-D, optionally followed by a space or T and anything.
DATE_TEXT = r"(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[ T].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(col: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(col), F.lit(WHITE_SPACE))


def parse_float(text: Column | str) -> Column:
    """Trimmed text to a 32-bit float; ``7,5``, ``n/a`` or empty text give null."""
    t = _col(text)
    return F.when(t.rlike(FLOAT_TEXT), t.try_cast("float"))


def parse_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Trimmed text to an integer, dropping a fractional part (``95.9`` gives 95).

    Exponents, other text and values out of range of ``type_name`` give null.
    """
    whole = F.regexp_extract(_col(text), INTEGER_TEXT, 1)
    return F.when(whole != "", whole.try_cast(type_name))


def date_parts(text: Column | str) -> Column:
    """Trimmed date text to ``struct<y,m,d>`` of ints; missing month or day is 1.

    ``y`` is null when the text is not written ``YYYY[-M[-D]]`` (optionally
    followed by a space or ``T`` and anything).
    """
    t = _col(text)
    year = F.regexp_extract(t, DATE_TEXT, 1)
    month = F.regexp_extract(t, DATE_TEXT, 2)
    day = F.regexp_extract(t, DATE_TEXT, 3)
    return F.struct(
        F.when(year != "", year.cast("int")).alias("y"),
        F.when(month == "", F.lit(1)).otherwise(month.try_cast("int")).alias("m"),
        F.when(day == "", F.lit(1)).otherwise(day.try_cast("int")).alias("d"),
    )


def year_of_parts(parts: Column | str) -> Column:
    """The year of ``date_parts`` output when the parts form a real calendar date."""
    p = _col(parts)
    y, m, d = p["y"], p["m"], p["d"]
    month_ok = (m >= 1) & (m <= 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, F.when(month_ok, m), F.lit(1))))
    return F.when(month_ok & (d >= 1) & (d <= last_day), y)


def parse_year(text: Column | str) -> Column:
    """Year of trimmed date text, or null (see ``date_parts``)."""
    return year_of_parts(date_parts(text))


def is_finite_nonzero(col: Column | str) -> Column:
    """True for a non-null, finite value other than 0 (``-0.0`` counts as 0)."""
    c = _col(col)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
        & (c != 0)
    )


def integer_order_key(col: Column | str) -> Column:
    """Sort key ordering ids as integers, non-integer ids after them in text order.

    Compare the returned struct ``(non_integer, number, text)`` ascending.
    """
    c = _col(col)
    number = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("decimal(38,0)"))
    return F.struct(number.isNull().alias("non_integer"), number.alias("number"), c.alias("text"))
