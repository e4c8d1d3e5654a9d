"""Lenient number parsing, exact rounding and time-zone-free epoch formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space, then a decimal number with an optional exponent, a signed or
# unsigned Infinity, or an unsigned NaN (any case), then outer white space.
DOUBLE_PATTERN = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity)|(?i:nan))\s*\z"
# Optional sign, digits, optional dot and digits; group 1 is the integer part.
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column, infinity: bool = True) -> Column:
    """Text to double: decimal numbers (exponent allowed), NaN and Infinity; else NULL.

    Without ``infinity`` an infinite value is NULL too.

    ``try_cast`` alone would accept Java suffixes such as '5d', so a pattern gates it;
    the cast itself ignores the outer white space the pattern allows.
    """
    col = _col(c)
    number = col.try_cast("double")
    accepted = col.rlike(DOUBLE_PATTERN)
    return F.when(accepted if infinity else accepted & ~F.abs(number).eqNullSafe(F.lit(float("inf"))), number)


def lenient_long(c: str | Column) -> Column:
    """Text to bigint: the integer part of '[+-]digits[.digits]' after trimming spaces; else NULL.

    '12.9' gives 12 while '1e3', 'oops' and ISO dates give NULL; overflow gives NULL.
    """
    return F.regexp_extract(F.trim(_col(c)), INTEGER_PART_PATTERN, 1).try_cast("long")


def rounded_ratio(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """num / den rounded half up to ``digits`` decimals, computed exactly on integers.

    Floating-point division followed by ``round`` can land on either side of a half;
    integer arithmetic cannot. NULL when ``den`` is zero.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10**digits
    top = n * (2 * scale) + d
    bottom = d * 2
    return F.when(d != 0, int_div(top, bottom).cast("double") / scale)


def int_div(a: Column, b: Column) -> Column:
    """Floor division of two bigint columns, exact for any magnitude (b > 0)."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def days_since_epoch(t: str | Column) -> Column:
    """Whole UTC days since 1970-01-01 for epoch seconds (floor division)."""
    sec = _col(t)
    return int_div(sec.cast("long"), F.lit(SECONDS_PER_DAY).cast("long"))


def _utc_date(t: str | Column) -> Column:
    return F.date_from_unix_date(days_since_epoch(t).try_cast("int"))


def epoch_year(t: str | Column) -> Column:
    """UTC calendar year of epoch seconds, independent of the session time zone."""
    return F.year(_utc_date(t))


def epoch_to_text(t: str | Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC, independent of the session time zone."""
    sec = _col(t)
    in_day = F.pmod(sec, F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (in_day / 3600).cast("int"),
        (F.pmod(in_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(in_day, F.lit(60)).cast("int"),
    )
    return F.concat(F.date_format(_utc_date(t), "yyyy-MM-dd"), F.lit(" "), clock)
