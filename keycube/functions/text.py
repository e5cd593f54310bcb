"""Column expressions for raw text: NUL stripping, tab splitting, number checks.

All helpers return native Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"

# Whole-string patterns. ``\A``/``\z`` anchor at the true ends: ``$`` would
# also match before a trailing line terminator such as ``\r``.
DIGITS = r"\A[0-9]+\z"
SIGNED_INT = r"\A-?[0-9]+\z"
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Plain decimal text with optional sign, fraction and exponent (no spaces,
# no NaN/inf words, no thousands separators).
FLOAT_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_nul(c: str | Column) -> Column:
    """Remove every NUL character (lines without one are passed through
    after a byte search, without being rebuilt)."""
    c = col_(c)
    return F.when(F.instr(c, NUL) > 0, F.replace(c, F.lit(NUL), F.lit(""))).otherwise(c)


def drop_trailing_empty(c: str | Column, sep: str = "\t") -> Column:
    """Drop empty fields at the end of a separated line (Java ``split``
    rule): trailing separators are trimmed, nothing else."""
    return F.rtrim(col_(c), F.lit(sep))


def split_fields(c: str | Column, sep: str = "\t") -> Column:
    """Split on ``sep`` with no quoting, after dropping trailing empty fields."""
    return F.split(drop_trailing_empty(c, sep), sep, -1)


def field(arr: str | Column, i: int) -> Column:
    """0-based field ``i`` of a split line, NULL past the end."""
    return F.get(col_(arr), i)


def is_digits(c: str | Column) -> Column:
    """ASCII digits only, at least one."""
    return F.coalesce(col_(c).rlike(DIGITS), F.lit(False))


def is_plain_decimal(c: str | Column) -> Column:
    """Optional minus, digits, optional point and digits."""
    return F.coalesce(col_(c).rlike(PLAIN_DECIMAL), F.lit(False))


def is_float_text(c: str | Column) -> Column:
    """Decimal text with sign, fraction and exponent that is a finite double."""
    c = col_(c)
    d = c.try_cast("double")
    return F.coalesce(c.rlike(FLOAT_TEXT) & d.isNotNull() & ~F.isnan(d)
                      & (F.abs(d) != F.lit(float("inf"))), F.lit(False))


def int_below(c: str | Column, bound: int) -> Column:
    """True when the text is an integer (ASCII digits, optional minus) below
    ``bound`` (a positive power-free bound such as 10000), exactly, however
    many digits it has."""
    c = col_(c)
    width = len(str(bound - 1))
    unsigned = F.regexp_replace(c, r"\A0+(?=[0-9])", "")
    fits = (F.length(unsigned) < width) | (
        (F.length(unsigned) == width) & (unsigned.try_cast("long") < bound))
    return F.coalesce(
        F.when(c.rlike(r"\A-[0-9]+\z"), F.lit(True))
         .when(c.rlike(DIGITS), fits)
         .otherwise(F.lit(False)),
        F.lit(False))


def epoch_date(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col_(seconds) / F.lit(86400)).cast("int"))
