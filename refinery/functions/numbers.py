"""Text to number casts that never throw, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around a value before it is parsed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def padded(pattern: str) -> str:
    """A regular expression for whole texts, with white space around them allowed.

    Casts ignore that white space, so nothing needs to be trimmed, which takes longer than the match.
    """
    return rf"\A[{WHITE_SPACE}]*{pattern}[{WHITE_SPACE}]*\z"


# An optional sign, digits and an optional fractional part; group 1 is the whole part.
INTEGER_TEXT = padded(r"([+-]?[0-9]+)(?:\.[0-9]*)?")
# A decimal number with an optional exponent.
DECIMAL_TEXT = padded(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty once white space is removed."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def parse_int(c: Column | str) -> Column:
    """Integer text truncated toward zero ('7.0' -> 7, '0901' -> 901).

    Text outside the 32-bit range, or anything that is not an optionally signed
    number with an optional fraction ('1,200', '12a', ''), gives NULL.
    """
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("int")


def parse_double(c: Column | str) -> Column:
    """Decimal text, with an optional exponent, as the nearest double; other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
