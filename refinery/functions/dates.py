"""Date text rules: the shape check, the repair of over-long values and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.numbers import _col, padded

# Whole-text match of dddd-dd-dd with ASCII digits; the empty text also passes.
DATE_SHAPE = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})?\z"
# A four-digit year, month and day joined by '-', one-digit month or day allowed.
DATE_TEXT = padded(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
REPAIR_LENGTH = 10


def has_date_shape(c: Column | str) -> Column:
    """Whether the text has exactly the shape dddd-dd-dd ('' passes, NULL gives NULL).

    Only the shape is checked, so month 13 or 30 February pass; a trailing space,
    line break or a three-digit day fail.
    """
    return _col(c).rlike(DATE_SHAPE)


def repair_date(c: Column | str) -> Column:
    """Cut text that fails :func:`has_date_shape` to its first ten characters.

    '2010-05-111' becomes '2010-05-11'; passing text and NULL are unchanged. No passing text is longer than that,
    so the cut leaves it as it is.
    """
    return F.substring(_col(c), 1, REPAIR_LENGTH)


def parse_date(c: Column | str) -> Column:
    """Read yyyy-m-d text, with white space around it or not, as a date; impossible dates and other text give NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))
