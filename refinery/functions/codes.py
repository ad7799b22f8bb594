"""Code rules: first-letter codes, the secured flag and banding by bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.numbers import _col

# Secured-indicator codes: exactly these texts decode to true / false.
SECURED_CODE = "Y"
UNSECURED_CODE = "N"

# Enterprise size bands by head count: below 100, below 1000, and the rest (NULL included).
SIZE_BOUNDS = (100, 1000)
SIZE_LABELS = ("S", "M", "L")


def initial(c: Column | str) -> Column:
    """The first character of the text; case and blanks kept, '' stays '', NULL stays NULL."""
    return F.substring(_col(c), 1, 1)


def decode_flag(c: Column | str, true_code: str = SECURED_CODE, false_code: str = UNSECURED_CODE) -> Column:
    """Exactly ``true_code`` gives true, exactly ``false_code`` false, anything else NULL."""
    c = _col(c)
    return F.when(c == F.lit(true_code), F.lit(True)).when(c == F.lit(false_code), F.lit(False))


def band(c: Column | str, bounds: Sequence[float] = SIZE_BOUNDS, labels: Sequence[str] = SIZE_LABELS) -> Column:
    """Label a number by ascending upper bounds: value < bounds[i] gives labels[i].

    Values at or above the last bound, and NULL, get the last label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = _col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
