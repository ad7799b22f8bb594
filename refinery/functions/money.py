"""Rounding of doubles to cents judged on the double's exact binary value.

Spark's ``round`` rounds the shortest decimal text of a double, so 2.675 (stored as
2.67499999...) becomes 2.68. Amounts here must round on the stored value instead, halves
away from zero. The double product ``|x| * 100`` can be off by its last bits, so its whole part
is compared with the exact product: ``|x|`` is split into two doubles of half the length, whose
products with 100 have no error. The expression is short, so that the code that Spark makes of it
and of what surrounds it stays within the method size that the JVM compiles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.numbers import _col

# Multiplying by this and subtracting leaves the upper half of a double's 53 bits.
_SPLIT = 2.0**27 + 1


def round_half_away(c: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero, on its exact value."""
    if not 0 <= scale <= 2:
        raise ValueError("scale must be 0, 1 or 2")
    x, ten = _col(c), F.lit(float(10**scale))
    a = F.abs(x)
    whole = F.floor(a * ten).cast("double")
    upper = a * F.lit(_SPLIT) - (a * F.lit(_SPLIT) - a)
    # Each difference is exact and the sum has the right sign.
    beyond_half = (upper * ten - whole - F.lit(0.5)) + (a - upper) * ten
    units = whole + (beyond_half >= 0).cast("double")
    # From the limit on, no other double is as near to the rounded value as x; NaN and infinity are above it.
    return F.when(a < F.lit(2.0 ** (52 - 3 * scale)), units / ten * F.signum(x)).otherwise(x)
