"""Column-level rules: each takes and returns a :class:`pyspark.sql.Column`."""

from refinery.functions.codes import band, decode_flag, initial
from refinery.functions.dates import has_date_shape, parse_date, repair_date
from refinery.functions.money import round_half_away
from refinery.functions.numbers import is_blank, parse_double, parse_int, strip_ws

__all__ = [
    "band",
    "decode_flag",
    "initial",
    "has_date_shape",
    "parse_date",
    "repair_date",
    "round_half_away",
    "is_blank",
    "parse_double",
    "parse_int",
    "strip_ws",
]
