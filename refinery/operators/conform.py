"""Mapping each feed onto the conformed schema shared by both feeds, and appending them.

A feed is described by a list of :class:`Field` entries; :func:`conform` turns the list into
one ``select``, so the whole mapping is a single projection that Catalyst can prune.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import initial, parse_date, parse_double, parse_int, repair_date

CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField("SourceSystem", T.StringType(), True),
        T.StructField("ClientGroup", T.StringType(), True),
        T.StructField("ClientNumber", T.IntegerType(), True),
        T.StructField("OriginalAmount", T.DoubleType(), True),
        T.StructField("OriginalCurrency", T.StringType(), True),
        T.StructField("NumberOfEmployees", T.IntegerType(), True),
        T.StructField("OnboardingDate", T.DateType(), True),
        T.StructField("LoanCheck", T.StringType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("DiscountCheck", T.StringType(), True),
        T.StructField("SnapshotDate", T.DateType(), True),
    ]
)
CONFORMED_COLUMNS = CONFORMED_SCHEMA.fieldNames()

# Rules a field can apply to its source text.
RULES = {
    "text": lambda c: c,
    "int": parse_int,
    "double": parse_double,
    "date": parse_date,
    "repaired_date": lambda c: parse_date(repair_date(c)),
    "initial": initial,
}


@dataclass(frozen=True)
class Field:
    """One conformed column: its source column and rule, or a constant when ``source`` is None."""

    target: str
    source: str | None
    rule: str = "text"
    constant: str | None = None

    def column(self) -> Column:
        if self.source is None:
            return F.lit(self.constant).cast("string").alias(self.target)
        return RULES[self.rule](F.col(self.source)).alias(self.target)


# Feed A: no loan attribute ('' means the feed has no such attribute).
FEED_A_FIELDS = (
    Field("SourceSystem", "DataSource"),
    Field("ClientGroup", "ClientGroup"),
    Field("ClientNumber", "ClientNumber", "int"),
    Field("OriginalAmount", "ClientAmount", "double"),
    Field("OriginalCurrency", "Currency"),
    Field("NumberOfEmployees", "NumberOfEmployees", "int"),
    Field("OnboardingDate", "ClientSince", "repaired_date"),
    Field("LoanCheck", None, constant=""),
    Field("Country", "Location"),
    Field("DiscountCheck", "EligibleForDiscount", "initial"),
    Field("SnapshotDate", "SnapshotDate", "date"),
)

# Feed B: no country and no discount attribute.
FEED_B_FIELDS = (
    Field("SourceSystem", "SourceSystem"),
    Field("ClientGroup", "ClientGroup"),
    Field("ClientNumber", "ClientNumber", "int"),
    Field("OriginalAmount", "ClientAmount", "double"),
    Field("OriginalCurrency", "Currency"),
    Field("NumberOfEmployees", "NumberOfEmployees", "int"),
    Field("OnboardingDate", "ClientSince", "repaired_date"),
    Field("LoanCheck", "HasLoan", "initial"),
    Field("Country", None, constant=""),
    Field("DiscountCheck", None, constant=""),
    Field("SnapshotDate", "SnapshotDate", "date"),
)


def conform(df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the conformed columns in one ``select``; ``keep`` passes extra columns through."""
    return df.select(*[f.column() for f in fields], *[F.col(k) for k in keep])


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Append conformed feeds by column name, keeping every repeat."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def typed_casts(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Only the typed columns of a feed mapping (numbers and dates)."""
    typed = [f for f in fields if f.rule in ("int", "double", "date", "repaired_date")]
    return df.select(*[f.column() for f in typed])
