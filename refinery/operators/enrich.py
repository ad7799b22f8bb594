"""Enrichment joins: dated exchange rates, the secured flag and the size band.

The rate table is a fixed-size lookup (a few currencies times the month-ends), so it is
broadcast after its row count has been checked; above the limit the join is left to the
planner. The flag lookup grows with the client base and is never forced to broadcast:
adaptive execution picks the strategy from runtime sizes and splits skewed client keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions import band, decode_flag, round_half_away

# Largest rate table (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``row_limit`` rows, else return it unchanged."""
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def dated_rate_join(
    df: DataFrame,
    rates: DataFrame,
    currency_col: str = "OriginalCurrency",
    date_col: str = "SnapshotDate",
    keep_rate_id: bool = False,
) -> DataFrame:
    """Left-join each row to every rate row of exactly its currency and date.

    Codes match exactly (case and spaces matter) and NULL never matches; repeated rate keys
    multiply the row; a row without a match keeps ``ExchangeRate`` NULL.
    """
    cols = [F.col("Currency").alias("_rate_currency"), F.col("SnapshotDate").alias("_rate_date"), "ExchangeRate"]
    if keep_rate_id:
        cols.append(F.col("row_id").alias("_rate_id"))
    r = rates.select(*cols).where(F.col("_rate_currency").isNotNull() & F.col("_rate_date").isNotNull())
    joined = df.join(
        checked_broadcast(r),
        (df[currency_col] == F.col("_rate_currency")) & (df[date_col] == F.col("_rate_date")),
        "left",
    )
    return joined.drop("_rate_currency", "_rate_date")


def convert_amount(amount: str = "OriginalAmount", rate: str = "ExchangeRate"):
    """Euro amount: amount x rate rounded to cents, or the amount unchanged when there is no rate."""
    return F.when(F.col(rate).isNotNull(), round_half_away(F.col(amount) * F.col(rate), 2)).otherwise(F.col(amount))


def currency_convert(df: DataFrame, rates: DataFrame, keep_rate_id: bool = False) -> DataFrame:
    """Add ``AmountEUR`` after the dated rate join; the rate itself is not kept."""
    joined = dated_rate_join(df, rates, keep_rate_id=keep_rate_id)
    return joined.withColumn("AmountEUR", convert_amount()).drop("ExchangeRate")


def distinct_flags(flags: DataFrame) -> DataFrame:
    """The flag lookup without exact repeat rows (NULL equal to NULL)."""
    return flags.select("ClientNumber", "ClientSecuredInd").distinct()


def flag_lookup(df: DataFrame, flags: DataFrame, key: str = "ClientNumber", dedup: bool = True) -> DataFrame:
    """Attach ``ClientSecuredIND`` decoded from every matching distinct flag row.

    A client listed with two different codes yields two rows; an unlisted client one row
    with NULL.
    """
    f = distinct_flags(flags) if dedup else flags
    f = f.where(F.col("ClientNumber").isNotNull()).select(
        F.col("ClientNumber").alias("_flag_client"),
        decode_flag("ClientSecuredInd").alias("ClientSecuredIND"),
        F.col("ClientSecuredInd").alias("_flag_code"),
    )
    joined = df.join(f, df[key] == F.col("_flag_client"), "left")
    return joined.drop("_flag_client")


def size_band(df: DataFrame, employees: str = "NumberOfEmployees") -> DataFrame:
    """Add ``EnterprizeSize``: S below 100 (negatives too), M to 999, L from 1000 and for NULL."""
    return df.withColumn("EnterprizeSize", band(employees))
