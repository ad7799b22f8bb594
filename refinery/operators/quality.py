"""Data-quality audits of the raw feeds and lookups: date shapes, cast failures, column
profiles, quarantined rows, unconverted amounts, duplicated keys and unmatched clients.

Per-column audits unpivot the feed into (column, value) pairs and aggregate once, so one
pass over a feed serves every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import has_date_shape, is_blank, parse_date, parse_double, parse_int, repair_date
from refinery.functions.codes import SECURED_CODE, UNSECURED_CODE

# Typed columns of both feeds with the rule that reads them, in report order.
TYPED_COLUMNS = ("ClientNumber", "ClientAmount", "NumberOfEmployees", "ClientSince", "SnapshotDate")
_PARSERS = {
    "ClientNumber": parse_int,
    "ClientAmount": parse_double,
    "NumberOfEmployees": parse_int,
    "ClientSince": lambda c: parse_date(repair_date(c)),
    "SnapshotDate": parse_date,
}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def date_shape_rows(feed: DataFrame, column: str = "ClientSince") -> DataFrame:
    return feed.select(F.col(column), has_date_shape(column).alias(f"is_valid_{column}"))


def date_repair_rows(feed: DataFrame, column: str = "ClientSince") -> DataFrame:
    return feed.select(F.col(column).alias("original"), repair_date(column).alias(column))


def _explode_structs(agg: DataFrame, names: Sequence[str]) -> DataFrame:
    return agg.select(F.explode(F.array(*[F.col(n) for n in names])).alias("_r")).select("_r.*")


def date_quality(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and date column: rows, NULL texts, bad shapes, repaired and unreadable texts."""
    out = None
    for src, feed in feeds.items():
        metrics = {}
        for col in ("ClientSince", "SnapshotDate"):
            c = F.col(col)
            bad = c.isNotNull() & ~has_date_shape(c)
            repaired = bad & parse_date(repair_date(c)).isNotNull() if col == "ClientSince" else F.lit(False)
            typed = parse_date(repair_date(c)) if col == "ClientSince" else parse_date(c)
            metrics[col] = {
                "rows": F.count(F.lit(1)),
                "null_text": _count_if(c.isNull()),
                "bad_shape": _count_if(bad),
                "repaired": _count_if(repaired),
                "unreadable": _count_if(c.isNotNull() & typed.isNull()),
            }
        agg = feed.agg(
            *[F.struct(F.lit(src).alias("source"), F.lit(col).alias("column"), *[v.alias(k) for k, v in m.items()]).alias(col) for col, m in metrics.items()]
        )
        part = _explode_structs(agg, list(metrics))
        out = part if out is None else out.unionByName(part)
    return out


def cast_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and typed column: rows, blank texts and non-blank texts that fail to parse."""
    out = None
    for src, feed in feeds.items():
        structs = []
        for col in TYPED_COLUMNS:
            c = F.col(col)
            structs.append(
                F.struct(
                    F.lit(src).alias("source"),
                    F.lit(col).alias("column"),
                    F.count(F.lit(1)).alias("rows"),
                    _count_if(is_blank(c)).alias("blank"),
                    _count_if(~is_blank(c) & _PARSERS[col](c).isNull()).alias("failed"),
                ).alias(col)
            )
        part = _explode_structs(feed.agg(*structs), list(TYPED_COLUMNS))
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and text column: rows, NULLs, empty texts, distinct texts and the longest length."""
    out = None
    for src, feed in feeds.items():
        cols = feed.columns
        pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)]))
        # Tasks hold each distinct text once, so only its count is kept with it; everything else follows from the text.
        texts = feed.select(pairs.alias("_p")).groupBy("_p.place", "_p.value").agg(F.count(F.lit(1)).alias("n"))
        rows_if = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
        part = texts.groupBy("place").agg(
            F.sum("n").alias("rows"),
            rows_if(F.col("value").isNull()).alias("nulls"),
            rows_if(F.col("value") == F.lit("")).alias("empties"),
            F.count("value").alias("distinct_values"),
            F.max(F.char_length("value")).cast("int").alias("max_length"),
        )
        part = part.select(F.lit(src).alias("source"), F.array(*[F.lit(c) for c in cols])[F.col("place")].alias("column"), *part.columns[1:])
        out = part if out is None else out.unionByName(part)
    return out


def quarantine(feed: DataFrame, source: str, row_id: str | None = None) -> DataFrame:
    """Rows with a non-blank typed text that does not parse, with the failing column names."""
    reasons = F.array_compact(
        F.array(*[F.when(~is_blank(F.col(c)) & _PARSERS[c](F.col(c)).isNull(), F.lit(c)) for c in TYPED_COLUMNS])
    )
    rid = F.col(row_id) if row_id else F.lit(None).cast("string")
    return (
        feed.select(F.lit(source).alias("source"), rid.alias("row_id"), *TYPED_COLUMNS, reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def unconverted_rows(rate_joined: DataFrame, home_currency: str = "EUR") -> DataFrame:
    """Rows (after rate fan-out) whose amount passed through unconverted: not exactly the home
    currency, and no rate row matched or the matched rate is NULL."""
    return rate_joined.where(~F.col("OriginalCurrency").eqNullSafe(F.lit(home_currency)) & F.col("ExchangeRate").isNull())


def unconverted_amounts(rate_joined: DataFrame) -> DataFrame:
    return (
        unconverted_rows(rate_joined)
        .groupBy("OriginalCurrency", "SnapshotDate")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("OriginalAmount").alias("original_total"))
    )


def rate_key_duplicates(rates: DataFrame) -> DataFrame:
    g = rates.groupBy("Currency", "SnapshotDate").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("ExchangeRate").alias("distinct_rates")
    )
    return g.where(F.col("copies") >= 2).withColumn("conflicting", F.col("distinct_rates") > 1)


def conflicting_flags(flags: DataFrame) -> DataFrame:
    code = F.col("ClientSecuredInd")
    g = (
        flags.where(F.col("ClientNumber").isNotNull())
        .groupBy("ClientNumber")
        .agg(
            _count_if(code == F.lit(SECURED_CODE)).alias("yes_rows"),
            _count_if(code == F.lit(UNSECURED_CODE)).alias("no_rows"),
            _count_if(code.isNull() | ~code.isin(SECURED_CODE, UNSECURED_CODE)).alias("other_rows"),
        )
    )
    return g.where((F.col("yes_rows") > 0) & (F.col("no_rows") > 0))


def unmatched_clients(conformed: DataFrame, flags: DataFrame) -> DataFrame:
    """Feed clients with no flag row at all, with their row counts per feed."""
    per = (
        conformed.where(F.col("ClientNumber").isNotNull())
        .groupBy("ClientNumber")
        .agg(_count_if(F.col("_src") == "a").alias("feed_a_rows"), _count_if(F.col("_src") == "b").alias("feed_b_rows"))
    )
    listed = flags.where(F.col("ClientNumber").isNotNull()).select("ClientNumber").distinct()
    return per.join(listed, "ClientNumber", "left_anti")


def orphan_flags(conformed: DataFrame, flags: DataFrame) -> DataFrame:
    """Flag-lookup clients that no feed row mentions, with their lookup row counts."""
    per = flags.where(F.col("ClientNumber").isNotNull()).groupBy("ClientNumber").agg(F.count(F.lit(1)).alias("flag_rows"))
    seen = conformed.where(F.col("ClientNumber").isNotNull()).select("ClientNumber").distinct()
    return per.join(seen, "ClientNumber", "left_anti")


def row_hash(columns: Sequence[str], seed: int = 42) -> Column:
    """A 64-bit hash of a row. Hashing skips NULL, so where values are missing is hashed too."""
    return F.xxhash64(F.lit(seed), *[F.col(c).isNull() for c in columns], *columns)


def repeated_rows(df: DataFrame, min_copies: int = 2) -> DataFrame:
    """Distinct rows (NULL equal to NULL) occurring at least ``min_copies`` times, with ``copies``.

    Most rows occur once, so hashes are counted first, and only rows whose hash occurs often enough are compared whole.
    """
    copies, hashed = F.count(F.lit(1)), df.withColumn("_hash", row_hash(df.columns))
    often = hashed.groupBy("_hash").agg(copies.alias("_copies")).where(F.col("_copies") >= min_copies).select("_hash")
    same = hashed.join(often, "_hash", "left_semi").groupBy(*df.columns)
    return same.agg(copies.alias("copies")).where(F.col("copies") >= min_copies)
